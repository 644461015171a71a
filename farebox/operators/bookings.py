"""Booking and wallet batches: pricing, passenger pairing, screening,
purchases, cancellations, top-ups and coupon checks.

Every state-changing job maps ``(snapshot, requests)`` to outcomes (one row
per request) plus the changes to apply to the snapshot, and equals applying
the requests one at a time in ``seq`` order. A rejected request changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.expressions import departure_ts, is_true, normalize_code, trim_spaces
from farebox.plans.fixpoint import busy_counters, iterate, prior_totals
from farebox.plans.numbering import SEQ_BUCKET
from farebox.plans.numbering import dense_number, with_base
from farebox.session import written
from farebox.sources.requests import dedupe, parse_requests
from farebox.sources.tables import Snapshot

LIVE = ("Active", "Completed")
MAX_SEATS = 5
TOPUP_LIMIT_API = 50000
TOPUP_MAX = 10000
# Wallets only ever add up amounts, so they outgrow the type of one amount.
WALLET = "decimal(20,2)"


def _money(c: Column) -> Column:
    return c.try_cast("decimal(10,2)")


def _size(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def parsed_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Typed requests of one kind, one row per seq."""
    return parse_requests(dedupe(requests.filter(F.col("kind") == kind)), kinds=(kind,))


def _created(df: DataFrame) -> Column:
    """The seq that created a row in the current batch; null for snapshot rows."""
    return F.col("created_seq") if "created_seq" in df.columns else F.lit(None).cast("long")


def coupon_lookup(coupons: DataFrame) -> DataFrame:
    """Coupons keyed by normalised code; the lowest id wins a tie."""
    keyed = coupons.withColumn("code", normalize_code("coupon_code"))
    best = keyed.groupBy("code").agg(F.min("coupon_id").alias("coupon_id"))
    return keyed.join(best, ["code", "coupon_id"]).select(
        "code", "coupon_id", "discount_rate", "is_active", "expiry_date",
        "times_used", "usage_limit", _created(keyed).alias("_coupon_created"))


# --------------------------------------------------------------------------
# Pricing and passengers

def price_purchases(purchases: DataFrame, trips: DataFrame, coupons: DataFrame) -> DataFrame:
    """Add trip and coupon facts and the fare: total = price x seats,
    discount = total x rate / 100 rounded half up to cents, final = total -
    discount. ``purchases`` has trip_id, seat_ids and a normalised ``code``.
    """
    trip_cols = trips.select("trip_id", "price", F.col("status").alias("trip_status"),
                             "available_seats", F.lit(True).alias("trip_found"),
                             _created(trips).alias("_trip_created"))
    lookup = coupon_lookup(coupons).filter(F.col("code") != "").withColumn("_apart", F.lit(False))
    # Trips and coupons created in the same batch exist only for later requests.
    t, c = purchases.alias("_p"), trip_cols.alias("_t")
    priced = (t.join(c, (F.col("_p.trip_id") == F.col("_t.trip_id"))
                     & (F.col("_t._trip_created").isNull()
                        | (F.col("_t._trip_created") < F.col("_p.seq"))), "left")
              .select("_p.*", *[F.col(f"_t.{x}") for x in trip_cols.columns
                                if x not in ("trip_id", "_trip_created")]))
    # Purchases without a coupon match none. Their seq stands in for the code,
    # so that they do not all meet in one task.
    no_code = F.coalesce(F.col("code") == "", F.lit(True))
    priced = priced.withColumn("_apart", no_code).withColumn(
        "_key", F.when(no_code, F.col("seq").cast("string")).otherwise(F.col("code")))
    l = lookup.alias("_c")
    priced = (priced.alias("_q").join(
        l, (F.col("_q._key") == F.col("_c.code")) & (F.col("_q._apart") == F.col("_c._apart"))
        & (F.col("_c._coupon_created").isNull() | (F.col("_c._coupon_created") < F.col("_q.seq"))),
        "left")
        .select("_q.*", *[F.col(f"_c.{x}") for x in lookup.columns
                          if x not in ("code", "_coupon_created", "_apart")])
        .drop("_apart", "_key"))
    seat_count = _size(F.col("seat_ids"))
    has_code = F.coalesce(F.col("code") != "", F.lit(False))
    rate = F.when(has_code, F.coalesce("discount_rate", F.lit(0).cast("decimal(5,2)"))) \
        .otherwise(F.lit(0).cast("decimal(5,2)"))
    total = _money(F.col("price") * seat_count)
    discount = _money(F.round(total * rate / F.lit(100), 2))
    return (priced.withColumn("seat_count", seat_count)
            .withColumn("has_code", has_code)
            .withColumn("total_price", total)
            .withColumn("discount_amount", discount)
            .withColumn("final_price", _money(F.col("total_price") - F.col("discount_amount"))))


def purchase_requests(requests: DataFrame) -> DataFrame:
    """Purchase requests with their typed fields and normalised coupon code."""
    return parsed_kind(requests, "purchase").select(
        "seq", "ts", "user_id", "role", "valid", "trip_id", "seat_ids",
        "passenger_names", F.coalesce(normalize_code("coupon_code"), F.lit("")).alias("code"))


def quote_fares(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Fare of every purchase request that names an existing trip."""
    priced = price_purchases(purchase_requests(requests), snap.trips, snap.coupons)
    return priced.filter(F.col("trip_found")).select(
        "seq", "trip_id", F.col("seat_count").cast("int").alias("seat_count"),
        "total_price", "discount_amount", "final_price")


_PURCHASES_SQL = """
r AS (SELECT DISTINCT seq, ts, user_id, role, payload FROM requests WHERE kind = 'purchase'),
p AS (SELECT seq, ts, user_id, role, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
q AS (
  SELECT seq, ts, user_id, role, j IS NOT NULL AS readable,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.trip_id'), '-?[0-9]+')
      THEN try_cast(json_extract_string(j, '$.trip_id') AS BIGINT) END AS trip_id,
    CASE WHEN json_type(j, '$.seat_ids') = 'ARRAY' THEN try_cast(json_extract(j, '$.seat_ids') AS BIGINT[]) END AS seat_ids,
    CASE WHEN json_type(j, '$.passenger_names') = 'ARRAY' THEN CAST(json_extract_string(j, '$.passenger_names[*]') AS VARCHAR[]) END AS names,
    coalesce(upper(regexp_replace(json_extract_string(j, '$.coupon_code'), '^\\s+|\\s+$', '', 'g')), '') AS code
  FROM p),
cc AS (
  SELECT upper(regexp_replace(coupon_code, '^\\s+|\\s+$', '', 'g')) AS code, min(coupon_id) AS coupon_id
  FROM coupons GROUP BY 1),
cl AS (SELECT cc.code, c.* EXCLUDE (coupon_code) FROM cc JOIN coupons c ON c.coupon_id = cc.coupon_id),
f AS (
  SELECT q.*, coalesce(len(q.seat_ids), 0) AS seat_count, t.price, t.status AS trip_status,
    t.available_seats, t.trip_id IS NOT NULL AS trip_found,
    CASE WHEN q.code <> '' THEN coalesce(cl.discount_rate, 0) ELSE 0 END AS rate,
    cl.coupon_id, cl.is_active AS coupon_active, cl.expiry_date, cl.times_used, cl.usage_limit
  FROM q LEFT JOIN trips t ON t.trip_id = q.trip_id LEFT JOIN cl ON cl.code = q.code AND q.code <> ''),
fare AS (
  SELECT *, CAST(price * seat_count AS DECIMAL(10,2)) AS total_price,
    CAST(round(CAST(price * seat_count AS DECIMAL(10,2)) * rate * 0.01, 2) AS DECIMAL(10,2)) AS discount_amount
  FROM f)"""

QUOTE_FARES_SQL = "WITH" + _PURCHASES_SQL + """
SELECT seq, trip_id, CAST(seat_count AS INTEGER) AS seat_count, total_price, discount_amount,
  CAST(total_price - discount_amount AS DECIMAL(10,2)) AS final_price
FROM fare WHERE trip_found
"""


def pair_passengers(purchases: DataFrame) -> DataFrame:
    """One row per seat position (from 1): the seat and the name at the same
    position, trimmed of spaces; 'Passenger' when the names run out."""
    exploded = purchases.select("seq", "passenger_names",
                                F.posexplode("seat_ids").alias("pos0", "seat_id"))
    name = F.get(F.col("passenger_names"), F.col("pos0"))
    return exploded.select(
        "seq", (F.col("pos0") + 1).cast("int").alias("position"), "seat_id",
        F.coalesce(trim_spaces(name), F.lit("Passenger")).alias("passenger_name"))


def assign_passengers(requests: DataFrame) -> DataFrame:
    """Seats paired with passenger names for every readable purchase."""
    purchases = parsed_kind(requests, "purchase").filter(F.col("seat_ids").isNotNull())
    return pair_passengers(purchases)


ASSIGN_PASSENGERS_SQL = """
WITH r AS (SELECT DISTINCT seq, payload FROM requests WHERE kind = 'purchase'),
p AS (SELECT seq, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
q AS (
  SELECT seq,
    CASE WHEN json_type(j, '$.seat_ids') = 'ARRAY' THEN try_cast(json_extract(j, '$.seat_ids') AS BIGINT[]) END AS seat_ids,
    CASE WHEN json_type(j, '$.passenger_names') = 'ARRAY' THEN CAST(json_extract_string(j, '$.passenger_names[*]') AS VARCHAR[]) END AS names
  FROM p WHERE j IS NOT NULL)
SELECT seq, CAST(i AS INTEGER) AS position, seat_ids[i] AS seat_id,
  coalesce(trim(names[i], ' '), 'Passenger') AS passenger_name
FROM (SELECT seq, seat_ids, names, unnest(range(1, len(seat_ids) + 1)) AS i FROM q WHERE seat_ids IS NOT NULL)
"""


# --------------------------------------------------------------------------
# Purchases

@dataclass
class PurchaseBatch:
    """Facts of a purchase batch that do not depend on other requests."""

    requests: DataFrame  # one row per request, with static reason and prices
    seats: DataFrame     # (seq, trip_id, seat_id) of candidate requests


def _static_reason() -> Column:
    c = F.col
    n_seats, n_names = _size(c("seat_ids")), _size(c("passenger_names"))
    return (F.when(~F.coalesce(c("role") == "User", F.lit(False)), F.lit("not_user"))
            .when(~F.coalesce(c("valid"), F.lit(False)) | c("trip_id").isNull()
                  | (c("trip_id") == 0), F.lit("no_trip"))
            .when(n_seats == 0, F.lit("no_seat"))
            .when(n_names == 0, F.lit("no_name"))
            .when(n_seats != n_names, F.lit("count_mismatch"))
            .when(n_seats > MAX_SEATS, F.lit("too_many_seats"))
            .when(c("trip_found").isNull(), F.lit("trip_not_found"))
            .when(~F.coalesce(c("trip_status") == "Active", F.lit(False)),
                  F.lit("trip_unavailable")))


def prepare_purchases(snap: Snapshot, purchases: DataFrame, resell: bool = False,
                      releases: DataFrame | None = None) -> PurchaseBatch:
    """Screen and price every purchase against the snapshot alone.

    ``purchases`` comes from :func:`purchase_requests`. With ``resell``,
    seats held only by cancelled or refunded tickets may be sold again.
    ``releases`` (ticket_id, release_seq) lists snapshot tickets cancelled
    within the batch: their seats stop counting as held after that seq.
    """
    priced = price_purchases(purchases, snap.trips, snap.coupons)
    static = priced.withColumn("static_reason", _static_reason()).transform(written)

    live_ids = snap.tickets.filter(F.col("status").isin(*LIVE)).select("ticket_id")
    if releases is not None:
        live_ids = live_ids.join(releases, "ticket_id", "left")
    else:
        live_ids = live_ids.withColumn("release_seq", F.lit(None).cast("long"))
    cand = static.filter(F.col("static_reason").isNull())
    # Only the seat history of the trips asked for is grouped.
    history = snap.ticket_seats.join(cand.select("trip_id").distinct(), "trip_id", "left_semi")
    # A seat stays held until its last live holder is released (never, when
    # a holder is not released).
    held_live = (history.join(live_ids, "ticket_id")
                 .groupBy("trip_id", "seat_id")
                 .agg(F.when(F.count(F.lit(1)) == F.count("release_seq"), F.max("release_seq"))
                      .alias("held_until"))
                 .withColumn("live_held", F.lit(True)))
    held_any = (history.select("trip_id", "seat_id").distinct()
                .withColumn("any_held", F.lit(True)))
    known = snap.seats.select("seat_id").distinct().withColumn("known", F.lit(True))

    seats = (cand.select("seq", "trip_id", F.explode("seat_ids").alias("seat_id"))
             .join(held_live, ["trip_id", "seat_id"], "left")
             .join(held_any, ["trip_id", "seat_id"], "left")
             .join(known, "seat_id", "left"))
    still_held = is_true("live_held") & (F.col("held_until").isNull()
                                         | (F.col("held_until") > F.col("seq")))
    clash = seats.groupBy("seq").agg(
        F.max(still_held).alias("snap_taken"),
        F.max(is_true("any_held")).alias("any_held"),
        F.min(is_true("known")).alias("all_known"))
    repeated = F.size("seat_ids") != F.size(F.array_distinct("seat_ids"))
    constraint = repeated | ~F.col("all_known")
    if not resell:
        constraint = constraint | F.col("any_held")

    used0 = (snap.user_coupons.filter(is_true("is_used"))
             .select("user_id", "coupon_id").distinct().withColumn("used0", F.lit(True)))
    users = snap.users.select("user_id", F.coalesce("credit_balance", F.lit(0).cast("decimal(10,2)"))
                              .alias("balance0"))
    coupon_bad = (F.col("coupon_id").isNull() | ~is_true("is_active")
                  | (F.col("expiry_date") < F.to_date("ts")))
    facts = (static.join(clash, "seq", "left")
             .join(used0, ["user_id", "coupon_id"], "left")
             .join(users, "user_id", "left")
             .select("*",
                     F.coalesce(constraint, F.lit(False)).alias("constraint_static"),
                     F.coalesce(coupon_bad, F.lit(True)).alias("coupon_bad_static"),
                     F.coalesce("times_used", F.lit(0)).alias("uses0"))
             .drop("times_used"))
    return PurchaseBatch(facts.transform(written),
                         seats.select("seq", "trip_id", "seat_id").distinct())


def purchase_reason(sold_before: Column, taken_before: Column, uses_before: Column,
                    used_before: Column, balance_delta: Column,
                    held_before: Column | None = None) -> Column:
    """First failing rule of a purchase given the earlier accepted requests.

    Arguments are the effects of earlier accepted requests: seats sold on the
    trip, whether one of the seats was sold, uses of the coupon, uses by this
    user of the coupon, and the change to the user's balance.
    """
    c = F.col
    avail = c("available_seats") - sold_before
    coupon_over = (c("uses0") + uses_before) >= c("usage_limit")
    balance = F.coalesce(c("balance0"), F.lit(0)) + balance_delta
    return (F.when(c("static_reason").isNotNull(), c("static_reason"))
            .when(c("seat_count") > avail, F.lit("not_enough_seats"))
            .when(F.coalesce(c("snap_taken"), F.lit(False)) | taken_before, F.lit("seat_taken"))
            .when(c("has_code") & (c("coupon_bad_static") | F.coalesce(coupon_over, F.lit(True))),
                  F.lit("invalid_coupon"))
            .when(c("has_code") & (is_true("used0") | used_before), F.lit("coupon_used"))
            .when(c("final_price").isNull(), F.lit("constraint_violation"))
            .when(F.coalesce(balance, F.lit(0)) < c("final_price"), F.lit("insufficient_credit"))
            .when(c("constraint_static") | (held_before if held_before is not None
                                            else F.lit(False)), F.lit("constraint_violation"))
            .otherwise(F.lit("ok")))


def screen_purchases(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """First failing booking rule of each purchase against the snapshot
    alone, ignoring the other requests."""
    batch = prepare_purchases(snap, purchase_requests(requests))
    zero = F.lit(0)
    reason = purchase_reason(zero, F.lit(False), zero, F.lit(False), zero)
    return batch.requests.select("seq", reason.alias("reason"))


def _contributions(state: DataFrame, with_any_seat: bool = False) -> DataFrame:
    """One counter row per candidate and counter it touches; the value is
    its effect when currently accepted, else 0. Each row is also the probe
    asking for the totals before it."""
    def row(counter: str, k1: str, k2: Column, value: Column) -> Column:
        return F.struct(F.lit(counter).alias("counter"), F.col(k1).cast("long").alias("k1"), k2.cast("long").alias("k2"),
                        F.when(F.col("ok"), value).otherwise(0).cast("decimal(20,2)").alias("v"))

    none, one = F.lit(None), F.lit(1)
    with_coupon = F.col("has_code") & F.col("coupon_id").isNotNull()
    fam = [F.array(row("trip", "trip_id", none, F.col("seat_count")), row("user", "user_id", none, -F.col("final_price")),
                   F.when(with_coupon, row("coupon", "coupon_id", none, one)),
                   F.when(with_coupon, row("user_coupon", "user_id", F.col("coupon_id"), one)))]
    fam.append(F.transform("seat_list", lambda seat: row("seat", "trip_id", seat, one)))
    if with_any_seat:
        fam.append(F.transform("seat_list", lambda seat: row("seat_any", "trip_id", seat, one)))
    return state.select("seq", F.explode(F.concat(*fam)).alias("row")).filter("row IS NOT NULL") \
        .select("row.*", "seq", F.lit(True).alias("probe"))


# The facts a settlement round needs; everything else stays out of the loop.
LOOP_COLUMNS = (
    "seq", "user_id", "trip_id", "coupon_id", "has_code", "seat_count", "final_price",
    "available_seats", "uses0", "usage_limit", "balance0", "used0", "snap_taken",
    "coupon_bad_static", "constraint_static", "static_reason", "seat_list")


def settle_purchases(batch: PurchaseBatch, extra_contributions: DataFrame | None = None,
                     range_width: int = SEQ_BUCKET, cancels: BatchCancels | None = None,
                     ) -> tuple[DataFrame, int]:
    """Serial-equivalent verdicts of a purchase batch.

    ``extra_contributions`` are fixed counter rows from other requests of a
    mixed batch (top-ups and refunds to wallets, seats released on trips).
    ``cancels`` are cancellations of tickets bought in the same batch; with
    them, a seat once sold in the batch also counts as "on a seat row" after
    its ticket is cancelled. Counters with more than ``range_width`` rows are
    summed over ranges of so many seq values. Returns ``seq`` and the final ``reason`` of the
    candidate requests and the number of rounds.
    """
    cand = (batch.requests.filter(F.col("static_reason").isNull())
            .withColumn("seat_list", F.array_distinct("seat_ids")).select(*LOOP_COLUMNS))
    initial = (cand.withColumn("ok", F.lit(True)).withColumn("prev_ok", F.lit(None).cast("boolean"))
               .withColumn("reason", F.lit(None).cast("string")))

    def counters(state: DataFrame) -> DataFrame:
        return _contributions(state, with_any_seat=cancels is not None)

    def others(df: DataFrame) -> DataFrame:
        return df.select("counter", "k1", "k2", "seq", "v", F.lit(False).alias("probe"))

    def judge(state: DataFrame, effects: DataFrame | None) -> DataFrame:
        rows = counters(state)
        if effects is not None:
            rows = rows.unionByName(others(effects))
        if cancels is not None and not cancels.known:
            rows = rows.unionByName(others(cancels.effects(state.filter("ok"))))
        # Most counters have no earlier effect; a missing row says the same.
        before = prior_totals(rows, range_width, busy).filter("before != 0")
        per_req = before.groupBy("seq").agg(
            F.sum(F.when(F.col("counter") == "trip", F.col("before"))).alias("sold_before"),
            F.max(F.when(F.col("counter") == "seat", F.col("before") > 0)).alias("taken_before"),
            F.sum(F.when(F.col("counter") == "coupon", F.col("before"))).alias("uses_before"),
            F.max(F.when(F.col("counter") == "user_coupon", F.col("before") > 0)).alias("used_before"),
            F.sum(F.when(F.col("counter") == "user", F.col("before"))).alias("balance_delta"),
            F.max(F.when(F.col("counter") == "seat_any", F.col("before") > 0)).alias("held_before"))
        zero = F.lit(0)
        reason = purchase_reason(F.coalesce("sold_before", zero),
                                 F.coalesce("taken_before", F.lit(False)),
                                 F.coalesce("uses_before", zero),
                                 F.coalesce("used_before", F.lit(False)),
                                 F.coalesce("balance_delta", zero),
                                 F.coalesce("held_before", F.lit(False)))
        kept = [c for c in state.columns if c not in ("reason", "prev_ok", "ok")]
        return (state.join(per_req, "seq", "left")
                .select(*kept, reason.alias("reason"), F.col("ok").alias("prev_ok"))
                .withColumn("ok", F.col("reason") == "ok"))

    rows = counters(initial)
    if extra_contributions is not None:
        rows = rows.unionByName(others(extra_contributions))
    busy = busy_counters(rows, range_width)

    # A purchase at a price below zero would help later ones.
    competing = not cand.filter("final_price < 0").limit(1).count()
    if cancels is None or cancels.expect(cand):
        return iterate(initial, counters, judge, extra_contributions, competing=competing)

    def settle(done: DataFrame) -> DataFrame | None:
        cancels.settle(done.filter("ok"), competing)
        return cancels.effects() if cancels.known else None

    return iterate(initial, counters, judge, extra_contributions, settle)


class BatchCancels:
    """Cancellations of tickets that are bought in the same batch.

    Tickets are numbered in seq order of the accepted purchases. ``settle``
    takes those whose verdicts are final, from the first on, and keeps the
    tickets that a cancellation names; other methods take the accepted
    purchases after them.
    """

    def __init__(self, cancels: DataFrame, next_ticket_id: int):
        self.cancels = cancels  # seq, ts, user_id, role, ticket_id and, once final, ticket
        self.next_ticket_id = next_ticket_id
        self.last_ticket_id: int | None = None  # the last one that a cancellation can name
        self.known = False  # whether no further purchase can change a cancellation

    def expect(self, purchases: DataFrame) -> bool:
        """Look up which tickets of at most all ``purchases`` are named. Returns
        whether there are none, so that every cancellation is final."""
        end = self.next_ticket_id + purchases.count()
        named = self.cancels.filter(F.col("ticket_id").between(self.next_ticket_id, end - 1))
        self.last_ticket_id = named.agg(F.max("ticket_id")).first()[0]
        if self.last_ticket_id is None:
            self.settle(purchases.limit(0), True)
        return self.known

    def _with_tickets(self, accepted: DataFrame) -> DataFrame:
        ticket = F.struct(F.col("seq").alias("bought_seq"), F.col("user_id").alias("owner_id"),
                          "trip_id", "seat_count", "final_price", "seat_list")
        bought = dense_number(accepted.select("seq", ticket.alias("bought")), ["seq"], "bought_id",
                              self.next_ticket_id).select("bought_id", "bought")
        found = self.cancels.join(bought, F.col("ticket_id") == F.col("bought_id"), "left")
        known = ["ticket"] if "ticket" in self.cancels.columns else []
        return found.withColumn("ticket", F.coalesce(*known, "bought")).drop("bought_id", "bought")

    def settle(self, accepted: DataFrame, competing: bool = False) -> None:
        self.cancels = self._with_tickets(accepted).transform(written)
        self.next_ticket_id += accepted.count()
        self.known = competing and (self.last_ticket_id is None or self.last_ticket_id < self.next_ticket_id)

    def decided(self, accepted: DataFrame | None = None) -> DataFrame:
        """The cancellations with their ``reason``: the first one by the owner
        after the purchase wins."""
        c = self.cancels if accepted is None else self._with_tickets(accepted)
        is_user = F.coalesce(F.col("role") == "User", F.lit(False))
        found = F.coalesce((F.col("ticket.owner_id") == F.col("user_id"))
                           & (F.col("ticket.bought_seq") < F.col("seq")), F.lit(False))
        eligible = is_user & found
        first = F.min(F.when(eligible, F.col("seq"))).over(Window.partitionBy(
            "ticket_id", F.when(~eligible, F.col("seq"))))
        return c.withColumn("reason", F.when(~is_user, F.lit("not_user"))
                            .when(~found, F.lit("ticket_not_found"))
                            .when(F.col("seq") > first, F.lit("not_active"))
                            .otherwise(F.lit("ok")))

    def effects(self, accepted: DataFrame | None = None) -> DataFrame:
        """Counter rows: refunds to wallets, and seats given back."""
        ok = self.decided(accepted).filter(F.col("reason") == "ok").select("seq", "user_id", "ticket.*")

        def row(counter: str, k1: str, k2: Column, value: Column) -> Column:
            return F.struct(F.lit(counter).alias("counter"), F.col(k1).cast("long").alias("k1"),
                            k2.cast("long").alias("k2"), value.cast("decimal(20,2)").alias("v"))
        rows = F.concat(
            F.array(row("user", "user_id", F.lit(None), F.col("final_price")),
                    row("trip", "trip_id", F.lit(None), -F.col("seat_count"))),
            F.transform("seat_list", lambda seat: row("seat", "trip_id", seat, F.lit(-1))))
        return ok.select("seq", F.explode(rows).alias("row")).select("row.*", "seq")


@dataclass
class PurchaseResult:
    outcomes: DataFrame
    tickets: DataFrame
    ticket_seats: DataFrame
    payments: DataFrame
    trips: DataFrame
    users: DataFrame
    coupons: DataFrame
    user_coupons: DataFrame
    rounds: int
    added: dict[str, DataFrame] = field(default_factory=dict)  # new rows alone, by table


def apply_purchases(snap: Snapshot, requests: DataFrame, resell: bool = False,
                    extra_contributions: DataFrame | None = None,
                    purchases: DataFrame | None = None, range_width: int = SEQ_BUCKET) -> PurchaseResult:
    """Settle a batch of purchases as if applied one by one in seq order.

    Accepted purchases get consecutive ticket ids after the largest existing
    one, a code 'TKT-<year>-<ticket_id + 999, six digits or more>', their seat
    rows with paired names, and a TicketPurchase payment from the wallet.
    """
    purchases = purchases if purchases is not None else purchase_requests(requests)
    batch = prepare_purchases(snap, purchases, resell=resell)
    settled, rounds = settle_purchases(batch, extra_contributions, range_width)
    verdicts = settled.select("seq", "reason")
    all_reqs = (batch.requests.join(verdicts, "seq", "left")
                .withColumn("reason", F.coalesce("reason", "static_reason")))
    accepted = all_reqs.filter(F.col("reason") == "ok")
    numbered = dense_number(with_base(accepted, snap.tickets, "ticket_id", "_base"),
                            ["seq"], "ticket_id", F.col("_base")).drop("_base")
    numbered = numbered.withColumn(
        "ticket_code", F.format_string("TKT-%d-%06d", F.year("ts"), F.col("ticket_id") + 999))
    numbered = numbered.transform(written)
    outcomes = (all_reqs.select("seq", "reason")
                .join(numbered.select("seq", "ticket_id", "ticket_code", "final_price"), "seq", "left")
                .select("seq", (F.col("reason") == "ok").alias("success"), "reason",
                        "ticket_id", "ticket_code", "final_price"))
    return _purchase_changes(snap, numbered, outcomes, rounds)


def _purchase_changes(snap: Snapshot, numbered: DataFrame, outcomes: DataFrame,
                      rounds: int) -> PurchaseResult:
    new_tickets = numbered.select(
        "ticket_id", "ticket_code", "user_id", "trip_id",
        F.when(F.col("has_code"), F.col("coupon_id")).alias("coupon_id"),
        "total_price", "discount_amount", "final_price",
        F.lit("Active").alias("status"), F.col("ts").alias("purchase_date"),
        F.lit(None).cast("timestamp_ntz").alias("cancellation_date"),
        F.lit(None).cast("decimal(10,2)").alias("refund_amount"))
    pairs = pair_passengers(numbered.select("seq", "seat_ids", "passenger_names"))
    seat_rows = pairs.join(numbered.select("seq", "ticket_id", "trip_id"), "seq")
    seat_rows = dense_number(with_base(seat_rows, snap.ticket_seats, "ticket_seat_id", "_base"),
                             ["seq", "position"], "ticket_seat_id", F.col("_base")).drop("_base")
    new_seats = seat_rows.select("ticket_seat_id", "ticket_id", "seat_id", "trip_id",
                                 "passenger_name",
                                 F.lit(None).cast("string").alias("passenger_id_number"))
    pays = dense_number(with_base(numbered, snap.payments, "payment_id", "_base"),
                        ["seq"], "payment_id", F.col("_base")).drop("_base")
    new_payments = pays.select(
        "payment_id", "user_id", "ticket_id", F.col("final_price").alias("amount"),
        F.lit("TicketPurchase").alias("payment_type"), F.lit("UserCredit").alias("payment_method"),
        F.lit("Completed").alias("status"), F.lit(None).cast("string").alias("transaction_reference"),
        F.col("ts").alias("created_at"))

    sold = numbered.groupBy("trip_id").agg(F.sum("seat_count").alias("_sold"))
    trips = (snap.trips.join(sold, "trip_id", "left")
             .withColumn("available_seats",
                         (F.col("available_seats") - F.coalesce("_sold", F.lit(0))).cast("int"))
             .select(*snap.trips.columns))
    spent = numbered.groupBy("user_id").agg(F.sum("final_price").alias("_spent"))
    users = (snap.users.join(spent, "user_id", "left")
             .withColumn("credit_balance", F.when(F.col("_spent").isNull(), F.col("credit_balance"))
                         .otherwise((F.coalesce("credit_balance", F.lit(0)) - F.col("_spent"))
                                    .cast(WALLET)))
             .select(*snap.users.columns))
    with_coupon = numbered.filter(F.col("has_code") & F.col("coupon_id").isNotNull())
    uses = with_coupon.groupBy("coupon_id").agg(F.count(F.lit(1)).alias("_uses"))
    coupons = (snap.coupons.join(uses, "coupon_id", "left")
               .withColumn("times_used", F.when(F.col("_uses").isNull(), F.col("times_used"))
                           .otherwise((F.coalesce("times_used", F.lit(0)) + F.col("_uses")).cast("int")))
               .select(*snap.coupons.columns))
    user_coupons = upsert_used_coupons(snap.user_coupons,
                                       with_coupon.select("user_id", "coupon_id", "seq", "ts"))
    return PurchaseResult(
        outcomes=outcomes,
        tickets=snap.tickets.unionByName(new_tickets),
        ticket_seats=snap.ticket_seats.unionByName(new_seats),
        payments=snap.payments.unionByName(new_payments),
        trips=trips, users=users, coupons=coupons, user_coupons=user_coupons, rounds=rounds,
        added={"tickets": new_tickets, "ticket_seats": new_seats, "payments": new_payments})


def upsert_used_coupons(user_coupons: DataFrame, uses: DataFrame) -> DataFrame:
    """Mark (user, coupon) pairs used at the time of use, adding a row for a
    pair that had none. ``uses`` has user_id, coupon_id, seq and ts."""
    first_use = uses.groupBy("user_id", "coupon_id").agg(
        F.min("seq").alias("_seq"), F.min_by("ts", "seq").alias("_used_at"))
    joined = user_coupons.join(first_use, ["user_id", "coupon_id"], "full_outer")
    existing = joined.filter(F.col("user_coupon_id").isNotNull()).select(
        "user_coupon_id", "user_id", "coupon_id",
        F.when(F.col("_used_at").isNotNull(), F.lit(True)).otherwise(F.col("is_used")).alias("is_used"),
        F.coalesce("_used_at", "used_at").alias("used_at"), "assigned_at")
    fresh = joined.filter(F.col("user_coupon_id").isNull())
    fresh = dense_number(with_base(fresh, user_coupons, "user_coupon_id", "_base"),
                         ["_seq"], "user_coupon_id", F.col("_base"))
    fresh = fresh.select("user_coupon_id", "user_id", "coupon_id", F.lit(True).alias("is_used"),
                         F.col("_used_at").alias("used_at"), F.col("_used_at").alias("assigned_at"))
    return existing.unionByName(fresh)


# --------------------------------------------------------------------------
# Cancellations

def cancel_requests(requests: DataFrame) -> DataFrame:
    return parsed_kind(requests, "cancel").select("seq", "ts", "user_id", "role", "ticket_id")


def decide_cancellations(snap: Snapshot, cancels: DataFrame,
                         cutoff_hours: float | None = None) -> DataFrame:
    """Verdict of each cancellation in seq order against the snapshot: the
    first acceptable cancellation of an Active ticket by its owner wins;
    later ones find it no longer Active."""
    tickets = snap.tickets.select(
        "ticket_id", F.col("user_id").alias("owner_id"), F.col("status").alias("ticket_status"),
        "final_price", "trip_id")
    c = (cancels.join(tickets, "ticket_id", "left")
         .withColumn("found", F.col("owner_id").isNotNull() & (F.col("owner_id") == F.col("user_id"))))
    if cutoff_hours is not None:
        trips = snap.trips.select("trip_id", "departure_date", "departure_time")
        c = c.join(trips, "trip_id", "left")
        leaves = departure_ts("departure_date", "departure_time")
        limit = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(cutoff_hours * 60)))
        too_late = F.coalesce(leaves < limit, F.lit(False))
    else:
        too_late = F.lit(False)
    c = c.withColumn("too_late", too_late)
    is_user = F.coalesce(F.col("role") == "User", F.lit(False))
    eligible = is_user & F.coalesce(F.col("found"), F.lit(False)) & (F.col("ticket_status") == "Active")
    # Requests that cannot win stay apart, so they never pile up on one id.
    w = Window.partitionBy("ticket_id", F.when(~F.coalesce(eligible, F.lit(False)), F.col("seq")))
    first_ok = F.min(F.when(eligible & ~F.col("too_late"), F.col("seq"))).over(w)
    c = c.withColumn("_first_ok", first_ok)
    reason = (F.when(~is_user, F.lit("not_user"))
              .when(~F.coalesce(F.col("found"), F.lit(False)), F.lit("ticket_not_found"))
              .when(~F.coalesce(F.col("ticket_status") == "Active", F.lit(False)), F.lit("not_active"))
              .when(F.col("_first_ok").isNotNull() & (F.col("seq") > F.col("_first_ok")),
                    F.lit("not_active"))
              .when(F.col("too_late"), F.lit("too_late"))
              .otherwise(F.lit("ok")))
    return c.withColumn("reason", reason).select(
        "seq", "ts", "user_id", "ticket_id", "trip_id", "reason",
        (F.col("reason") == "ok").alias("success"),
        F.when(F.col("reason") == "ok", F.col("final_price")).alias("refund_amount"))


@dataclass
class CancelResult:
    outcomes: DataFrame
    tickets: DataFrame
    payments: DataFrame
    trips: DataFrame
    users: DataFrame
    added: dict[str, DataFrame] = field(default_factory=dict)    # new rows alone, by table
    changed: dict[str, DataFrame] = field(default_factory=dict)  # changed rows alone


def apply_cancellations(snap: Snapshot, requests: DataFrame,
                        cutoff_hours: float | None = None) -> CancelResult:
    """Cancel owners' Active tickets in seq order, refund the final price to
    the wallet and give the seats back to the trip. Seat rows stay; the
    coupon is not given back."""
    decided = decide_cancellations(snap, cancel_requests(requests), cutoff_hours)
    decided = decided.transform(written)
    outcomes = decided.select("seq", "success", "reason", "ticket_id", "refund_amount")
    return cancel_active_tickets(snap, decided.filter("success"), outcomes)


def cancel_tickets(tickets: DataFrame, ok: DataFrame, how: str = "left") -> DataFrame:
    """Tickets after the accepted cancellations ``ok``: all of them, or with
    ``how="inner"`` those cancelled."""
    done = ok.select("ticket_id", F.lit(True).alias("_done"), F.col("ts").alias("_cts"),
                     F.col("refund_amount").alias("_ref"))
    return (tickets.join(done, "ticket_id", how)
            .withColumn("status", F.when(F.col("_done"), F.lit("Cancelled")).otherwise(F.col("status")))
            .withColumn("cancellation_date", F.coalesce("_cts", "cancellation_date"))
            .withColumn("refund_amount", F.when(F.col("_done"), F.col("_ref"))
                        .otherwise(F.col("refund_amount")))
            .select(*tickets.columns))


def cancel_active_tickets(snap: Snapshot, ok: DataFrame, outcomes: DataFrame) -> CancelResult:
    """The snapshot after the accepted cancellations ``ok`` (seq, ts, user_id,
    ticket_id, trip_id, refund_amount): seats given back, refunds paid."""
    seat_counts = (snap.ticket_seats.join(ok.select("ticket_id"), "ticket_id", "left_semi")
                   .groupBy("ticket_id").agg(F.count(F.lit(1)).alias("_n")))
    released = (ok.join(seat_counts, "ticket_id", "left")
                .groupBy("trip_id").agg(F.sum(F.coalesce("_n", F.lit(0))).alias("_rel")))
    trips = (snap.trips.join(released, "trip_id", "left")
             .withColumn("available_seats",
                         (F.col("available_seats") + F.coalesce("_rel", F.lit(0))).cast("int"))
             .select(*snap.trips.columns))
    refunds = ok.groupBy("user_id").agg(F.sum("refund_amount").alias("_r"))
    users = (snap.users.join(refunds, "user_id", "left")
             .withColumn("credit_balance", F.when(F.col("_r").isNull(), F.col("credit_balance"))
                         .otherwise((F.coalesce("credit_balance", F.lit(0)) + F.col("_r"))
                                    .cast(WALLET)))
             .select(*snap.users.columns))
    pays = dense_number(with_base(ok, snap.payments, "payment_id", "_base"),
                        ["seq"], "payment_id", F.col("_base")).drop("_base")
    new_payments = pays.select(
        "payment_id", "user_id", "ticket_id", F.col("refund_amount").alias("amount"),
        F.lit("Refund").alias("payment_type"), F.lit("UserCredit").alias("payment_method"),
        F.lit("Completed").alias("status"), F.lit(None).cast("string").alias("transaction_reference"),
        F.col("ts").alias("created_at"))
    return CancelResult(outcomes, cancel_tickets(snap.tickets, ok),
                        snap.payments.unionByName(new_payments), trips, users,
                        added={"payments": new_payments},
                        changed={"tickets": cancel_tickets(snap.tickets, ok, "inner")})


# --------------------------------------------------------------------------
# Top-ups

def topup_requests(requests: DataFrame) -> DataFrame:
    return parsed_kind(requests, "topup").select(
        "seq", "ts", "user_id", "role", "amount", "payment_method")


def decide_topups(topups: DataFrame) -> DataFrame:
    """Verdict of each top-up; independent of the other requests."""
    amount = F.col("amount")
    method = F.coalesce(F.col("payment_method"), F.lit("CreditCard"))
    canon = (F.when(F.lower(method) == "creditcard", F.lit("CreditCard"))
             .when(F.lower(method) == "banktransfer", F.lit("BankTransfer")))
    rounded = F.round(amount, 2)
    reason = (F.when(~F.coalesce(F.col("role") == "User", F.lit(False)), F.lit("not_user"))
              .when(amount.isNull(), F.lit("invalid_amount"))
              .when(amount <= 0, F.lit("not_positive"))
              .when(amount > TOPUP_LIMIT_API, F.lit("over_limit"))
              .when(canon.isNull(), F.lit("invalid_method"))
              .when((rounded < F.lit(0.01)) | (rounded > TOPUP_MAX), F.lit("out_of_range"))
              .otherwise(F.lit("ok")))
    return topups.select(
        "seq", "ts", "user_id", reason.alias("reason"),
        (reason == "ok").alias("success"),
        F.when(reason == "ok", rounded.cast("decimal(10,2)")).alias("credited"),
        canon.alias("method"))


@dataclass
class TopupResult:
    outcomes: DataFrame
    payments: DataFrame
    users: DataFrame
    added: dict[str, DataFrame] = field(default_factory=dict)  # new rows alone, by table


def apply_topups(snap: Snapshot, requests: DataFrame) -> TopupResult:
    """Credit accepted top-ups to wallets and record them in the ledger."""
    decided = decide_topups(topup_requests(requests)).transform(written)
    outcomes = decided.select("seq", "success", "reason", "credited")
    return _topup_changes(snap, decided.filter("success"), outcomes)


def _topup_changes(snap: Snapshot, ok: DataFrame, outcomes: DataFrame) -> TopupResult:
    pays = dense_number(with_base(ok, snap.payments, "payment_id", "_base"),
                        ["seq"], "payment_id", F.col("_base")).drop("_base")
    new_payments = pays.select(
        "payment_id", "user_id", F.lit(None).cast("long").alias("ticket_id"),
        F.col("credited").alias("amount"), F.lit("CreditTopUp").alias("payment_type"),
        F.col("method").alias("payment_method"), F.lit("Completed").alias("status"),
        F.format_string("TOPUP-%d", F.col("seq")).alias("transaction_reference"),
        F.col("ts").alias("created_at"))
    credit = ok.groupBy("user_id").agg(F.sum("credited").alias("_c"))
    users = (snap.users.join(credit, "user_id", "left")
             .withColumn("credit_balance", F.when(F.col("_c").isNull(), F.col("credit_balance"))
                         .otherwise((F.coalesce("credit_balance", F.lit(0)) + F.col("_c"))
                                    .cast(WALLET)))
             .select(*snap.users.columns))
    return TopupResult(outcomes, snap.payments.unionByName(new_payments), users,
                       added={"payments": new_payments})


APPLY_TOPUPS_SQL = r"""
WITH r AS (SELECT DISTINCT seq, user_id, role, payload FROM requests WHERE kind = 'topup'),
p AS (SELECT seq, user_id, role, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
q AS (
  SELECT seq, role,
    CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.amount')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN try_cast(trim(json_extract_string(j, '$.amount')) AS DECIMAL(38,6)) END AS amount,
    lower(coalesce(json_extract_string(j, '$.payment_method'), 'CreditCard')) AS method
  FROM p),
d AS (
  SELECT seq, CASE
    WHEN coalesce(role <> 'User', true) THEN 'not_user'
    WHEN amount IS NULL THEN 'invalid_amount'
    WHEN amount <= 0 THEN 'not_positive'
    WHEN amount > 50000 THEN 'over_limit'
    WHEN method NOT IN ('creditcard', 'banktransfer') THEN 'invalid_method'
    WHEN round(amount, 2) < 0.01 OR round(amount, 2) > 10000 THEN 'out_of_range'
    ELSE 'ok' END AS reason, amount FROM q)
SELECT seq, reason = 'ok' AS success, reason,
  CASE WHEN reason = 'ok' THEN CAST(round(amount, 2) AS DECIMAL(10,2)) END AS credited
FROM d
"""


# --------------------------------------------------------------------------
# Coupon checks

def validate_coupons(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Validity, rate and first failing reason of each coupon check,
    against the snapshot only."""
    checks = parsed_kind(requests, "coupon_check").select(
        "seq", "ts", "user_id", F.coalesce(normalize_code("coupon_code"), F.lit("")).alias("code"))
    lookup = coupon_lookup(snap.coupons)
    used = (snap.user_coupons.filter(is_true("is_used")).select("user_id", "coupon_id")
            .distinct().withColumn("_used", F.lit(True)))
    c = (checks.join(lookup, "code", "left").join(used, ["user_id", "coupon_id"], "left"))
    found = F.col("coupon_id").isNotNull() & (F.col("code") != "")
    reason = (F.when(F.col("code") == "", F.lit("code_required"))
              .when(~found, F.lit("not_found"))
              .when(F.coalesce(F.col("is_active") == F.lit(False), F.lit(False)), F.lit("inactive"))
              .when(F.col("expiry_date") < F.to_date("ts"), F.lit("expired"))
              .when(F.coalesce("times_used", F.lit(0)) >= F.col("usage_limit"), F.lit("limit_reached"))
              .when(is_true("_used"), F.lit("already_used"))
              .otherwise(F.lit("valid")))
    return c.select(
        "seq", F.when(found, F.col("coupon_id")).alias("coupon_id"),
        (reason == "valid").alias("is_valid"),
        F.when(reason == "valid", F.col("discount_rate"))
        .otherwise(F.lit(0).cast("decimal(5,2)")).alias("discount_rate"),
        reason.alias("reason"))


VALIDATE_COUPONS_SQL = r"""
WITH r AS (SELECT DISTINCT seq, ts, user_id, payload FROM requests WHERE kind = 'coupon_check'),
p AS (SELECT seq, ts, user_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
q AS (SELECT seq, ts, user_id,
        coalesce(upper(regexp_replace(json_extract_string(j, '$.coupon_code'), '^\s+|\s+$', '', 'g')), '') AS code FROM p),
cc AS (SELECT upper(regexp_replace(coupon_code, '^\s+|\s+$', '', 'g')) AS code, min(coupon_id) AS coupon_id FROM coupons GROUP BY 1),
u AS (SELECT DISTINCT user_id, coupon_id FROM user_coupons WHERE is_used),
d AS (
  SELECT q.seq, c.coupon_id, c.discount_rate, CASE
    WHEN q.code = '' THEN 'code_required'
    WHEN c.coupon_id IS NULL THEN 'not_found'
    WHEN c.is_active = false THEN 'inactive'
    WHEN c.expiry_date < CAST(q.ts AS DATE) THEN 'expired'
    WHEN coalesce(c.times_used, 0) >= c.usage_limit THEN 'limit_reached'
    WHEN u.user_id IS NOT NULL THEN 'already_used'
    ELSE 'valid' END AS reason
  FROM q LEFT JOIN cc ON cc.code = q.code AND q.code <> ''
  LEFT JOIN coupons c ON c.coupon_id = cc.coupon_id
  LEFT JOIN u ON u.user_id = q.user_id AND u.coupon_id = c.coupon_id)
SELECT seq, coupon_id, reason = 'valid' AS is_valid,
  CASE WHEN reason = 'valid' THEN discount_rate ELSE CAST(0 AS DECIMAL(5,2)) END AS discount_rate, reason
FROM d
"""

