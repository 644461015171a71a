"""Data-quality audits and reconciliations.

The booking database enforced its keys, checks and foreign keys on every
write; Parquet enforces none of them, so each rule becomes a job that lists
the rows breaking it. Stored counters (free seats, wallet balances, coupon
use counts) are rebuilt from the facts and compared.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.expressions import (
    EMAIL_PATTERN, ID_NUMBER_PATTERN, PHONE_PATTERN, is_true, normalize_email,
    strip_ws)
from farebox.plans.prefix import running_totals
from farebox.sources.requests import json_object
from farebox.sources.schemas import (
    PAYMENT_METHODS, PAYMENT_STATUSES, PAYMENT_TYPES, TICKET_STATUSES,
    TRIP_STATUSES, USER_ROLES)
from farebox.sources.tables import Snapshot

LIVE = ("Active", "Completed")


def firm_admins(snap: Snapshot) -> DataFrame:
    """Carrier staff accounts, stored nested in their company."""
    return (snap.companies.select("company_id", F.explode("admins").alias("a"))
            .select("a.firm_admin_id", "company_id", "a.first_name", "a.last_name",
                    "a.email", "a.phone", "a.password_hash", "a.is_active",
                    "a.created_at", "a.last_login_at"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Value checks: (table, rule, condition that must hold). Null passes.
def _checks() -> list[tuple[str, str, Column]]:
    c = F.col
    return [
        ("companies", "rating_range", (c("rating") >= 0) & (c("rating") <= 5)),
        ("users", "user_role", c("role").isin(*USER_ROLES)),
        ("users", "balance_nonneg", c("credit_balance") >= 0),
        ("buses", "seat_count", (c("total_seats") > 0) & (c("total_seats") <= 60)),
        ("seats", "seat_number", c("seat_number") > 0),
        ("trips", "duration_pos", c("duration_minutes") > 0),
        ("trips", "price_pos", c("price") > 0),
        ("trips", "cities_differ", c("departure_city_id") != c("arrival_city_id")),
        ("trips", "trip_status", c("status").isin(*TRIP_STATUSES)),
        ("coupons", "rate_range", (c("discount_rate") > 0) & (c("discount_rate") <= 100)),
        ("coupons", "limit_pos", c("usage_limit") > 0),
        ("tickets", "ticket_status", c("status").isin(*TICKET_STATUSES)),
        ("payments", "pay_type", c("payment_type").isin(*PAYMENT_TYPES)),
        ("payments", "pay_method", c("payment_method").isin(*PAYMENT_METHODS)),
        ("payments", "pay_status", c("status").isin(*PAYMENT_STATUSES)),
    ]


def audit_checks(snap: Snapshot) -> DataFrame:
    """Rows breaking a value check or enumeration; one row per row and rule."""
    frames = []
    for table, rule, cond in _checks():
        df = snap[table]
        key = df.columns[0]
        frames.append(df.filter(~F.coalesce(cond, F.lit(True)))
                      .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                              F.col(key).alias("row_id")))
    return _union_all(frames)


AUDIT_CHECKS_SQL = """
SELECT 'companies' AS table_name, 'rating_range' AS rule, company_id AS row_id FROM companies WHERE NOT (rating >= 0 AND rating <= 5)
UNION ALL SELECT 'users', 'user_role', user_id FROM users WHERE NOT (role IN ('User', 'SystemAdmin'))
UNION ALL SELECT 'users', 'balance_nonneg', user_id FROM users WHERE NOT (credit_balance >= 0)
UNION ALL SELECT 'buses', 'seat_count', bus_id FROM buses WHERE NOT (total_seats > 0 AND total_seats <= 60)
UNION ALL SELECT 'seats', 'seat_number', seat_id FROM seats WHERE NOT (seat_number > 0)
UNION ALL SELECT 'trips', 'duration_pos', trip_id FROM trips WHERE NOT (duration_minutes > 0)
UNION ALL SELECT 'trips', 'price_pos', trip_id FROM trips WHERE NOT (price > 0)
UNION ALL SELECT 'trips', 'cities_differ', trip_id FROM trips WHERE NOT (departure_city_id <> arrival_city_id)
UNION ALL SELECT 'trips', 'trip_status', trip_id FROM trips WHERE NOT (status IN ('Active', 'Completed', 'Cancelled', 'Delayed'))
UNION ALL SELECT 'coupons', 'rate_range', coupon_id FROM coupons WHERE NOT (discount_rate > 0 AND discount_rate <= 100)
UNION ALL SELECT 'coupons', 'limit_pos', coupon_id FROM coupons WHERE NOT (usage_limit > 0)
UNION ALL SELECT 'tickets', 'ticket_status', ticket_id FROM tickets WHERE NOT (status IN ('Active', 'Completed', 'Cancelled', 'Refunded'))
UNION ALL SELECT 'payments', 'pay_type', payment_id FROM payments WHERE NOT (payment_type IN ('TicketPurchase', 'CreditTopUp', 'Refund'))
UNION ALL SELECT 'payments', 'pay_method', payment_id FROM payments WHERE NOT (payment_method IN ('CreditCard', 'BankTransfer', 'UserCredit'))
UNION ALL SELECT 'payments', 'pay_status', payment_id FROM payments WHERE NOT (status IN ('Pending', 'Completed', 'Failed', 'Refunded'))
"""

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("buses", "company_id", "companies", "company_id"),
    ("seats", "bus_id", "buses", "bus_id"),
    ("trips", "bus_id", "buses", "bus_id"),
    ("trips", "departure_city_id", "cities", "city_id"),
    ("trips", "arrival_city_id", "cities", "city_id"),
    ("user_coupons", "user_id", "users", "user_id"),
    ("user_coupons", "coupon_id", "coupons", "coupon_id"),
    ("tickets", "user_id", "users", "user_id"),
    ("tickets", "trip_id", "trips", "trip_id"),
    ("tickets", "coupon_id", "coupons", "coupon_id"),
    ("ticket_seats", "ticket_id", "tickets", "ticket_id"),
    ("ticket_seats", "seat_id", "seats", "seat_id"),
    ("ticket_seats", "trip_id", "trips", "trip_id"),
    ("payments", "user_id", "users", "user_id"),
    ("payments", "ticket_id", "tickets", "ticket_id"),
)


def audit_foreign_keys(snap: Snapshot) -> DataFrame:
    """Child rows whose non-null foreign key names a missing parent.

    Every reference of every table is checked in one anti join: the
    references are unioned as (parent table, value) rows and matched against
    the union of all parent keys.
    """
    refs, parents = [], {}
    for child, column, parent, key in FOREIGN_KEYS:
        df = snap[child]
        refs.append(df.filter(F.col(column).isNotNull()).select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(df.columns[0]).alias("row_id"), F.col(column).alias("missing_value"),
            F.lit(parent).alias("_parent")))
        parents[parent] = key
    keys = _union_all([snap[p].select(F.lit(p).alias("_parent"), F.col(k).alias("missing_value"))
                       for p, k in parents.items()]).distinct()
    return (_union_all(refs).join(keys, ["_parent", "missing_value"], "left_anti")
            .select("table_name", "column_name", "row_id", "missing_value"))


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, c.{{pk_{child}}} AS row_id, "
    f"c.{column} AS missing_value FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})"
    for child, column, parent, key in FOREIGN_KEYS).format(
    pk_buses="bus_id", pk_seats="seat_id", pk_trips="trip_id",
    pk_user_coupons="user_coupon_id", pk_tickets="ticket_id",
    pk_ticket_seats="ticket_seat_id", pk_payments="payment_id")

# Unique keys: (table, columns). Each table's first column is its primary key.
UNIQUE_KEYS = (
    ("cities", ("city_id",)), ("cities", ("city_name",)),
    ("companies", ("company_id",)), ("companies", ("company_name",)),
    ("companies", ("email",)),
    ("users", ("user_id",)), ("users", ("email",)), ("users", ("id_number",)),
    ("buses", ("bus_id",)), ("buses", ("plate_number",)),
    ("seats", ("seat_id",)), ("seats", ("bus_id", "seat_number")),
    ("trips", ("trip_id",)), ("trips", ("trip_code",)),
    ("coupons", ("coupon_id",)), ("coupons", ("coupon_code",)),
    ("user_coupons", ("user_coupon_id",)), ("user_coupons", ("user_id", "coupon_id")),
    ("tickets", ("ticket_id",)), ("tickets", ("ticket_code",)),
    ("ticket_seats", ("ticket_seat_id",)), ("ticket_seats", ("trip_id", "seat_id")),
    ("payments", ("payment_id",)),
)


def audit_unique_keys(snap: Snapshot) -> DataFrame:
    """Values repeated where a primary or unique key is declared.

    Each row contributes one (key, value) pair per declared key of its
    table; all pairs of all tables are counted in a single aggregation.
    """
    pairs = []
    for table in dict.fromkeys(t for t, _ in UNIQUE_KEYS):
        keys = [cols for t, cols in UNIQUE_KEYS if t == table]
        entries = []
        for cols in keys:
            complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            value = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
            entries.append(F.when(complete, F.struct(F.lit(",".join(cols)).alias("key_name"),
                                                      value.alias("key_value"))))
        pairs.append(snap[table].select(
            F.lit(table).alias("table_name"),
            F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("k"))
            .select("table_name", "k.key_name", "k.key_value"))
    return (_union_all(pairs).groupBy("table_name", "key_name", "key_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


AUDIT_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_name, "
    f"concat_ws(',', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, "
    f"count(*) AS occurrences FROM {table} WHERE "
    f"{' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for table, cols in UNIQUE_KEYS)

# Columns declared NOT NULL, and string columns with a declared length.
NOT_NULL = {
    "cities": ("city_id", "city_name"),
    "companies": ("company_id", "company_name", "phone", "email"),
    "firm_admins": ("firm_admin_id", "company_id", "first_name", "last_name",
                    "email", "phone", "password_hash"),
    "users": ("user_id", "first_name", "last_name", "email", "phone",
              "password_hash", "id_number"),
    "buses": ("bus_id", "company_id", "plate_number", "total_seats"),
    "seats": ("seat_id", "bus_id", "seat_number", "seat_row", "seat_column"),
    "trips": ("trip_id", "trip_code", "bus_id", "departure_city_id",
              "arrival_city_id", "departure_date", "departure_time",
              "arrival_time", "duration_minutes", "price", "available_seats"),
    "coupons": ("coupon_id", "coupon_code", "discount_rate", "usage_limit",
                "expiry_date"),
    "user_coupons": ("user_coupon_id", "user_id", "coupon_id"),
    "tickets": ("ticket_id", "ticket_code", "user_id", "trip_id", "total_price",
                "final_price"),
    "ticket_seats": ("ticket_seat_id", "ticket_id", "seat_id", "trip_id",
                     "passenger_name"),
    "payments": ("payment_id", "user_id", "amount", "payment_type",
                 "payment_method"),
}
MAX_LENGTH = {
    "cities": {"city_name": 100},
    "companies": {"company_name": 100, "phone": 20, "email": 100, "address": 500},
    "firm_admins": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20,
                    "password_hash": 256},
    "users": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20,
              "password_hash": 256, "id_number": 11, "role": 20, "address": 500},
    "buses": {"plate_number": 20},
    "seats": {"seat_column": 1},
    "trips": {"trip_code": 20, "status": 20},
    "coupons": {"coupon_code": 50, "description": 500},
    "tickets": {"ticket_code": 20, "status": 20},
    "ticket_seats": {"passenger_name": 100, "passenger_id_number": 11},
    "payments": {"payment_type": 20, "payment_method": 20, "status": 20,
                 "transaction_reference": 100},
}


def _row_rules(table: str) -> list[tuple[str, str, Column, Column]]:
    """(kind, rule, violated, detail) of every row-level rule of a table."""
    rules = []
    for t, rule, cond in _checks():
        if t == table:
            rules.append(("check", rule, ~F.coalesce(cond, F.lit(True)), F.lit(None).cast("string")))
    for c in NOT_NULL.get(table, ()):
        rules.append(("not_null", c, F.col(c).isNull(), F.lit(None).cast("string")))
    for c, n in MAX_LENGTH.get(table, {}).items():
        rules.append(("length", f"{c}<={n}", F.coalesce(F.length(c) > n, F.lit(False)),
                      F.concat(F.lit("length="), F.length(c).cast("string"))))
    return rules


def audit_constraints(snap: Snapshot) -> DataFrame:
    """Every violation of the declared schema rules, in one table:
    ``kind`` is primary_key, unique, check, foreign_key, not_null or length;
    ``row_key`` is the offending row's key (or the repeated value).

    Row-level rules of a table are evaluated in a single scan of it (one
    array of possible violations per row, exploded); keys are grouped once
    per declared key, foreign keys are one anti join each.
    """
    tables = {name: snap[name] for name in NOT_NULL if name != "firm_admins"}
    tables["firm_admins"] = firm_admins(snap)
    out = []
    for table, df in tables.items():
        rules = _row_rules(table)
        if not rules:
            continue
        key = df.columns[0]
        found = F.array(*[F.when(violated, F.struct(F.lit(kind).alias("kind"),
                                                    F.lit(rule).alias("rule"),
                                                    detail.alias("detail")))
                          for kind, rule, violated, detail in rules])
        out.append(df.select(F.col(key).cast("string").alias("row_key"),
                             F.explode(F.filter(found, lambda v: v.isNotNull())).alias("v"))
                   .select(F.lit(table).alias("table_name"), "v.kind", "v.rule", "row_key",
                           "v.detail"))
    primary = {t: snap[t].columns[0] for t, _ in UNIQUE_KEYS}
    uniq = audit_unique_keys(snap)
    is_pk = F.col("key_name") == F.element_at(
        F.create_map(*[x for t, c in primary.items() for x in (F.lit(t), F.lit(c))]),
        F.col("table_name"))
    out.append(uniq.select(
        "table_name", F.when(is_pk, F.lit("primary_key")).otherwise(F.lit("unique")).alias("kind"),
        F.col("key_name").alias("rule"), F.col("key_value").alias("row_key"),
        F.concat(F.lit("occurrences="), F.col("occurrences").cast("string")).alias("detail")))
    admins = tables["firm_admins"].filter(F.col("email").isNotNull())
    out.append(admins.groupBy("email").agg(F.count(F.lit(1)).alias("n"))
               .filter("n > 1").select(
                   F.lit("firm_admins").alias("table_name"), F.lit("unique").alias("kind"),
                   F.lit("email").alias("rule"), F.col("email").alias("row_key"),
                   F.concat(F.lit("occurrences="), F.col("n").cast("string")).alias("detail")))
    out.append(audit_foreign_keys(snap).select(
        "table_name", F.lit("foreign_key").alias("kind"), F.col("column_name").alias("rule"),
        F.col("row_id").cast("string").alias("row_key"),
        F.concat(F.lit("missing="), F.col("missing_value").cast("string")).alias("detail")))
    return _union_all(out)


def audit_contacts(users: DataFrame) -> DataFrame:
    """Customers failing the e-mail, phone or identity-number checks."""
    email = F.coalesce(strip_ws("email"), F.lit(""))
    phone = F.coalesce(F.regexp_replace("phone", r"(?U)[\s\-()]", ""), F.lit(""))
    id_no = F.coalesce(strip_ws("id_number"), F.lit(""))
    reasons = F.array(
        F.when(email == "", F.lit("email_missing"))
        .when(~email.rlike(EMAIL_PATTERN), F.lit("email_invalid")),
        F.when(phone == "", F.lit("phone_missing"))
        .when(~phone.rlike(PHONE_PATTERN), F.lit("phone_invalid")),
        F.when(id_no == "", F.lit("id_missing"))
        .when(~id_no.rlike(ID_NUMBER_PATTERN), F.lit("id_not_11_digits"))
        .when(id_no.startswith("0"), F.lit("id_leading_zero")))
    return (users.select("user_id", F.explode(reasons).alias("reason"))
            .filter(F.col("reason").isNotNull()))


AUDIT_CONTACTS_SQL = r"""
WITH u AS (
  SELECT user_id,
    coalesce(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS e,
    coalesce(regexp_replace(phone, '[\s\-()]', '', 'g'), '') AS p,
    coalesce(regexp_replace(id_number, '^\s+|\s+$', '', 'g'), '') AS i
  FROM users),
r AS (
  SELECT user_id, CASE WHEN e = '' THEN 'email_missing'
    WHEN NOT regexp_matches(e, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$') THEN 'email_invalid' END AS reason FROM u
  UNION ALL
  SELECT user_id, CASE WHEN p = '' THEN 'phone_missing'
    WHEN NOT regexp_matches(p, '^(5|05|\+905)[0-9]{9}$') THEN 'phone_invalid' END FROM u
  UNION ALL
  SELECT user_id, CASE WHEN i = '' THEN 'id_missing'
    WHEN NOT regexp_matches(i, '^[0-9]{11}$') THEN 'id_not_11_digits'
    WHEN starts_with(i, '0') THEN 'id_leading_zero' END FROM u)
SELECT user_id, reason FROM r WHERE reason IS NOT NULL
"""


def find_duplicate_accounts(users: DataFrame) -> DataFrame:
    """E-mail addresses shared by several accounts once case and
    surrounding spaces are ignored."""
    keyed = users.select(normalize_email("email").alias("email_key"), "user_id")
    return (keyed.filter(F.col("email_key").isNotNull())
            .groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sort_array(F.collect_list("user_id")).alias("user_ids"))
            .filter(F.col("accounts") >= 2))


FIND_DUPLICATE_ACCOUNTS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, count(*) AS accounts,
  list_sort(list(user_id)) AS user_ids
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def reconcile_seats(snap: Snapshot) -> DataFrame:
    """Stored free seats against capacity minus seats on live tickets, and
    live seats that belong to another bus (or to no bus)."""
    live = snap.tickets.filter(F.col("status").isin(*LIVE)).select("ticket_id")
    seat_bus = snap.seats.select("seat_id", F.col("bus_id").alias("seat_bus_id"))
    trip_bus = snap.trips.select("trip_id", F.col("bus_id").alias("trip_bus_id"))
    rows = (snap.ticket_seats.join(live, "ticket_id", "left_semi")
            .select("trip_id", "seat_id")
            .join(seat_bus, "seat_id", "left").join(trip_bus, "trip_id", "left"))
    foreign = F.col("seat_bus_id").isNull() | (F.col("seat_bus_id") != F.col("trip_bus_id"))
    per_trip = rows.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("live_seats"),
        F.sum(F.when(F.coalesce(foreign, F.lit(True)), 1).otherwise(0)).cast("long")
        .alias("foreign_seats"))
    trips = (snap.trips.select("trip_id", "bus_id", "available_seats")
             .join(snap.buses.select("bus_id", F.col("total_seats").alias("capacity")), "bus_id")
             .join(per_trip, "trip_id", "left"))
    live_seats = F.coalesce("live_seats", F.lit(0).cast("long"))
    expected = (F.col("capacity") - live_seats).cast("long")
    return trips.select(
        "trip_id", "capacity", live_seats.alias("live_seats"), "available_seats",
        expected.alias("expected"), (F.col("available_seats") - expected).cast("long").alias("drift"),
        F.coalesce("foreign_seats", F.lit(0).cast("long")).alias("foreign_seats"))


RECONCILE_SEATS_SQL = """
WITH l AS (
  SELECT ts.trip_id, ts.seat_id, s.bus_id AS seat_bus FROM ticket_seats ts
  JOIN tickets t ON ts.ticket_id = t.ticket_id AND t.status IN ('Active', 'Completed')
  LEFT JOIN seats s ON s.seat_id = ts.seat_id),
a AS (
  SELECT l.trip_id, count(*) AS live_seats,
    count(*) FILTER (WHERE l.seat_bus IS NULL OR l.seat_bus <> tr.bus_id OR tr.bus_id IS NULL) AS foreign_seats
  FROM l LEFT JOIN trips tr ON tr.trip_id = l.trip_id GROUP BY 1)
SELECT t.trip_id, b.total_seats AS capacity, coalesce(a.live_seats, 0) AS live_seats,
  t.available_seats, CAST(b.total_seats - coalesce(a.live_seats, 0) AS BIGINT) AS expected,
  CAST(t.available_seats - (b.total_seats - coalesce(a.live_seats, 0)) AS BIGINT) AS drift,
  coalesce(a.foreign_seats, 0) AS foreign_seats
FROM trips t JOIN buses b ON t.bus_id = b.bus_id LEFT JOIN a ON a.trip_id = t.trip_id
"""


def _signed_completed(payments: DataFrame) -> DataFrame:
    sign = (F.when(F.col("payment_type").isin("CreditTopUp", "Refund"), F.lit(1))
            .when(F.col("payment_type") == "TicketPurchase", F.lit(-1)))
    return (payments.filter(F.col("status") == "Completed")
            .select("payment_id", "user_id", "created_at",
                    (F.col("amount") * sign).cast("decimal(20,2)").alias("signed")))


def reconcile_wallets(snap: Snapshot) -> DataFrame:
    """Wallets rebuilt from the completed ledger: net movement, the opening
    balance it implies, and the lowest balance reached (negative = drift)."""
    signed = _signed_completed(snap.payments)
    running = running_totals(
        signed, ["user_id"], [F.col("created_at").asc_nulls_first(), "payment_id"],
        F.date_trunc("hour", "created_at"), {"run": F.col("signed")})
    per_user = running.groupBy("user_id").agg(
        F.sum("signed").alias("ledger_net"), F.min("run").alias("lowest_run"))
    zero = F.lit(0).cast("decimal(20,2)")
    users = snap.users.select(
        "user_id", F.coalesce("credit_balance", F.lit(0).cast("decimal(10,2)")).alias("stored"))
    joined = users.join(per_user, "user_id", "left")
    ledger_net = F.coalesce("ledger_net", zero).cast("decimal(20,2)")
    opening = (F.col("stored") - ledger_net).cast("decimal(20,2)")
    lowest = F.when(F.col("lowest_run").isNull(), opening).otherwise(opening + F.col("lowest_run"))
    return joined.select("user_id", ledger_net.alias("ledger_net"), "stored",
                         opening.alias("implied_opening"),
                         lowest.cast("decimal(20,2)").alias("lowest_balance"))


RECONCILE_WALLETS_SQL = """
WITH p AS (
  SELECT payment_id, user_id, created_at,
    CASE WHEN payment_type IN ('CreditTopUp', 'Refund') THEN amount
         WHEN payment_type = 'TicketPurchase' THEN -amount END AS signed
  FROM payments WHERE status = 'Completed'),
r AS (
  SELECT user_id, signed, sum(signed) OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST, payment_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM p),
a AS (SELECT user_id, sum(signed) AS net, min(run) AS low FROM r GROUP BY 1)
SELECT u.user_id, CAST(coalesce(a.net, 0) AS DECIMAL(20,2)) AS ledger_net,
  coalesce(u.credit_balance, 0)::DECIMAL(10,2) AS stored,
  CAST(coalesce(u.credit_balance, 0) - coalesce(a.net, 0) AS DECIMAL(20,2)) AS implied_opening,
  CAST(coalesce(u.credit_balance, 0) - coalesce(a.net, 0) + coalesce(a.low, 0) AS DECIMAL(20,2)) AS lowest_balance
FROM users u LEFT JOIN a ON a.user_id = u.user_id
"""


def reconcile_coupons(snap: Snapshot) -> DataFrame:
    """Stored use counts against tickets carrying each coupon, its used
    assignments and its limit."""
    uses = (snap.tickets.filter(F.col("coupon_id").isNotNull())
            .groupBy("coupon_id").agg(F.count(F.lit(1)).alias("ticket_uses")))
    used = (snap.user_coupons.filter(is_true("is_used"))
            .groupBy("coupon_id").agg(F.count(F.lit(1)).alias("used_assignments")))
    zero = F.lit(0).cast("long")
    joined = (snap.coupons.select("coupon_id", "times_used", "usage_limit")
              .join(uses, "coupon_id", "left").join(used, "coupon_id", "left"))
    stored = F.coalesce("times_used", F.lit(0))
    ticket_uses = F.coalesce("ticket_uses", zero)
    return joined.select(
        "coupon_id", stored.alias("stored_uses"), ticket_uses.alias("ticket_uses"),
        F.coalesce("used_assignments", zero).alias("used_assignments"), "usage_limit",
        (ticket_uses > F.col("usage_limit")).alias("over_limit"),
        (stored == ticket_uses).alias("matches"))


RECONCILE_COUPONS_SQL = """
WITH t AS (SELECT coupon_id, count(*) AS n FROM tickets WHERE coupon_id IS NOT NULL GROUP BY 1),
u AS (SELECT coupon_id, count(*) AS n FROM user_coupons WHERE is_used GROUP BY 1)
SELECT c.coupon_id, CAST(coalesce(c.times_used, 0) AS INTEGER) AS stored_uses,
  coalesce(t.n, 0) AS ticket_uses, coalesce(u.n, 0) AS used_assignments, c.usage_limit,
  coalesce(t.n, 0) > c.usage_limit AS over_limit, coalesce(c.times_used, 0) = coalesce(t.n, 0) AS matches
FROM coupons c LEFT JOIN t ON t.coupon_id = c.coupon_id LEFT JOIN u ON u.coupon_id = c.coupon_id
"""


def reconcile_user_coupons(snap: Snapshot) -> DataFrame:
    """User-coupon pairs where assignments and tickets disagree on use."""
    tickets = (snap.tickets.filter(F.col("coupon_id").isNotNull())
               .groupBy("user_id", "coupon_id").agg(F.count(F.lit(1)).alias("tickets")))
    rows = snap.user_coupons.groupBy("user_id", "coupon_id").agg(
        F.max(is_true("is_used")).alias("marked"))
    pairs = tickets.join(rows, ["user_id", "coupon_id"], "full_outer")
    n = F.coalesce("tickets", F.lit(0).cast("long"))
    has_row = F.col("marked").isNotNull()
    issue = (F.when(n > 1, F.lit("repeat_use"))
             .when((n > 0) & ~has_row, F.lit("missing_row"))
             .when((n > 0) & ~F.coalesce("marked", F.lit(False)), F.lit("not_marked"))
             .when(F.coalesce("marked", F.lit(False)) & (n == 0), F.lit("marked_unused")))
    return (pairs.select("user_id", "coupon_id", n.alias("tickets"), issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


RECONCILE_USER_COUPONS_SQL = """
WITH t AS (SELECT user_id, coupon_id, count(*) AS n FROM tickets WHERE coupon_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT user_id, coupon_id, bool_or(coalesce(is_used, false)) AS marked FROM user_coupons GROUP BY 1, 2),
p AS (
  SELECT coalesce(t.user_id, u.user_id) AS user_id, coalesce(t.coupon_id, u.coupon_id) AS coupon_id,
    coalesce(t.n, 0) AS tickets, u.marked FROM t FULL OUTER JOIN u
    ON t.user_id = u.user_id AND t.coupon_id = u.coupon_id),
i AS (
  SELECT user_id, coupon_id, tickets,
    CASE WHEN tickets > 1 THEN 'repeat_use'
      WHEN tickets > 0 AND marked IS NULL THEN 'missing_row'
      WHEN tickets > 0 AND NOT coalesce(marked, false) THEN 'not_marked'
      WHEN coalesce(marked, false) AND tickets = 0 THEN 'marked_unused' END AS issue FROM p)
SELECT * FROM i WHERE issue IS NOT NULL
"""


def audit_request_log(requests: DataFrame, seq_bucket: int = 1_000_000) -> DataFrame:
    """Delivery faults of the request log per kind: repeated deliveries,
    late arrivals and unreadable payloads.

    A request is late when its clock is behind the latest clock of any
    request with a smaller seq. That running maximum is computed per range
    of ``seq_bucket`` seq values and stitched together, so no single task
    scans the whole log.
    """
    counts = requests.groupBy("kind").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("seq").alias("requests"))
    distinct = requests.dropDuplicates(["seq"])
    prior = running_totals(
        distinct.select("seq", "ts", "kind", "payload"), [], ["seq"],
        F.floor(F.col("seq") / seq_bucket), {"prior_max": F.col("ts")},
        inclusive=False, agg="max")
    parsed_ok = json_object(F.col("payload")).isNotNull()
    faults = prior.groupBy("kind").agg(
        F.sum(F.when(F.col("ts") < F.col("prior_max"), 1).otherwise(0)).cast("long").alias("late"),
        F.sum(F.when(parsed_ok, 0).otherwise(1)).cast("long").alias("unreadable"))
    return (counts.join(faults, "kind", "left")
            .select("kind", "rows", "requests",
                    (F.col("rows") - F.col("requests")).alias("repeats"),
                    F.coalesce("late", F.lit(0).cast("long")).alias("late"),
                    F.coalesce("unreadable", F.lit(0).cast("long")).alias("unreadable")))


AUDIT_REQUEST_LOG_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, kind, payload FROM requests),
m AS (SELECT seq, kind, ts, payload, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d),
f AS (
  SELECT kind, count(*) FILTER (WHERE ts < prior) AS late,
    count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' END, false)) AS unreadable
  FROM m GROUP BY 1),
c AS (SELECT kind, count(*) AS rows, count(DISTINCT seq) AS requests FROM requests GROUP BY 1)
SELECT c.kind, c.rows, c.requests, c.rows - c.requests AS repeats, coalesce(f.late, 0) AS late,
  coalesce(f.unreadable, 0) AS unreadable
FROM c LEFT JOIN f ON f.kind = c.kind
"""


def _inactive(c: Column) -> Column:
    """True only for an explicit false; null and missing rows pass."""
    return F.coalesce(c == F.lit(False), F.lit(False))


def audit_inactive_references(snap: Snapshot, as_of: dt.date) -> DataFrame:
    """Upcoming Active trips relying on an inactive bus, carrier or city."""
    buses = snap.buses.select("bus_id", "company_id", F.col("is_active").alias("bus_active"))
    companies = snap.companies.select("company_id", F.col("is_active").alias("company_active"))
    dep = snap.cities.select(F.col("city_id").alias("departure_city_id"),
                             F.col("is_active").alias("dep_active"))
    arr = snap.cities.select(F.col("city_id").alias("arrival_city_id"),
                             F.col("is_active").alias("arr_active"))
    trips = (snap.trips.filter((F.col("status") == "Active")
                               & (F.col("departure_date") >= F.lit(as_of)))
             .select("trip_id", "bus_id", "departure_city_id", "arrival_city_id")
             .join(buses, "bus_id", "left").join(companies, "company_id", "left")
             .join(dep, "departure_city_id", "left").join(arr, "arrival_city_id", "left"))
    reasons = F.array(
        F.when(_inactive(F.col("bus_active")), F.lit("bus_inactive")),
        F.when(_inactive(F.col("company_active")), F.lit("company_inactive")),
        F.when(_inactive(F.col("dep_active")), F.lit("departure_city_inactive")),
        F.when(_inactive(F.col("arr_active")), F.lit("arrival_city_inactive")))
    return (trips.select("trip_id", F.explode(reasons).alias("reason"))
            .filter(F.col("reason").isNotNull()))


AUDIT_INACTIVE_REFERENCES_SQL = """
WITH t AS (
  SELECT t.trip_id, b.is_active AS ba, c.is_active AS ca, dc.is_active AS da, ac.is_active AS aa
  FROM trips t LEFT JOIN buses b ON b.bus_id = t.bus_id
  LEFT JOIN companies c ON c.company_id = b.company_id
  LEFT JOIN cities dc ON dc.city_id = t.departure_city_id
  LEFT JOIN cities ac ON ac.city_id = t.arrival_city_id
  WHERE t.status = 'Active' AND t.departure_date >= DATE '2025-09-15')
SELECT trip_id, 'bus_inactive' AS reason FROM t WHERE ba = false
UNION ALL SELECT trip_id, 'company_inactive' FROM t WHERE ca = false
UNION ALL SELECT trip_id, 'departure_city_inactive' FROM t WHERE da = false
UNION ALL SELECT trip_id, 'arrival_city_inactive' FROM t WHERE aa = false
"""


def scope_rows(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Rows each requesting principal may see: customers their own tickets,
    payments and coupon assignments; carrier staff their company's buses and
    trips. An extract filter for handing data out, not a security boundary."""
    principals = (requests.filter(F.col("role").isin("User", "FirmAdmin")
                                  & F.col("user_id").isNotNull())
                  .select("role", F.col("user_id").alias("principal_id")).distinct())
    users = principals.filter(F.col("role") == "User")
    frames = []
    for table, key in (("tickets", "ticket_id"), ("payments", "payment_id"),
                       ("user_coupons", "user_coupon_id")):
        rows = snap[table].select(F.col("user_id").alias("principal_id"),
                                  F.col(key).alias("row_id"))
        frames.append(users.join(rows, "principal_id").select(
            "role", "principal_id", F.lit(table).alias("table_name"), "row_id"))
    staff = principals.filter(F.col("role") == "FirmAdmin")
    admin_company = firm_admins(snap).select(
        F.col("firm_admin_id").alias("principal_id"), "company_id").distinct()
    staff_company = staff.join(admin_company, "principal_id")
    buses = snap.buses.select("bus_id", "company_id")
    staff_buses = staff_company.join(buses, "company_id")
    frames.append(staff_buses.select("role", "principal_id", F.lit("buses").alias("table_name"),
                                     F.col("bus_id").alias("row_id")))
    trips = snap.trips.select("trip_id", "bus_id")
    frames.append(staff_buses.join(trips, "bus_id").select(
        "role", "principal_id", F.lit("trips").alias("table_name"),
        F.col("trip_id").alias("row_id")))
    return _union_all(frames)


SCOPE_ROWS_SQL = """
WITH p AS (SELECT DISTINCT role, user_id AS principal_id FROM requests
           WHERE role IN ('User', 'FirmAdmin') AND user_id IS NOT NULL),
fa AS (SELECT DISTINCT a.firm_admin_id, company_id FROM (SELECT company_id, unnest(admins) AS a FROM companies)),
sb AS (SELECT p.role, p.principal_id, b.bus_id FROM p JOIN fa ON fa.firm_admin_id = p.principal_id
       JOIN buses b ON b.company_id = fa.company_id WHERE p.role = 'FirmAdmin')
SELECT p.role, p.principal_id, 'tickets' AS table_name, t.ticket_id AS row_id FROM p JOIN tickets t ON t.user_id = p.principal_id WHERE p.role = 'User'
UNION ALL SELECT p.role, p.principal_id, 'payments', x.payment_id FROM p JOIN payments x ON x.user_id = p.principal_id WHERE p.role = 'User'
UNION ALL SELECT p.role, p.principal_id, 'user_coupons', x.user_coupon_id FROM p JOIN user_coupons x ON x.user_id = p.principal_id WHERE p.role = 'User'
UNION ALL SELECT role, principal_id, 'buses', bus_id FROM sb
UNION ALL SELECT sb.role, sb.principal_id, 'trips', t.trip_id FROM sb JOIN trips t ON t.bus_id = sb.bus_id
"""

