"""Runs that put a snapshot right: stored counters that drifted from the
tickets, customers with several accounts, departures that carriers cancelled,
and copies without personal data.

Each run returns the corrected tables and a report with one row per change;
on its own result it finds nothing left to do.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.expressions import is_true, normalize_email
from farebox.operators.bookings import WALLET, CancelResult, cancel_active_tickets
from farebox.operators.listings import live_ticket_seats
from farebox.sources.tables import Snapshot


@dataclass
class Corrected:
    report: DataFrame
    tables: dict[str, DataFrame]                                 # tables to write whole
    changed: dict[str, DataFrame] = field(default_factory=dict)  # changed rows of the others


# --------------------------------------------------------------------------
# Counters

def repair_counters(snap: Snapshot) -> Corrected:
    """Recompute free seats, coupon uses and use flags from the tickets.

    Trips without a known bus keep their free seats. A stored null that means
    the right value (0 or not used) stays as it is.
    """
    capacity = snap.buses.groupBy("bus_id").agg(F.max("total_seats").alias("capacity"))
    sold = live_ticket_seats(snap).groupBy("trip_id").agg(F.count(F.lit(1)).alias("sold")).checkpoint()
    with_coupon = snap.tickets.filter(F.col("coupon_id").isNotNull())
    pairs = with_coupon.groupBy("user_id", "coupon_id").agg(F.count(F.lit(1)).alias("uses")).checkpoint()
    uses = pairs.groupBy("coupon_id").agg(F.sum("uses").alias("uses"))
    none = F.lit(0).cast("long")

    right = {
        "trips": ("trip_id", "available_seats",
                  snap.trips.join(capacity, "bus_id", "left").join(sold, "trip_id", "left")
                  .withColumn("_right", F.col("capacity") - F.coalesce("sold", none))),
        "coupons": ("coupon_id", "times_used",
                    snap.coupons.join(uses, "coupon_id", "left").withColumn("_right", F.coalesce("uses", none))),
        "user_coupons": ("user_coupon_id", "is_used",
                         snap.user_coupons.join(pairs, ["user_id", "coupon_id"], "left")
                         .withColumn("_right", F.col("uses").isNotNull().cast("long"))),
    }
    tables, reports = {}, []
    for name, (key, column, rows) in right.items():
        stored, new = F.coalesce(F.col(column).cast("long"), none), F.col("_right")
        wrong = F.coalesce(stored != new, F.lit(False))
        kind = snap[name].schema[column].dataType
        tables[name] = rows.withColumn(column, F.when(wrong, new.cast(kind)).otherwise(F.col(column))) \
            .select(*snap[name].columns)
        reports.append(rows.filter(wrong).select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"),
                                                 stored.alias("old_value"), new.alias("new_value")))
    return Corrected(reports[0].unionByName(reports[1]).unionByName(reports[2]), tables)


REPAIR_COUNTERS_SQL = """
WITH s AS (
  SELECT ts.trip_id, count(*) AS n FROM ticket_seats ts
  WHERE ts.ticket_id IN (SELECT ticket_id FROM tickets WHERE status IN ('Active', 'Completed')) GROUP BY 1),
r AS (
  SELECT 'trips' AS table_name, t.trip_id AS row_id, coalesce(t.available_seats, 0) AS old_value,
    b.total_seats - coalesce(s.n, 0) AS new_value
  FROM trips t JOIN buses b ON b.bus_id = t.bus_id LEFT JOIN s ON s.trip_id = t.trip_id
  UNION ALL
  SELECT 'coupons', c.coupon_id, coalesce(c.times_used, 0),
    (SELECT count(*) FROM tickets t WHERE t.coupon_id = c.coupon_id) FROM coupons c
  UNION ALL
  SELECT 'user_coupons', u.user_coupon_id, CAST(coalesce(u.is_used, false) AS INTEGER),
    CAST(EXISTS (SELECT 1 FROM tickets t WHERE t.coupon_id = u.coupon_id AND t.user_id = u.user_id) AS INTEGER)
  FROM user_coupons u)
SELECT * FROM r WHERE old_value <> new_value
"""


# --------------------------------------------------------------------------
# Accounts

def merge_duplicate_accounts(snap: Snapshot) -> Corrected:
    """Make one account of all that share an e-mail address.

    The lowest active user_id stays, or the lowest of all, and takes over the
    others' money, tickets, payments, coupons and the coupons they created. Of a
    coupon that the accounts held more than once one assignment stays.
    """
    key = normalize_email("email")
    active = F.when(is_true("is_active"), F.col("user_id"))
    balance = F.coalesce("credit_balance", F.lit(0).cast(snap.users.schema["credit_balance"].dataType))
    groups = (snap.users.filter(key != "").groupBy(key.alias("email_key"))
              .agg(F.coalesce(F.min(active), F.min("user_id")).alias("kept_user_id"),
                   F.min("user_id").alias("_low"), F.max("user_id").alias("_high"))
              .filter("_low < _high").select("email_key", "kept_user_id"))
    members = (snap.users.select("user_id", key.alias("email_key"), balance.alias("balance"))
               .join(groups, "email_key").select("user_id", "kept_user_id", "balance").checkpoint())
    removed = members.filter("user_id != kept_user_id")
    moves = removed.select("user_id", "kept_user_id")

    total = members.groupBy(F.col("kept_user_id").alias("user_id")).agg(F.sum("balance").cast(WALLET).alias("_total"))
    users = (snap.users.join(moves, "user_id", "left_anti").join(total, "user_id", "left")
             .withColumn("credit_balance", F.coalesce("_total", "credit_balance")).select(*snap.users.columns))

    def moved(table: str) -> DataFrame:
        return snap[table].join(moves, "user_id")

    def to_kept(rows: DataFrame, table: str) -> DataFrame:
        return rows.withColumn("user_id", F.col("kept_user_id")).select(*snap[table].columns)

    creators = moves.select(F.col("user_id").alias("created_by"), "kept_user_id")
    coupons = (snap.coupons.join(creators, "created_by", "left")
               .withColumn("created_by", F.coalesce("kept_user_id", "created_by")).select(*snap.coupons.columns))
    held = snap.user_coupons.join(members.select("user_id", "kept_user_id"), "user_id", "left")
    first = F.min_by("assigned_at", "user_coupon_id")
    merged = (held.filter(F.col("kept_user_id").isNotNull())
              .groupBy(F.col("kept_user_id").alias("user_id"), "coupon_id")
              .agg(F.min("user_coupon_id").alias("user_coupon_id"), F.max("is_used").alias("is_used"),
                   F.min("used_at").alias("used_at"), first.alias("assigned_at")))
    user_coupons = held.filter(F.col("kept_user_id").isNull()).select(*snap.user_coupons.columns).unionByName(merged)

    report, none = removed, F.lit(0).cast("long")
    for table in ("tickets", "payments"):
        count = moved(table).groupBy("user_id").agg(F.count(F.lit(1)).alias(f"{table}_moved"))
        report = report.join(count, "user_id", "left")
    report = report.select("user_id", "kept_user_id", F.col("balance").alias("balance_moved"),
                           *[F.coalesce(c, none).alias(c) for c in ("tickets_moved", "payments_moved")])
    return Corrected(report, {"users": users, "coupons": coupons, "user_coupons": user_coupons},
                     {t: to_kept(moved(t), t) for t in ("tickets", "payments")})


MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH k AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM users),
m AS (
  SELECT user_id, coalesce(credit_balance, 0) AS balance_moved, coalesce(
    min(user_id) FILTER (WHERE is_active) OVER (PARTITION BY email_key),
    min(user_id) OVER (PARTITION BY email_key)) AS kept_user_id
  FROM k WHERE email_key <> '')
SELECT user_id, kept_user_id, CAST(balance_moved AS DECIMAL(10,2)) AS balance_moved,
  (SELECT count(*) FROM tickets t WHERE t.user_id = m.user_id) AS tickets_moved,
  (SELECT count(*) FROM payments p WHERE p.user_id = m.user_id) AS payments_moved
FROM m WHERE user_id <> kept_user_id
"""


# --------------------------------------------------------------------------
# Cancelled departures

def refund_cancelled_trips(snap: Snapshot, as_of: dt.datetime) -> CancelResult:
    """Cancel the active tickets of cancelled trips and pay their price back.

    Tickets of an unknown trip or owner stay as they are. The outcomes hold each
    owner's balance after all refunds of the run.
    """
    trips = snap.trips.filter(F.col("status") == "Cancelled").select("trip_id")
    owners = snap.users.select("user_id", F.coalesce("credit_balance", F.lit(0)).cast(WALLET).alias("_balance"))
    due = (snap.tickets.filter(F.col("status") == "Active")
           .select("ticket_id", "user_id", "trip_id", F.col("final_price").alias("refund_amount"))
           .join(trips, "trip_id", "left_semi").join(owners, "user_id")
           .withColumn("ts", F.lit(as_of).cast("timestamp_ntz")).withColumn("seq", F.col("ticket_id")).checkpoint())
    paid = due.groupBy("user_id").agg(F.sum("refund_amount").alias("_paid"))
    outcomes = due.join(paid, "user_id").select(
        "ticket_id", "user_id", "trip_id", "refund_amount",
        (F.col("_balance") + F.col("_paid")).cast(WALLET).alias("new_balance"))
    return cancel_active_tickets(snap, due.drop("_balance"), outcomes)


REFUND_CANCELLED_TRIPS_SQL = """
SELECT t.ticket_id, t.user_id, t.trip_id, t.final_price AS refund_amount,
  CAST(coalesce(u.credit_balance, 0) + sum(t.final_price) OVER (PARTITION BY t.user_id) AS DECIMAL(20,2)) AS new_balance
FROM tickets t JOIN trips tr ON tr.trip_id = t.trip_id AND tr.status = 'Cancelled'
JOIN users u ON u.user_id = t.user_id WHERE t.status = 'Active'
"""


# --------------------------------------------------------------------------
# Copies without personal data

# Columns with personal data, and the name under which their values are
# replaced. Columns that share a name can still be joined.
PERSONAL = {
    "users": {"first_name": "first_name", "last_name": "last_name", "email": "email", "phone": "phone",
              "id_number": "id_number", "password_hash": "password_hash", "address": "address"},
    "ticket_seats": {"passenger_name": "passenger_name", "passenger_id_number": "id_number"},
}
STAFF = ("first_name", "last_name", "email", "phone", "password_hash")


def pseudonymise_snapshot(snap: Snapshot, key: str) -> dict[str, DataFrame]:
    """All tables with the values of personal columns replaced by keyed digests.

    Equal values of a column stay equal. Without ``key`` nobody can tell, or find
    by trying, which value a digest stands for. The key itself travels as a one-row
    table, so that plans and event logs do not show it.
    """
    names = sorted({n for columns in PERSONAL.values() for n in columns.values()})
    secrets = [hmac.new(key.encode(), name.encode(), hashlib.sha256).hexdigest() for name in names]
    row = snap.spark.createDataFrame([(1, *secrets)], "_one int, " + ", ".join(f"_key_{n} string" for n in names))

    def digest(value: Column, name: str) -> Column:
        secret = F.col(f"_key_{name}")
        inner = F.sha2(F.concat(secret, value), 256)
        return F.concat(F.lit("p-"), F.sha2(F.concat(secret, inner), 256))

    def keyed(table: str) -> DataFrame:
        return snap[table].withColumn("_one", F.lit(1)).join(F.broadcast(row), "_one")

    tables = snap.tables()
    for table, columns in PERSONAL.items():
        tables[table] = keyed(table).withColumns({c: digest(F.col(c), n) for c, n in columns.items()})
    tables["users"] = tables["users"].withColumn("birth_date", F.lit(None).cast("date"))

    def masked(person: Column) -> Column:
        for name in STAFF:
            person = person.withField(name, digest(person[name], name))
        return person

    staff = F.transform("admins", lambda person: F.when(person.isNotNull(), masked(person)))
    tables["companies"] = keyed("companies").withColumn("admins", staff)
    return {name: df.select(*snap[name].columns) for name, df in tables.items()}


def replaced_values(copy: Snapshot) -> DataFrame:
    """One row per value that the pseudonymised ``copy`` holds in place of another."""
    frames = []
    for table, columns in PERSONAL.items():
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("replacement")) for c in columns])
        frames.append(copy[table].select(F.lit(table).alias("table_name"),
                                         F.col(copy[table].columns[0]).alias("row_id"), F.inline(values)))
    return frames[0].unionByName(frames[1]).filter(F.col("replacement").isNotNull())
