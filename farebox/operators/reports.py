"""Aggregate reports: dashboard, routes, revenue, carriers, coupons, the
ledger and the request log.

Facts are aggregated on their own key before they meet a dimension (tickets
per trip, then trips per carrier), so the wide join only sees one row per
trip. Every aggregate is partial-then-final, so a hot key (the busiest
account, the most used coupon) is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.listings import bookable_trips, search_requests
from farebox.plans.prefix import running_totals
from farebox.sources.requests import dedupe, parse_requests
from farebox.sources.tables import Snapshot

LIVE = ("Active", "Completed")


def _zero_money():
    return F.lit(0).cast("decimal(20,2)")


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _ticket_totals_per_trip(tickets: DataFrame) -> DataFrame:
    """Per trip: ticket counts and money, the unit every carrier report builds on."""
    status = F.col("status")
    return tickets.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        _count_if(status == "Active").alias("active_tickets"),
        _count_if(status.isin("Cancelled", "Refunded")).alias("cancelled"),
        F.sum("final_price").alias("revenue_all"),
        F.sum(F.when(status.isin(*LIVE), F.col("final_price"))).alias("revenue_live"),
        F.sum(F.coalesce("refund_amount", F.lit(0).cast("decimal(10,2)"))).alias("refunds"))


def dashboard_stats(snap: Snapshot, today: dt.date) -> DataFrame:
    """One-row administrator dashboard."""
    users = snap.users.agg(
        _count_if(F.coalesce(F.col("is_active"), F.lit(False))
                  & (F.col("role") == "User")).alias("total_users"),
    ).withColumn("_k", F.lit(1))
    active = F.col("status") == "Active"
    trips = snap.trips.agg(
        _count_if(active & (F.col("departure_date") >= F.lit(today))).alias("total_trips"),
        _count_if(active & (F.col("departure_date") == F.lit(today))).alias("active_trips"),
    ).withColumn("_k", F.lit(1))
    tickets = snap.tickets.agg(
        _count_if(active).alias("total_tickets"),
        F.coalesce(F.sum(F.when(F.col("status").isin(*LIVE), F.col("final_price"))),
                   _zero_money()).cast("decimal(20,2)").alias("total_revenue"),
    ).withColumn("_k", F.lit(1))
    return (users.join(trips, "_k").join(tickets, "_k")
            .select("total_users", "total_trips", "total_tickets", "total_revenue",
                    "active_trips"))


DASHBOARD_STATS_SQL = """
SELECT
  (SELECT count(*) FROM users WHERE is_active AND role = 'User') AS total_users,
  (SELECT count(*) FROM trips WHERE status = 'Active' AND departure_date >= DATE '2025-09-15') AS total_trips,
  (SELECT count(*) FROM tickets WHERE status = 'Active') AS total_tickets,
  (SELECT CAST(coalesce(sum(final_price), 0) AS DECIMAL(20,2)) FROM tickets
    WHERE status IN ('Active', 'Completed')) AS total_revenue,
  (SELECT count(*) FROM trips WHERE status = 'Active' AND departure_date = DATE '2025-09-15') AS active_trips
"""


def dashboard_stats_by_company(snap: Snapshot, today: dt.date) -> DataFrame:
    """The dashboard's trip and ticket measures per carrier."""
    per_trip = _ticket_totals_per_trip(snap.tickets)
    active = F.col("status") == "Active"
    trips = (snap.trips.select("trip_id", "bus_id", "status", "departure_date")
             .join(snap.buses.select("bus_id", "company_id"), "bus_id")
             .join(per_trip, "trip_id", "left"))
    per_company = trips.groupBy("company_id").agg(
        _count_if(active & (F.col("departure_date") >= F.lit(today))).alias("total_trips"),
        F.sum(F.coalesce("active_tickets", F.lit(0))).cast("long").alias("total_tickets"),
        F.sum("revenue_live").alias("total_revenue"),
        _count_if(active & (F.col("departure_date") == F.lit(today))).alias("active_trips"))
    return (snap.companies.select("company_id").join(per_company, "company_id", "left")
            .select("company_id",
                    F.coalesce("total_trips", F.lit(0).cast("long")).alias("total_trips"),
                    F.coalesce("total_tickets", F.lit(0).cast("long")).alias("total_tickets"),
                    F.coalesce("total_revenue", _zero_money()).cast("decimal(20,2)")
                    .alias("total_revenue"),
                    F.coalesce("active_trips", F.lit(0).cast("long")).alias("active_trips")))


DASHBOARD_STATS_BY_COMPANY_SQL = """
WITH tr AS (
  SELECT b.company_id, t.* FROM trips t JOIN buses b ON t.bus_id = b.bus_id),
tk AS (
  SELECT tr.company_id, tk.* FROM tickets tk JOIN tr ON tk.trip_id = tr.trip_id)
SELECT c.company_id,
  (SELECT count(*) FROM tr WHERE tr.company_id = c.company_id AND status = 'Active'
     AND departure_date >= DATE '2025-09-15') AS total_trips,
  (SELECT count(*) FROM tk WHERE tk.company_id = c.company_id AND status = 'Active') AS total_tickets,
  (SELECT CAST(coalesce(sum(final_price), 0) AS DECIMAL(20,2)) FROM tk
     WHERE tk.company_id = c.company_id AND status IN ('Active', 'Completed')) AS total_revenue,
  (SELECT count(*) FROM tr WHERE tr.company_id = c.company_id AND status = 'Active'
     AND departure_date = DATE '2025-09-15') AS active_trips
FROM companies c
"""


def popular_routes(snap: Snapshot) -> DataFrame:
    """Trips of any status per directed city pair."""
    counts = snap.trips.groupBy("departure_city_id", "arrival_city_id").agg(
        F.count(F.lit(1)).alias("trip_count"))
    dep = snap.cities.select(F.col("city_id").alias("departure_city_id"),
                             F.col("city_name").alias("departure_city"))
    arr = snap.cities.select(F.col("city_id").alias("arrival_city_id"),
                             F.col("city_name").alias("arrival_city"))
    return (counts.join(dep, "departure_city_id").join(arr, "arrival_city_id")
            .select("departure_city_id", "arrival_city_id", "departure_city",
                    "arrival_city", "trip_count"))


POPULAR_ROUTES_SQL = """
SELECT t.departure_city_id, t.arrival_city_id, dc.city_name AS departure_city,
  ac.city_name AS arrival_city, count(*) AS trip_count
FROM trips t JOIN cities dc ON t.departure_city_id = dc.city_id
JOIN cities ac ON t.arrival_city_id = ac.city_id
GROUP BY 1, 2, 3, 4
"""


def monthly_revenue(snap: Snapshot) -> DataFrame:
    """Live tickets and their revenue by purchase year and month."""
    live = snap.tickets.filter(F.col("status").isin(*LIVE))
    return (live.groupBy(F.year("purchase_date").alias("year"),
                         F.month("purchase_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("ticket_count"),
                 F.sum("final_price").cast("decimal(20,2)").alias("revenue")))


MONTHLY_REVENUE_SQL = """
SELECT CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
  count(*) AS ticket_count, CAST(sum(final_price) AS DECIMAL(20,2)) AS revenue
FROM tickets WHERE status IN ('Active', 'Completed') GROUP BY 1, 2
"""


def company_performance(snap: Snapshot) -> DataFrame:
    """Distinct trips, tickets and revenue per carrier, cancelled tickets
    included in revenue; revenue is null for a carrier without tickets."""
    per_trip = _ticket_totals_per_trip(snap.tickets)
    trips = (snap.trips.select("trip_id", "bus_id")
             .join(snap.buses.select("bus_id", "company_id"), "bus_id")
             .join(per_trip, "trip_id", "left"))
    per_company = trips.groupBy("company_id").agg(
        F.countDistinct("trip_id").alias("trip_count"),
        F.sum(F.coalesce("tickets", F.lit(0))).cast("long").alias("ticket_count"),
        F.sum("revenue_all").cast("decimal(20,2)").alias("revenue"))
    return (snap.companies.select("company_id", "company_name")
            .join(per_company, "company_id", "left")
            .select("company_id", "company_name",
                    F.coalesce("trip_count", F.lit(0).cast("long")).alias("trip_count"),
                    F.coalesce("ticket_count", F.lit(0).cast("long")).alias("ticket_count"),
                    "revenue"))


COMPANY_PERFORMANCE_SQL = """
SELECT c.company_id, c.company_name, count(DISTINCT t.trip_id) AS trip_count,
  count(tk.ticket_id) AS ticket_count, CAST(sum(tk.final_price) AS DECIMAL(20,2)) AS revenue
FROM companies c LEFT JOIN buses b ON b.company_id = c.company_id
LEFT JOIN trips t ON t.bus_id = b.bus_id
LEFT JOIN tickets tk ON tk.trip_id = t.trip_id
GROUP BY 1, 2
"""


def route_monthly_revenue(snap: Snapshot) -> DataFrame:
    """Live tickets, seats and revenue per route and departure month."""
    seats = snap.ticket_seats.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("seats"))
    live = (snap.tickets.filter(F.col("status").isin(*LIVE))
            .select("ticket_id", "trip_id", "final_price")
            .join(seats, "ticket_id", "left"))
    per_trip = live.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.coalesce("seats", F.lit(0))).alias("seats"),
        F.sum("final_price").alias("revenue"))
    trips = snap.trips.select("trip_id", "departure_city_id", "arrival_city_id",
                              F.year("departure_date").alias("year"),
                              F.month("departure_date").alias("month"))
    return (per_trip.join(trips, "trip_id")
            .groupBy("departure_city_id", "arrival_city_id", "year", "month")
            .agg(F.sum("tickets").cast("long").alias("tickets"),
                 F.sum("seats").cast("long").alias("seats"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


ROUTE_MONTHLY_REVENUE_SQL = """
WITH s AS (SELECT ticket_id, count(*) AS seats FROM ticket_seats GROUP BY 1)
SELECT tr.departure_city_id, tr.arrival_city_id,
  CAST(year(tr.departure_date) AS INTEGER) AS year, CAST(month(tr.departure_date) AS INTEGER) AS month,
  count(*) AS tickets, CAST(coalesce(sum(s.seats), 0) AS BIGINT) AS seats,
  CAST(sum(t.final_price) AS DECIMAL(20,2)) AS revenue
FROM tickets t JOIN trips tr ON t.trip_id = tr.trip_id
LEFT JOIN s ON s.ticket_id = t.ticket_id
WHERE t.status IN ('Active', 'Completed')
GROUP BY 1, 2, 3, 4
"""


def trip_load_factors(snap: Snapshot) -> DataFrame:
    """Share of each trip's seats held by live tickets."""
    live = snap.tickets.filter(F.col("status").isin(*LIVE)).select("ticket_id")
    sold = (snap.ticket_seats.join(live, "ticket_id", "left_semi")
            .groupBy("trip_id").agg(F.countDistinct("seat_id").alias("sold")))
    trips = (snap.trips.select("trip_id", "bus_id")
             .join(snap.buses.select("bus_id", F.col("total_seats").alias("capacity")),
                   "bus_id")
             .join(sold, "trip_id", "left"))
    sold_col = F.coalesce("sold", F.lit(0).cast("long"))
    return trips.select(
        "trip_id", "capacity", sold_col.alias("sold"),
        F.when(F.col("capacity").isNull() | (F.col("capacity") == 0), F.lit(None))
        .otherwise(sold_col / F.col("capacity")).cast("double").alias("load_factor"))


TRIP_LOAD_FACTORS_SQL = """
WITH s AS (
  SELECT ts.trip_id, count(DISTINCT ts.seat_id) AS sold FROM ticket_seats ts
  JOIN tickets t ON ts.ticket_id = t.ticket_id WHERE t.status IN ('Active', 'Completed')
  GROUP BY 1)
SELECT tr.trip_id, b.total_seats AS capacity, coalesce(s.sold, 0) AS sold,
  CASE WHEN b.total_seats IS NULL OR b.total_seats = 0 THEN NULL
       ELSE coalesce(s.sold, 0) / b.total_seats END::DOUBLE AS load_factor
FROM trips tr JOIN buses b ON tr.bus_id = b.bus_id LEFT JOIN s ON s.trip_id = tr.trip_id
"""


def company_cancellation_rates(snap: Snapshot) -> DataFrame:
    """Tickets, cancellations, cancellation share and refunds per carrier."""
    per_trip = _ticket_totals_per_trip(snap.tickets)
    per_company = (per_trip
                   .join(snap.trips.select("trip_id", "bus_id"), "trip_id")
                   .join(snap.buses.select("bus_id", "company_id"), "bus_id")
                   .groupBy("company_id")
                   .agg(F.sum("tickets").cast("long").alias("tickets"),
                        F.sum("cancelled").cast("long").alias("cancelled"),
                        F.sum("refunds").cast("decimal(20,2)").alias("refunds")))
    return per_company.select(
        "company_id", "tickets", "cancelled",
        (F.col("cancelled") / F.col("tickets")).cast("double").alias("cancellation_rate"),
        "refunds")


COMPANY_CANCELLATION_RATES_SQL = """
SELECT b.company_id, count(*) AS tickets,
  count(*) FILTER (WHERE t.status IN ('Cancelled', 'Refunded')) AS cancelled,
  (count(*) FILTER (WHERE t.status IN ('Cancelled', 'Refunded')) / count(*))::DOUBLE AS cancellation_rate,
  CAST(sum(coalesce(t.refund_amount, 0)) AS DECIMAL(20,2)) AS refunds
FROM tickets t JOIN trips tr ON t.trip_id = tr.trip_id JOIN buses b ON tr.bus_id = b.bus_id
GROUP BY 1
"""


def coupon_usage_summary(snap: Snapshot) -> DataFrame:
    """Per coupon: tickets carrying it, live ones, buyers and discount given."""
    with_coupon = snap.tickets.filter(F.col("coupon_id").isNotNull())
    per_coupon = with_coupon.groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        _count_if(F.col("status").isin(*LIVE)).alias("live_tickets"),
        F.countDistinct("user_id").alias("buyers"),
        F.sum(F.coalesce("discount_amount", F.lit(0).cast("decimal(10,2)")))
        .alias("discount_total"))
    zero = F.lit(0).cast("long")
    return (snap.coupons.select("coupon_id", "coupon_code")
            .join(per_coupon, "coupon_id", "left")
            .select("coupon_id", "coupon_code",
                    F.coalesce("tickets", zero).alias("tickets"),
                    F.coalesce("live_tickets", zero).alias("live_tickets"),
                    F.coalesce("buyers", zero).alias("buyers"),
                    F.coalesce("discount_total", _zero_money()).cast("decimal(20,2)")
                    .alias("discount_total")))


COUPON_USAGE_SUMMARY_SQL = """
SELECT c.coupon_id, c.coupon_code, count(t.ticket_id) AS tickets,
  count(t.ticket_id) FILTER (WHERE t.status IN ('Active', 'Completed')) AS live_tickets,
  count(DISTINCT t.user_id) AS buyers,
  CAST(coalesce(sum(coalesce(t.discount_amount, 0)), 0) AS DECIMAL(20,2)) AS discount_total
FROM coupons c LEFT JOIN tickets t ON t.coupon_id = c.coupon_id
GROUP BY 1, 2
"""


def user_spend_summary(snap: Snapshot) -> DataFrame:
    """Per customer: tickets bought, live spend, refunds and top-ups."""
    tickets = snap.tickets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.when(F.col("status").isin(*LIVE), F.col("final_price"))).alias("spend"))
    completed = F.col("status") == "Completed"
    payments = snap.payments.filter(completed).groupBy("user_id").agg(
        F.sum(F.when(F.col("payment_type") == "Refund", F.col("amount"))).alias("refunds"),
        F.sum(F.when(F.col("payment_type") == "CreditTopUp", F.col("amount"))).alias("topups"))
    def money(c: str):
        return F.coalesce(c, _zero_money()).cast("decimal(20,2)").alias(c)

    return (snap.users.select("user_id")
            .join(tickets, "user_id", "left").join(payments, "user_id", "left")
            .select("user_id", F.coalesce("tickets", F.lit(0).cast("long")).alias("tickets"),
                    money("spend"), money("refunds"), money("topups")))


USER_SPEND_SUMMARY_SQL = """
WITH t AS (
  SELECT user_id, count(*) AS tickets,
    sum(final_price) FILTER (WHERE status IN ('Active', 'Completed')) AS spend
  FROM tickets GROUP BY 1),
p AS (
  SELECT user_id,
    sum(amount) FILTER (WHERE payment_type = 'Refund') AS refunds,
    sum(amount) FILTER (WHERE payment_type = 'CreditTopUp') AS topups
  FROM payments WHERE status = 'Completed' GROUP BY 1)
SELECT u.user_id, coalesce(t.tickets, 0) AS tickets,
  CAST(coalesce(t.spend, 0) AS DECIMAL(20,2)) AS spend,
  CAST(coalesce(p.refunds, 0) AS DECIMAL(20,2)) AS refunds,
  CAST(coalesce(p.topups, 0) AS DECIMAL(20,2)) AS topups
FROM users u LEFT JOIN t ON t.user_id = u.user_id LEFT JOIN p ON p.user_id = u.user_id
"""


def daily_ledger_totals(snap: Snapshot) -> DataFrame:
    """Payment counts and amounts per day, type, method and status."""
    return (snap.payments
            .groupBy(F.to_date("created_at").alias("day"), "payment_type",
                     "payment_method", "status")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast("decimal(20,2)").alias("amount_total")))


DAILY_LEDGER_TOTALS_SQL = """
SELECT CAST(created_at AS DATE) AS day, payment_type, payment_method, status,
  count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_total
FROM payments GROUP BY 1, 2, 3, 4
"""


def signed_amount(payments: DataFrame) -> DataFrame:
    """Completed payments with the sign their type gives."""
    sign = (F.when(F.col("payment_type").isin("CreditTopUp", "Refund"), F.lit(1))
            .when(F.col("payment_type") == "TicketPurchase", F.lit(-1)))
    return (payments.filter(F.col("status") == "Completed")
            .withColumn("signed_amount",
                        (F.col("amount") * sign).cast("decimal(11,2)")))


def wallet_balance_history(snap: Snapshot) -> DataFrame:
    """Running wallet movement of each user after every completed payment.

    Buckets are hours of the payment time, so one very active account is
    summed by many tasks.
    """
    payments = signed_amount(snap.payments).select(
        "payment_id", "user_id", "created_at", "signed_amount")
    running = running_totals(
        payments, ["user_id"], [F.col("created_at").asc_nulls_first(), "payment_id"],
        F.date_trunc("hour", "created_at"),
        {"running_net": F.col("signed_amount").cast("decimal(20,2)")})
    return running.select("payment_id", "user_id", "created_at", "signed_amount",
                          F.col("running_net").cast("decimal(20,2)").alias("running_net"))


WALLET_BALANCE_HISTORY_SQL = """
WITH p AS (
  SELECT payment_id, user_id, created_at,
    CAST(CASE WHEN payment_type IN ('CreditTopUp', 'Refund') THEN amount
              WHEN payment_type = 'TicketPurchase' THEN -amount END AS DECIMAL(11,2)) AS signed_amount
  FROM payments WHERE status = 'Completed')
SELECT payment_id, user_id, created_at, signed_amount,
  CAST(coalesce(sum(signed_amount) OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST, payment_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(20,2)) AS running_net
FROM p
"""


def fare_quantiles_by_route(snap: Snapshot, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of live fares per route.

    ``percentile_approx`` merges mergeable sketches partial-then-final and
    returns actual fares; its rank error is at most tickets / accuracy.
    """
    live = (snap.tickets.filter(F.col("status").isin(*LIVE))
            .select("trip_id", "final_price"))
    per_route = (live.join(snap.trips.select("trip_id", "departure_city_id",
                                             "arrival_city_id"), "trip_id")
                 .groupBy("departure_city_id", "arrival_city_id")
                 .agg(F.count(F.lit(1)).alias("tickets"),
                      F.percentile_approx("final_price", [0.5, 0.9], accuracy).alias("_q")))
    return per_route.select(
        "departure_city_id", "arrival_city_id", "tickets",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"))


def _distinct_searches(requests: DataFrame) -> DataFrame:
    parsed = parse_requests(dedupe(requests.filter(F.col("kind") == "search")), kinds=("search",))
    return parsed.filter(F.col("departure_city_id").isNotNull()
                         & F.col("arrival_city_id").isNotNull())


def approx_daily_active_users(requests: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct accounts per day and role (HyperLogLog++)."""
    rows = requests.filter(F.col("user_id").isNotNull() & F.col("role").isNotNull())
    return (rows.groupBy(F.to_date("ts").alias("day"), "role")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double")
                 .alias("active_users")))


APPROX_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(ts AS DATE) AS day, role, count(DISTINCT user_id)::DOUBLE AS active_users
FROM requests WHERE user_id IS NOT NULL AND role IS NOT NULL GROUP BY 1, 2
"""


def approx_route_searchers(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct searching customers per directed route."""
    searches = _distinct_searches(requests).filter(F.col("user_id").isNotNull())
    return (searches.groupBy("departure_city_id", "arrival_city_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("searchers")))


def top_search_routes(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most searched directed routes."""
    counts = (_distinct_searches(requests)
              .groupBy("departure_city_id", "arrival_city_id")
              .agg(F.count(F.lit(1)).alias("searches")))
    order = [F.col("searches").desc(), F.col("departure_city_id").asc(),
             F.col("arrival_city_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "departure_city_id", "arrival_city_id", "searches")


TOP_SEARCH_ROUTES_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, payload FROM requests WHERE kind = 'search'),
p AS (SELECT seq, user_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
s AS (
  SELECT seq, user_id,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.departure_city_id'), '-?[0-9]+')
      THEN try_cast(json_extract_string(j, '$.departure_city_id') AS BIGINT) END AS dep,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.arrival_city_id'), '-?[0-9]+')
      THEN try_cast(json_extract_string(j, '$.arrival_city_id') AS BIGINT) END AS arr
  FROM p WHERE j IS NOT NULL),
c AS (SELECT dep, arr, count(*) AS searches FROM s WHERE dep IS NOT NULL AND arr IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, dep, arr) AS INTEGER) AS rank,
  dep AS departure_city_id, arr AS arrival_city_id, searches
FROM c ORDER BY rank LIMIT 20
"""


APPROX_ROUTE_SEARCHERS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, payload FROM requests WHERE kind = 'search'),
p AS (SELECT seq, user_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
s AS (
  SELECT seq, user_id,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.departure_city_id'), '-?[0-9]+')
      THEN try_cast(json_extract_string(j, '$.departure_city_id') AS BIGINT) END AS dep,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.arrival_city_id'), '-?[0-9]+')
      THEN try_cast(json_extract_string(j, '$.arrival_city_id') AS BIGINT) END AS arr
  FROM p WHERE j IS NOT NULL)
SELECT dep AS departure_city_id, arr AS arrival_city_id,
  count(DISTINCT user_id)::DOUBLE AS searchers
FROM s WHERE dep IS NOT NULL AND arr IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
"""


def hourly_request_load(requests: DataFrame) -> DataFrame:
    """Requests per hour and kind, distinct accounts, and the share of the
    busiest account. Counted per (hour, kind, account) first, so the busiest
    account is combined map-side."""
    distinct = dedupe(requests).select(
        F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"), "kind", "user_id")
    per_user = distinct.groupBy("hour", "kind", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_hour = per_user.groupBy("hour", "kind").agg(
        F.sum("n").cast("long").alias("requests"),
        F.count("user_id").alias("accounts"),
        F.max(F.when(F.col("user_id").isNotNull(), F.col("n"))).alias("_top"))
    return per_hour.select(
        "hour", "kind", "requests", "accounts",
        F.coalesce(F.col("_top") / F.col("requests"), F.lit(0.0)).cast("double")
        .alias("top_share"))


HOURLY_REQUEST_LOAD_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, kind, user_id FROM requests),
u AS (SELECT date_trunc('hour', ts) AS hour, kind, user_id, count(*) AS n FROM d GROUP BY 1, 2, 3)
SELECT hour, kind, CAST(sum(n) AS BIGINT) AS requests, count(user_id) AS accounts,
  coalesce(max(n) FILTER (WHERE user_id IS NOT NULL) / sum(n), 0)::DOUBLE AS top_share
FROM u GROUP BY 1, 2
"""


def trip_revenue_breakdown(snap: Snapshot) -> DataFrame:
    """Per trip with tickets: the departure's revenue statement. Gross,
    discounts and net over live tickets; refunds paid over all tickets."""
    live = F.col("status").isin(*LIVE)
    zero = F.lit(0).cast("decimal(10,2)")

    def money(c):
        return F.sum(c).cast("decimal(20,2)")

    return snap.tickets.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        _count_if(live).alias("live_tickets"),
        F.coalesce(money(F.when(live, F.col("total_price"))), _zero_money()).alias("gross"),
        F.coalesce(money(F.when(live, F.coalesce("discount_amount", zero))), _zero_money())
        .alias("discounts"),
        F.coalesce(money(F.when(live, F.col("final_price"))), _zero_money()).alias("net"),
        money(F.coalesce("refund_amount", zero)).alias("refunds"))


TRIP_REVENUE_BREAKDOWN_SQL = """
SELECT trip_id, count(*) AS tickets,
  count(*) FILTER (WHERE status IN ('Active', 'Completed')) AS live_tickets,
  CAST(coalesce(sum(total_price) FILTER (WHERE status IN ('Active', 'Completed')), 0) AS DECIMAL(20,2)) AS gross,
  CAST(coalesce(sum(coalesce(discount_amount, 0)) FILTER (WHERE status IN ('Active', 'Completed')), 0) AS DECIMAL(20,2)) AS discounts,
  CAST(coalesce(sum(final_price) FILTER (WHERE status IN ('Active', 'Completed')), 0) AS DECIMAL(20,2)) AS net,
  CAST(sum(coalesce(refund_amount, 0)) AS DECIMAL(20,2)) AS refunds
FROM tickets GROUP BY 1
"""


def unmet_search_demand(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Per directed route: searches for a future day, how many found at
    least one bookable trip, and the unmet rest - where capacity is missing."""
    searches = search_requests(requests).select(
        "seq", "departure_city_id", "arrival_city_id", "departure_date")
    offered = bookable_trips(snap).select(
        "departure_city_id", "arrival_city_id", "departure_date").distinct()
    answered = searches.join(offered, ["departure_city_id", "arrival_city_id", "departure_date"],
                             "left_semi").select("seq", F.lit(1).alias("_hit"))
    per_route = (searches.join(answered, "seq", "left")
                 .groupBy("departure_city_id", "arrival_city_id")
                 .agg(F.count(F.lit(1)).alias("searches"),
                      F.count("_hit").alias("answered")))
    return per_route.select("departure_city_id", "arrival_city_id", "searches", "answered",
                            (F.col("searches") - F.col("answered")).alias("unmet"))


UNMET_SEARCH_DEMAND_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, payload FROM requests WHERE kind = 'search'),
p AS (SELECT seq, ts, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
s AS (
  SELECT seq,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.departure_city_id'), '-?[0-9]+')
      THEN try_cast(json_extract_string(j, '$.departure_city_id') AS BIGINT) END AS dep,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.arrival_city_id'), '-?[0-9]+')
      THEN try_cast(json_extract_string(j, '$.arrival_city_id') AS BIGINT) END AS arr,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.departure_date'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN try_cast(try_strptime(json_extract_string(j, '$.departure_date'), '%Y-%m-%d') AS DATE) END AS d,
    CAST(ts AS DATE) AS ts_day
  FROM p WHERE j IS NOT NULL),
v AS (SELECT * FROM s WHERE dep IS NOT NULL AND arr IS NOT NULL AND d IS NOT NULL AND d >= ts_day),
b AS (
  SELECT DISTINCT t.departure_city_id, t.arrival_city_id, t.departure_date FROM trips t
  JOIN buses bu ON t.bus_id = bu.bus_id JOIN companies c ON bu.company_id = c.company_id
  WHERE t.status = 'Active' AND t.available_seats > 0 AND c.is_active)
SELECT dep AS departure_city_id, arr AS arrival_city_id, count(*) AS searches,
  count(b.departure_date) AS answered, count(*) - count(b.departure_date) AS unmet
FROM v LEFT JOIN b ON b.departure_city_id = v.dep AND b.arrival_city_id = v.arr AND b.departure_date = v.d
GROUP BY 1, 2
"""
