"""Search and listing jobs: timetable search, trip catalog, seat maps,
booking histories and the administrator lists.

Each job answers for every key at once (every search, trip, ticket or user)
instead of one request at a time. Dimension tables (cities, companies) are
small and fixed in size; Spark's size-checked broadcast and adaptive
execution choose the join algorithm for everything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.expressions import (
    departure_ts, is_true, money_text)
from farebox.plans.ranking import top_k_per_group
from farebox.sources.requests import dedupe, parse_requests
from farebox.sources.tables import Snapshot

AMENITIES = ("has_wifi", "has_tv", "has_refreshments", "has_power_outlet",
             "has_entertainment")
LIVE = ("Active", "Completed")


def _city_names(snap: Snapshot):
    dep = snap.cities.select(F.col("city_id").alias("departure_city_id"),
                             F.col("city_name").alias("departure_city"))
    arr = snap.cities.select(F.col("city_id").alias("arrival_city_id"),
                             F.col("city_name").alias("arrival_city"))
    return dep, arr


def trip_catalog(snap: Snapshot) -> DataFrame:
    """Every trip with its bus, the bus's company and both city names."""
    dep, arr = _city_names(snap)
    buses = snap.buses.select("bus_id", "company_id", "total_seats", *AMENITIES)
    companies = snap.companies.select(
        "company_id", "company_name", F.col("rating").alias("company_rating"))
    return (snap.trips
            .join(buses, "bus_id")
            .join(companies, "company_id")
            .join(dep, "departure_city_id")
            .join(arr, "arrival_city_id")
            .select("trip_id", "trip_code", "company_id", "company_name",
                    "company_rating", "departure_city", "arrival_city",
                    "departure_date", "departure_time", "arrival_time",
                    "duration_minutes", "price", "available_seats",
                    "total_seats", *[is_true(a).alias(a) for a in AMENITIES],
                    "status"))


TRIP_CATALOG_SQL = """
SELECT t.trip_id, t.trip_code, b.company_id, c.company_name,
       c.rating AS company_rating, dc.city_name AS departure_city,
       ac.city_name AS arrival_city, t.departure_date, t.departure_time,
       t.arrival_time, t.duration_minutes, t.price, t.available_seats,
       b.total_seats,
       coalesce(b.has_wifi, false) AS has_wifi, coalesce(b.has_tv, false) AS has_tv,
       coalesce(b.has_refreshments, false) AS has_refreshments,
       coalesce(b.has_power_outlet, false) AS has_power_outlet,
       coalesce(b.has_entertainment, false) AS has_entertainment, t.status
FROM trips t JOIN buses b ON t.bus_id = b.bus_id
JOIN companies c ON b.company_id = c.company_id
JOIN cities dc ON t.departure_city_id = dc.city_id
JOIN cities ac ON t.arrival_city_id = ac.city_id
"""


def bookable_trips(snap: Snapshot, since: dt.date | None = None) -> DataFrame:
    """Trips a search offers: Active, seats left, carrier active; with the
    carrier's name.

    Bus and city activity are not checked, as in the booking application.
    """
    active_companies = snap.companies.filter(is_true("is_active")).select(
        "company_id", "company_name")
    buses = snap.buses.select("bus_id", "company_id")
    return ((snap.trips if since is None else snap.since("trips", since))
            .filter((F.col("status") == "Active") & (F.col("available_seats") > 0))
            .join(buses, "bus_id")
            .join(active_companies, "company_id"))


def search_all_routes(snap: Snapshot, as_of: dt.date) -> DataFrame:
    """One search per route and date from ``as_of`` on: all bookable trips,
    ranked by departure time within each route and day."""
    trips = bookable_trips(snap, since=as_of)
    w = (Window.partitionBy("departure_city_id", "arrival_city_id", "departure_date")
         .orderBy("departure_time", "trip_id"))
    return trips.select(
        "departure_city_id", "arrival_city_id", "departure_date",
        F.row_number().over(w).alias("rank"), "trip_id", "price",
        "departure_time", "available_seats")


SEARCH_ALL_ROUTES_SQL = """
WITH b AS (
  SELECT t.* FROM trips t JOIN buses bu ON t.bus_id = bu.bus_id
  JOIN companies c ON bu.company_id = c.company_id
  WHERE t.status = 'Active' AND t.available_seats > 0 AND c.is_active
    AND t.departure_date >= DATE '2025-09-15')
SELECT departure_city_id, arrival_city_id, departure_date,
       CAST(row_number() OVER (PARTITION BY departure_city_id, arrival_city_id,
            departure_date ORDER BY departure_time, trip_id) AS INTEGER) AS rank,
       trip_id, price, departure_time, available_seats
FROM b
"""


def search_requests(requests: DataFrame) -> DataFrame:
    """Readable searches for a day no earlier than the request's own day."""
    parsed = parse_requests(dedupe(requests.filter(F.col("kind") == "search")), kinds=("search",))
    return (parsed
            .filter(F.col("departure_city_id").isNotNull()
                    & F.col("arrival_city_id").isNotNull()
                    & F.col("departure_date").isNotNull()
                    & (F.col("departure_date") >= F.to_date("ts")))
            .select("seq", "departure_city_id", "arrival_city_id",
                    "departure_date",
                    F.lower(F.col("sort_by")).alias("sort_by"),
                    (F.upper(F.col("sort_order")) == "DESC").alias("descending")))


def search_trips(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Answer every search request with its bookable trips, ranked by the
    requested sort (departure time, price or duration; ascending or
    descending), ties broken by trip id."""
    searches = search_requests(requests)
    trips = bookable_trips(snap).select(
        "trip_id", "trip_code", "company_name", "price", "departure_time",
        "duration_minutes", "available_seats", "departure_city_id",
        "arrival_city_id", "departure_date")
    matched = searches.join(
        trips, ["departure_city_id", "arrival_city_id", "departure_date"])
    by_price = F.col("sort_by") == "price"
    by_duration = F.col("sort_by") == "duration"
    by_time = ~by_price & ~by_duration | F.col("sort_by").isNull()
    desc = F.coalesce(F.col("descending"), F.lit(False))
    keys = [
        F.when(by_price & ~desc, F.col("price")).asc_nulls_last(),
        F.when(by_price & desc, F.col("price")).desc_nulls_last(),
        F.when(by_duration & ~desc, F.col("duration_minutes")).asc_nulls_last(),
        F.when(by_duration & desc, F.col("duration_minutes")).desc_nulls_last(),
        F.when(by_time & ~desc, F.col("departure_time")).asc_nulls_last(),
        F.when(by_time & desc, F.col("departure_time")).desc_nulls_last(),
        F.col("trip_id").asc(),
    ]
    # Ranked by search alone: all searches for a popular route and day would
    # otherwise stay in the task that joined them.
    w = Window.partitionBy("seq").orderBy(*keys)
    return matched.select(
        "seq", F.row_number().over(w).alias("rank"), "trip_id", "trip_code",
        "company_name", "price", "departure_time", "duration_minutes",
        "available_seats")


SEARCH_TRIPS_SQL = """
WITH r AS (
  SELECT DISTINCT seq, ts, payload FROM requests WHERE kind = 'search'),
p AS (
  SELECT seq, ts,
    CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
s AS (
  SELECT seq,
    try_cast(json_extract_string(j, '$.departure_city_id') AS BIGINT) AS dep,
    try_cast(json_extract_string(j, '$.arrival_city_id') AS BIGINT) AS arr,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.departure_date'),
              '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_cast(try_strptime(json_extract_string(j, '$.departure_date'), '%Y-%m-%d') AS DATE) END AS d,
    lower(json_extract_string(j, '$.sort_by')) AS sort_by,
    coalesce(upper(json_extract_string(j, '$.sort_order')) = 'DESC', false) AS descending,
    CAST(ts AS DATE) AS ts_day
  FROM p WHERE j IS NOT NULL),
b AS (
  SELECT t.*, c.company_name FROM trips t JOIN buses bu ON t.bus_id = bu.bus_id
  JOIN companies c ON bu.company_id = c.company_id
  WHERE t.status = 'Active' AND t.available_seats > 0 AND c.is_active)
SELECT s.seq,
  CAST(row_number() OVER (PARTITION BY s.seq ORDER BY
    CASE WHEN sort_by = 'price' AND NOT descending THEN b.price END ASC NULLS LAST,
    CASE WHEN sort_by = 'price' AND descending THEN b.price END DESC NULLS LAST,
    CASE WHEN sort_by = 'duration' AND NOT descending THEN b.duration_minutes END ASC NULLS LAST,
    CASE WHEN sort_by = 'duration' AND descending THEN b.duration_minutes END DESC NULLS LAST,
    CASE WHEN coalesce(sort_by NOT IN ('price', 'duration'), true) AND NOT descending THEN b.departure_time END ASC NULLS LAST,
    CASE WHEN coalesce(sort_by NOT IN ('price', 'duration'), true) AND descending THEN b.departure_time END DESC NULLS LAST,
    b.trip_id) AS INTEGER) AS rank,
  b.trip_id, b.trip_code, b.company_name, b.price, b.departure_time,
  b.duration_minutes, b.available_seats
FROM s JOIN b ON s.dep = b.departure_city_id AND s.arr = b.arrival_city_id
  AND s.d = b.departure_date
WHERE s.dep IS NOT NULL AND s.arr IS NOT NULL AND s.d IS NOT NULL AND s.d >= s.ts_day
"""


def next_departures(snap: Snapshot, as_of: dt.datetime, k: int = 5) -> DataFrame:
    """The next ``k`` bookable departures of every directed route."""
    # The day is what reaches the scan; the time of day is computed.
    trips = bookable_trips(snap, since=as_of.date()).filter(
        departure_ts("departure_date", "departure_time") >= F.lit(as_of))
    ranked = top_k_per_group(
        trips.select("departure_city_id", "arrival_city_id", "trip_id",
                     "departure_date", "departure_time", "price"),
        ["departure_city_id", "arrival_city_id"],
        [F.col("departure_date"), F.col("departure_time"), F.col("trip_id")],
        k, unique_col="trip_id")
    return ranked.select("departure_city_id", "arrival_city_id", "rank",
                         "trip_id", "departure_date", "departure_time", "price")


NEXT_DEPARTURES_SQL = """
WITH b AS (
  SELECT t.* FROM trips t JOIN buses bu ON t.bus_id = bu.bus_id
  JOIN companies c ON bu.company_id = c.company_id
  WHERE t.status = 'Active' AND t.available_seats > 0 AND c.is_active
    AND t.departure_date + CAST(t.departure_time AS TIME)
        >= TIMESTAMP '2025-09-15 00:00:00'),
r AS (
  SELECT departure_city_id, arrival_city_id,
    CAST(row_number() OVER (PARTITION BY departure_city_id, arrival_city_id
      ORDER BY departure_date, departure_time, trip_id) AS INTEGER) AS rank,
    trip_id, departure_date, departure_time, price FROM b)
SELECT * FROM r WHERE rank <= 5
"""


def route_fare_summary(snap: Snapshot, as_of: dt.date) -> DataFrame:
    """Bookable supply per route and departure day: trips, fares, free seats."""
    trips = bookable_trips(snap, since=as_of)
    return (trips.groupBy("departure_city_id", "arrival_city_id", "departure_date")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.sum(F.col("available_seats").cast("long")).alias("free_seats")))


ROUTE_FARE_SUMMARY_SQL = """
SELECT t.departure_city_id, t.arrival_city_id, t.departure_date,
  count(*) AS trip_count, min(t.price) AS min_price, max(t.price) AS max_price,
  CAST(sum(t.available_seats) AS BIGINT) AS free_seats
FROM trips t JOIN buses bu ON t.bus_id = bu.bus_id
JOIN companies c ON bu.company_id = c.company_id
WHERE t.status = 'Active' AND t.available_seats > 0 AND c.is_active
  AND t.departure_date >= DATE '2025-09-15'
GROUP BY 1, 2, 3
"""


def live_ticket_seats(snap: Snapshot) -> DataFrame:
    """Seat rows whose ticket is Active or Completed."""
    live = snap.tickets.filter(F.col("status").isin(*LIVE)).select("ticket_id")
    return snap.ticket_seats.join(live, "ticket_id", "left_semi")


def seat_map(snap: Snapshot) -> DataFrame:
    """Every active seat of every trip's bus, Occupied (with the passenger)
    when a live ticket holds it, else Available."""
    held = (live_ticket_seats(snap)
            .groupBy("trip_id", "seat_id")
            .agg(F.min_by("passenger_name", "ticket_seat_id").alias("passenger_name"),
                 F.lit(True).alias("_held")))
    seats = snap.seats.filter(is_true("is_active")).select(
        "seat_id", "bus_id", "seat_number", "seat_row", "seat_column")
    grid = snap.trips.select("trip_id", "bus_id").join(seats, "bus_id")
    status = F.when(is_true("_held"), F.lit("Occupied")).otherwise(F.lit("Available"))
    return (grid.join(held, ["trip_id", "seat_id"], "left")
            .select("trip_id", "seat_id", "seat_number", "seat_row", "seat_column",
                    status.alias("seat_status"), "passenger_name"))


SEAT_MAP_SQL = """
WITH held AS (
  SELECT ts.trip_id, ts.seat_id, arg_min(ts.passenger_name, ts.ticket_seat_id) AS passenger_name
  FROM ticket_seats ts JOIN tickets t ON ts.ticket_id = t.ticket_id
  WHERE t.status IN ('Active', 'Completed') GROUP BY 1, 2)
SELECT tr.trip_id, s.seat_id, s.seat_number, s.seat_row, s.seat_column,
  CASE WHEN h.trip_id IS NOT NULL THEN 'Occupied' ELSE 'Available' END AS seat_status,
  h.passenger_name
FROM trips tr JOIN seats s ON s.bus_id = tr.bus_id AND s.is_active
LEFT JOIN held h ON h.trip_id = tr.trip_id AND h.seat_id = s.seat_id
"""


def _ticket_seat_lists(snap: Snapshot) -> DataFrame:
    """Per ticket: seat numbers and passenger names, by seat number."""
    seats = snap.seats.select("seat_id", "seat_number")
    rows = snap.ticket_seats.join(seats, "seat_id").select(
        "ticket_id", F.struct("seat_number", "ticket_seat_id",
                              "passenger_name").alias("s"))
    ordered = F.sort_array(F.collect_list("s"))
    return (rows.groupBy("ticket_id").agg(ordered.alias("_seats"))
            .select("ticket_id",
                    F.array_join(F.transform("_seats", lambda s: s["seat_number"].cast("string")), ", ")
                    .alias("seat_numbers"),
                    F.array_join(F.transform("_seats", lambda s: s["passenger_name"]), ", ")
                    .alias("passenger_names")))


def ticket_history(snap: Snapshot) -> DataFrame:
    """Every ticket with route, carrier, paid amount, seats and passengers."""
    dep, arr = _city_names(snap)
    trips = snap.trips.select("trip_id", "bus_id", "departure_city_id",
                              "arrival_city_id", "departure_date", "departure_time")
    buses = snap.buses.select("bus_id", "company_id")
    companies = snap.companies.select("company_id", "company_name")
    return (snap.tickets
            .join(trips, "trip_id").join(buses, "bus_id").join(companies, "company_id")
            .join(dep, "departure_city_id").join(arr, "arrival_city_id")
            .join(_ticket_seat_lists(snap), "ticket_id", "left")
            .select("ticket_id", "user_id", "ticket_code", "company_name",
                    "departure_city", "arrival_city", "departure_date",
                    "departure_time", F.col("final_price").alias("paid_amount"),
                    "status", "purchase_date", "seat_numbers", "passenger_names"))


TICKET_HISTORY_SQL = """
WITH l AS (
  SELECT ts.ticket_id,
    string_agg(CAST(s.seat_number AS VARCHAR), ', ' ORDER BY s.seat_number, ts.ticket_seat_id) AS seat_numbers,
    string_agg(ts.passenger_name, ', ' ORDER BY s.seat_number, ts.ticket_seat_id) AS passenger_names
  FROM ticket_seats ts JOIN seats s ON ts.seat_id = s.seat_id GROUP BY 1)
SELECT t.ticket_id, t.user_id, t.ticket_code, c.company_name,
  dc.city_name AS departure_city, ac.city_name AS arrival_city,
  tr.departure_date, tr.departure_time, t.final_price AS paid_amount, t.status,
  t.purchase_date, l.seat_numbers, l.passenger_names
FROM tickets t JOIN trips tr ON t.trip_id = tr.trip_id
JOIN buses b ON tr.bus_id = b.bus_id JOIN companies c ON b.company_id = c.company_id
JOIN cities dc ON tr.departure_city_id = dc.city_id
JOIN cities ac ON tr.arrival_city_id = ac.city_id
LEFT JOIN l ON l.ticket_id = t.ticket_id
"""


def ticket_details(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Price breakdown of the ticket each cancel request names, where the
    requester owns it."""
    cancels = (parse_requests(dedupe(requests.filter(F.col("kind") == "cancel")), kinds=("cancel",))
               .filter(F.col("ticket_id").isNotNull())
               .select("seq", "ticket_id", F.col("user_id").alias("_req_user")))
    trips = snap.trips.select("trip_id", F.col("price").alias("unit_price"),
                              "departure_date")
    tickets = snap.tickets.select("ticket_id", "ticket_code", "user_id", "trip_id",
                                  "total_price", "discount_amount", "final_price",
                                  "status")
    asked = snap.ticket_seats.join(cancels.select("ticket_id").distinct(), "ticket_id", "left_semi")
    seat_lists = _ticket_seat_lists(snap.replace(ticket_seats=asked)).select("ticket_id", "seat_numbers")
    return (cancels.join(tickets, "ticket_id")
            .filter(F.col("_req_user") == F.col("user_id"))
            .join(trips, "trip_id", "left")
            .join(seat_lists, "ticket_id", "left")
            .select("seq", "ticket_id", "ticket_code", "unit_price", "total_price",
                    "discount_amount", "final_price", "status", "departure_date",
                    "seat_numbers"))


TICKET_DETAILS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, payload FROM requests WHERE kind = 'cancel'),
c AS (
  SELECT seq, user_id,
    CASE WHEN json_valid(payload) THEN
      CASE WHEN regexp_full_match(json_extract_string(payload, '$.ticket_id'), '-?[0-9]+')
           THEN try_cast(json_extract_string(payload, '$.ticket_id') AS BIGINT) END END AS ticket_id
  FROM r),
l AS (
  SELECT ts.ticket_id,
    string_agg(CAST(s.seat_number AS VARCHAR), ', ' ORDER BY s.seat_number, ts.ticket_seat_id) AS seat_numbers
  FROM ticket_seats ts JOIN seats s ON ts.seat_id = s.seat_id GROUP BY 1)
SELECT c.seq, t.ticket_id, t.ticket_code, tr.price AS unit_price, t.total_price,
  t.discount_amount, t.final_price, t.status, tr.departure_date, l.seat_numbers
FROM c JOIN tickets t ON c.ticket_id = t.ticket_id AND c.user_id = t.user_id
LEFT JOIN trips tr ON tr.trip_id = t.trip_id
LEFT JOIN l ON l.ticket_id = t.ticket_id
"""


def user_coupon_list(snap: Snapshot) -> DataFrame:
    """Each user's assigned coupons that are active, used and expired ones
    included."""
    coupons = snap.coupons.filter(is_true("is_active")).select(
        "coupon_id", "coupon_code", "discount_rate", "expiry_date", "description")
    return (snap.user_coupons.join(coupons, "coupon_id")
            .select("user_coupon_id", "user_id", "coupon_id", "coupon_code",
                    "discount_rate", "expiry_date", "description",
                    is_true("is_used").alias("is_used")))


USER_COUPON_LIST_SQL = """
SELECT uc.user_coupon_id, uc.user_id, uc.coupon_id, c.coupon_code, c.discount_rate,
  c.expiry_date, c.description, coalesce(uc.is_used, false) AS is_used
FROM user_coupons uc JOIN coupons c ON uc.coupon_id = c.coupon_id AND c.is_active
"""


def payment_history(snap: Snapshot) -> DataFrame:
    """Every payment of every status and type, amounts as stored."""
    return snap.payments.select("payment_id", "user_id", "amount", "payment_method",
                                "status", "created_at", "payment_type")


PAYMENT_HISTORY_SQL = """
SELECT payment_id, user_id, amount, payment_method, status, created_at, payment_type
FROM payments
"""


def user_profiles(snap: Snapshot) -> DataFrame:
    """Name, contact, balance and role of every active account."""
    return (snap.users.filter(is_true("is_active"))
            .select("user_id", "first_name", "last_name", "email", "phone",
                    F.coalesce("credit_balance", F.lit(0).cast("decimal(10,2)"))
                    .alias("credit_balance"), "role", "created_at"))


USER_PROFILES_SQL = """
SELECT user_id, first_name, last_name, email, phone,
  coalesce(credit_balance, CAST(0 AS DECIMAL(10,2))) AS credit_balance, role, created_at
FROM users WHERE is_active
"""


def credit_balances(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Raw and formatted balance of every customer that sent a request."""
    askers = (requests.filter((F.col("role") == "User") & F.col("user_id").isNotNull())
              .select("user_id").distinct())
    users = snap.users.select("user_id", "credit_balance")
    balance = F.coalesce("credit_balance", F.lit(0).cast("decimal(10,2)"))
    return (askers.join(users, "user_id", "left")
            .select("user_id", balance.alias("balance"),
                    money_text(balance).alias("balance_text")))


CREDIT_BALANCES_SQL = """
WITH a AS (SELECT DISTINCT user_id FROM requests WHERE role = 'User' AND user_id IS NOT NULL),
u AS (SELECT a.user_id, coalesce(u.credit_balance, CAST(0 AS DECIMAL(10,2))) AS balance
      FROM a LEFT JOIN users u ON a.user_id = u.user_id)
SELECT user_id, balance,
  replace(format('{:,}', CAST(round_even(balance, 0) AS BIGINT)), ',', '.') || ' TL' AS balance_text
FROM u
"""


def company_trips(snap: Snapshot) -> DataFrame:
    """Every carrier's trips with plate, cities and sold seats (as stored)."""
    dep, arr = _city_names(snap)
    buses = snap.buses.select("bus_id", "company_id", "plate_number", "total_seats")
    return (snap.trips.join(buses, "bus_id")
            .join(dep, "departure_city_id").join(arr, "arrival_city_id")
            .select("company_id", "trip_id", "trip_code", "departure_city",
                    "arrival_city", "departure_date", "departure_time", "price",
                    "available_seats", "status", "plate_number", "total_seats",
                    (F.col("total_seats") - F.col("available_seats")).alias("sold_seats")))


COMPANY_TRIPS_SQL = """
SELECT b.company_id, t.trip_id, t.trip_code, dc.city_name AS departure_city,
  ac.city_name AS arrival_city, t.departure_date, t.departure_time, t.price,
  t.available_seats, t.status, b.plate_number, b.total_seats,
  b.total_seats - t.available_seats AS sold_seats
FROM trips t JOIN buses b ON t.bus_id = b.bus_id
JOIN cities dc ON t.departure_city_id = dc.city_id
JOIN cities ac ON t.arrival_city_id = ac.city_id
"""


def company_buses(snap: Snapshot) -> DataFrame:
    """Every carrier's active buses with seat counts and amenities."""
    return (snap.buses.filter(is_true("is_active"))
            .select("company_id", "bus_id", "plate_number", "total_seats",
                    *AMENITIES, "is_active"))


COMPANY_BUSES_SQL = """
SELECT company_id, bus_id, plate_number, total_seats, has_wifi, has_tv,
  has_refreshments, has_power_outlet, has_entertainment, is_active
FROM buses WHERE is_active
"""


def list_cities(snap: Snapshot) -> DataFrame:
    """Active cities offered in the search form."""
    return snap.cities.filter(is_true("is_active")).select("city_id", "city_name")


LIST_CITIES_SQL = "SELECT city_id, city_name FROM cities WHERE is_active"


def list_companies(snap: Snapshot) -> DataFrame:
    """All carriers with rating and status, inactive ones included."""
    return snap.companies.select("company_id", "company_name", "email", "phone",
                                 "rating", "total_ratings", "is_active", "created_at")


LIST_COMPANIES_SQL = """
SELECT company_id, company_name, email, phone, rating, total_ratings, is_active, created_at
FROM companies
"""


def list_users(snap: Snapshot) -> DataFrame:
    """Customer accounts (role exactly 'User'), without hash or identity
    number."""
    return (snap.users.filter(F.col("role") == "User")
            .select("user_id", "first_name", "last_name", "email", "phone",
                    "credit_balance", "is_active", "created_at"))


LIST_USERS_SQL = """
SELECT user_id, first_name, last_name, email, phone, credit_balance, is_active, created_at
FROM users WHERE role = 'User'
"""


def list_coupons(snap: Snapshot) -> DataFrame:
    """All coupons with limit and use count."""
    return snap.coupons.select("coupon_id", "coupon_code", "discount_rate",
                               "usage_limit", "times_used", "expiry_date",
                               "is_active", "description", "created_at")


LIST_COUPONS_SQL = """
SELECT coupon_id, coupon_code, discount_rate, usage_limit, times_used, expiry_date,
  is_active, description, created_at
FROM coupons
"""


def generate_seats(buses: DataFrame) -> DataFrame:
    """The 2+2 layout of every bus: seat n sits in row (n-1) div 4 + 1,
    column A-D by (n-1) mod 4."""
    n = F.col("seat_number")
    return (buses.filter(F.col("total_seats") >= 1)
            .select("bus_id", F.explode(F.sequence(F.lit(1), F.col("total_seats")))
                    .alias("seat_number"))
            .select("bus_id", "seat_number",
                    (F.floor((n - 1) / 4) + 1).cast("int").alias("seat_row"),
                    F.element_at(F.array(*[F.lit(c) for c in "ABCD"]),
                                 ((n - 1) % 4 + 1).cast("int")).alias("seat_column")))


GENERATE_SEATS_SQL = """
SELECT bus_id, CAST(n AS INTEGER) AS seat_number,
  CAST((n - 1) // 4 + 1 AS INTEGER) AS seat_row,
  ['A', 'B', 'C', 'D'][((n - 1) % 4) + 1] AS seat_column
FROM (SELECT bus_id, unnest(range(1, total_seats + 1)) AS n FROM buses WHERE total_seats >= 1)
"""
