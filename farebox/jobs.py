"""Runnable jobs: each takes a Spark session and the folder holding a
snapshot's tables (one Parquet file or folder per table, plus the request
log) and returns the job's result as a DataFrame.

Parameters that a job needs beyond the tables, such as the snapshot time
from which searches and dashboards look ahead, default to the values of the
published snapshot and can be passed explicitly by callers of the operators.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import bookings, listings, master_data, planning, quality, reports, settlement, upkeep
from farebox.session import checkpoint_root, new_work_dir
from farebox.sources import publish, sinks
from farebox.sources import requests as requests_source
from farebox.sources.tables import Snapshot
from farebox.streaming import streams

# The published snapshot was taken at midnight local time on this day.
SNAPSHOT_TIME = dt.datetime(2025, 9, 15, 0, 0, 0)
SNAPSHOT_DAY = SNAPSHOT_TIME.date()
# The last month end before it, and a time whose coming trips have departed since,
# so that forecasts made for it can be compared with what was sold.
LAST_MONTH_END = dt.date(2025, 8, 31)
FORECAST_TIME = dt.datetime(2025, 8, 15, 0, 0, 0)


def _snap(spark: SparkSession, path: str) -> Snapshot:
    return Snapshot.open(spark, path)


def search_all_routes(spark: SparkSession, path: str) -> DataFrame:
    return listings.search_all_routes(_snap(spark, path), SNAPSHOT_DAY)


def search_trips(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    return listings.search_trips(snap, snap.requests)


def trip_catalog(spark: SparkSession, path: str) -> DataFrame:
    return listings.trip_catalog(_snap(spark, path))


def next_departures(spark: SparkSession, path: str) -> DataFrame:
    return listings.next_departures(_snap(spark, path), SNAPSHOT_TIME, k=5)


def route_fare_summary(spark: SparkSession, path: str) -> DataFrame:
    return listings.route_fare_summary(_snap(spark, path), SNAPSHOT_DAY)


def seat_map(spark: SparkSession, path: str) -> DataFrame:
    return listings.seat_map(_snap(spark, path))


def ticket_history(spark: SparkSession, path: str) -> DataFrame:
    return listings.ticket_history(_snap(spark, path))


def ticket_details(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    return listings.ticket_details(snap, snap.requests)


def user_coupon_list(spark: SparkSession, path: str) -> DataFrame:
    return listings.user_coupon_list(_snap(spark, path))


def payment_history(spark: SparkSession, path: str) -> DataFrame:
    return listings.payment_history(_snap(spark, path))


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return listings.user_profiles(_snap(spark, path))


def credit_balances(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    return listings.credit_balances(snap, snap.requests)


def company_trips(spark: SparkSession, path: str) -> DataFrame:
    return listings.company_trips(_snap(spark, path))


def company_buses(spark: SparkSession, path: str) -> DataFrame:
    return listings.company_buses(_snap(spark, path))


def list_cities(spark: SparkSession, path: str) -> DataFrame:
    return listings.list_cities(_snap(spark, path))


def list_companies(spark: SparkSession, path: str) -> DataFrame:
    return listings.list_companies(_snap(spark, path))


def list_users(spark: SparkSession, path: str) -> DataFrame:
    return listings.list_users(_snap(spark, path))


def list_coupons(spark: SparkSession, path: str) -> DataFrame:
    return listings.list_coupons(_snap(spark, path))


def generate_seats(spark: SparkSession, path: str) -> DataFrame:
    return listings.generate_seats(_snap(spark, path).buses)


def dashboard_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.dashboard_stats(_snap(spark, path), SNAPSHOT_DAY)


def dashboard_stats_by_company(spark: SparkSession, path: str) -> DataFrame:
    return reports.dashboard_stats_by_company(_snap(spark, path), SNAPSHOT_DAY)


def popular_routes(spark: SparkSession, path: str) -> DataFrame:
    return reports.popular_routes(_snap(spark, path))


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_revenue(_snap(spark, path))


def company_performance(spark: SparkSession, path: str) -> DataFrame:
    return reports.company_performance(_snap(spark, path))


def route_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.route_monthly_revenue(_snap(spark, path))


def trip_load_factors(spark: SparkSession, path: str) -> DataFrame:
    return reports.trip_load_factors(_snap(spark, path))


def company_cancellation_rates(spark: SparkSession, path: str) -> DataFrame:
    return reports.company_cancellation_rates(_snap(spark, path))


def coupon_usage_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.coupon_usage_summary(_snap(spark, path))


def user_spend_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.user_spend_summary(_snap(spark, path))


def daily_ledger_totals(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_ledger_totals(_snap(spark, path))


def wallet_balance_history(spark: SparkSession, path: str) -> DataFrame:
    return reports.wallet_balance_history(_snap(spark, path))


def fare_quantiles_by_route(spark: SparkSession, path: str) -> DataFrame:
    return reports.fare_quantiles_by_route(_snap(spark, path))


def approx_daily_active_users(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_daily_active_users(_snap(spark, path).requests)


def approx_route_searchers(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_route_searchers(_snap(spark, path).requests)


def top_search_routes(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_search_routes(_snap(spark, path).requests, k=20)


def hourly_request_load(spark: SparkSession, path: str) -> DataFrame:
    return reports.hourly_request_load(_snap(spark, path).requests)


def audit_checks(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_checks(_snap(spark, path))


def audit_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_foreign_keys(_snap(spark, path))


def audit_unique_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_unique_keys(_snap(spark, path))


def audit_constraints(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_constraints(_snap(spark, path))


def audit_contacts(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_contacts(_snap(spark, path).users)


def find_duplicate_accounts(spark: SparkSession, path: str) -> DataFrame:
    return quality.find_duplicate_accounts(_snap(spark, path).users)


def reconcile_seats(spark: SparkSession, path: str) -> DataFrame:
    return quality.reconcile_seats(_snap(spark, path))


def reconcile_wallets(spark: SparkSession, path: str) -> DataFrame:
    return quality.reconcile_wallets(_snap(spark, path))


def reconcile_coupons(spark: SparkSession, path: str) -> DataFrame:
    return quality.reconcile_coupons(_snap(spark, path))


def reconcile_user_coupons(spark: SparkSession, path: str) -> DataFrame:
    return quality.reconcile_user_coupons(_snap(spark, path))


def audit_request_log(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_request_log(_snap(spark, path).requests)


def audit_inactive_references(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_inactive_references(_snap(spark, path), SNAPSHOT_DAY)


def scope_rows(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    return quality.scope_rows(snap, snap.requests)


def _publish_batch(spark: SparkSession, snap: Snapshot, name: str,
                   tables: dict[str, DataFrame], outcomes: DataFrame,
                   added: dict[str, DataFrame] | None = None,
                   changed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the new snapshot and the outcomes to a new folder and return
    the outcomes as written. ``tables`` are written whole; of the others only
    ``added`` and ``changed`` rows."""
    folder = new_work_dir(spark, name)
    sinks.write_snapshot(spark, tables, folder, extra={"_outcomes": outcomes}, base=snap,
                         added=added, changed=changed)
    return spark.read.parquet(f"{folder}/_outcomes")


def quote_fares(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    return bookings.quote_fares(snap, snap.requests)


def assign_passengers(spark: SparkSession, path: str) -> DataFrame:
    return bookings.assign_passengers(_snap(spark, path).requests)


def screen_purchases(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    return bookings.screen_purchases(snap, snap.requests)


def validate_coupons(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    return bookings.validate_coupons(snap, snap.requests)


def _purchases(spark: SparkSession, path: str, resell: bool, name: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = bookings.apply_purchases(snap, snap.requests, resell=resell)
    tables = {"trips": res.trips, "users": res.users, "coupons": res.coupons,
              "user_coupons": res.user_coupons}
    return _publish_batch(spark, snap, name, tables, res.outcomes, res.added)


def apply_purchases(spark: SparkSession, path: str) -> DataFrame:
    return _purchases(spark, path, False, "apply_purchases")


def apply_purchases_resell(spark: SparkSession, path: str) -> DataFrame:
    return _purchases(spark, path, True, "apply_purchases_resell")


def _cancellations(spark: SparkSession, path: str, cutoff: float | None, name: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = bookings.apply_cancellations(snap, snap.requests, cutoff_hours=cutoff)
    return _publish_batch(spark, snap, name, {"trips": res.trips, "users": res.users},
                          res.outcomes, res.added, res.changed)


def apply_cancellations(spark: SparkSession, path: str) -> DataFrame:
    return _cancellations(spark, path, None, "apply_cancellations")


def apply_cancellations_cutoff(spark: SparkSession, path: str) -> DataFrame:
    return _cancellations(spark, path, 1.0, "apply_cancellations_cutoff")


def apply_topups(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = bookings.apply_topups(snap, snap.requests)
    return _publish_batch(spark, snap, "apply_topups", {"users": res.users}, res.outcomes, res.added)


def register_users(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = master_data.register_users(snap, snap.requests)
    return _publish_batch(spark, snap, "register_users", {"users": res.users}, res.outcomes)


def update_profiles(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = master_data.update_profiles(snap, snap.requests)
    folder = new_work_dir(spark, "update_profiles")
    sinks.write_snapshot(spark, {"users": res.users}, folder, base=snap,
                         extra={"_outcomes": res.outcomes, "_profiles": res.profiles})
    return spark.read.parquet(f"{folder}/_profiles")


def create_coupons(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = master_data.create_coupons(snap, snap.requests)
    return _publish_batch(spark, snap, "create_coupons", {"coupons": res.coupons}, res.outcomes)


def create_trips(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = master_data.create_trips(snap, snap.requests)
    return _publish_batch(spark, snap, "create_trips", {"trips": res.trips}, res.outcomes)


def resolve_logins(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = master_data.resolve_logins(snap, snap.requests)
    return _publish_batch(spark, snap, "resolve_logins",
                          {"users": res.users, "companies": res.companies}, res.outcomes)


def cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = master_data.cascade_delete(snap)
    return _publish_batch(spark, snap, "cascade_delete",
                          {"companies": res.companies, "buses": res.buses, "seats": res.seats},
                          res.outcomes)


def load_snapshot(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    return publish.load_snapshot(spark, path, new_work_dir(spark, "load_snapshot"))


def write_snapshot(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    return publish.write_partitioned_snapshot(spark, _snap(spark, path),
                                              new_work_dir(spark, "write_snapshot"))


def export_json(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    return publish.export_json(spark, _snap(spark, path), new_work_dir(spark, "export_json"))


def export_timetable(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    return publish.export_timetable(spark, _snap(spark, path),
                                    new_work_dir(spark, "export_timetable"))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    parsed = requests_source.parse_requests(requests_source.dedupe(_snap(spark, path).requests))
    written = requests_source.write_requests(parsed, new_work_dir(spark, "read_requests"))
    return requests_source.read_back_summary(spark, written)


def _settled(spark: SparkSession, snap: Snapshot, name: str) -> tuple[str, settlement.SettleResult]:
    """Settle the whole request log of ``snap`` and write the snapshot it leaves."""
    checkpoint_root(spark)
    res = settlement.settle_request_log(snap, snap.requests)
    folder = new_work_dir(spark, name)
    sinks.write_snapshot(spark, res.rewritten(), folder, base=snap,
                         extra={"_outcomes": res.outcomes, "_quarantine": res.quarantine},
                         added=res.added, changed=res.changed)
    return folder, res


def settle_request_log(spark: SparkSession, path: str) -> DataFrame:
    folder, _ = _settled(spark, _snap(spark, path), "settle_request_log")
    return spark.read.parquet(f"{folder}/_outcomes")


def settlement_changes(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    folder, res = _settled(spark, snap, "settlement_changes")
    return settlement.settlement_changes(snap, _snap(spark, folder), res)


def booking_funnel(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    folder, _ = _settled(spark, snap, "booking_funnel")
    purchases = planning.funnel_purchases(snap.requests, _snap(spark, folder).trips,
                                          spark.read.parquet(f"{folder}/_outcomes"))
    return planning.booking_funnel(planning.funnel_searches(snap.requests), purchases)


def _stream_job(spark: SparkSession, path: str, name: str, fn) -> DataFrame:
    checkpoint_root(spark)
    return fn(spark, path, new_work_dir(spark, name))


def stream_balances(spark: SparkSession, path: str) -> DataFrame:
    return _stream_job(spark, path, "stream_balances", streams.stream_balances)


def stream_availability(spark: SparkSession, path: str) -> DataFrame:
    return _stream_job(spark, path, "stream_availability", streams.stream_availability)


def stream_route_demand(spark: SparkSession, path: str) -> DataFrame:
    return _stream_job(spark, path, "stream_route_demand", streams.stream_route_demand)


def stream_topup_totals(spark: SparkSession, path: str) -> DataFrame:
    return _stream_job(spark, path, "stream_topup_totals", streams.stream_topup_totals)


def stream_request_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _stream_job(spark, path, "stream_request_quarantine", streams.stream_request_quarantine)


def stream_bookings(spark: SparkSession, path: str) -> DataFrame:
    return _stream_job(spark, path, "stream_bookings", streams.stream_bookings)


def trip_revenue_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return reports.trip_revenue_breakdown(_snap(spark, path))


def unmet_search_demand(spark: SparkSession, path: str) -> DataFrame:
    snap = _snap(spark, path)
    return reports.unmet_search_demand(snap, snap.requests)


def connect_routes(spark: SparkSession, path: str) -> DataFrame:
    return planning.connect_routes(_snap(spark, path), SNAPSHOT_TIME)


def audit_bus_schedules(spark: SparkSession, path: str) -> DataFrame:
    return planning.audit_bus_schedules(_snap(spark, path).trips)


def booking_curves(spark: SparkSession, path: str) -> DataFrame:
    return planning.booking_curves(_snap(spark, path), SNAPSHOT_DAY)


def forecast_trip_sales(spark: SparkSession, path: str) -> DataFrame:
    return planning.forecast_trip_sales(_snap(spark, path), FORECAST_TIME)


def deferred_revenue(spark: SparkSession, path: str) -> DataFrame:
    return planning.deferred_revenue(_snap(spark, path), LAST_MONTH_END)


def repair_counters(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = upkeep.repair_counters(snap)
    return _publish_batch(spark, snap, "repair_counters", res.tables, res.report)


def merge_duplicate_accounts(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = upkeep.merge_duplicate_accounts(snap)
    return _publish_batch(spark, snap, "merge_duplicate_accounts", res.tables, res.report, changed=res.changed)


def refund_cancelled_trips(spark: SparkSession, path: str) -> DataFrame:
    checkpoint_root(spark)
    snap = _snap(spark, path)
    res = upkeep.refund_cancelled_trips(snap, SNAPSHOT_TIME)
    return _publish_batch(spark, snap, "refund_cancelled_trips", {"trips": res.trips, "users": res.users},
                          res.outcomes, res.added, res.changed)


def pseudonymise_snapshot(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Pass the same ``key`` to get the same replacements again; by default a run
    has a key of its own, which is not kept."""
    tables = upkeep.pseudonymise_snapshot(_snap(spark, path), key or secrets.token_hex(32))
    folder = new_work_dir(spark, "pseudonymise_snapshot")
    sinks.write_snapshot(spark, tables, folder)
    return upkeep.replaced_values(_snap(spark, folder))
