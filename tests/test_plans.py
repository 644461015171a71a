"""Physical-plan checks: jobs stay in JVM expressions, read only the
columns they need, push their filters into the Parquet scan and never run
a window over a whole fact table in one partition."""

from threading import Barrier

import pytest

from farebox import jobs
from farebox.session import together

READ_ONLY_JOBS = [
    "search_all_routes", "search_trips", "trip_catalog", "next_departures", "seat_map",
    "ticket_history", "ticket_details", "dashboard_stats", "dashboard_stats_by_company",
    "company_performance", "route_monthly_revenue", "wallet_balance_history",
    "reconcile_wallets", "audit_request_log", "hourly_request_load", "screen_purchases",
    "quote_fares", "validate_coupons", "audit_constraints", "scope_rows",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text, marker


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_single_partition_window(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line and "partitionspec=[]" in line.replace(" ", "").lower():
            pytest.fail(f"unpartitioned window: {line}")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.search_all_routes(spark, sf001)
    text = plan_text(df)
    trip_scans = [l for l in text.splitlines() if "FileScan parquet" in l and "trips" in l]
    assert trip_scans, text
    scan = trip_scans[0]
    assert "PushedFilters" in scan and "status" in scan.split("PushedFilters")[1]
    assert "departure_date" in scan.split("PushedFilters")[1]
    read_schema = scan.split("ReadSchema:")[1]
    assert "created_at" not in read_schema and "arrival_time" not in read_schema


def test_independent_steps_run_at_the_same_time(spark):
    """Each step waits for the other one, so they end only when both run at once."""
    meet = Barrier(2, timeout=60)

    def step(rows):
        meet.wait()
        return spark.range(rows).count()

    assert together(spark, lambda: step(3), lambda: step(5)) == [3, 5]
