import math

import pytest

from farebox import jobs
from farebox.operators import reports
from tests.compare import assert_same, duck

EXACT = [
    ("dashboard_stats", reports.DASHBOARD_STATS_SQL),
    ("dashboard_stats_by_company", reports.DASHBOARD_STATS_BY_COMPANY_SQL),
    ("popular_routes", reports.POPULAR_ROUTES_SQL),
    ("monthly_revenue", reports.MONTHLY_REVENUE_SQL),
    ("company_performance", reports.COMPANY_PERFORMANCE_SQL),
    ("route_monthly_revenue", reports.ROUTE_MONTHLY_REVENUE_SQL),
    ("trip_load_factors", reports.TRIP_LOAD_FACTORS_SQL),
    ("company_cancellation_rates", reports.COMPANY_CANCELLATION_RATES_SQL),
    ("coupon_usage_summary", reports.COUPON_USAGE_SUMMARY_SQL),
    ("user_spend_summary", reports.USER_SPEND_SUMMARY_SQL),
    ("daily_ledger_totals", reports.DAILY_LEDGER_TOTALS_SQL),
    ("wallet_balance_history", reports.WALLET_BALANCE_HISTORY_SQL),
    ("top_search_routes", reports.TOP_SEARCH_ROUTES_SQL),
    ("hourly_request_load", reports.HOURLY_REQUEST_LOAD_SQL),
    ("trip_revenue_breakdown", reports.TRIP_REVENUE_BREAKDOWN_SQL),
    ("unmet_search_demand", reports.UNMET_SEARCH_DEMAND_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[c[0] for c in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, path), sql, path)


APPROX = [
    ("approx_daily_active_users", reports.APPROX_DAILY_ACTIVE_USERS_SQL, 2, 0.03),
    ("approx_route_searchers", reports.APPROX_ROUTE_SEARCHERS_SQL, 2, 0.05),
]


@pytest.mark.parametrize("name,sql,keys,bound", APPROX, ids=[c[0] for c in APPROX])
def test_approx_within_bound(spark, sf01, name, sql, keys, bound):
    exact = {tuple(r[:keys]): r[keys] for r in duck(sf01).execute(sql).fetchall()}
    got = {tuple(r[:keys]): r[keys] for r in getattr(jobs, name)(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= bound * v, (k, got[k], v)


def test_fare_quantiles_rank_bound(spark, sf01):
    con = duck(sf01)
    fares = {}
    for dep, arr, price in con.execute(
            "SELECT tr.departure_city_id, tr.arrival_city_id, t.final_price FROM tickets t "
            "JOIN trips tr ON t.trip_id = tr.trip_id "
            "WHERE t.status IN ('Active', 'Completed')").fetchall():
        fares.setdefault((dep, arr), []).append(price)
    got = jobs.fare_quantiles_by_route(spark, sf01).collect()
    assert {(r[0], r[1]) for r in got} == set(fares)
    for dep, arr, n, p50, p90 in got:
        values = sorted(fares[(dep, arr)])
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (dep, arr, q, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
