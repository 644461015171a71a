import pytest

from farebox import jobs
from farebox.operators import listings
from tests.compare import assert_same

CASES = [
    ("search_all_routes", listings.SEARCH_ALL_ROUTES_SQL),
    ("search_trips", listings.SEARCH_TRIPS_SQL),
    ("trip_catalog", listings.TRIP_CATALOG_SQL),
    ("next_departures", listings.NEXT_DEPARTURES_SQL),
    ("route_fare_summary", listings.ROUTE_FARE_SUMMARY_SQL),
    ("seat_map", listings.SEAT_MAP_SQL),
    ("ticket_history", listings.TICKET_HISTORY_SQL),
    ("ticket_details", listings.TICKET_DETAILS_SQL),
    ("user_coupon_list", listings.USER_COUPON_LIST_SQL),
    ("payment_history", listings.PAYMENT_HISTORY_SQL),
    ("user_profiles", listings.USER_PROFILES_SQL),
    ("credit_balances", listings.CREDIT_BALANCES_SQL),
    ("company_trips", listings.COMPANY_TRIPS_SQL),
    ("company_buses", listings.COMPANY_BUSES_SQL),
    ("list_cities", listings.LIST_CITIES_SQL),
    ("list_companies", listings.LIST_COMPANIES_SQL),
    ("list_users", listings.LIST_USERS_SQL),
    ("list_coupons", listings.LIST_COUPONS_SQL),
    ("generate_seats", listings.GENERATE_SEATS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, path), sql, path)
