import pytest

from farebox import jobs
from farebox.operators import quality
from tests.compare import assert_same

CASES = [
    ("audit_checks", quality.AUDIT_CHECKS_SQL),
    ("audit_foreign_keys", quality.AUDIT_FOREIGN_KEYS_SQL),
    ("audit_unique_keys", quality.AUDIT_UNIQUE_KEYS_SQL),
    ("audit_contacts", quality.AUDIT_CONTACTS_SQL),
    ("find_duplicate_accounts", quality.FIND_DUPLICATE_ACCOUNTS_SQL),
    ("reconcile_seats", quality.RECONCILE_SEATS_SQL),
    ("reconcile_wallets", quality.RECONCILE_WALLETS_SQL),
    ("reconcile_coupons", quality.RECONCILE_COUPONS_SQL),
    ("reconcile_user_coupons", quality.RECONCILE_USER_COUPONS_SQL),
    ("audit_request_log", quality.AUDIT_REQUEST_LOG_SQL),
    ("audit_inactive_references", quality.AUDIT_INACTIVE_REFERENCES_SQL),
    ("scope_rows", quality.SCOPE_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, path), sql, path)


def test_audit_constraints_finds_planted_faults(spark, sf001):
    from pyspark.sql import functions as F

    from farebox.sources.tables import Snapshot

    snap = Snapshot.open(spark, sf001)
    # Made-up faulty rows for the test: a trip with equal cities, price 0 and
    # an unknown bus; a repeated trip code; a null plate on a bus.
    bad_trip = (snap.trips.limit(1)
                .withColumn("trip_id", F.lit(10**9).cast("long"))
                .withColumn("arrival_city_id", F.col("departure_city_id"))
                .withColumn("price", F.lit(0).cast("decimal(10,2)"))
                .withColumn("bus_id", F.lit(10**9).cast("long")))
    bad_bus = snap.buses.limit(1).withColumn("bus_id", F.lit(10**9 + 1).cast("long")) \
        .withColumn("plate_number", F.lit(None).cast("string"))
    planted = snap.replace(trips=snap.trips.unionByName(bad_trip),
                           buses=snap.buses.unionByName(bad_bus))
    df = quality.audit_constraints(planted)
    found = {(r["table_name"], r["kind"], r["rule"]) for r in df.collect()}
    assert ("trips", "check", "cities_differ") in found
    assert ("trips", "check", "price_pos") in found
    assert ("trips", "foreign_key", "bus_id") in found
    assert ("trips", "unique", "trip_code") in found
    assert ("buses", "not_null", "plate_number") in found
    clean = {(r["table_name"], r["kind"]) for r in quality.audit_constraints(snap).collect()}
    assert ("trips", "check") not in clean
