"""Runs that put a snapshot right: their reports equal SQL, the snapshot they
write holds what they report, and a second run finds nothing to do."""

import os

import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.operators import upkeep
from farebox.session import checkpoint_root
from farebox.sources.tables import Snapshot
from tests.compare import assert_same

CASES = [
    ("repair_counters", upkeep.REPAIR_COUNTERS_SQL),
    ("merge_duplicate_accounts", upkeep.MERGE_DUPLICATE_ACCOUNTS_SQL),
    ("refund_cancelled_trips", upkeep.REFUND_CANCELLED_TRIPS_SQL),
]


def run(spark, name, path, **options):
    """The job's report, and the folder of the snapshot it wrote."""
    root = os.path.join(checkpoint_root(spark).removeprefix("file:"), "farebox", name)
    before = set(os.listdir(root)) if os.path.exists(root) else set()
    report = getattr(jobs, name)(spark, path, **options)
    (new,) = set(os.listdir(root)) - before
    return report, os.path.join(root, new)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_equals_sql_and_a_second_run_finds_nothing(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    report, written = run(spark, name, path)
    assert_same(report, sql, path)
    assert report.count() > 0
    after, before = Snapshot.open(spark, written), Snapshot.open(spark, path)
    for table in ("trips", "tickets", "ticket_seats", "coupons"):
        assert after[table].count() == before[table].count(), table
    assert getattr(jobs, name)(spark, written).count() == 0


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_merged_accounts_keep_money_and_tickets(spark, sf01):
    report, written = run(spark, "merge_duplicate_accounts", sf01)
    before, after = Snapshot.open(spark, sf01), Snapshot.open(spark, written)
    assert total(before.users, "credit_balance") == total(after.users, "credit_balance")
    assert after.users.count() == before.users.count() - report.count()
    gone = report.select("user_id")
    for table in ("users", "tickets", "payments", "user_coupons"):
        assert after[table].join(gone, "user_id", "left_semi").count() == 0, table
    assert after.payments.count() == before.payments.count()
    touched = gone.union(report.select("kept_user_id"))
    for table in ("users", "user_coupons"):
        rest = [s[table].join(touched, "user_id", "left_anti") for s in (before, after)]
        assert rest[0].exceptAll(rest[1].select(*rest[0].columns)).count() == 0


def test_refunds_reach_wallets_ledger_and_seats(spark, sf01):
    report, written = run(spark, "refund_cancelled_trips", sf01)
    before, after = Snapshot.open(spark, sf01), Snapshot.open(spark, written)
    paid = total(report, "refund_amount")
    assert total(after.users, "credit_balance") - total(before.users, "credit_balance") == paid
    new = after.payments.join(before.payments, "payment_id", "left_anti")
    assert new.filter("payment_type = 'Refund' AND status = 'Completed'").count() == report.count()
    assert total(new, "amount") == paid
    seats = before.ticket_seats.join(report, "ticket_id", "left_semi").count()
    assert total(after.trips, "available_seats") - total(before.trips, "available_seats") == seats
    balances = {r["user_id"]: r["new_balance"] for r in report.collect()}
    stored = after.users.filter(F.col("user_id").isin(*balances)).collect()
    assert {r["user_id"]: r["credit_balance"] for r in stored} == balances


def test_pseudonyms_hide_values_and_keep_joins(spark, odd):
    # The keys are made up for the test.
    report, written = run(spark, "pseudonymise_snapshot", odd, key="first key")
    again = jobs.pseudonymise_snapshot(spark, odd, key="first key")
    assert report.exceptAll(again).count() == 0
    assert report.join(jobs.pseudonymise_snapshot(spark, odd, key="other key"), "replacement").count() == 0
    before, after = Snapshot.open(spark, odd), Snapshot.open(spark, written)
    for table, columns in upkeep.PERSONAL.items():
        for column in columns:
            old, new = before[table].select(column).dropna(), after[table].select(column).dropna()
            assert old.count() == new.count() and old.distinct().count() == new.distinct().count()
            assert old.intersect(new).count() == 0, column
        kept = [c for c in before[table].columns if c not in columns and c != "birth_date"]
        assert before[table].select(*kept).exceptAll(after[table].select(*kept)).count() == 0
    staff = [s.companies.select(F.inline("admins")) for s in (before, after)]
    assert staff[0].count() == staff[1].count()
    for name in upkeep.STAFF:
        assert staff[0].select(name).dropna().intersect(staff[1].select(name)).count() == 0
    assert after.users.filter("birth_date IS NOT NULL").count() == 0
    plan = upkeep.pseudonymise_snapshot(before, "first key")["users"]._jdf.queryExecution().toString()
    secret = upkeep.hmac.new(b"first key", b"email", "sha256").hexdigest()
    assert secret not in plan and "first key" not in plan
