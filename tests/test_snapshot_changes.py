"""Snapshots written by batches: only new and changed rows are written, and
the whole reads back as if every table had been rewritten."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from farebox.operators import bookings
from farebox.session import new_work_dir
from farebox.sources import publish, sinks
from farebox.sources.tables import Snapshot


def assert_same_rows(got, expected, name):
    expected = expected.select(*got.columns)
    assert got.exceptAll(expected).count() == 0, name
    assert expected.exceptAll(got).count() == 0, name


def cancellations(snap, count=5):
    """Made-up requests by owners to cancel some of their Active tickets."""
    active = snap.tickets.filter((F.col("status") == "Active") & F.col("user_id").isNotNull())
    return active.orderBy("ticket_id").limit(count).select(
        (F.lit(10_000_000) + F.col("ticket_id")).alias("seq"), F.lit("2025-09-20").cast("timestamp_ntz").alias("ts"),
        F.lit("cancel").alias("kind"), "user_id", F.lit("User").alias("role"),
        F.to_json(F.struct("ticket_id")).alias("payload"))


def test_cancelled_tickets_replace_their_old_rows(spark, sf001):
    snap = Snapshot.open(spark, sf001)
    res = bookings.apply_cancellations(snap, cancellations(snap))
    target = new_work_dir(spark, "cancelled")
    sinks.write_snapshot(spark, {"trips": res.trips, "users": res.users}, target, base=snap,
                         added=res.added, changed=res.changed)
    back = Snapshot.open(spark, target)
    assert_same_rows(back.tickets, res.tickets, "tickets")
    assert_same_rows(back.payments, res.payments, "payments")
    written = spark.read.parquet(os.path.join(target, "tickets_changed.parquet"))
    assert written.count() == written.filter(F.col("status") == "Cancelled").count() == 5
    for name in ("tickets", "ticket_seats", "payments"):
        assert not os.path.exists(os.path.join(target, f"{name}.parquet"))
        assert back.parts(name).whole == snap.parts(name).whole

    # Bringing the folders together gives the same table again.
    joined = new_work_dir(spark, "joined")
    publish.load_snapshot(spark, target, joined)
    assert_same_rows(Snapshot.open(spark, joined).tickets, back.tickets, "tickets")


def test_wallets_outgrow_the_type_of_one_amount(spark, odd):
    snap = Snapshot.open(spark, odd)
    full = snap.replace(users=snap.users.withColumn(
        "credit_balance", F.lit("99999999.99").cast("decimal(10,2)")))
    res = bookings.apply_topups(full, snap.requests)
    target = new_work_dir(spark, "topups")
    sinks.write_snapshot(spark, {"users": res.users}, target, base=snap, added=res.added)
    top = Snapshot.open(spark, target).users.agg(F.max("credit_balance")).first()[0]
    assert top > 100_000_000


def test_damaged_results_are_not_published(spark, odd, monkeypatch):
    snap, write = Snapshot.open(spark, odd), sinks.write_table
    # A writer that loses a row, made up for the test.
    monkeypatch.setattr(sinks, "write_table", lambda df, path, *by: write(df.offset(1), path, *by))
    target = new_work_dir(spark, "damaged")
    with pytest.raises(ValueError, match="not published"):
        publish.write_partitioned_snapshot(spark, snap, target)
    with pytest.raises(ValueError, match="unfinished"):
        Snapshot.open(spark, target)


def test_written_lines_are_compared_with_the_catalog(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b")], "trip_id long, json string")
    sinks.check_same(lines, lines.orderBy(F.desc("trip_id")), "lines")
    with pytest.raises(ValueError):
        sinks.check_same(lines, lines.replace("b", "c"), "lines")


def test_monthly_snapshot_opens_in_full_and_reads_only_asked_months(spark, sf001):
    import datetime as dt
    snap, target = Snapshot.open(spark, sf001), new_work_dir(spark, "monthly")
    publish.write_partitioned_snapshot(spark, snap, target)
    back, day = Snapshot.open(spark, target), dt.date(2025, 9, 15)
    assert back.cities.count() == snap.cities.count()
    asked = back.since("trips", day)
    assert_same_rows(asked, snap.trips.filter(F.col("departure_date") >= F.lit(day)), "trips")
    plan = asked._jdf.queryExecution().executedPlan().toString()
    assert "part_month" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
