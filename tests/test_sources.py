import json
from threading import Barrier

import pytest

from farebox import jobs
from farebox.sources import publish, sinks
from tests.compare import assert_same, duck
from tests import serial_model

SNAPSHOT_TABLES = ("cities", "companies", "users", "buses", "seats", "trips", "coupons",
                   "user_coupons", "tickets", "ticket_seats", "payments")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_snapshot_counts(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    got = {r["table_name"]: (r["row_count"], r["column_count"])
           for r in jobs.load_snapshot(spark, path).collect()}
    for t in SNAPSHOT_TABLES:
        n = con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        cols = len(con.execute(f"SELECT * FROM {t} LIMIT 0").description)
        assert got[t] == (n, cols), t


def test_load_fills_only_absent_columns(spark, tmp_path, sf001):
    from pyspark.sql import functions as F

    from farebox.sources.tables import read_table
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    # A made-up copy of trips without its status column, and one row whose
    # status is an explicit null.
    trimmed = trips.drop("status")
    trimmed.write.parquet(str(tmp_path / "no_status"))
    filled = read_table(spark, str(tmp_path / "no_status"), "trips")
    assert filled.filter(F.col("status") != "Active").count() == 0
    nulls = trips.withColumn("status", F.lit(None).cast("string"))
    nulls.write.parquet(str(tmp_path / "null_status"))
    kept = read_table(spark, str(tmp_path / "null_status"), "trips")
    assert kept.filter(F.col("status").isNotNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_write_snapshot_partitions(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(jobs.write_snapshot(spark, path), publish.WRITE_SNAPSHOT_SQL, path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_timetable(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(jobs.export_timetable(spark, path), publish.EXPORT_TIMETABLE_SQL, path)


def test_display_rounding_examples(spark):
    from farebox.functions.expressions import duration_text, money_text
    df = spark.createDataFrame([("350.50", 330), ("351.50", 60), ("1250.00", 45), (None, 0)],
                               "p string, m int")
    rows = df.select(money_text(df.p.cast("decimal(10,2)")), duration_text("m")).collect()
    assert [tuple(r) for r in rows] == [("350 TL", "5h 30m"), ("352 TL", "1h"),
                                        ("1.250 TL", "45m"), ("0 TL", "-")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_json_round_trip(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = {r["trip_id"]: json.loads(r["json"]) for r in jobs.export_json(spark, path).collect()}
    catalog = {r["trip_id"]: r.asDict() for r in jobs.trip_catalog(spark, path).collect()}
    assert set(lines) == set(catalog)
    for tid, obj in lines.items():
        row = catalog[tid]
        assert obj["departure_date"] == row["departure_date"].isoformat()
        assert obj["price"] == float(row["price"])
        assert obj["status"] == row["status"]
        assert obj["company_name"] == row["company_name"]
        for flag in ("has_wifi", "has_tv", "has_refreshments", "has_power_outlet",
                     "has_entertainment"):
            assert obj[flag] is row[flag]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_read_requests_matches_python_parse(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r["seq"]: r["reject_reason"] for r in jobs.read_requests(spark, path).collect()}
    rows = serial_model.distinct_requests(path, {
        "search", "purchase", "cancel", "topup", "coupon_check", "login", "signup",
        "profile_patch", "new_coupon", "new_trip"})
    expected = {r["seq"]: serial_model.reject_reason(r) for r in rows}
    diffs = [(k, got.get(k), v) for k, v in expected.items() if got.get(k) != v]
    assert not diffs, diffs[:10]


def test_partitioned_snapshot_reads_back_exactly(spark, odd):
    import tempfile

    from farebox.sources.schemas import SCHEMAS
    from farebox.sources.tables import Snapshot
    folder = tempfile.mkdtemp(prefix="layout-") + "/snap"
    snap = Snapshot.open(spark, odd)
    publish.write_partitioned_snapshot(spark, snap, folder)
    for name in ("trips", "tickets", "payments", "users", "ticket_seats"):
        cols = SCHEMAS[name].fieldNames()
        back = Snapshot.open(spark, folder)[name].select(*cols)
        original = snap[name].select(*cols)
        assert back.count() == original.count(), name
        assert back.exceptAll(original).count() == 0, name
        assert original.exceptAll(back).count() == 0, name


def test_tables_of_a_snapshot_are_written_side_by_side(spark, tmp_path, monkeypatch):
    """Each write waits for the other one, so they end only when both run at once."""
    meet = Barrier(2, timeout=60)
    monkeypatch.setattr(sinks, "write_table", lambda df, path: meet.wait())
    folder = str(tmp_path / "snapshot")
    sinks.write_snapshot(spark, {}, folder, extra={"one": spark.range(1), "two": spark.range(2)})
    assert sinks.is_published(spark, folder)
