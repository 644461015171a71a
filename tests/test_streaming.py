import os
import tempfile

import duckdb
import pytest

from farebox import jobs
from tests import serial_model


def test_topup_totals_equal_batch_topups(spark, odd):
    from pyspark.sql import functions as F
    batch = (jobs.apply_topups(spark, odd).filter("success")
             .join(spark.read.parquet(f"{odd}/requests.parquet").dropDuplicates(["seq"])
                   .select("seq", "user_id", F.to_date("ts").alias("day")), "seq")
             .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("topups"),
                                            F.sum("credited").cast("decimal(20,2)").alias("credited")))
    got = jobs.stream_topup_totals(spark, odd)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_quarantine_equals_read_requests(spark, odd):
    got = {r["seq"]: (r["reject_reason"], r["payload"])
           for r in jobs.stream_request_quarantine(spark, odd).collect()}
    rows = serial_model.distinct_requests(odd, {
        "search", "purchase", "cancel", "topup", "coupon_check", "login", "signup",
        "profile_patch", "new_coupon", "new_trip"})
    expected = {r["seq"]: (serial_model.reject_reason(r), r["payload"]) for r in rows
                if serial_model.reject_reason(r) is not None}
    assert got == expected


def _split_log(src: str, dest: str, cut_fraction: float = 0.5) -> str:
    """Copy the snapshot tables and split the request log into two files by
    seq, so that a stream sees two micro-batches."""
    os.makedirs(os.path.join(dest, "requests.parquet"), exist_ok=True)
    con = duckdb.connect()
    for name in ("cities", "companies", "users", "buses", "seats", "trips", "coupons",
                 "user_coupons", "tickets", "ticket_seats", "payments"):
        con.execute(f"COPY (SELECT * FROM '{src}/{name}.parquet') TO '{dest}/{name}.parquet' (FORMAT parquet)")
    cut = con.execute(f"SELECT quantile_disc(seq, {cut_fraction}) FROM '{src}/requests.parquet'").fetchone()[0]
    con.execute(f"COPY (SELECT * FROM '{src}/requests.parquet' WHERE seq <= {cut}) "
                f"TO '{dest}/requests.parquet/part-0.parquet' (FORMAT parquet)")
    return cut
