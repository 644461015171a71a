"""Edge values of single requests; all of them are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from farebox.operators import bookings
from farebox.sources.requests import read_requests

SCHEMA = "seq long, ts timestamp_ntz, kind string, user_id long, role string, payload string"
NOW = dt.datetime(2025, 9, 15, 12)


def log(spark, kind, role, payloads):
    return spark.createDataFrame(
        [(i, NOW, kind, 1, role, p if isinstance(p, str) else json.dumps(p))
         for i, p in enumerate(payloads)], SCHEMA)


def reasons(df, column="reason"):
    return [r[column] for r in df.orderBy("seq").collect()]


def test_payload_is_exactly_one_object(spark):
    rows = log(spark, "topup", "User", [
        '{"amount": 5}', '{"amount": 5} junk', '{"amount": 5}{"amount": 6}', "{'amount': 5}", "", "[]", "5",
        '{"amount": 5}, {"amount": 6}', '{"amount": 1e30}', "{}"])
    assert reasons(read_requests(rows), "reject_reason") == [None, *["bad_json"] * 7, None, None]


def test_names_are_a_list_of_text(spark):
    names = [["A", 'B "q" \\'], [], [7], [{"a": 1}], "A", ["x"] * 5000]
    rows = log(spark, "purchase", "User", [
        {"trip_id": 1, "seat_ids": [1], "passenger_names": n} for n in names])
    assert reasons(read_requests(rows), "reject_reason") == [None, None, "bad_json", "bad_json", "bad_json", None]


def test_topup_limits_hold_for_the_exact_amount(spark):
    amounts = ["0.0049999999", "0.005", "0.0000001", "1e30", "50000.0000001", "10000.004", "0", "-1e30", "x"]
    rows = log(spark, "topup", "User", ['{"amount": "%s"}' % a for a in amounts])
    assert reasons(bookings.decide_topups(bookings.topup_requests(rows))) == [
        "out_of_range", "ok", "out_of_range", "over_limit", "over_limit", "ok", "not_positive", "not_positive",
        "invalid_amount"]
