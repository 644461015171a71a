import pytest

from farebox import jobs
from tests import serial_model


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_signups_match_serial_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = serial_model.serial_signups(path)
    got = {r["seq"]: (r["reason"], r["user_id"]) for r in jobs.register_users(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_new_trips_match_serial_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = serial_model.serial_new_trips(path)
    got = {r["seq"]: (r["reason"], r["trip_id"], r["trip_code"], r["available_seats"])
           for r in jobs.create_trips(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_patches_match_serial_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = serial_model.serial_patches(path)
    got = {r["user_id"]: tuple(r)[1:] for r in jobs.update_profiles(spark, path).collect()}
    assert got == expected


def test_messages_follow_reasons(spark):
    from farebox.functions.messages import message
    df = spark.createDataFrame(
        [("purchase", "ok", "630.00", "TKT-2025-001000"),
         ("purchase", "insufficient_credit", "350.00", None),
         ("cancel", "ok", "630.00", None), ("topup", "ok", "100.00", None),
         ("topup", "out_of_range", None, None), ("signup", "missing_email", None, None)],
        "kind string, reason string, amount string, code string")
    got = [r[0] for r in df.select(message(df.kind, df.reason, df.amount.cast("decimal(10,2)"),
                                           df.code)).collect()]
    assert got == ["Ticket purchased! Code: TKT-2025-001000",
                   "Insufficient credit. Required: 350.00 TL",
                   "Ticket cancelled. Refund: 630.00 TL", "100.00 TL added successfully.",
                   "Invalid amount (1-10000 TL).", None]
