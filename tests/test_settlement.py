import pytest

from farebox import jobs
from farebox.operators import bookings
from tests import serial_model


@pytest.mark.parametrize("folder", ["sf001", "odd", "sf01"])
def test_settle_matches_serial_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = serial_model.serial_settle(path)
    got = {r["seq"]: (r["kind"], r["reason"], r["created_id"])
           for r in jobs.settle_request_log(spark, path).collect()}
    assert set(got) == set(expected)
    diffs = [(k, got[k], expected[k]) for k in sorted(expected) if got[k] != expected[k]]
    assert not diffs, diffs[:15]


def test_rounds_do_not_burden_later_ones(spark):
    """What Spark infers of the cancellations' columns must not grow with each
    round that settles purchases."""
    cancels = bookings.BatchCancels(spark.range(3, 5).selectExpr(
        "id AS seq", "1L AS user_id", "'User' AS role", "id - 2 AS ticket_id"), 1)
    cancels.settle(spark.range(1, 3).selectExpr(
        "id AS seq", "1L AS user_id", "1L AS trip_id", "1 AS seat_count", "5.00BD AS final_price", "array(id) AS seat_list"))
    assert cancels.cancels._jdf.queryExecution().optimizedPlan().constraints().isEmpty()
    assert [r["reason"] for r in cancels.decided().collect()] == ["ok", "ok"]
