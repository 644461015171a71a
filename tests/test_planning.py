"""Reports for planning departures and closing the books."""

import datetime as dt

import pytest

from farebox import jobs
from tests.compare import duck


def test_forecast_beats_counting_the_seats_sold_so_far(spark, sf01):
    sold = dict(duck(sf01).execute(
        "SELECT t.trip_id, count(*) FROM tickets t JOIN ticket_seats s ON s.ticket_id = t.ticket_id "
        "WHERE t.status IN ('Active', 'Completed') GROUP BY 1").fetchall())
    rows = jobs.forecast_trip_sales(spark, sf01).collect()
    trips = duck(sf01).execute("SELECT count(*) FROM trips WHERE departure_date BETWEEN DATE '2025-08-15' "
                               "AND DATE '2025-09-13'").fetchone()[0]
    assert len(rows) == trips and min(r["forecast"] for r in rows) >= 0
    error = sum(abs(r["forecast"] - sold.get(r["trip_id"], 0)) for r in rows)
    plain = sum(abs(r["seats_so_far"] - sold.get(r["trip_id"], 0)) for r in rows)
    assert error <= 0.8 * plain, (error, plain)
