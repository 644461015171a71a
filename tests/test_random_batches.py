"""Random, heavily contended batches: the set-wise settlement must equal the
one-at-a-time model. All rows here are made up for the test: a handful of
trips with few free seats, small wallets and coupons with tiny quotas, so
that requests compete for every counter."""

import datetime as dt
import json
import os
import random
import tempfile
from decimal import Decimal

import pytest

from farebox import jobs
from farebox.sources.schemas import SCHEMAS
from tests import serial_model

T0 = dt.datetime(2025, 9, 15)


def _snapshot(spark, seed: int) -> str:
    rnd = random.Random(seed)
    folder = tempfile.mkdtemp(prefix=f"contended-{seed}-")
    D = Decimal
    cities = [(i, f"City {i}", True, T0) for i in range(1, 5)]
    companies = [(1, "Carrier A", "1", "a@x.test", None, D("4.5"), 1, True, T0, None, []),
                 (2, "Carrier B", "2", "b@x.test", None, D("4.0"), 1, True, T0, None, [])]
    buses = [(b, 1 + (b % 2), f"PL{b}", 8, True, None, False, False, None, True, T0)
             for b in range(1, 4)]
    seats = [((b - 1) * 8 + n, b, n, (n - 1) // 4 + 1, "ABCD"[(n - 1) % 4], True)
             for b in range(1, 4) for n in range(1, 9)]
    trips = []
    for t in range(1, 6):
        status = "Cancelled" if t == 5 else "Active"
        trips.append((t, f"TRP-2025-{t:06d}", 1 + (t % 3), 1, 2, dt.date(2025, 9, 20), "10:00:00",
                      "12:00:00", 120, D(rnd.choice(["100.10", "250.55", "350.10", "99.99"])),
                      rnd.randint(2, 6), status, T0, None))
    users = []
    for u in range(1, 7):
        bal = None if u == 6 else D(rnd.choice(["0.00", "120.00", "350.10", "800.00", "2000.00"]))
        users.append((u, "F", "L", f"u{u}@x.test", "05000000000", "h" * 64, f"1000000000{u}",
                      "User", bal, None, None, True, True, True, T0, None, None))
    coupons = [(1, "SAVE10", D("10.00"), 2, 0, None, dt.date(2026, 1, 1), True, T0, None),
               (2, "HALF", D("50.00"), 1, 0, None, dt.date(2026, 1, 1), True, T0, None),
               (3, "FREE", D("100.00"), 3, 1, None, dt.date(2026, 1, 1), True, T0, None),
               (4, "OLD", D("15.00"), 9, 0, None, dt.date(2025, 1, 1), True, T0, None),
               (5, "OFF", D("20.00"), 9, 0, None, dt.date(2026, 1, 1), False, T0, None)]
    user_coupons = [(1, 1, 1, True, T0, T0), (2, 2, 2, False, None, T0)]
    tickets = [(1, "TKT-2025-001000", 1, 1, None, D("100.10"), D("0.00"), D("100.10"), "Active",
                T0, None, None),
               (2, "TKT-2025-001001", 2, 2, None, D("100.10"), D("0.00"), D("100.10"), "Cancelled",
                T0, T0, D("100.10"))]
    ticket_seats = [(1, 1, 9, 1, "P", None), (2, 2, 17, 2, "Q", None)]
    payments = [(1, 1, 1, D("100.10"), "TicketPurchase", "UserCredit", "Completed", None, T0)]
    requests = []
    seq = 0
    for i in range(70):
        seq += 100
        kind = rnd.choices(["purchase", "topup", "cancel"], [8, 2, 1])[0]
        user = rnd.randint(1, 7)
        role = "User" if rnd.random() > 0.05 else "SystemAdmin"
        ts = T0 + dt.timedelta(minutes=i)
        if kind == "purchase":
            trip = rnd.randint(1, 6)
            bus = 1 + (trip % 3)
            n = rnd.choice([1, 1, 2, 3])
            seat_ids = [(bus - 1) * 8 + rnd.randint(1, 8) for _ in range(n)]
            if rnd.random() < 0.05:
                seat_ids.append(seat_ids[0])
            names = [f"N{k}" for k in range(len(seat_ids))]
            body = {"trip_id": trip, "seat_ids": seat_ids, "passenger_names": names}
            code = rnd.choice([None, None, "SAVE10", " save10 ", "HALF", "FREE", "OLD", "OFF", "NOPE"])
            if code is not None:
                body["coupon_code"] = code
            payload = json.dumps(body)
        elif kind == "topup":
            payload = json.dumps({"amount": rnd.choice([50, 200, 0, "abc", 10000.01, 500])})
        else:
            payload = json.dumps({"ticket_id": rnd.choice([1, 2, 3, 4, 5])})
        requests.append((seq, ts, kind, user, role, payload))
        if rnd.random() < 0.05:
            requests.append((seq, ts, kind, user, role, payload))
    frames = {"cities": cities, "companies": companies, "buses": buses, "seats": seats,
              "trips": trips, "users": users, "coupons": coupons, "user_coupons": user_coupons,
              "tickets": tickets, "ticket_seats": ticket_seats, "payments": payments,
              "requests": requests}
    for name, rows in frames.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_contended_purchases_equal_serial(spark, seed):
    folder = _snapshot(spark, seed)
    expected = serial_model.serial_purchases(folder)
    got = {r["seq"]: (r["reason"], r["ticket_id"], r["final_price"])
           for r in jobs.apply_purchases(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_contended_mixed_log_equal_serial(spark, seed):
    folder = _snapshot(spark, seed)
    expected = serial_model.serial_settle(folder, {"purchase", "topup", "cancel"})
    got = {r["seq"]: (r["kind"], r["reason"], r["created_id"])
           for r in jobs.settle_request_log(spark, folder).collect()}
    assert got == expected


def test_result_does_not_depend_on_partitioning(spark):
    from farebox.operators import bookings
    from farebox.sources.tables import Snapshot
    folder = _snapshot(spark, 8)
    snap = Snapshot.open(spark, folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            res = bookings.apply_purchases(snap, snap.requests)
            results.append(sorted(map(tuple, res.outcomes.collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
