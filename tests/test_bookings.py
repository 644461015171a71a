from decimal import Decimal

import pytest

from farebox import jobs
from farebox.operators import bookings
from tests import serial_model
from tests.compare import assert_same

CASES = [
    ("quote_fares", bookings.QUOTE_FARES_SQL),
    ("assign_passengers", bookings.ASSIGN_PASSENGERS_SQL),
    ("validate_coupons", bookings.VALIDATE_COUPONS_SQL),
    ("apply_topups", bookings.APPLY_TOPUPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, path), sql, path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_screen_matches_serial_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = serial_model.screen(path)
    got = {r["seq"]: r["reason"] for r in jobs.screen_purchases(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder,resell", [("sf001", False), ("odd", False), ("odd", True)])
def test_purchases_match_serial_model(spark, request, folder, resell):
    path = request.getfixturevalue(folder)
    expected = serial_model.serial_purchases(path, resell=resell)
    name = "apply_purchases_resell" if resell else "apply_purchases"
    rows = getattr(jobs, name)(spark, path).collect()
    got = {r["seq"]: (r["reason"], r["ticket_id"], r["final_price"]) for r in rows}
    assert set(got) == set(expected)
    diffs = [(k, got[k], expected[k]) for k in sorted(expected) if got[k] != expected[k]]
    assert not diffs, diffs[:10]
    for r in rows:
        assert r["success"] == (r["reason"] == "ok")
        if r["success"]:
            assert r["ticket_code"].endswith(f"{r['ticket_id'] + 999:06d}")


@pytest.mark.parametrize("folder,cutoff", [("sf001", None), ("odd", None), ("odd", 1.0)])
def test_cancellations_match_serial_model(spark, request, folder, cutoff):
    path = request.getfixturevalue(folder)
    expected = serial_model.serial_cancellations(path, cutoff)
    name = "apply_cancellations_cutoff" if cutoff else "apply_cancellations"
    got = {r["seq"]: (r["reason"], r["ticket_id"], r["refund_amount"])
           for r in getattr(jobs, name)(spark, path).collect()}
    assert got == expected


def test_topups_raise_wallets_and_add_ledger_rows(spark, odd):
    from decimal import Decimal

    from farebox.operators import bookings
    from farebox.sources.tables import Snapshot
    snap = Snapshot.open(spark, odd)
    res = bookings.apply_topups(snap, snap.requests)
    credited = {}
    for r in res.outcomes.filter("success").join(
            snap.requests.select("seq", "user_id").dropDuplicates(["seq"]), "seq").collect():
        credited[r["user_id"]] = credited.get(r["user_id"], Decimal("0")) + r["credited"]
    before = {r["user_id"]: r["credit_balance"] for r in snap.users.collect()}
    after = {r["user_id"]: r["credit_balance"] for r in res.users.collect()}
    for user, balance in after.items():
        if user in credited:
            assert balance == (before[user] or Decimal("0")) + credited[user]
        else:
            assert balance == before[user]
    new_rows = res.payments.count() - snap.payments.count()
    assert new_rows == res.outcomes.filter("success").count()
    ids = [r[0] for r in res.payments.select("payment_id").collect()]
    assert len(ids) == len(set(ids))


def test_purchases_add_no_new_drift(spark, odd):
    """Applying a batch must keep every stored counter consistent with the
    facts it adds: seat drift per trip and implied wallet openings are
    unchanged, and no (trip, seat) of a live ticket is sold twice."""
    from farebox.operators import bookings, quality
    from farebox.sources.tables import Snapshot
    snap = Snapshot.open(spark, odd)
    res = bookings.apply_purchases(snap, snap.requests)
    after = snap.replace(tickets=res.tickets, ticket_seats=res.ticket_seats,
                         payments=res.payments, trips=res.trips, users=res.users,
                         coupons=res.coupons, user_coupons=res.user_coupons)

    def drift(s):
        return {r["trip_id"]: r["drift"] for r in quality.reconcile_seats(s).collect()}

    def opening(s):
        return {r["user_id"]: r["implied_opening"] for r in quality.reconcile_wallets(s).collect()}

    def uses(s):
        return {r["coupon_id"]: r["stored_uses"] - r["ticket_uses"]
                for r in quality.reconcile_coupons(s).collect()}

    assert drift(after) == drift(snap)
    assert opening(after) == opening(snap)
    assert uses(after) == uses(snap)
    live = res.tickets.filter("status in ('Active', 'Completed')").select("ticket_id")
    new_ids = res.outcomes.filter("success").select("ticket_id")
    sold = res.ticket_seats.join(new_ids, "ticket_id", "left_semi").select("trip_id", "seat_id")
    held = (res.ticket_seats.join(live, "ticket_id", "left_semi")
            .join(new_ids, "ticket_id", "left_anti").select("trip_id", "seat_id"))
    assert sold.intersect(held).count() == 0
    assert sold.count() == sold.distinct().count()
