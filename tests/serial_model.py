"""A plain-Python model of the booking rules, applied one request at a time
in seq order. The Spark jobs must give the same outcomes; this model is
deliberately naive (dictionaries and loops) so that it is easy to check
against the rules by eye.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb

LIVE = {"Active", "Completed"}
WHOLE = re.compile(r"^-?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def load(folder: str, name: str) -> list[dict]:
    con = duckdb.connect()
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isdir(path):
        path = os.path.join(path, "*.parquet")
    cur = con.execute(f"SELECT * FROM read_parquet('{path}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def distinct_requests(folder: str, kinds: set[str]) -> list[dict]:
    seen, out = set(), []
    for r in sorted(load(folder, "requests"), key=lambda r: r["seq"]):
        if r["kind"] in kinds and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def payload(r: dict):
    try:
        value = json.loads(r["payload"]) if r["payload"] else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def whole(v):
    t = text(v)
    if t is None or not WHOLE.match(t):
        return None
    return int(t)


def decimal(v):
    t = text(v)
    if t is None or not DECIMAL.match(t.strip()):
        return None
    return Decimal(t.strip())


def norm_code(v) -> str:
    return (v or "").strip().upper() if isinstance(v, str) else ""


def cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def parse_purchase(r: dict) -> dict:
    p = payload(r)
    out = {"seq": r["seq"], "ts": r["ts"], "user_id": r["user_id"], "role": r["role"],
           "valid": p is not None, "trip_id": None, "seat_ids": None, "names": None, "code": ""}
    if p is None:
        return out
    if p.get("trip_id") is not None:
        out["trip_id"] = whole(p["trip_id"])
        if out["trip_id"] is None:
            out["valid"] = False
    seats = p.get("seat_ids")
    if seats is not None:
        if isinstance(seats, list) and all(isinstance(s, int) and not isinstance(s, bool)
                                           for s in seats):
            out["seat_ids"] = list(seats)
        else:
            out["valid"] = False
    names = p.get("passenger_names")
    if names is not None:
        if isinstance(names, list):
            out["names"] = [None if n is None else text(n) for n in names]
        else:
            out["valid"] = False
    out["code"] = norm_code(p.get("coupon_code"))
    return out


class State:
    """The booking tables as dictionaries."""

    def __init__(self, folder: str, resell: bool = False):
        self.resell = resell
        self.trips = {t["trip_id"]: dict(t) for t in load(folder, "trips")}
        self.tickets = {t["ticket_id"]: dict(t) for t in load(folder, "tickets")}
        self.seat_ids = {s["seat_id"] for s in load(folder, "seats")}
        self.ticket_seats = load(folder, "ticket_seats")
        self.held = {}
        for ts in self.ticket_seats:
            self.held.setdefault((ts["trip_id"], ts["seat_id"]), []).append(ts["ticket_id"])
        self.users = {u["user_id"]: dict(u) for u in load(folder, "users")}
        coupons = sorted(load(folder, "coupons"), key=lambda c: c["coupon_id"])
        self.coupons = {c["coupon_id"]: dict(c) for c in coupons}
        self.by_code = {}
        for c in coupons:
            self.by_code.setdefault(norm_code(c["coupon_code"]), c["coupon_id"])
        self.used = {(u["user_id"], u["coupon_id"]) for u in load(folder, "user_coupons")
                     if u["is_used"]}
        self.next_ticket = max(self.tickets, default=0) + 1
        self.seat_rows = {}
        for ts in self.ticket_seats:
            self.seat_rows[ts["ticket_id"]] = self.seat_rows.get(ts["ticket_id"], 0) + 1

    def balance(self, user_id):
        u = self.users.get(user_id)
        return (u["credit_balance"] if u and u["credit_balance"] is not None else Decimal("0"))

    def live_held(self, trip_id, seat_id) -> bool:
        return any(self.tickets.get(t, {}).get("status") in LIVE
                   for t in self.held.get((trip_id, seat_id), []))

    def price(self, req):
        trip = self.trips.get(req["trip_id"])
        n = len(req["seat_ids"] or [])
        total = trip["price"] * n
        rate = Decimal("0")
        cid = self.by_code.get(req["code"]) if req["code"] else None
        if cid is not None:
            rate = self.coupons[cid]["discount_rate"]
        discount = cents(total * rate / 100)
        return total, discount, total - discount, cid

    def purchase(self, req, apply: bool = True) -> tuple[str, int | None, Decimal | None]:
        seats, names = req["seat_ids"] or [], req["names"] or []
        if req["role"] != "User":
            return "not_user", None, None
        if not req["valid"] or not req["trip_id"]:
            return "no_trip", None, None
        if not seats:
            return "no_seat", None, None
        if not names:
            return "no_name", None, None
        if len(seats) != len(names):
            return "count_mismatch", None, None
        if len(seats) > 5:
            return "too_many_seats", None, None
        trip = self.trips.get(req["trip_id"])
        if trip is None:
            return "trip_not_found", None, None
        if trip["status"] != "Active":
            return "trip_unavailable", None, None
        if len(seats) > trip["available_seats"]:
            return "not_enough_seats", None, None
        if any(self.live_held(trip["trip_id"], s) for s in seats):
            return "seat_taken", None, None
        total, discount, final, cid = self.price(req)
        if req["code"]:
            c = self.coupons.get(cid) if cid is not None else None
            if (c is None or c["is_active"] is not True
                    or c["expiry_date"] < req["ts"].date()
                    or (c["times_used"] or 0) >= c["usage_limit"]):
                return "invalid_coupon", None, None
            if (req["user_id"], cid) in self.used:
                return "coupon_used", None, None
        if self.balance(req["user_id"]) < final:
            return "insufficient_credit", None, None
        repeated = len(set(seats)) != len(seats)
        unknown = any(s not in self.seat_ids for s in seats)
        on_row = (not self.resell) and any((trip["trip_id"], s) in self.held for s in seats)
        if repeated or unknown or on_row:
            return "constraint_violation", None, None
        if not apply:
            return "ok", None, final
        tid = self.next_ticket
        self.next_ticket += 1
        self.tickets[tid] = {"ticket_id": tid, "user_id": req["user_id"], "trip_id": trip["trip_id"],
                             "status": "Active", "final_price": final}
        for s in seats:
            self.held.setdefault((trip["trip_id"], s), []).append(tid)
        self.seat_rows[tid] = len(seats)
        trip["available_seats"] -= len(seats)
        if req["user_id"] in self.users:
            u = self.users[req["user_id"]]
            u["credit_balance"] = (u["credit_balance"] or Decimal("0")) - final
        if req["code"]:
            c = self.coupons[cid]
            c["times_used"] = (c["times_used"] or 0) + 1
            self.used.add((req["user_id"], cid))
        return "ok", tid, final

    def cancel(self, r, cutoff_hours=None) -> tuple[str, Decimal | None]:
        p = payload(r)
        ticket_id = whole(p.get("ticket_id")) if p else None
        if r["role"] != "User":
            return "not_user", None
        t = self.tickets.get(ticket_id)
        if t is None or t["user_id"] != r["user_id"]:
            return "ticket_not_found", None
        if t["status"] != "Active":
            return "not_active", None
        if cutoff_hours is not None:
            trip = self.trips.get(t["trip_id"])
            if trip is not None:
                h, m, *s = (int(x) for x in trip["departure_time"].split(":"))
                leaves = dt.datetime.combine(trip["departure_date"], dt.time(h, m, s[0] if s else 0))
                if leaves < r["ts"] + dt.timedelta(hours=cutoff_hours):
                    return "too_late", None
        t["status"] = "Cancelled"
        refund = t["final_price"]
        if r["user_id"] in self.users:
            u = self.users[r["user_id"]]
            u["credit_balance"] = (u["credit_balance"] or Decimal("0")) + refund
        trip = self.trips.get(t["trip_id"])
        if trip is not None:
            trip["available_seats"] += self.seat_rows.get(ticket_id, 0)
        return "ok", refund

    def topup(self, r) -> tuple[str, Decimal | None]:
        reason, credited = topup_verdict(r)
        if reason == "ok" and r["user_id"] in self.users:
            u = self.users[r["user_id"]]
            u["credit_balance"] = (u["credit_balance"] or Decimal("0")) + credited
        return reason, credited


def topup_verdict(r) -> tuple[str, Decimal | None]:
    p = payload(r) or {}
    if r["role"] != "User":
        return "not_user", None
    amount = decimal(p.get("amount"))
    if amount is None:
        return "invalid_amount", None
    if amount <= 0:
        return "not_positive", None
    if amount > 50000:
        return "over_limit", None
    method = p.get("payment_method")
    method = "CreditCard" if method is None else str(method)
    if method.lower() not in ("creditcard", "banktransfer"):
        return "invalid_method", None
    rounded = cents(amount)
    if rounded < Decimal("0.01") or rounded > 10000:
        return "out_of_range", None
    return "ok", rounded


def serial_purchases(folder: str, resell: bool = False) -> dict[int, tuple]:
    state = State(folder, resell)
    out = {}
    for r in distinct_requests(folder, {"purchase"}):
        req = parse_purchase(r)
        reason, tid, final = state.purchase(req)
        out[r["seq"]] = (reason, tid, final)
    return out


def screen(folder: str) -> dict[int, str]:
    """Every purchase judged against the snapshot alone."""
    state = State(folder)
    return {r["seq"]: state.purchase(parse_purchase(r), apply=False)[0]
            for r in distinct_requests(folder, {"purchase"})}


EMAIL = re.compile(r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$")
ID11 = re.compile(r"^[0-9]{11}$")


def serial_signups(folder: str) -> dict[int, tuple]:
    users = load(folder, "users")
    emails = {u["email"].strip().lower() for u in users if u["email"] is not None}
    ids = {u["id_number"].strip() for u in users if u["id_number"] is not None}
    next_id = max(u["user_id"] for u in users) + 1
    out = {}
    for r in distinct_requests(folder, {"signup"}):
        p = payload(r) or {}
        f = {k: (text(p.get(k)) or "").strip() for k in
             ("first_name", "last_name", "email", "phone", "password", "id_number")}
        f["email"] = f["email"].lower()
        reason = next((f"missing_{k}" for k in f if f[k] == ""), None)
        if reason is None:
            if not EMAIL.match(f["email"]):
                reason = "invalid_email"
            elif len(f["password"]) < 6:
                reason = "short_password"
            elif not ID11.match(f["id_number"]):
                reason = "bad_id_length"
            elif f["id_number"].startswith("0"):
                reason = "id_leading_zero"
            elif f["email"] in emails:
                reason = "email_taken"
            elif f["id_number"] in ids:
                reason = "id_taken"
            else:
                reason = "ok"
        uid = None
        if reason == "ok":
            uid, next_id = next_id, next_id + 1
            emails.add(f["email"])
            ids.add(f["id_number"])
        out[r["seq"]] = (reason, uid)
    return out


TRIP_TIME = re.compile(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$")


def serial_new_trips(folder: str) -> dict[int, tuple]:
    buses = {b["bus_id"]: b for b in load(folder, "buses")}
    cities = {c["city_id"] for c in load(folder, "cities")}
    next_id = max(t["trip_id"] for t in load(folder, "trips")) + 1
    out = {}
    for r in distinct_requests(folder, {"new_trip"}):
        p = payload(r) or {}
        nums = {k: whole(p.get(k)) for k in ("bus_id", "departure_city_id", "arrival_city_id",
                                             "duration_minutes")}
        price = decimal(p.get("price"))
        texts = {k: text(p.get(k)) for k in ("departure_date", "departure_time", "arrival_time")}
        day = None
        if texts["departure_date"] and re.match(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", texts["departure_date"]):
            try:
                y, m, d = (int(x) for x in texts["departure_date"].split("-"))
                day = dt.date(y, m, d)
            except ValueError:
                day = None
        if r["role"] != "FirmAdmin":
            reason = "not_firm_admin"
        elif any(v is None for v in nums.values()) or price is None or any(not t for t in texts.values()):
            reason = "missing_field"
        elif day is None or not TRIP_TIME.match(texts["departure_time"]) or not TRIP_TIME.match(texts["arrival_time"]):
            reason = "invalid_format"
        elif nums["bus_id"] not in buses or buses[nums["bus_id"]]["is_active"] is not True:
            reason = "bus_not_found"
        elif nums["departure_city_id"] == nums["arrival_city_id"]:
            reason = "same_cities"
        elif (nums["departure_city_id"] not in cities or nums["arrival_city_id"] not in cities
              or nums["duration_minutes"] <= 0 or cents(price) <= 0):
            reason = "constraint_violation"
        else:
            reason = "ok"
        if reason == "ok":
            out[r["seq"]] = (reason, next_id, f"TRP-{r['ts'].year}-{next_id:06d}",
                             buses[nums["bus_id"]]["total_seats"])
            next_id += 1
        else:
            out[r["seq"]] = (reason, None, None, None)
    return out


def serial_patches(folder: str) -> dict[int, tuple]:
    users = {u["user_id"]: dict(u) for u in load(folder, "users")}
    touched = set()
    for r in distinct_requests(folder, {"profile_patch"}):
        p = payload(r) or {}
        if r["user_id"] not in users:
            continue
        fields = {k: text(p.get(k)) for k in ("first_name", "last_name", "phone", "address")}
        fields = {k: v for k, v in fields.items() if v}
        if not fields:
            continue
        users[r["user_id"]].update(fields)
        touched.add(r["user_id"])
    return {u: (users[u]["first_name"], users[u]["last_name"], users[u]["phone"],
                users[u]["address"]) for u in touched}


ID_FIELDS = {"search": ("departure_city_id", "arrival_city_id"), "purchase": ("trip_id",),
             "cancel": ("ticket_id",), "new_coupon": ("usage_limit",),
             "new_trip": ("bus_id", "departure_city_id", "arrival_city_id", "duration_minutes")}
DEC_FIELDS = {"topup": ("amount",), "new_coupon": ("discount_rate",), "new_trip": ("price",)}
DATE_FIELDS = {"search": ("departure_date",), "new_coupon": ("expiry_date",),
               "new_trip": ("departure_date",)}
TIME_FIELDS = {"new_trip": ("departure_time", "arrival_time")}
TIME = re.compile(r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$")


def _real_date(t: str) -> bool:
    if not re.match(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", t):
        return False
    try:
        dt.date(*(int(x) for x in t.split("-")))
        return True
    except ValueError:
        return False


def reject_reason(r: dict):
    p = payload(r)
    if p is None:
        return "bad_json"
    kind = r["kind"]
    if kind == "purchase" and p.get("passenger_names") is not None \
            and not isinstance(p["passenger_names"], list):
        return "bad_json"
    bad_number = any(p.get(f) is not None and whole(p[f]) is None for f in ID_FIELDS.get(kind, ()))
    bad_number |= any(p.get(f) is not None and decimal(p[f]) is None for f in DEC_FIELDS.get(kind, ()))
    if kind == "purchase" and p.get("seat_ids") is not None:
        s = p["seat_ids"]
        bad_number |= not (isinstance(s, list) and all(isinstance(x, int) and not isinstance(x, bool)
                                                       for x in s))
    if bad_number:
        return "bad_number"
    if any(p.get(f) is not None and not _real_date(text(p[f])) for f in DATE_FIELDS.get(kind, ())):
        return "bad_date"
    if any(p.get(f) is not None and not TIME.match(text(p[f])) for f in TIME_FIELDS.get(kind, ())):
        return "bad_time"
    return None


def serial_settle(folder: str, kinds: set[str] | None = None,
                  quarantine: bool = True) -> dict[int, tuple]:
    """All state-changing requests of the log, one at a time in seq order.
    Without ``quarantine`` an unreadable payload meets its kind's rules."""
    state = State(folder)
    wallet = {u: (v["credit_balance"] or Decimal("0")) for u, v in state.users.items()}
    state.balance = lambda user_id: wallet.get(user_id, Decimal("0"))
    users = load(folder, "users")
    emails = {u["email"].strip().lower() for u in users if u["email"] is not None}
    ids = {u["id_number"].strip() for u in users if u["id_number"] is not None}
    known_users = {u["user_id"] for u in users}
    next_user = max(known_users) + 1
    buses = {b["bus_id"]: b for b in load(folder, "buses")}
    cities = {c["city_id"] for c in load(folder, "cities")}
    next_trip = max(state.trips) + 1
    next_coupon = max(state.coupons) + 1
    out = {}
    kinds = kinds or {"purchase", "cancel", "topup", "signup", "profile_patch", "new_coupon",
                      "new_trip"}
    for r in distinct_requests(folder, kinds):
        kind, seq = r["kind"], r["seq"]
        if quarantine and reject_reason(r) is not None:
            out[seq] = (kind, "bad_payload", None)
            continue
        p = payload(r) or {}
        if kind == "purchase":
            before = dict(wallet)
            reason, tid, final = state.purchase(parse_purchase(r))
            if reason == "ok":
                wallet[r["user_id"]] = before.get(r["user_id"], Decimal("0")) - final
            out[seq] = (kind, reason, tid)
        elif kind == "cancel":
            t = state.tickets.get(whole(p.get("ticket_id")))
            reason, refund = state.cancel(r)
            if reason == "ok":
                wallet[r["user_id"]] = wallet.get(r["user_id"], Decimal("0")) + refund
            del t
            out[seq] = (kind, reason, None)
        elif kind == "topup":
            reason, credited = topup_verdict(r)
            if reason == "ok":
                wallet[r["user_id"]] = wallet.get(r["user_id"], Decimal("0")) + credited
            out[seq] = (kind, reason, None)
        elif kind == "signup":
            f = {k: (text(p.get(k)) or "").strip() for k in
                 ("first_name", "last_name", "email", "phone", "password", "id_number")}
            f["email"] = f["email"].lower()
            reason = next((f"missing_{k}" for k in f if f[k] == ""), None)
            if reason is None:
                if not EMAIL.match(f["email"]):
                    reason = "invalid_email"
                elif len(f["password"]) < 6:
                    reason = "short_password"
                elif not ID11.match(f["id_number"]):
                    reason = "bad_id_length"
                elif f["id_number"].startswith("0"):
                    reason = "id_leading_zero"
                elif f["email"] in emails:
                    reason = "email_taken"
                elif f["id_number"] in ids:
                    reason = "id_taken"
                else:
                    reason = "ok"
            uid = None
            if reason == "ok":
                uid, next_user = next_user, next_user + 1
                emails.add(f["email"])
                ids.add(f["id_number"])
                known_users.add(uid)
                wallet.setdefault(uid, Decimal("0"))
            out[seq] = (kind, reason, uid)
        elif kind == "profile_patch":
            fields = [text(p.get(k)) for k in ("first_name", "last_name", "phone", "address")]
            if r["user_id"] not in known_users:
                reason = "user_not_found"
            elif not any(fields):
                reason = "no_fields"
            else:
                reason = "ok"
            out[seq] = (kind, reason, None)
        elif kind == "new_coupon":
            code = norm_code(p.get("coupon_code"))
            rate, limit = decimal(p.get("discount_rate")), whole(p.get("usage_limit"))
            exp_text = text(p.get("expiry_date"))
            if r["role"] != "SystemAdmin":
                reason = "not_admin"
            elif not code or rate is None or rate == 0 or limit is None or limit == 0 or not exp_text:
                reason = "missing_field"
            elif not _real_date(exp_text):
                reason = "invalid_date"
            elif code in state.by_code:
                reason = "code_exists"
            elif not (0 < rate <= 100 and limit > 0):
                reason = "constraint_violation"
            else:
                reason = "ok"
            cid = None
            if reason == "ok":
                cid, next_coupon = next_coupon, next_coupon + 1
                y, m, d = (int(x) for x in exp_text.split("-"))
                state.coupons[cid] = {"coupon_id": cid, "discount_rate": cents(rate), "is_active": True,
                                      "expiry_date": dt.date(y, m, d), "times_used": 0,
                                      "usage_limit": limit}
                state.by_code[code] = cid
            out[seq] = (kind, reason, cid)
        elif kind == "new_trip":
            nums = {k: whole(p.get(k)) for k in ("bus_id", "departure_city_id", "arrival_city_id",
                                                 "duration_minutes")}
            price = decimal(p.get("price"))
            texts = {k: text(p.get(k)) for k in ("departure_date", "departure_time", "arrival_time")}
            if r["role"] != "FirmAdmin":
                reason = "not_firm_admin"
            elif any(v is None for v in nums.values()) or price is None or any(not t for t in texts.values()):
                reason = "missing_field"
            elif (not _real_date(texts["departure_date"]) or not TRIP_TIME.match(texts["departure_time"])
                  or not TRIP_TIME.match(texts["arrival_time"])):
                reason = "invalid_format"
            elif nums["bus_id"] not in buses or buses[nums["bus_id"]]["is_active"] is not True:
                reason = "bus_not_found"
            elif nums["departure_city_id"] == nums["arrival_city_id"]:
                reason = "same_cities"
            elif (nums["departure_city_id"] not in cities or nums["arrival_city_id"] not in cities
                  or nums["duration_minutes"] <= 0 or cents(price) <= 0):
                reason = "constraint_violation"
            else:
                reason = "ok"
            tid = None
            if reason == "ok":
                tid, next_trip = next_trip, next_trip + 1
                y, m, d = (int(x) for x in texts["departure_date"].split("-"))
                state.trips[tid] = {"trip_id": tid, "price": cents(price), "status": "Active",
                                    "available_seats": buses[nums["bus_id"]]["total_seats"],
                                    "departure_date": dt.date(y, m, d),
                                    "departure_time": texts["departure_time"] + ":00"}
            out[seq] = (kind, reason, tid)
    return out


def serial_cancellations(folder: str, cutoff_hours=None) -> dict[int, tuple]:
    """Cancellations alone, one at a time against the snapshot."""
    state = State(folder)
    out = {}
    for r in distinct_requests(folder, {"cancel"}):
        reason, refund = state.cancel(r, cutoff_hours)
        p = payload(r)
        out[r["seq"]] = (reason, whole(p.get("ticket_id")) if p else None, refund)
    return out
