"""The booking application's user-facing messages for outcome reasons.

Outcomes carry a stable ``reason`` code; these are the texts the
application shows for them, for callers that need the original wording.
Amounts are shown with two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.expressions import amount_text

# Fixed message texts by (request kind, reason), as the booking application
# words them.
MESSAGES = {
    ("purchase", "not_user"): "Only users can buy tickets",
    ("purchase", "no_trip"): "No trip selected",
    ("purchase", "no_seat"): "No seat selected",
    ("purchase", "no_name"): "Passenger name required",
    ("purchase", "count_mismatch"): "Seat and passenger count dont match",
    ("purchase", "too_many_seats"): "Maximum 5 seats per booking",
    ("purchase", "trip_not_found"): "Trip not found.",
    ("purchase", "trip_unavailable"): "Trip is not available.",
    ("purchase", "not_enough_seats"): "Not enough seats available.",
    ("purchase", "seat_taken"): "One or more seats are already booked.",
    ("purchase", "invalid_coupon"): "Invalid or expired coupon.",
    ("purchase", "coupon_used"): "Coupon already used.",
    ("cancel", "not_user"): "Only users can cancel tickets",
    ("cancel", "ticket_not_found"): "Ticket not found.",
    ("cancel", "not_active"): "Only active tickets can be cancelled.",
    ("topup", "not_user"): "Only users can add credit",
    ("topup", "invalid_amount"): "Invalid amount",
    ("topup", "not_positive"): "Amount must be positive",
    ("topup", "over_limit"): "Maximum 50,000 TL allowed",
    ("topup", "invalid_method"): "Invalid payment method",
    ("topup", "out_of_range"): "Invalid amount (1-10000 TL).",
    ("coupon_check", "code_required"): "Coupon code required",
    ("coupon_check", "not_found"): "Coupon not found.",
    ("coupon_check", "inactive"): "Coupon is inactive.",
    ("coupon_check", "expired"): "Coupon expired.",
    ("coupon_check", "limit_reached"): "Usage limit reached.",
    ("coupon_check", "already_used"): "Already used this coupon.",
    ("signup", "email_taken"): "This email is already registered",
    ("signup", "id_taken"): "This ID number is already registered",
    ("signup", "ok"): "Registration successful!",
    ("profile_patch", "user_not_found"): "User not found",
    ("profile_patch", "no_fields"): "No fields to update",
    ("profile_patch", "ok"): "Profile updated",
    ("new_coupon", "code_exists"): "This coupon code already exists",
    ("new_coupon", "invalid_date"): "Invalid date format",
    ("new_coupon", "ok"): "Coupon created",
    ("new_trip", "invalid_format"): "Invalid date/time format",
    ("new_trip", "bus_not_found"): "Bus not found",
    ("new_trip", "same_cities"): "Departure and arrival city cannot be same",
}


def message(kind: Column, reason: Column, amount: Column | None = None,
            code: Column | None = None) -> Column:
    """Message text of an outcome. ``amount`` is the final price, refund or
    credited amount and ``code`` the ticket or trip code, where a message
    names them; reasons without a fixed text give null."""
    amount = amount if amount is not None else F.lit(None).cast("decimal(20,2)")
    code = code if code is not None else F.lit(None).cast("string")
    text = F.lit(None).cast("string")
    expr = None
    for (k, r), msg in MESSAGES.items():
        cond = (kind == k) & (reason == r)
        expr = F.when(cond, F.lit(msg)) if expr is None else expr.when(cond, F.lit(msg))
    money = amount_text(amount)
    return (F.when((kind == "purchase") & (reason == "ok"),
                   F.concat(F.lit("Ticket purchased! Code: "), code))
            .when((kind == "purchase") & (reason == "insufficient_credit"),
                  F.concat(F.lit("Insufficient credit. Required: "), money, F.lit(" TL")))
            .when((kind == "cancel") & (reason == "ok"),
                  F.concat(F.lit("Ticket cancelled. Refund: "), money, F.lit(" TL")))
            .when((kind == "topup") & (reason == "ok"),
                  F.concat(money, F.lit(" TL added successfully.")))
            .when((kind == "new_trip") & (reason == "ok"),
                  F.concat(F.lit("Trip created: "), code))
            .when((kind == "coupon_check") & (reason == "valid"),
                  F.concat(amount_text(amount), F.lit("% discount!")))
            .otherwise(F.coalesce(expr, text)))
