"""Declared schemas of the snapshot tables and their column defaults.

Every table is read with one of these schemas, never an inferred one. The
defaults are those the booking database declares; they fill a column only
when a file lacks it entirely, never an explicit null.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)
RATING = T.DecimalType(2, 1)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FIRM_ADMIN = _struct(
    ("firm_admin_id", ID), ("first_name", STR), ("last_name", STR),
    ("email", STR), ("phone", STR), ("password_hash", STR), ("is_active", BOOL),
    ("created_at", TS), ("last_login_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "cities": _struct(
        ("city_id", ID), ("city_name", STR), ("is_active", BOOL),
        ("created_at", TS)),
    "companies": _struct(
        ("company_id", ID), ("company_name", STR), ("phone", STR),
        ("email", STR), ("address", STR), ("rating", RATING),
        ("total_ratings", INT), ("is_active", BOOL), ("created_at", TS),
        ("updated_at", TS), ("admins", T.ArrayType(FIRM_ADMIN, True))),
    "users": _struct(
        ("user_id", ID), ("first_name", STR), ("last_name", STR),
        ("email", STR), ("phone", STR), ("password_hash", STR),
        ("id_number", STR), ("role", STR), ("credit_balance", MONEY),
        ("birth_date", DATE), ("address", STR), ("is_active", BOOL),
        ("email_notifications", BOOL), ("sms_notifications", BOOL),
        ("created_at", TS), ("updated_at", TS), ("last_login_at", TS)),
    "buses": _struct(
        ("bus_id", ID), ("company_id", ID), ("plate_number", STR),
        ("total_seats", INT), ("has_wifi", BOOL), ("has_tv", BOOL),
        ("has_refreshments", BOOL), ("has_power_outlet", BOOL),
        ("has_entertainment", BOOL), ("is_active", BOOL), ("created_at", TS)),
    "seats": _struct(
        ("seat_id", ID), ("bus_id", ID), ("seat_number", INT),
        ("seat_row", INT), ("seat_column", STR), ("is_active", BOOL)),
    "trips": _struct(
        ("trip_id", ID), ("trip_code", STR), ("bus_id", ID),
        ("departure_city_id", ID), ("arrival_city_id", ID),
        ("departure_date", DATE), ("departure_time", STR),
        ("arrival_time", STR), ("duration_minutes", INT), ("price", MONEY),
        ("available_seats", INT), ("status", STR), ("created_at", TS),
        ("updated_at", TS)),
    "coupons": _struct(
        ("coupon_id", ID), ("coupon_code", STR), ("discount_rate", RATE),
        ("usage_limit", INT), ("times_used", INT), ("description", STR),
        ("expiry_date", DATE), ("is_active", BOOL), ("created_at", TS),
        ("created_by", ID)),
    "user_coupons": _struct(
        ("user_coupon_id", ID), ("user_id", ID), ("coupon_id", ID),
        ("is_used", BOOL), ("used_at", TS), ("assigned_at", TS)),
    "tickets": _struct(
        ("ticket_id", ID), ("ticket_code", STR), ("user_id", ID),
        ("trip_id", ID), ("coupon_id", ID), ("total_price", MONEY),
        ("discount_amount", MONEY), ("final_price", MONEY), ("status", STR),
        ("purchase_date", TS), ("cancellation_date", TS),
        ("refund_amount", MONEY)),
    "ticket_seats": _struct(
        ("ticket_seat_id", ID), ("ticket_id", ID), ("seat_id", ID),
        ("trip_id", ID), ("passenger_name", STR),
        ("passenger_id_number", STR)),
    "payments": _struct(
        ("payment_id", ID), ("user_id", ID), ("ticket_id", ID),
        ("amount", MONEY), ("payment_type", STR), ("payment_method", STR),
        ("status", STR), ("transaction_reference", STR), ("created_at", TS)),
    "activity_logs": _struct(
        ("log_id", ID), ("action_type", STR), ("table_name", STR),
        ("record_id", ID), ("user_type", STR), ("user_id", ID),
        ("description", STR), ("old_values", STR), ("new_values", STR),
        ("ip_address", STR), ("created_at", TS)),
    "requests": _struct(
        ("seq", ID), ("ts", TS), ("kind", STR), ("user_id", ID),
        ("role", STR), ("payload", STR)),
    # What became of each request, kept beside the snapshot by running jobs.
    "booking_outcomes": _struct(("seq", ID), ("kind", STR), ("success", BOOL), ("reason", STR),
                                ("created_id", ID)),
}

# The eleven tables that make up a booking snapshot (activity_logs has no
# reader or writer; requests is the log that follows a snapshot).
SNAPSHOT_TABLES = (
    "cities", "companies", "users", "buses", "seats", "trips", "coupons",
    "user_coupons", "tickets", "ticket_seats", "payments")

# Wallets hold more than a single amount can.
WALLET = T.DecimalType(20, 2)


def layer_schema(name: str) -> T.StructType:
    """The schema of rows that batches add to or change in a table."""
    return T.StructType([T.StructField(f.name, WALLET if f.name == "credit_balance" else f.dataType, True)
                         for f in SCHEMAS[name].fields])


# The dates by which the growing tables are laid out in months.
MONTH_DATES = {"trips": "departure_date", "tickets": "purchase_date", "payments": "created_at"}

# Declared defaults, used only when a file lacks the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "cities": {"is_active": True},
    "companies": {"rating": 0, "total_ratings": 0, "is_active": True},
    "users": {"role": "User", "credit_balance": 0, "is_active": True,
              "email_notifications": True, "sms_notifications": True},
    "buses": {"has_wifi": False, "has_tv": False,
              "has_refreshments": False, "has_power_outlet": False,
              "has_entertainment": False, "is_active": True},
    "seats": {"is_active": True},
    "trips": {"status": "Active"},
    "coupons": {"times_used": 0, "is_active": True},
    "tickets": {"discount_amount": 0, "status": "Active"},
    "payments": {"status": "Completed"},
}

# Value domains declared by CHECK ... IN constraints.
TRIP_STATUSES = ("Active", "Completed", "Cancelled", "Delayed")
TICKET_STATUSES = ("Active", "Completed", "Cancelled", "Refunded")
PAYMENT_TYPES = ("TicketPurchase", "CreditTopUp", "Refund")
PAYMENT_METHODS = ("CreditCard", "BankTransfer", "UserCredit")
PAYMENT_STATUSES = ("Pending", "Completed", "Failed", "Refunded")
USER_ROLES = ("User", "SystemAdmin")
