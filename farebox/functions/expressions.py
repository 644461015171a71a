"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation patterns of the booking application: e-mail address, mobile
# phone number (after removing white space, dashes and parentheses), and the
# 11-digit national identity number.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
PHONE_PATTERN = r"^(5|05|\+905)[0-9]{9}$"
ID_NUMBER_PATTERN = r"^[0-9]{11}$"
# Times of day in requests: H:mm or HH:mm with optional seconds.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"
# Whole numbers and decimals given as JSON numbers or numeric text.
WHOLE_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only (SQL ``TRIM``)."""
    return F.trim(col(c))


def normalize_code(c: Column | str) -> Column:
    """Coupon codes compare trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def normalize_email(c: Column | str) -> Column:
    """E-mail addresses compare trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def is_true(c: Column | str) -> Column:
    """True only for an explicit true; null fails the test."""
    return F.coalesce(col(c), F.lit(False))


def money_text(c: Column | str) -> Column:
    """Whole currency units, half to even, dots between thousands: '1.250 TL'.

    Null gives '0 TL'. The cast to a whole number avoids a '-0'.
    """
    units = F.bround(col(c), 0).cast("long")
    text = F.replace(F.format_number(units, 0), F.lit(","), F.lit("."))
    return F.concat(F.coalesce(text, F.lit("0")), F.lit(" TL"))


def duration_text(c: Column | str) -> Column:
    """'5h 30m', '1h' or '45m'; '-' for zero or null."""
    minutes = col(c)
    hours = F.floor(minutes / 60).cast("long")
    rest = (minutes % 60).cast("long")
    return (F.when(minutes.isNull() | (minutes == 0), F.lit("-"))
            .when(hours == 0, F.concat(rest.cast("string"), F.lit("m")))
            .when(rest == 0, F.concat(hours.cast("string"), F.lit("h")))
            .otherwise(F.concat(hours.cast("string"), F.lit("h "),
                                rest.cast("string"), F.lit("m"))))


def date_text(c: Column | str) -> Column:
    """'5 October 2025'; null gives '-'."""
    return F.coalesce(F.date_format(col(c), "d MMMM yyyy"), F.lit("-"))


def clock_text(c: Column | str) -> Column:
    """'09:30' from a stored 'HH:mm:ss'; null gives '-'."""
    return F.coalesce(F.substring(col(c), 1, 5), F.lit("-"))


def departure_ts(date_col: Column | str, time_col: Column | str) -> Column:
    """Timestamp (no zone) of a departure date and an 'HH:mm[:ss]' time."""
    parts = F.split(col(time_col), ":")
    h = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m = F.try_element_at(parts, F.lit(2)).try_cast("int")
    s = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0))
    return col(date_col).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), h, m, s.cast("decimal(18,6)"))


def hms_text(c: Column | str) -> Column:
    """Normalise a valid 'H:mm[:ss]' time to 'HH:mm:ss'."""
    parts = F.split(col(c), ":")
    h = F.lpad(F.try_element_at(parts, F.lit(1)), 2, "0")
    m = F.try_element_at(parts, F.lit(2))
    s = F.coalesce(F.try_element_at(parts, F.lit(3)), F.lit("00"))
    return F.concat_ws(":", h, m, s)


def amount_text(c: Column | str) -> Column:
    """Money with two decimals for messages: '350.00'."""
    return col(c).cast("decimal(20,2)").cast("string")
