"""The request log: from raw JSON payloads to typed requests.

Each log row is ``(seq, ts, kind, user_id, role, payload)``. A request may be
delivered more than once (identical rows); ``seq`` identifies it. Payloads
are parsed once into a string map and each field is then typed with
built-in, non-failing casts, so a malformed value becomes a rejected row
instead of a failed job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.expressions import (
    DECIMAL_PATTERN, TIME_PATTERN, WHOLE_PATTERN)

# Fields of each request kind, by the type they must parse as.
ID_FIELDS = {
    "search": ("departure_city_id", "arrival_city_id"),
    "purchase": ("trip_id",),
    "cancel": ("ticket_id",),
    "new_coupon": ("usage_limit",),
    "new_trip": ("bus_id", "departure_city_id", "arrival_city_id",
                 "duration_minutes"),
}
DECIMAL_FIELDS = {
    "topup": ("amount",),
    "new_coupon": ("discount_rate",),
    "new_trip": ("price",),
}
DATE_FIELDS = {
    "search": ("departure_date",),
    "new_coupon": ("expiry_date",),
    "new_trip": ("departure_date",),
}
TIME_FIELDS = {"new_trip": ("departure_time", "arrival_time")}
TEXT_FIELDS = {
    "search": ("sort_by", "sort_order"),
    "purchase": ("coupon_code",),
    "topup": ("payment_method",),
    "coupon_check": ("coupon_code",),
    "login": ("email", "password_hash"),
    "signup": ("first_name", "last_name", "email", "phone", "password", "id_number"),
    "profile_patch": ("first_name", "last_name", "phone", "address"),
    "new_coupon": ("coupon_code", "description"),
}
KINDS = ("search", "purchase", "cancel", "topup", "coupon_check", "login", "signup",
         "profile_patch", "new_coupon", "new_trip")

# A JSON list of strings; possessive, so long lists need no deep recursion.
TEXT_LIST_PATTERN = (r'^\[\s*+(?:(?:null|"(?:[^"\\]|\\.)*+")\s*+(?:,\s*+(?:null|"(?:[^"\\]|\\.)*+")\s*+)*+)?+\]$')
ID_LIST_PATTERN = r"^\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]$"


def dedupe(requests: DataFrame) -> DataFrame:
    """One row per seq; repeated deliveries are identical copies."""
    return requests.dropDuplicates(["seq"])


def json_object(payload: Column) -> Column:
    """The fields of a payload that is exactly one JSON object, else null.

    As the only element of a list, an object with anything after it, or two
    of them, cannot pass for one.
    """
    wrapped = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<map<string,string>>",
                          {"allowSingleQuotes": "false"})
    return F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0)))


def _field(m: Column, name: str) -> Column:
    return F.try_element_at(m, F.lit(name))


def parse_whole(text: Column) -> Column:
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """A number with six decimals that compares with round limits, and rounds
    to cents, as the exact one does: further digits never round it up to a
    limit, and leave a trace where all six decimals would be lost in it.
    Numbers beyond 10^15 count as 10^15."""
    plain, step = F.trim(text), F.lit("0.000001").cast("decimal(7,6)")
    exact, size = plain.try_cast("decimal(38,18)"), plain.try_cast("double")
    near = exact.try_cast("decimal(24,6)")
    down = F.when(near > exact, near - step).otherwise(near)
    traced = F.when((exact > 0) & (down != exact) & (down % F.lit("0.00001").cast("decimal(6,5)") == 0),
                    down + step).otherwise(down)
    value = F.when(size >= 1e15, F.lit(10 ** 15)).when(size <= -1e15, F.lit(-10 ** 15)).otherwise(traced)
    return F.when(plain.rlike(DECIMAL_PATTERN), value.try_cast("decimal(24,6)"))


def parse_date(text: Column) -> Column:
    """Year-month-day with unpadded digits allowed; must name a real day."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
                  F.try_to_date(text, "yyyy-M-d"))


def parse_time(text: Column) -> Column:
    return F.when(text.rlike(TIME_PATTERN), text)


def _kind_fields(table: dict[str, tuple[str, ...]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for kind, names in table.items():
        for name in names:
            out.setdefault(name, []).append(kind)
    return out


def _only(table: dict[str, tuple[str, ...]], kinds: tuple[str, ...]) -> dict[str, tuple[str, ...]]:
    return {k: v for k, v in table.items() if k in kinds}


def _bad(table: dict[str, tuple[str, ...]], m: Column, kind: Column,
         parser) -> Column:
    """True when a present, non-null field of the row's kind fails to parse."""
    tests = []
    for name, kinds in _kind_fields(table).items():
        raw = _field(m, name)
        tests.append(kind.isin(*kinds) & raw.isNotNull() & parser(raw).isNull())
    if not tests:
        return F.lit(False)
    return F.greatest(*[F.coalesce(t, F.lit(False)) for t in tests]) if len(tests) > 1 \
        else F.coalesce(tests[0], F.lit(False))


def parse_requests(requests: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Type every request: validity, first reject reason and typed fields.

    Expects one row per seq (see :func:`dedupe`). Fields are null when
    absent, JSON null, or unreadable. ``kinds`` limits the checks and typed
    fields to the kinds the caller reads (a smaller generated program); the
    other fields are still present, as nulls, and rows of other kinds are
    judged as having no typed fields.
    """
    ids, decimals = _only(ID_FIELDS, kinds), _only(DECIMAL_FIELDS, kinds)
    dates, times = _only(DATE_FIELDS, kinds), _only(TIME_FIELDS, kinds)
    texts = {n for k in kinds for n in TEXT_FIELDS.get(k, ())}
    m = json_object(F.col("payload"))
    base = requests.select("seq", "ts", "kind", "user_id", "role", "payload",
                           m.alias("_m"))
    mc, kind = F.col("_m"), F.col("kind")

    def list_bad(c: Column) -> Column:
        return ~c.rlike(ID_LIST_PATTERN)

    def names_bad(c: Column) -> Column:
        return ~c.rlike(TEXT_LIST_PATTERN)

    bad_list = F.coalesce(
        (kind == "purchase")
        & _field(mc, "seat_ids").isNotNull() & list_bad(_field(mc, "seat_ids")),
        F.lit(False))
    bad_names = F.coalesce(
        (kind == "purchase") & _field(mc, "passenger_names").isNotNull()
        & names_bad(_field(mc, "passenger_names")), F.lit(False))
    if "purchase" not in kinds:
        bad_list, bad_names = F.lit(False), F.lit(False)
    bad_number = (_bad(ids, mc, kind, parse_whole)
                  | _bad(decimals, mc, kind, parse_decimal) | bad_list)
    bad_date = _bad(dates, mc, kind, parse_date)
    bad_time = _bad(times, mc, kind, parse_time)
    reason = (F.when(mc.isNull() | bad_names, F.lit("bad_json"))
              .when(bad_number, F.lit("bad_number"))
              .when(bad_date, F.lit("bad_date"))
              .when(bad_time, F.lit("bad_time")))

    typed = [F.col(c) for c in ("seq", "ts", "kind", "user_id", "role", "payload")]
    typed += [(reason.isNull()).alias("valid"), reason.alias("reject_reason")]

    def typed_field(name: str, wanted: dict[str, tuple[str, ...]], parser, type_name: str,
                    with_text: bool) -> list[Column]:
        """The typed value (and, for values checked as text, the raw text)
        of a field, or nulls when none of the read kinds carries it."""
        used = any(name in v for v in wanted.values())
        raw = _field(mc, name)
        out = [(parser(raw) if used else F.lit(None).cast(type_name)).alias(name)]
        if with_text:
            out.append((raw if used else F.lit(None).cast("string")).alias(f"{name}_text"))
        return out

    for name in sorted({n for v in ID_FIELDS.values() for n in v}):
        typed += typed_field(name, ids, parse_whole, "bigint", False)
    for name in sorted({n for v in DECIMAL_FIELDS.values() for n in v}):
        typed += typed_field(name, decimals, parse_decimal, "decimal(24,6)", True)
    for name in sorted({n for v in DATE_FIELDS.values() for n in v}):
        typed += typed_field(name, dates, parse_date, "date", True)
    for name in sorted({n for v in TIME_FIELDS.values() for n in v}):
        typed += typed_field(name, times, parse_time, "string", True)
    if "purchase" in kinds:
        seat_text = _field(mc, "seat_ids")
        typed.append(F.when(seat_text.rlike(ID_LIST_PATTERN),
                            F.from_json(seat_text, "array<bigint>")).alias("seat_ids"))
        typed.append(F.from_json(_field(mc, "passenger_names"), "array<string>")
                     .alias("passenger_names"))
    else:
        typed.append(F.lit(None).cast("array<bigint>").alias("seat_ids"))
        typed.append(F.lit(None).cast("array<string>").alias("passenger_names"))
    all_texts = sorted({n for v in TEXT_FIELDS.values() for n in v})
    for name in all_texts:
        typed.append(_field(mc, name).alias(name) if name in texts
                     else F.lit(None).cast("string").alias(name))
    typed.append(F.coalesce(F.map_keys(mc), F.array().cast("array<string>"))
                 .alias("present_fields"))
    return base.select(*typed)


def read_requests(requests: DataFrame) -> DataFrame:
    """Validity summary of every distinct request of the log."""
    return parse_requests(dedupe(requests)).select(
        "seq", "ts", "kind", "user_id", "role", "valid", "reject_reason")


def write_requests(parsed: DataFrame, out_dir: str) -> dict[str, str]:
    """Write typed requests partitioned by kind, and the quarantine apart.

    The parsed log is kept (memory, spilling to disk) while both outputs are
    written, so payloads are parsed once; a lost block is recomputed from
    the log.
    """
    typed_dir = f"{out_dir}/typed"
    quarantine_dir = f"{out_dir}/quarantine"
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (parsed.filter("valid").drop("payload")
         .write.mode("errorifexists").partitionBy("kind").parquet(typed_dir))
        (parsed.filter(~F.col("valid"))
         .select("seq", "ts", "kind", "user_id", "role", "reject_reason", "payload")
         .write.mode("errorifexists").parquet(quarantine_dir))
    finally:
        parsed.unpersist()
    return {"typed": typed_dir, "quarantine": quarantine_dir}


SUMMARY_SCHEMA = ("seq long, ts timestamp_ntz, user_id long, role string, "
                  "reject_reason string")


def read_back_summary(spark, written: dict[str, str]) -> DataFrame:
    """The validity summary of written requests: typed rows are valid, the
    quarantine holds the rest with their reasons."""
    typed = (spark.read.schema(SUMMARY_SCHEMA + ", kind string").parquet(written["typed"])
             .select("seq", "ts", "kind", "user_id", "role", F.lit(True).alias("valid"),
                     F.lit(None).cast("string").alias("reject_reason")))
    rejected = (spark.read.schema(SUMMARY_SCHEMA + ", kind string").parquet(written["quarantine"])
                .select("seq", "ts", "kind", "user_id", "role", F.lit(False).alias("valid"),
                        "reject_reason"))
    return typed.unionByName(rejected)
