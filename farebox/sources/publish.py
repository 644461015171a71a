"""Snapshot-level sources and sinks: typed loading, partitioned snapshots,
JSON-lines and timetable exports, and the relational-database connector.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.expressions import (
    clock_text, date_text, duration_text, money_text)
from farebox.operators.listings import AMENITIES, trip_catalog
from farebox.sources import sinks
from farebox.sources.schemas import MONTH_DATES, SCHEMAS, SNAPSHOT_TABLES
from farebox.sources.tables import Snapshot

NULL_PARTITION = "__null__"

# Sort columns of the growing tables, which are laid out by month.
MONTHLY_LAYOUT = {
    "trips": ("departure_city_id", "arrival_city_id", "departure_date"),
    "tickets": ("user_id", "purchase_date"),
    "payments": ("user_id", "created_at"),
}
UNPARTITIONED_LAYOUT = {
    "users": ("email",),
    "ticket_seats": ("trip_id", "seat_id"),
}


def _counts(frames: dict[str, DataFrame]) -> DataFrame:
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).alias("column_count"))
             for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_snapshot(spark: SparkSession, source: str, folder: str,
                  fmt: str = "parquet") -> DataFrame:
    """Read the eleven snapshot tables with their declared schemas, write the
    typed snapshot to ``folder`` and publish it; return per-table row and
    column counts of what was written. Tables that many batches have added to
    are so brought together again."""
    sinks.write_snapshot(spark, Snapshot.open(spark, source, fmt).tables(), folder)
    written = Snapshot.open(spark, folder)
    return _counts({name: written[name] for name in SNAPSHOT_TABLES})


def part_month(c: str) -> F.Column:
    return F.coalesce(F.date_format(F.col(c), "yyyy-MM"), F.lit(NULL_PARTITION))


def _month_counts(name: str, df: DataFrame) -> DataFrame:
    return df.groupBy("part_month").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "part_month", "row_count")


def write_partitioned_snapshot(spark: SparkSession, snap: Snapshot, folder: str,
                               files_per_month: int = 4) -> DataFrame:
    """Write trips, tickets and payments partitioned by month (range
    partitioned within a month, so a busy month is written by several tasks,
    each file sorted for its access path), users and ticket_seats sorted but
    unpartitioned; the other tables stay where they are. The folder is
    published once it has as many rows of each table and month as ``snap``;
    these counts are returned."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = {**MONTHLY_LAYOUT, **UNPARTITIONED_LAYOUT}
    sinks.begin(spark, folder, {n: snap.parts(n) for n in SNAPSHOT_TABLES if n not in laid_out})
    expected, found = [], []
    for name, sort_cols in laid_out.items():
        path = os.path.join(folder, f"{name}.parquet")
        if name in MONTHLY_LAYOUT:
            df = snap[name].withColumn("part_month", part_month(MONTH_DATES[name]))
            laid = (df.repartitionByRange(tasks * files_per_month, "part_month", *sort_cols)
                    .sortWithinPartitions("part_month", *sort_cols))
            sinks.write_table(laid, path, ["part_month"])
            back = spark.read.schema(df.schema).parquet(path)
        else:
            df = snap[name].withColumn("part_month", F.lit(""))
            laid = snap[name].repartitionByRange(tasks, *sort_cols).sortWithinPartitions(*sort_cols)
            sinks.write_table(laid, path)
            back = spark.read.schema(snap[name].schema).parquet(path).withColumn("part_month", F.lit(""))
        expected.append(_month_counts(name, df))
        found.append(_month_counts(name, back))
    counts = reduce(DataFrame.unionByName, found)
    sinks.check_same(reduce(DataFrame.unionByName, expected), counts, folder)
    sinks.publish(spark, folder)
    return counts


WRITE_SNAPSHOT_SQL = """
SELECT 'trips' AS table_name, coalesce(strftime(departure_date, '%Y-%m'), '__null__') AS part_month, count(*) AS row_count FROM trips GROUP BY 2
UNION ALL SELECT 'tickets', coalesce(strftime(purchase_date, '%Y-%m'), '__null__'), count(*) FROM tickets GROUP BY 2
UNION ALL SELECT 'payments', coalesce(strftime(created_at, '%Y-%m'), '__null__'), count(*) FROM payments GROUP BY 2
UNION ALL SELECT 'users', '', count(*) FROM users
UNION ALL SELECT 'ticket_seats', '', count(*) FROM ticket_seats
"""


def catalog_json(snap: Snapshot) -> DataFrame:
    """The trip catalog as JSON objects: dates and times as text, money as
    numbers, flags as booleans; null status kept as null."""
    cat = trip_catalog(snap)
    obj = F.struct(
        "trip_id", "trip_code", "company_name", "departure_city", "arrival_city",
        F.date_format("departure_date", "yyyy-MM-dd").alias("departure_date"),
        "departure_time", "arrival_time", "duration_minutes", "price", "available_seats",
        "total_seats", *AMENITIES, "status")
    return cat.select("trip_id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def export_json(spark: SparkSession, snap: Snapshot, folder: str) -> DataFrame:
    """Write the catalog as one JSON-lines folder, publish it if it reads back
    as the catalog, and return the lines as written, keyed by trip."""
    lines = catalog_json(snap)
    lines.select("json").write.mode("errorifexists").text(folder)
    back = spark.read.text(folder).select(
        F.from_json("value", "trip_id long")["trip_id"].alias("trip_id"), F.col("value").alias("json"))
    sinks.check_same(lines, back, folder)
    sinks.publish(spark, folder)
    return back


def timetable(snap: Snapshot) -> DataFrame:
    """Display form of every catalog trip."""
    cat = trip_catalog(snap)
    return cat.select(
        "trip_id", "trip_code", "company_name", "departure_city", "arrival_city",
        date_text("departure_date").alias("date_text"),
        clock_text("departure_time").alias("departure_text"),
        clock_text("arrival_time").alias("arrival_text"),
        duration_text("duration_minutes").alias("duration_text"),
        money_text("price").alias("price_text"),
        part_month("departure_date").alias("departure_month"))


def export_timetable(spark: SparkSession, snap: Snapshot, folder: str) -> DataFrame:
    """Write the timetable partitioned by departure month; return it as read
    back."""
    rows = timetable(snap)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = rows.repartitionByRange(tasks, "departure_month", "trip_id")
    sinks.write_table(laid, folder, ["departure_month"])
    sinks.publish(spark, folder)
    schema = T.StructType([T.StructField(c, T.LongType() if c == "trip_id" else T.StringType())
                           for c in rows.columns])
    return spark.read.schema(schema).parquet(folder).drop("departure_month")


EXPORT_TIMETABLE_SQL = r"""
SELECT t.trip_id, t.trip_code, c.company_name, dc.city_name AS departure_city, ac.city_name AS arrival_city,
  coalesce(strftime(t.departure_date, '%-d %B %Y'), '-') AS date_text,
  coalesce(substr(t.departure_time, 1, 5), '-') AS departure_text,
  coalesce(substr(t.arrival_time, 1, 5), '-') AS arrival_text,
  CASE WHEN t.duration_minutes IS NULL OR t.duration_minutes = 0 THEN '-'
       WHEN t.duration_minutes // 60 = 0 THEN CAST(t.duration_minutes % 60 AS VARCHAR) || 'm'
       WHEN t.duration_minutes % 60 = 0 THEN CAST(t.duration_minutes // 60 AS VARCHAR) || 'h'
       ELSE CAST(t.duration_minutes // 60 AS VARCHAR) || 'h ' || CAST(t.duration_minutes % 60 AS VARCHAR) || 'm' END AS duration_text,
  coalesce(replace(format('{:,}', CAST(round_even(t.price, 0) AS BIGINT)), ',', '.'), '0') || ' TL' AS price_text
FROM trips t JOIN buses b ON t.bus_id = b.bus_id JOIN companies c ON c.company_id = b.company_id
JOIN cities dc ON dc.city_id = t.departure_city_id JOIN cities ac ON ac.city_id = t.arrival_city_id
"""


def import_database(spark: SparkSession, url: str, folder: str,
                    properties: dict[str, str] | None = None, partitions: int = 16) -> DataFrame:
    """Copy the booking tables from a relational database into a snapshot.

    Each table is read in ``partitions`` parallel ranges of its primary key
    (bounds from one min/max query per table), cast to the declared schema,
    written to ``folder`` and published. Returns per-table counts.
    """
    props = dict(properties or {})
    typed = {}
    for name in SNAPSHOT_TABLES:
        schema = SCHEMAS[name]
        if name == "companies":
            schema = T.StructType([f for f in schema.fields if f.name != "admins"])
        key = schema.fields[0].name
        bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                                  properties=props).first())
        lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
        raw = spark.read.jdbc(url, name, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                              numPartitions=partitions, properties=props)
        lower = {c.lower(): c for c in raw.columns}
        cols = []
        for f in schema.fields:
            src = lower.get(f.name.replace("_", "")) or lower.get(f.name)
            cols.append((F.col(src).cast(f.dataType) if src else F.lit(None).cast(f.dataType))
                        .alias(f.name))
        typed[name] = raw.select(*cols)
    typed["companies"] = _nest_firm_admins(spark, url, props, typed["companies"])
    sinks.write_snapshot(spark, typed, folder)
    written = Snapshot.open(spark, folder)
    return _counts({name: written[name] for name in SNAPSHOT_TABLES})


def _nest_firm_admins(spark: SparkSession, url: str, props: dict[str, str],
                      companies: DataFrame) -> DataFrame:
    """Staff accounts live in their own table in the database; the snapshot
    keeps them nested in their company."""
    raw = spark.read.jdbc(url, "firm_admins", properties=props)
    lower = {c.lower(): c for c in raw.columns}
    admin_fields = SCHEMAS["companies"]["admins"].dataType.elementType.fields
    company_col = lower.get("companyid") or lower.get("company_id")
    cols = [(F.col(lower.get(f.name.replace("_", "")) or lower.get(f.name) or f.name)
             .cast(f.dataType).alias(f.name)) for f in admin_fields]
    nested = (raw.select(F.col(company_col).cast("long").alias("company_id"), F.struct(*cols).alias("a"))
              .groupBy("company_id")
              .agg(F.sort_array(F.collect_list("a")).alias("admins")))
    return companies.join(nested, "company_id", "left")
