"""Writing snapshots and results.

A new snapshot is written to a folder of its own, one Parquet folder per
table. It begins with a manifest and is published by a completion marker
written last. A folder with the one but not the other is refused by readers,
so a job stopped half-way leaves nothing that looks complete, and a rerun
writes to another new folder.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import together
from farebox.sources.layers import layer_name, newest_rows, plan_merge
from farebox.sources.schemas import SCHEMAS, SNAPSHOT_TABLES, layer_schema
from farebox.sources.tables import Parts, Snapshot

PUBLISHED = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` complete; written after every table."""
    spark.createDataFrame([(folder,)], "folder string").coalesce(1) \
        .write.mode("errorifexists").json(os.path.join(folder, PUBLISHED))


def is_published(spark: SparkSession, folder: str) -> bool:
    return exists(spark, os.path.join(folder, PUBLISHED, "_SUCCESS"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def check_same(expected: DataFrame, found: DataFrame, what: str) -> None:
    """Fail unless both have as many rows and the same sum of row hashes."""
    def digest(df: DataFrame):
        hashes = F.xxhash64(*df.columns).cast("decimal(38,0)")
        return df.agg(F.count(F.lit(1)), F.sum(hashes)).first()

    if digest(expected) != digest(found):
        raise ValueError(f"{what} does not read back as it was written; it is not published")


MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, part string, location string"


def begin(spark: SparkSession, folder: str, elsewhere: Mapping[str, Parts]) -> None:
    """Start a snapshot folder with its manifest: the tables that lie, wholly
    or in part, outside their usual place in the folder."""
    rows = [(name, part, location) for name, parts in sorted(elsewhere.items())
            for part, locations in (("whole", (parts.whole,) if parts.whole else ()), ("added", parts.added),
                                    ("changed", parts.changed))
            for location in locations]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1) \
        .write.mode("errorifexists").json(os.path.join(folder, MANIFEST))


def write_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str,
                   extra: Mapping[str, DataFrame] | None = None, base: Snapshot | None = None,
                   added: Mapping[str, DataFrame] | None = None,
                   changed: Mapping[str, DataFrame] | None = None) -> str:
    """Write a snapshot and any extra results, then publish the folder.

    ``tables`` are written whole, with their declared column order. Every
    other table stays where it lies in ``base``, the snapshot that a batch was
    applied to; only the rows ``added`` to it and ``changed`` in it are
    written, and from time to time those of earlier batches with them.
    """
    beside = {n for n in (added or {}) if n not in SNAPSHOT_TABLES}
    parts = {} if base is None else {n: base.parts(n) for n in {*SNAPSHOT_TABLES, *beside} - {*tables}}
    rows = {f"{name}.parquet": (name, df) for name, df in tables.items()}
    for kind, frames in (("added", added or {}), ("changed", changed or {})):
        for name, df in frames.items():
            schema, key = layer_schema(name), SCHEMAS[name].fieldNames()[0]
            # These are read beside the whole table, so they have exact types.
            new = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
            stay, taken, level = plan_merge(getattr(parts[name], kind))
            if taken and kind == "added":
                new = spark.read.schema(schema).parquet(*taken).unionByName(new).repartitionByRange(key)
            elif taken:
                new = newest_rows([*(spark.read.schema(schema).parquet(path) for path in taken), new], [key])
            place = layer_name(f"{name}_{kind}", level)
            rows[place] = (name, new)
            parts[name] = replace(parts[name], **{kind: (*stay, os.path.join(folder, place))})
    begin(spark, folder, parts)
    frames = {place: df.select(*SCHEMAS[name].fieldNames()) if name in SCHEMAS else df
              for place, (name, df) in rows.items()}
    together(spark, *[partial(write_table, df, os.path.join(folder, place))
                      for place, df in {**frames, **(extra or {})}.items()])
    publish(spark, folder)
    return folder


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Parts]:
    """The tables of a snapshot folder that lie elsewhere: a few rows for
    each batch since the tables were last written whole."""
    path = os.path.join(folder, MANIFEST)
    if not exists(spark, path):
        return {}
    if not is_published(spark, folder):
        raise ValueError(f"{folder} holds an unfinished snapshot")
    found: dict[str, dict[str, list[str]]] = {}
    for row in spark.read.schema(MANIFEST_SCHEMA).json(path).collect():
        found.setdefault(row["table_name"], {}).setdefault(row["part"], []).append(row["location"])
    return {name: Parts(kinds.get("whole", [None])[0], tuple(kinds.get("added", ())), tuple(kinds.get("changed", ())))
            for name, kinds in found.items()}
