"""Typed loading of snapshot tables.

A *snapshot* is the set of booking tables at one point in time. Tables are
read with their declared schema; columns a file lacks are filled with the
declared default, explicit nulls are kept. Loading is lazy: a table is only
planned when a job asks for it, so column pruning and filter pushdown reach
the Parquet scan.

A table may lie in several folders: as once written whole, rows added by later
batches, and rows they changed. So a batch writes its own rows, not the table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.layers import newest_rows
from farebox.sources.schemas import DEFAULTS, MONTH_DATES, SCHEMAS, SNAPSHOT_TABLES, layer_schema


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` below ``root``: a file or folder."""
    single = os.path.join(root, f"{name}.{fmt}")
    return single if fmt == "parquet" or os.path.exists(single) else os.path.join(root, name)


def stream_path(root: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``: the folder
    itself, or a one-file glob when the table is a single file."""
    path = table_path(root, name)
    if os.path.isfile(path):
        folder, base = os.path.split(path)
        return os.path.join(folder, f"[{base[0]}]{base[1:]}")
    return path


def _stored(field: T.StructField, present: T.StructType | None) -> T.StructField:
    """The declared field, or the file's own if that holds larger amounts."""
    kept = present[field.name].dataType if present is not None else field.dataType
    wider = (isinstance(kept, T.DecimalType) and isinstance(field.dataType, T.DecimalType)
             and kept.scale == field.dataType.scale and kept.precision > field.dataType.precision)
    return T.StructField(field.name, kept if wider else field.dataType, True)


def read_table(spark: SparkSession, path: str, name: str,
               fmt: str = "parquet", since: dt.date | None = None) -> DataFrame:
    """Read one table with its declared schema, filling absent columns.

    ``since`` keeps the rows dated that day or later; of a table written by
    month, only those months are read.
    """
    schema = SCHEMAS[name]
    present = spark.read.format(fmt).load(path).schema if fmt == "parquet" else None
    present_names = set(present.fieldNames()) if present is not None else set(schema.fieldNames())
    read_schema = T.StructType([_stored(f, present) for f in schema.fields if f.name in present_names])
    df = spark.read.format(fmt).schema(read_schema).load(path)
    if since is not None:
        if "part_month" in df.columns:
            df = df.filter(F.col("part_month") >= since.strftime("%Y-%m"))
        df = df.filter(F.col(MONTH_DATES[name]) >= F.lit(since))
    defaults = DEFAULTS.get(name, {})
    cols = []
    for field in schema.fields:
        if field.name in present_names:
            cols.append(F.col(field.name))
        else:
            value = defaults.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class Parts:
    """The folders of one table: the ``whole`` table as once written (none for
    a table that began empty), rows ``added`` since, and rows ``changed`` since,
    oldest first. The last change of an id holds, and may bring a new id."""

    whole: str | None
    added: tuple[str, ...] = ()
    changed: tuple[str, ...] = ()


def read_parts(spark: SparkSession, parts: Parts, name: str, fmt: str = "parquet",
               since: dt.date | None = None) -> DataFrame:
    """Read a table from all its folders."""
    def later(*paths: str) -> DataFrame:
        rows = spark.read.schema(layer_schema(name)).parquet(*paths)
        return rows if since is None else rows.filter(F.col(MONTH_DATES[name]) >= F.lit(since))

    if parts.whole is None:
        rows = later(*parts.added) if parts.added else spark.createDataFrame([], layer_schema(name))
    else:
        rows = read_table(spark, parts.whole, name, fmt, since)
        if parts.added:
            rows = rows.unionByName(later(*parts.added))
    if parts.changed:
        key = SCHEMAS[name].fieldNames()[0]
        rows = with_changes(rows, newest_rows([later(path) for path in parts.changed], [key]), key)
    return rows


def with_changes(rows: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``rows`` after the ``changed`` ones took the place of those of their id."""
    return rows.join(changed.select(key), key, "left_anti").unionByName(changed)


class Snapshot(Mapping[str, DataFrame]):
    """The booking tables of one snapshot, loaded on first use."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._parts: dict[str, Parts] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "Snapshot":
        """The snapshot in folder ``root``. One that this library began to
        write but did not finish is refused."""
        from farebox.sources.sinks import read_manifest
        snap = cls(spark, root=root, fmt=fmt)
        snap._parts = read_manifest(spark, root)
        return snap

    def parts(self, name: str) -> Parts:
        """Where table ``name`` of this snapshot is read from. What jobs keep
        beside a snapshot begins empty."""
        return self._parts.get(name) or Parts(
            table_path(self.root, name, self.fmt) if name in (*SNAPSHOT_TABLES, "requests") else None)

    def since(self, name: str, day: dt.date) -> DataFrame:
        """Rows of a dated table from ``day`` on, reading only their months
        where the table is laid out by month."""
        if name in self._frames or self.root is None:
            return self[name].filter(F.col(MONTH_DATES[name]) >= F.lit(day))
        return read_parts(self.spark, self.parts(name), name, self.fmt, day)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_parts(self.spark, self.parts(name), name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __iter__(self):
        names = list(SNAPSHOT_TABLES)
        names += [n for n in self._frames if n not in names]
        return iter(names)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Snapshot":
        """A new snapshot sharing every table except those given."""
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        snap = Snapshot(self.spark, root=self.root, frames=merged, fmt=self.fmt)
        snap._parts = dict(self._parts)
        return snap

    def tables(self, names: Iterable[str] = SNAPSHOT_TABLES) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}
