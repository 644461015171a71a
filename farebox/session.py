"""Spark session defaults and the shared scratch location.

Jobs that cut lineage or publish new tables write below the shared folder the
cluster names in ``spark.checkpoint.dir``. On a local session without that
setting, a fresh private folder is created and registered instead; on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: ANSI semantics, UTC wall clock for
# timestamp arithmetic, adaptive execution with skew handling, and no UI.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "farebox", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering one if needed.

    The cluster's ``spark.checkpoint.dir`` wins. Only a local-mode session
    without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="farebox-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder below the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root.removeprefix("file:"), "farebox", name,
                        uuid.uuid4().hex)


def written(df: DataFrame, name: str = "steps") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Lineage ends here, a lost executor repeats nothing before it, and later
    joins shuffle the table anew, so adaptive execution can split hot keys.
    Unlike ``DataFrame.checkpoint`` this also drops what Spark has inferred of
    the columns, which grows with every round of a loop.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps at the same time and return their results in order.

    Spark plans each action on the thread that asks for it, and small ones take
    longer to plan than to run.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        # With PYSPARK_PIN_THREAD off, threads have nothing to inherit and this is no wrapper.
        inherit = [inheritable_thread_target(spark) for _ in steps]
        running = [pool.submit(step if wrap is spark else wrap(step)) for wrap, step in zip(inherit, steps)]
        return [step.result() for step in running]
