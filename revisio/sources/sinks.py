"""JSON snapshot sinks that publish a new run instead of deleting the previous one.

Each write goes to a fresh ``run-<UTC time>-<id>`` folder under the snapshot root, and readers
take the latest completed run, so a rerun replaces the published snapshot whole without removing
anything that the caller's folder already holds.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_PREFIX = "run-"
DONE_MARKER = "_PUBLISHED"


def new_run_dir(root: str) -> str:
    """A new, not yet existing run folder under ``root`` (names sort by creation time)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(root, f"{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def utc_time(given: dt.datetime | None) -> dt.datetime:
    """The caller's time, or the current second. A time without a zone is taken as UTC; the result
    always has one, so the driver's own time zone plays no part."""
    given = given or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return given if given.tzinfo else given.replace(tzinfo=dt.timezone.utc)


def write_json(df: DataFrame, path: str) -> None:
    """JSON records with every field present (null written as null) and yyyy-MM-dd dates."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, run_dir: str) -> None:
    """Mark a run folder complete; only marked runs are read."""
    jvm, p, fs = _fs(spark, os.path.join(run_dir, DONE_MARKER))
    fs.create(p, False).close()


def latest_run_dir(spark: SparkSession, root: str) -> str | None:
    """The newest published run folder under ``root``, or None."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return None
    runs = sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if st.getPath().getName().startswith(RUN_PREFIX)
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(root, st.getPath().getName(), DONE_MARKER))))
    return os.path.join(root, runs[-1]) if runs else None


def publish_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write a job's output table as a new published Parquet run and return it read back.

    The table lands under ``root`` (default: ``tables/<name>`` in the session's checkpoint folder);
    the newest published run is the current table, and earlier runs are left in place.
    """
    from revisio.session import state_dir

    spark = df.sparkSession
    run = new_run_dir(root or os.path.join(state_dir(spark), "tables", name))
    path = os.path.join(run, "data")
    df.write.mode("errorifexists").parquet(path)
    publish(spark, run)
    return spark.read.parquet(path)
