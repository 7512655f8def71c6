"""Input tables: one Parquet dataset per table name under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def conform(df: DataFrame, schema, aliases: dict[str, str] | None = None, required=()) -> DataFrame:
    """Bring a loaded table to a known shape.

    Columns named by ``aliases`` (source name to target name) are renamed, known columns are
    cast to their types, absent optional columns become typed nulls and unknown columns are
    dropped. If a ``required`` column is absent the result is an empty table of the same shape,
    so later joins and unions still line up.
    """
    from pyspark.sql import functions as F

    present = {c for c in df.columns}
    renames = {src: dst for src, dst in (aliases or {}).items() if src in present and dst not in present}
    if renames:
        df = df.withColumnsRenamed(renames)
    cols = set(df.columns)
    shaped = df.select(*[(F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
    if any(r not in cols for r in required):
        return shaped.limit(0)
    return shaped
