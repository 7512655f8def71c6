"""The shock snapshot: event, monthly macro and daily rate tables written as JSON records with
explicit nulls, plus a manifest of row counts, chosen daily sources and estimation defaults."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisio.sources.sinks import new_run_dir, publish, utc_time, write_json
from revisio.session import state_dir

# Estimation defaults recorded with the shock snapshot (all as text).
SHOCK_SNAPSHOT_DEFAULTS = {
    "series": "mp1", "shock": "mp1", "rate_outcome": "ffr", "horizon": "24", "shock_lags": "8",
    "dependent_lags": "12", "macro_lags": "12", "aggregation": "main", "included_years": "1993-2025",
    "include_zlb": "false", "include_covid": "false", "impute_zeros": "false", "scale_mode": "shock-rmse",
    "ci": "0.9",
}


def shock_snapshot_write(spark: SparkSession, base_dir: str, built_at: dt.datetime | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Build and write the three tables and the manifest; return the manifest rows.

    Each run is published as a new folder under ``out_dir`` (default: ``shock_snapshot`` in the
    session's checkpoint folder) and the latest published run is the snapshot, so a rerun
    replaces it whole. NaN and infinities are already null in the built tables, and dates are
    written as yyyy-MM-dd. Counts are read back from the written files.
    """
    from revisio.plans.daily import daily_rate_sources, daily_table
    from revisio.plans.events import build_event_table
    from revisio.plans.macro import build_macro_table
    from revisio.sources.tables import load

    built_at = utc_time(built_at)
    out = new_run_dir(out_dir or os.path.join(state_dir(spark), "shock_snapshot"))
    tables = {"events": build_event_table(spark, base_dir), "macro": build_macro_table(spark, base_dir),
              "daily_rates": daily_table(load(spark, base_dir, "feed_lines"))}
    counts = []
    for name, df in tables.items():
        write_json(df, os.path.join(out, name))
        back = spark.read.schema(T.StructType([T.StructField("area", T.StringType())])).json(os.path.join(out, name))
        counts.append(back.groupBy("area").agg(F.count(F.lit(1)).alias("n_rows"))
                          .withColumn("table_name", F.lit(name)))
    write_json(daily_rate_sources(spark, base_dir), os.path.join(out, "daily_sources"))
    defaults = F.create_map(*[x for k, v in SHOCK_SNAPSHOT_DEFAULTS.items() for x in (F.lit(k), F.lit(v))])
    manifest = counts[0].unionByName(counts[1]).unionByName(counts[2]).select(
        "area", "table_name", "n_rows", F.lit(built_at).cast("timestamp").alias("built_at"), defaults.alias("defaults"))
    write_json(manifest, os.path.join(out, "manifest"))
    publish(spark, out)
    return spark.read.schema(manifest.schema).json(os.path.join(out, "manifest"))
