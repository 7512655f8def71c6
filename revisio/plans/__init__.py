"""Named jobs. Each is a function of ``(spark, base_dir)`` returning a DataFrame, where
``base_dir`` holds the input tables as ``<name>.parquet``.

Some jobs ship a reference SQL text (``<job>.sql`` beside the code) that states the same result
for DuckDB over the raw tables; tests compare the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None if it has none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
