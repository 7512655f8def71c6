"""Writing the input tables that a test makes."""

import os


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write DataFrames as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
