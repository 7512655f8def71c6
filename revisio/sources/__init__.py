"""Readers for the input tables and landed feed files, and writers for snapshots."""

from revisio.sources.tables import conform, load, table_path

__all__ = ["conform", "load", "table_path"]
