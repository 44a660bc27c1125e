"""Deduplicate the catalogue's office export, in which rows with the same id are exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deduplicate_offices(export: DataFrame, *columns: str) -> DataFrame:
    """Return one row per office, projecting to `office_id` and `columns` before the shuffle."""
    return export.select("office_id", *columns).distinct()
