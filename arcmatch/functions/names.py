"""Helpers for quoting arbitrary column names and detecting name conflicts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def quoted_columns(df: DataFrame) -> list[str]:
    """Return all column names, quoted so that dots are not parsed as struct field access."""
    return [quoted(name) for name in df.columns]


def check_no_column_conflicts(df: DataFrame, new_columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``new_columns`` already exists in ``df``, ignoring case."""
    existing = {name.lower() for name in df.columns}
    if conflicts := [name for name in new_columns if name.lower() in existing]:
        raise ValueError(
            f"the points already have the columns {conflicts}; rename or drop them"
        )
