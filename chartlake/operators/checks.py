"""Guards that fail a job instead of silently writing nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame


class EmptyInputError(RuntimeError):
    """Raised when a job's input that must not be empty is empty."""


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise when it has no row (reads at most one row)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty")
    return df
