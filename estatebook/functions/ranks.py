"""Ordinal scales for receivable aging, collection priority and severity.

Matching is exact: other spellings, case variants and null rank 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aging buckets from newest to oldest debt.
AGING_BUCKETS = ("Current", "1-30", "31-60", "61-90", "90+")
# Collection priorities from least to most urgent.
COLLECTION_PRIORITIES = ("Low", "Medium", "High", "Critical")
# Finding severities from least to most serious.
SEVERITIES = ("Low", "Medium", "High")


def _ordinal(c: Column | str, scale: tuple[str, ...], other: int = 0) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(other)
    for rank, label in reversed(list(enumerate(scale, start=1))):
        expr = F.when(col == label, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def aging_rank(c: Column | str) -> Column:
    return _ordinal(c, AGING_BUCKETS)


def priority_rank(c: Column | str) -> Column:
    return _ordinal(c, COLLECTION_PRIORITIES)


def severity_rank(c: Column | str) -> Column:
    return _ordinal(c, SEVERITIES)


def severity_display_order(c: Column | str) -> Column:
    """High, Medium, Low first (1, 2, 3); any other value after them (9)."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col == "High", 1).when(col == "Medium", 2).when(col == "Low", 3).otherwise(9)
    ).cast("int")
