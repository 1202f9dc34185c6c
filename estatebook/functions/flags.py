"""The single truth rule for yes/no text flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased spellings that mean "true"; anything else, null included, is false.
TRUE_SPELLINGS = ("true", "1", "yes")


def truthy(c: Column | str) -> Column:
    """True when the lower-cased text is exactly one of TRUE_SPELLINGS.

    There is no trimming, so ``' true'`` is false; null is false.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(col.cast("string")).isin(*TRUE_SPELLINGS), F.lit(False))


def flag01(c: Column | str) -> Column:
    """The truth rule as an integer 1 or 0."""
    return truthy(c).cast("int")
