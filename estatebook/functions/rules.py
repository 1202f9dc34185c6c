"""First-match classification rules.

A rule list is evaluated in order; the first condition that is true gives the
label.  A null condition does not match, as in SQL ``CASE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def sign_label(value: Column, negative: str, positive: str, neutral: str) -> Column:
    """Label by sign; zero and null get the neutral label."""
    return first_match([(value < 0, negative), (value > 0, positive)], neutral)
