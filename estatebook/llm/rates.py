"""Shrinking small groups' rates with a beta prior that is fitted to all groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A fitted prior counts as at least and at most so many observations.
STRENGTH_RANGE = (1.0, 10_000.0)


def prior_strength(groups: DataFrame, bad: str, n: str, mean: str) -> float:
    """How many observations the prior is worth, by the method of moments.

    In a beta-binomial model with mean m and strength s, the squared deviation
    ``n (bad/n - m)^2 / (m (1 - m))`` of a group has the expectation
    ``1 + (n - 1) / (s + 1)``.  Summed over all groups this gives s.  Groups
    that all agree get the strongest prior, and so does a table without groups.
    """
    m = F.col(mean)
    deviation = F.col(n) * F.pow(F.col(bad) / F.col(n) - m, 2) / (m * (1 - m))
    row = groups.where((F.col(n) > 0) & (m > 0) & (m < 1)).agg(
        F.sum(deviation - 1).alias("excess"), F.sum(F.col(n) - 1).alias("room")
    ).first()
    low, high = STRENGTH_RANGE
    if not row.room or row.excess <= 0:
        return high
    return min(high, max(low, row.room / row.excess - 1))


def shrunk(bad: Column, n: Column, mean: Column, strength: float) -> Column:
    """Posterior mean of a group's rate under a beta prior."""
    return (bad + mean * strength) / (n + strength)


def lower_bound(bad: Column, n: Column, mean: Column, strength: float, z: float) -> Column:
    """The posterior mean less ``z`` posterior standard deviations."""
    m = shrunk(bad, n, mean, strength)
    return m - z * F.sqrt(m * (1 - m) / (n + strength + 1))
