"""Drivers of a variance, unusual months, medians and overbooked units on small made-up rows and against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from builders import table
from estatebook.functions.formatting import signed_dollars_short
from estatebook.functions.spread import medians
from estatebook.operators.leases import overbooked_unit_periods
from estatebook.operators.variances import unusual_property_months, variance_drivers
from estatebook.sources.catalog import read_table


def test_medians_equal_plain_ones(spark):
    rng = random.Random(4)
    rows = [(g, rng.choice([1.0, rng.gauss(1, 0.2), -rng.random() * 1000])) for g in ["a", "b", "b", None] for _ in range(rng.choice([50, 51]))]
    rows += [("one", 5.0), ("two", -1.0), ("two", 2.0), ("two", None)]
    found = {r.g: r.middle for r in medians(spark.createDataFrame([r for r in rows if r[0]], "g string, v double"), ["g"], "v", "middle").collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if g and v is not None:
            groups[g].append(v)
    assert found == pytest.approx({g: median(v) for g, v in groups.items()})


def test_labels_keep_every_minus(spark):
    labels = {"-3950000": "$-4.0M", "-12500": "$-12K", "-950": "$-950", "-0.4": "$-0", "999999": "$1,000K", "0": "$0", "2500000000": "$2,500.0M"}
    rows = spark.createDataFrame([(Decimal(k),) for k in labels], "v decimal(18,2)")
    assert [r[0] for r in rows.select(signed_dollars_short("v")).collect()] == list(labels.values())


def test_fewest_groups_explain_a_variance(spark):
    amounts = {"P1": -500, "P2": -300, "P3": -300, "P4": 100, "P5": 0, "lost": -10}
    financials = table(spark, "monthly_financials", [{"property_id": p, "income_variance": v, "expense_variance": 5 if p == "P1" else -5 if p == "P2" else None} for p, v in amounts.items()])
    properties = table(spark, "property_base", [{"property_id": f"P{i}", "borough": "north" if i < 3 else None} for i in range(1, 6)])
    rows = variance_drivers(financials, properties).orderBy("dimension", "driver_rank").collect()
    assert {r.measure for r in rows} == {"income_variance"}
    found = {d: [(r.group_value, r.group_variance, str(r.explained_share)) for r in rows if r.dimension == d] for d in ("borough", "property_id")}
    assert found["borough"] == [("north", -800, "0.7921"), (None, -210, "1.0000")]
    assert found["property_id"] == [("P1", -500, "0.4950"), ("P2", -300, "0.7921"), ("P3", -300, "1.0891")]
    with pytest.raises(ValueError):
        variance_drivers(financials, properties, share=1.5)


def plain_unusual(rows, limit=3.5):
    """The same rule over dictionaries."""
    found = {}
    for measure in ("actual_income", "actual_expenses"):
        amounts = defaultdict(lambda: defaultdict(int))
        for r in {r.financial_id: r for r in rows}.values():
            amounts[r.property_id][r.month] += r[measure]
        usual = {p: float(median(m.values())) for p, m in amounts.items() if len(m) >= 6 and median(m.values()) > 0}
        levels = {(p, m): float(a) / usual[p] for p in usual for m, a in amounts[p].items()}
        season = {m: median([v for (_, k), v in levels.items() if k == m]) for m in {k for _, k in levels}}
        for p in usual:
            off = {m: levels[p, m] - season[m] for m in amounts[p]}
            spread = max(median(map(abs, off.values())), 0.01)
            found |= {(p, m, measure): 0.6745 * d / spread for m, d in off.items() if abs(0.6745 * d / spread) > limit}
    return found


def test_unusual_months_equal_a_plain_version(spark, sf001):
    financials = read_table(spark, sf001, "monthly_financials")
    expected = plain_unusual(financials.collect())
    found = {(r.property_id, str(r.month), r.measure): r.score for r in unusual_property_months(financials).collect()}
    assert found == pytest.approx(expected) and found
    larger = financials.withColumn("actual_income", F.when(F.col("property_id") == "PROP-000000001", F.col("actual_income") * 3).otherwise(F.col("actual_income")).cast("decimal(18,2)"))
    assert {(r.property_id, str(r.month), r.measure): r.score for r in unusual_property_months(larger).collect()} == pytest.approx(found)


def test_a_season_is_not_unusual_but_a_planted_month_is(spark):
    rows = [{"financial_id": f"{p}-{m}", "property_id": f"P{p}", "month": f"2025-{m:02}-01", "actual_income": (p + 1) * (1000 if m < 11 else 3000), "actual_expenses": 0}
            for p in range(9) for m in range(1, 13)]
    rows[4]["actual_income"] = 5000
    found = unusual_property_months(table(spark, "monthly_financials", [*rows, rows[4]])).collect()
    assert [(r.property_id, r.month, r.measure, r.expected_amount) for r in found] == [("P0", date(2025, 5, 1), "actual_income", 1000.0)]
    assert unusual_property_months(table(spark, "monthly_financials", [])).count() == 0


def test_overbooked_periods_are_as_long_as_possible(spark):
    lease = lambda first, last, units=1, prop="P1": {"property_id": prop, "lease_start_date": first, "lease_end_date": last, "unit_count": units}
    rows = [lease("2025-01-01", "2025-01-31", 2), lease("2025-01-10", "2025-01-19", None), lease("2025-01-20", "2025-01-20", 3), lease("2025-01-25", "2025-01-25"),
            lease("2025-01-05", "2025-01-01", 9), lease("2025-02-30", "2025-03-31", 9), lease("2025-01-01", "2025-01-02", 9, "lost"), lease("2025-01-01", "2025-01-02", 9, "P2")]
    properties = table(spark, "property_base", [{"property_id": "P1", "total_units": 2}, {"property_id": "P2", "total_units": None}])
    found = [tuple(r) for r in overbooked_unit_periods(table(spark, "tenants", rows), properties).orderBy("period_start").collect()]
    assert found == [("P1", date(2025, 1, 10), date(2025, 1, 20), 2, 5, 13, 3), ("P1", date(2025, 1, 25), date(2025, 1, 25), 2, 3, 1, 2)]
