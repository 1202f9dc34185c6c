"""The comparable-income benchmark on hand-built records: neighborhood and class
levels, excluded comparables, and rounding of the per-square-foot values."""

from __future__ import annotations

from decimal import Decimal

from builders import manager, prop, table
from estatebook.operators.comparables import comparable_income_benchmark


def _comp(cls, nbhd, sqft, income, expense, noi):
    return {"building_classification": cls, "neighborhood": nbhd, "gross_sqft": sqft,
            "estimated_gross_income": income, "estimated_expense": expense, "net_operating_income": noi}


def _prop(pid, cls, nbhd, sqft, income, expense, noi):
    return {**prop(pid), "building_classification": cls, "neighborhood": nbhd, "gross_sqft": sqft,
            "base_estimated_gross_income": income, "base_estimated_expense": expense,
            "base_net_operating_income": noi}


def test_benchmark_levels_and_values(spark):
    comps = table(spark, "raw_comparables", [
        _comp("A", "River HEIGHTS", 1000, "30000.00", "10000.00", "20000.00"),
        _comp("A", "river heights ", 2000, "50000.00", None, "30000.00"),
        _comp("A", "Hill PARK", 1000, "10000.00", "4000.00", "6000.00"),
        _comp("A", "Hill PARK", 0, "99999.00", "1.00", "99999.00"),      # no square feet: left out
        _comp("B", "Hill PARK", 3000, "9000.00", "12000.00", "-3000.00"),  # negative NOI: no gap
    ])
    props = table(spark, "property_base", [
        _prop("P1", "A", "River Heights", 1000, "40000.00", "15000.00", "25000.00"),
        _prop("P2", "A", "Elsewhere", 3000, "20000.00", "9000.00", "11000.00"),
        _prop("P3", "B", "Hill Park", 1000, "3000.00", "1000.00", "2000.00"),
        _prop("P4", "C", "Hill Park", 1000, "3000.00", "1000.00", "2000.00"),
        _prop("P5", "A", "Hill Park", 0, "3000.00", "1000.00", "2000.00"),
    ])
    mgrs = table(spark, "property_managers", [manager("PM-1", "Ann")])
    got = {r.property_id: r for r in comparable_income_benchmark(comps, props, mgrs).collect()}
    assert len(got) == 5

    p1 = got["P1"]
    assert (p1.benchmark_level, p1.comparable_count) == ("neighborhood", 2)
    assert p1.comparable_income_per_sqft == Decimal("26.67")       # 80,000 / 3,000
    assert p1.comparable_expense_per_sqft == Decimal("10.00")      # only the row with an expense
    assert p1.comparable_noi_per_sqft == Decimal("16.67")
    assert p1.noi_per_sqft == Decimal("25.00")
    assert p1.noi_per_sqft_gap_pct == Decimal("50.0")              # 25 against 50,000 / 3,000
    assert p1.property_manager_name == "Ann"

    p2 = got["P2"]
    assert (p2.benchmark_level, p2.comparable_count) == ("building class", 3)
    assert p2.comparable_noi_per_sqft == Decimal("14.00")          # 56,000 / 4,000
    assert p2.noi_per_sqft == Decimal("3.67")
    assert p2.noi_per_sqft_gap_pct == Decimal("-73.8")             # 11,000/3,000 against 14

    p3 = got["P3"]
    assert p3.benchmark_level == "neighborhood" and p3.comparable_noi_per_sqft == Decimal("-1.00")
    assert p3.noi_per_sqft_gap_pct is None

    p4 = got["P4"]
    assert p4.benchmark_level is None and p4.comparable_count is None and p4.noi_per_sqft == Decimal("2.00")

    p5 = got["P5"]
    assert p5.benchmark_level == "neighborhood" and p5.noi_per_sqft is None and p5.noi_per_sqft_gap_pct is None
