"""Flags, ranks, dates, exact rounding, rules and display formatting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from estatebook.functions import aging_rank, half_up_ratio, iso_date, month_of_text, priority_rank, truthy, valid_year
from estatebook.functions import formatting as fmt


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_truth_rule(spark):
    cases = {"True": True, "TRUE": True, "yes": True, "YES": True, "1": True, "true": True,
             "y": False, "Y": False, "1.0": False, " true": False, "no": False, "": False, None: False}
    for text, want in cases.items():
        assert _one(spark, truthy("v"), text) is want, text


def test_ordinal_ranks(spark):
    for text, want in {"Current": 1, "1-30": 2, "31-60": 3, "61-90": 4, "90+": 5, "current": 0, "120+": 0, None: 0}.items():
        assert _one(spark, aging_rank("v"), text) == want
    for text, want in {"Low": 1, "Medium": 2, "High": 3, "Critical": 4, "critical": 0, None: 0}.items():
        assert _one(spark, priority_rank("v"), text) == want


def test_strict_dates(spark):
    assert str(_one(spark, iso_date("v"), "2025-02-28")) == "2025-02-28"
    for bad in ("2025-02-30", "N/A", "", "2025-2-03", "2025-02-28 ", None):
        assert _one(spark, iso_date("v"), bad) is None, bad
    assert str(_one(spark, month_of_text("v"), "2025-02-30")) == "2025-02-01"
    assert _one(spark, month_of_text("v"), "N/A") is None
    assert _one(spark, valid_year("v"), 0, "v int") is False
    assert _one(spark, valid_year("v"), 1907, "v int") is True


def test_half_up_ratio_is_exact(spark):
    rows = [(1, 2, 0), (1, 3, 4), (2, 3, 4), (-1, 2, 0), (5, 0, 1), (200_001, 400_000, 1), (124_995, 10**7, 4)]
    df = spark.createDataFrame(rows, "n long, d long, s int")
    values = {}
    for n, d, s in rows:
        one = df.where((F.col("n") == n) & (F.col("d") == d))
        values[(n, d, s)] = one.select(half_up_ratio("n", "d", s).alias("r")).first()["r"]
    assert values[(1, 2, 0)] == Decimal("1")
    assert values[(-1, 2, 0)] == Decimal("-1")
    assert values[(1, 3, 4)] == Decimal("0.3333")
    assert values[(2, 3, 4)] == Decimal("0.6667")
    assert values[(5, 0, 1)] is None
    # 0.5000025 -> 0.5 at one place; 0.0124995 -> 0.0125 at four places (half up, no double rounding)
    assert values[(200_001, 400_000, 1)] == Decimal("0.5")
    assert values[(124_995, 10**7, 4)] == Decimal("0.0125")


def test_display_formats(spark):
    df = spark.createDataFrame([(Decimal("-1234.50"), Decimal("0.9305"), 2145)], "m decimal(18,2), r decimal(9,4), n long")
    r = df.select(
        fmt.dollars("m").alias("a"), fmt.dollars_sign_inside("m").alias("b"), fmt.dollars_millions(F.col("m") * 1000).alias("c"),
        fmt.percent("r").alias("d"), fmt.whole("n").alias("e"),
    ).first()
    # Half to even: 1234.50 shows as 1,234 and 93.05% as 93.0%.
    assert (r.a, r.b, r.c, r.d, r.e) == ("-$1,234", "$-1,234", "-$1.2M", "93.0%", "2,145")


def test_short_label(spark):
    forty_two, forty_three = "x" * 42, "y" * 43
    assert _one(spark, fmt.short_label("v"), forty_two) == forty_two
    assert _one(spark, fmt.short_label("v"), forty_three) == "y" * 39 + "..."


def test_bullet_list_skips_missing_items(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(fmt.bullet_list(F.array("x", "y", "z")).alias("b")).first()["b"] == "- a\n- c"


def test_small_negatives_that_round_to_zero_carry_no_sign(spark):
    df = spark.createDataFrame([(Decimal("-0.40"),), (Decimal("-0.50"),), (Decimal("-0.51"),)], "m decimal(18,2)")
    r = df.select(
        fmt.dollars("m").alias("a"), fmt.dollars_sign_inside("m").alias("b"),
        fmt.dollars_millions(F.col("m") * 100_000).alias("c"),
    ).collect()
    assert [tuple(x) for x in r] == [("$0", "$0", "$0.0M"), ("$0", "$0", "$0.0M"), ("-$1", "$-1", "-$0.1M")]


def test_millions_are_rounded_once(spark):
    df = spark.createDataFrame([(Decimal("1349999.99"),), (Decimal("1250000.01"),), (Decimal("1250000.00"),)], "v decimal(18,2)")
    assert [r.m for r in df.select(fmt.dollars_millions("v").alias("m")).collect()] == ["$1.3M", "$1.3M", "$1.2M"]
