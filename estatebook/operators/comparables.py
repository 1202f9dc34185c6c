"""Each property's base income, expense and NOI per square foot against the
public comparable-income records of the same building class.

Comparables are first summed per (building class, neighborhood) and per
building class, so the public file is reduced to one row per group before it
meets the properties, however many records a group holds.  A property is
benchmarked against its own neighborhood's comparables of its class when there
are any, and against all comparables of its class otherwise.  Ratios are
square-foot weighted (total income over total square feet) and divided in
integer arithmetic, so rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.functions import half_up_ratio


def _area_key(c: str) -> Column:
    """Neighborhood names compared without case or surrounding blanks."""
    return F.lower(F.trim(F.col(c)))


def _sums(comparables: DataFrame, keys: list[Column]) -> DataFrame:
    with_expense = F.col("estimated_expense").isNotNull()
    return comparables.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("comparable_count"),
        F.sum("gross_sqft").alias("c_sqft"),
        F.sum("estimated_gross_income").alias("c_income"),
        F.sum(F.when(with_expense, F.col("gross_sqft"))).alias("c_expense_sqft"),
        F.sum("estimated_expense").alias("c_expense"),
        F.sum("net_operating_income").alias("c_noi"),
    )


def comparable_income_benchmark(comparables: DataFrame, properties: DataFrame, managers: DataFrame) -> DataFrame:
    """Per property: the comparables used (neighborhood or building class level),
    income, expense and NOI per square foot for the property and its
    comparables, and the property's NOI per square foot above (+) or below (-)
    the comparables', in percent.

    Comparables without a positive square footage, income or NOI are left out.
    A property without a positive square footage, or whose class has no
    comparables, keeps its row with null benchmark columns.
    """
    usable = comparables.where(
        (F.col("gross_sqft") > 0)
        & F.col("estimated_gross_income").isNotNull()
        & F.col("net_operating_income").isNotNull()
        & F.col("building_classification").isNotNull()
    )
    local = _sums(usable.where(F.col("neighborhood").isNotNull()),
                  [F.col("building_classification"), _area_key("neighborhood").alias("area")])
    by_class = _sums(usable, [F.col("building_classification")])
    measures = ["comparable_count", "c_sqft", "c_income", "c_expense_sqft", "c_expense", "c_noi"]

    props = properties.select(
        "property_id", F.col("address").alias("property_address"), "neighborhood", "property_manager_id",
        "building_classification", "gross_sqft", "base_estimated_gross_income",
        "base_estimated_expense", "base_net_operating_income", _area_key("neighborhood").alias("area"),
    ).join(managers.select("property_manager_id", "property_manager_name"), "property_manager_id", "left")
    joined = (
        props.join(local.select("building_classification", "area", *[F.col(m).alias(f"n_{m}") for m in measures]),
                   ["building_classification", "area"], "left")
        .join(by_class.select("building_classification", *[F.col(m).alias(f"b_{m}") for m in measures]),
              "building_classification", "left")
    )
    use_local = F.col("n_comparable_count").isNotNull()
    picked = joined.select(
        "property_id", "property_address", "neighborhood", "property_manager_name", "building_classification",
        "gross_sqft", "base_estimated_gross_income", "base_estimated_expense", "base_net_operating_income",
        F.when(use_local, F.lit("neighborhood"))
        .when(F.col("b_comparable_count").isNotNull(), F.lit("building class")).alias("benchmark_level"),
        *[F.when(use_local, F.col(f"n_{m}")).otherwise(F.col(f"b_{m}")).alias(m) for m in measures],
    )
    sqft = F.when(F.col("gross_sqft") > 0, F.col("gross_sqft"))
    cents = F.lit(100).cast("decimal(3,0)")
    p_noi, c_noi = F.col("base_net_operating_income") * cents, F.col("c_noi") * cents
    gap_denominator = F.when(c_noi > 0, c_noi * sqft)
    gap_numerator = (p_noi * F.col("c_sqft") - c_noi * sqft) * cents
    return picked.select(
        "property_id",
        "property_address",
        "building_classification",
        "neighborhood",
        "property_manager_name",
        "benchmark_level",
        F.col("comparable_count").cast("long").alias("comparable_count"),
        half_up_ratio(F.col("base_estimated_gross_income"), sqft, 2).cast("decimal(18,2)").alias("income_per_sqft"),
        half_up_ratio(F.col("c_income"), F.col("c_sqft"), 2).cast("decimal(18,2)").alias("comparable_income_per_sqft"),
        half_up_ratio(F.col("base_estimated_expense"), sqft, 2).cast("decimal(18,2)").alias("expense_per_sqft"),
        half_up_ratio(F.col("c_expense"), F.col("c_expense_sqft"), 2).cast("decimal(18,2)")
        .alias("comparable_expense_per_sqft"),
        half_up_ratio(F.col("base_net_operating_income"), sqft, 2).cast("decimal(18,2)").alias("noi_per_sqft"),
        half_up_ratio(F.col("c_noi"), F.col("c_sqft"), 2).cast("decimal(18,2)").alias("comparable_noi_per_sqft"),
        half_up_ratio(gap_numerator, gap_denominator, 1).cast("decimal(18,1)").alias("noi_per_sqft_gap_pct"),
    )
