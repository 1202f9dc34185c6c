"""What lies behind a month's variance, and months that break from a property's own pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatebook.functions import half_up_ratio, iso_date
from estatebook.functions.formatting import signed_dollars_short
from estatebook.functions.spread import medians, running

VARIANCES = ("income_variance", "expense_variance")
DIMENSIONS = ("borough", "asset_type", "property_manager_id", "property_id")
AMOUNTS = ("actual_income", "actual_expenses")


def variance_drivers(financials: DataFrame, properties: DataFrame, share: float = 0.8) -> DataFrame:
    """Per month, variance and dimension, the fewest groups that add up to ``share`` of the portfolio's variance.

    Groups are taken from the largest variance in the portfolio's direction on;
    ties go by name, with unknown last.  Every financial row counts, and those
    of unknown properties form a group without a value.  A month without a
    variance has no drivers.
    """
    if not 0 < share <= 1:
        raise ValueError("the share to explain must be above 0 and at most 1")
    zero = F.lit(0).cast("decimal(18,2)")
    by_property = financials.groupBy(iso_date("month").alias("month"), F.col("property_id").alias("of")).agg(
        *(F.sum(F.coalesce(v, zero)).alias(v) for v in VARIANCES))
    known = properties.groupBy(F.col("property_id").alias("of")).agg(
        *(F.min("property_id" if d == "property_id" else d).alias(d) for d in DIMENSIONS))
    values = F.inline(F.array(*(
        F.struct(F.lit(v).alias("measure"), F.lit(d).alias("dimension"), F.col(d).alias("group_value"), F.col(v).alias("variance"))
        for v in VARIANCES for d in DIMENSIONS)))
    keys = ["month", "measure", "dimension"]
    groups = by_property.join(known, "of", "left").select("month", values).groupBy(*keys, "group_value").agg(
        F.sum("variance").cast("decimal(28,2)").alias("group_variance"))
    totals = groups.groupBy(*keys).agg(F.sum("group_variance").cast("decimal(28,2)").alias("total")).where("total != 0").select(
        *(F.col(k).alias(f"{k}_total") for k in keys), "total")
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{k}_total"))
    toward = (F.col("group_variance") * F.signum("total").cast("decimal(1,0)")).cast("decimal(28,2)")
    pulling = groups.join(F.broadcast(totals), same).withColumn("toward", toward).where("toward > 0").select(
        *keys, "group_value", "group_variance", "toward", "total")
    ranked = running(pulling, keys, "toward", {"explained": F.col("toward"), "driver_rank": F.lit(1)}, [F.asc_nulls_last("group_value")])
    goal = F.abs("total") * F.lit(str(share)).cast("decimal(9,8)")
    cents = lambda c: (c * 100).cast("decimal(30,0)")
    return ranked.where(F.col("explained") - F.col("toward") < goal).select(
        *keys, "group_value", F.col("group_variance").cast("decimal(18,2)").alias("group_variance"), F.col("driver_rank").cast("int").alias("driver_rank"),
        half_up_ratio(cents(F.col("explained")), cents(F.abs("total")), 4).cast("decimal(18,4)").alias("explained_share"),
        signed_dollars_short("group_variance").alias("variance_label"),
    )


def unusual_property_months(financials: DataFrame, limit: float = 3.5, fewest_months: int = 6) -> DataFrame:
    """Months whose income or expenses break from the property's own level, once the season is taken out.

    An amount is compared with the property's median; the portfolio's median of
    these levels in a month is its season.  ``score`` is how far a month lies from the season, in
    robust standard deviations of the property (at least 1 % of its median).
    Rows with the same ``financial_id`` count once.  Properties with fewer than ``fewest_months`` months, or a
    median that is not above 0, are left out.
    """
    copy = F.min(F.struct("property_id", iso_date("month").alias("month"), *AMOUNTS)).alias("row")
    rows = financials.where(iso_date("month").isNotNull()).groupBy("financial_id").agg(copy).select("row.*")
    sums = rows.groupBy("property_id", "month").agg(*(F.sum(a).alias(a) for a in AMOUNTS))
    measured = sums.select("property_id", "month", F.inline(F.array(*(
        F.struct(F.lit(a).alias("measure"), F.col(a).cast("decimal(18,2)").alias("amount")) for a in AMOUNTS)))).where("amount IS NOT NULL")
    # A property's months fit into one row, so its medians need no shuffle of their own.
    middle = lambda of: F.expr(f"(element_at({of}, cast((size({of}) + 1) div 2 as int)) + element_at({of}, cast(size({of}) div 2 + 1 as int))) / 2")
    usual = measured.groupBy("property_id", "measure").agg(
        F.sort_array(F.collect_list(F.col("amount").cast("double"))).alias("amounts"), F.collect_list(F.struct("month", "amount")).alias("months")
    ).where(F.size("amounts") >= fewest_months).withColumn("median", middle("amounts")).where("median > 0").drop("amounts")
    levels = usual.select("property_id", "measure", "median", F.inline("months")).withColumn("level", F.col("amount").cast("double") / F.col("median"))
    seasons = medians(levels, ["measure", "month"], "level", "season")
    off = levels.join(F.broadcast(seasons), ["measure", "month"]).withColumn("deviation", F.col("level") - F.col("season"))
    months = off.groupBy("property_id", "measure").agg(
        F.sort_array(F.collect_list(F.abs("deviation"))).alias("sizes"), F.first("median").alias("median"),
        F.collect_list(F.struct("month", "amount", "season", "deviation")).alias("months"))
    scored = months.withColumn("spread", F.greatest(middle("sizes"), F.lit(0.01))).select("property_id", "measure", "median", "spread", F.inline("months"))
    return scored.withColumn("score", 0.6745 * F.col("deviation") / F.col("spread")).where(F.abs("score") > limit).select(
        "property_id", "month", "measure", "amount", (F.col("season") * F.col("median")).alias("expected_amount"), "score")
