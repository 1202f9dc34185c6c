"""Property manager exception workload across the budget, receivable, backlog
and compliance reports.

Each report is rolled up to manager name on its own (null names left out;
namesakes merge), the four roll-ups are full-outer-joined with zero fill, and
the managers are scored, densely ranked and tiered.  Everything after the
roll-ups is at manager grain, so the global rank window is small by construction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NAME = "property_manager_name"


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def workload_tier(rank: Column) -> Column:
    """Ranks 1-3 are high workload, 4-7 moderate, the rest standard."""
    return (
        F.when(rank <= 3, F.lit("High workload"))
        .when(rank <= 7, F.lit("Moderate workload"))
        .otherwise(F.lit("Standard workload"))
    )


def manager_workload(
    budget: DataFrame, ar: DataFrame, backlog: DataFrame, findings: DataFrame
) -> DataFrame:
    """Per manager name: workload measures, score, dense rank and tier.

    The inputs are the budget_variance, ar_aging, work_order_backlog and
    compliance_findings reports, with their rounded values.
    """
    named = F.col(NAME).isNotNull()
    b = budget.where(named).groupBy(NAME).agg(
        F.countDistinct("property_id").alias("properties_managed"),
        _count_if(F.col("budget_variance_priority") == "Management review recommended").alias("budget_review_properties"),
        _count_if(F.col("noi_trend_status") == "Declining NOI").alias("declining_noi_properties"),
        _count_if(F.col("ebitda_trend_status") == "Declining EBITDA").alias("declining_ebitda_properties"),
        F.sum("total_income_variance").alias("total_income_variance"),
        F.sum("total_expense_variance").alias("total_expense_variance"),
    )
    a = ar.where(named).groupBy(NAME).agg(
        _count_if(F.col("ar_risk_status").isin("Critical AR risk", "High AR risk")).alias("high_or_critical_ar_tenants"),
        F.sum("latest_outstanding_balance").alias("latest_ar_outstanding_balance"),
    )
    w = backlog.where(named).groupBy(NAME).agg(
        F.sum("active_backlog_count").alias("active_backlog_count"),
        F.sum("overdue_active_backlog_count").alias("overdue_active_backlog_count"),
        F.sum("critical_priority_count").alias("critical_work_order_count"),
        F.sum("high_priority_count").alias("high_priority_work_order_count"),
        F.sum("estimated_work_order_cost").alias("estimated_work_order_cost"),
    )
    c = findings.where(named).groupBy(NAME).agg(
        F.count(F.lit(1)).alias("open_compliance_findings"),
        _count_if(F.col("severity") == "High").alias("high_severity_open_findings"),
        _count_if(F.col("recommended_follow_up_priority") == "Immediate action").alias("immediate_action_findings"),
        F.countDistinct("property_id").alias("properties_with_open_findings"),
    )
    merged = reduce(lambda x, y: x.join(y, NAME, "full"), [b, a, w, c])
    counts = (
        "properties_managed",
        "budget_review_properties",
        "declining_noi_properties",
        "declining_ebitda_properties",
        "high_or_critical_ar_tenants",
        "active_backlog_count",
        "overdue_active_backlog_count",
        "critical_work_order_count",
        "high_priority_work_order_count",
        "open_compliance_findings",
        "high_severity_open_findings",
        "immediate_action_findings",
        "properties_with_open_findings",
    )
    money = ("total_income_variance", "total_expense_variance", "latest_ar_outstanding_balance", "estimated_work_order_cost")
    filled = merged.select(
        NAME,
        *[F.coalesce(F.col(k).cast("long"), F.lit(0).cast("long")).alias(k) for k in counts],
        *[F.coalesce(F.col(k), F.lit(0)).cast("decimal(18,2)").alias(k) for k in money],
    )
    score = (
        F.col("budget_review_properties")
        + F.col("high_or_critical_ar_tenants")
        + F.col("overdue_active_backlog_count")
        + F.col("high_severity_open_findings")
        + F.col("immediate_action_findings")
    ).cast("long")
    scored = filled.withColumn("exception_workload_score", score)
    # Manager grain: a single-partition window over at most one row per name.
    rank = F.dense_rank().over(Window.orderBy(F.desc("exception_workload_score"))).cast("int")
    ranked = scored.withColumn("workload_rank", rank)
    return ranked.select(
        NAME,
        "workload_rank",
        workload_tier(F.col("workload_rank")).alias("workload_tier"),
        "properties_managed",
        "budget_review_properties",
        "declining_noi_properties",
        "declining_ebitda_properties",
        "total_income_variance",
        "total_expense_variance",
        "high_or_critical_ar_tenants",
        "latest_ar_outstanding_balance",
        "active_backlog_count",
        "overdue_active_backlog_count",
        "critical_work_order_count",
        "high_priority_work_order_count",
        "estimated_work_order_cost",
        "open_compliance_findings",
        "high_severity_open_findings",
        "immediate_action_findings",
        "properties_with_open_findings",
        "exception_workload_score",
    )
