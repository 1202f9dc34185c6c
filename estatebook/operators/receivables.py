"""Tenant receivables: ordinal ranks, history per lease and the AR aging report.

Balances are compared as numbers: a zero balance and an overpayment (negative
balance) do not count as carrying a balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatebook.config import DEFAULT_THRESHOLDS, Thresholds
from estatebook.functions import aging_rank, first_match, half_up_ratio, iso_date, money, priority_rank
from estatebook.operators.financials import latest_month_rows, property_attributes


def ordinal_ranks(receivables: DataFrame) -> DataFrame:
    """Aging bucket and collection priority ranks of each receivable row."""
    return receivables.select(
        "ar_id",
        aging_rank("aging_bucket").alias("aging_bucket_rank"),
        priority_rank("collection_priority").alias("collection_priority_rank"),
    )


def _history(receivables: DataFrame, with_ranks: bool) -> DataFrame:
    ar = receivables.withColumn("month", iso_date("month"))
    positive = F.col("outstanding_balance") > 0
    high = F.col("collection_priority").isin("High", "Critical")
    aggs = [
        money(F.sum("billed_rent")).alias("total_billed_rent"),
        money(F.sum("amount_paid")).alias("total_amount_paid"),
        money(F.sum("outstanding_balance")).alias("total_outstanding_balance"),
        F.countDistinct(F.when(positive, F.col("month"))).alias("months_with_balance"),
        F.sum(F.when(high, 1).otherwise(0)).cast("long").alias("high_or_critical_months"),
    ]
    if with_ranks:
        aggs += [
            F.max(aging_rank("aging_bucket")).alias("worst_aging_bucket_rank"),
            F.max(priority_rank("collection_priority")).alias("worst_collection_priority_rank"),
        ]
    return ar.groupBy("property_id", "tenant_id").agg(*aggs)


def tenant_ar_summary(receivables: DataFrame) -> DataFrame:
    """Per (property, tenant): sums, months in arrears, high-priority rows, worst ranks."""
    return _history(receivables, with_ranks=True)


def receivables_roll_rates(receivables: DataFrame) -> DataFrame:
    """Per month, how many tenants move from each aging bucket to each other one by the next month.

    A tenant is in the worst bucket of its rows of a month.  One without a row in
    the next month moves to null.  The latest month starts no moves.
    """
    month = F.trunc(iso_date("month"), "month")
    buckets = receivables.select("property_id", "tenant_id", month.alias("month"), aging_rank("aging_bucket").alias("rank")).where(
        "month IS NOT NULL"
    )
    by_tenant = Window.partitionBy("property_id", "tenant_id").orderBy("month")
    follows = F.lead("month").over(by_tenant) == F.add_months("month", 1)
    moves = (
        buckets.groupBy("property_id", "tenant_id", "month").agg(F.max("rank").alias("aging_bucket_rank"))
        .withColumn("next_aging_bucket_rank", F.when(follows, F.lead("aging_bucket_rank").over(by_tenant)))
        .where(F.col("month") < buckets.agg(F.max("month")).scalar())
        .groupBy("month", "aging_bucket_rank", "next_aging_bucket_rank").agg(F.count("*").alias("tenant_count"))
    )
    tenants = F.sum("tenant_count").over(Window.partitionBy("month", "aging_bucket_rank"))
    return moves.withColumn("roll_rate", half_up_ratio("tenant_count", tenants, 4).cast("decimal(9,4)"))


def ar_aging(
    receivables: DataFrame,
    tenants: DataFrame,
    properties: DataFrame,
    managers: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Per tenant row in the latest receivables month: history and a risk class.

    History is aggregated on ids first and joined to the tenant and property
    attributes afterwards, so the wide descriptive columns never travel with the
    receivable rows.  Receivable rows without a known tenant or property drop out.
    """
    t = thresholds
    history = _history(receivables, with_ranks=False)
    latest = latest_month_rows(receivables).select(
        "property_id",
        "tenant_id",
        F.col("month").alias("latest_ar_month"),
        F.col("outstanding_balance").alias("latest_outstanding_balance"),
        F.col("aging_bucket").alias("latest_aging_bucket"),
        F.col("collection_priority").alias("latest_collection_priority"),
    )
    tenant_cols = tenants.select(
        "tenant_id", "tenant_name", "tenant_category", "tenant_status", "monthly_rent"
    )
    attrs = property_attributes(properties, managers)
    joined = (
        latest.join(history, ["property_id", "tenant_id"])
        .join(tenant_cols, "tenant_id")
        .join(attrs, "property_id")
    )
    pr, bucket = F.col("latest_collection_priority"), F.col("latest_aging_bucket")
    risk = first_match(
        [
            ((pr == "Critical") | (bucket == "90+") | (F.col("high_or_critical_months") >= t.ar_months_critical),
             "Critical AR risk"),
            ((pr == "High") | (F.col("months_with_balance") >= t.ar_months_high), "High AR risk"),
            (F.col("latest_outstanding_balance") > 0, "Monitor"),
        ],
        "Current",
    )
    return joined.select(
        "property_id",
        "property_address",
        "borough",
        "neighborhood",
        "property_manager_name",
        "tenant_id",
        "tenant_name",
        "tenant_category",
        "tenant_status",
        "monthly_rent",
        "latest_ar_month",
        "latest_outstanding_balance",
        "latest_aging_bucket",
        "latest_collection_priority",
        "total_billed_rent",
        "total_amount_paid",
        "total_outstanding_balance",
        "months_with_balance",
        "high_or_critical_months",
        risk.alias("ar_risk_status"),
    )
