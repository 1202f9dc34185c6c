"""Vendor spend per property and the leasing pipeline by stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.functions import half_up_ratio, money
from estatebook.operators.financials import property_attributes
from estatebook.operators.invoices import exception_conditions
from estatebook.operators.quality import departs

# Standard win probability of each leasing stage.
STAGE_PROBABILITIES = {
    "Lead": "0.1",
    "Tour Scheduled": "0.2",
    "Proposal": "0.35",
    "Negotiation": "0.55",
    "Final Review": "0.75",
    "Closed Won": "1.0",
    "Closed Lost": "0.0",
}


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def vendor_spend_by_property(
    invoices: DataFrame, vendors: DataFrame, properties: DataFrame, managers: DataFrame
) -> DataFrame:
    """Per property and vendor: invoice count, spend, exception invoices and
    the exception rate, to show which vendors drive a property's exceptions.

    Invoices are aggregated on ids first (map-side combined, so a hot vendor or
    property ships one row per pair and partition); names are joined after.
    """
    exc = exception_conditions()["has_invoice_exception"]
    pairs = invoices.groupBy("property_id", "vendor_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoice_amount").alias("spend"),
        _count_if(exc).alias("exception_invoice_count"),
    )
    names = vendors.select("vendor_id", F.col("vendor_name").alias("vendor_master_name"))
    attrs = property_attributes(properties, managers).select("property_id", "property_address", "property_manager_name")
    return pairs.join(attrs, "property_id").join(names, "vendor_id", "left").select(
        "property_id",
        "property_address",
        "property_manager_name",
        "vendor_id",
        "vendor_master_name",
        F.col("invoice_count").cast("long").alias("invoice_count"),
        money("spend").alias("total_invoice_amount"),
        "exception_invoice_count",
        half_up_ratio(F.col("exception_invoice_count") * 100, F.col("invoice_count"), 1)
        .cast("decimal(9,1)").alias("exception_rate_pct"),
    )


def leasing_pipeline_by_stage(pipeline: DataFrame) -> DataFrame:
    """Per stage as written: opportunities, expected and weighted rent, and the
    rows whose probability differs from the stage's standard probability or whose
    weighted rent is not rent times probability (within two cents)."""
    standard = F.lit(None).cast("decimal(9,4)")
    for stage, p in reversed(list(STAGE_PROBABILITIES.items())):
        standard = F.when(F.col("stage") == stage, F.lit(p).cast("decimal(9,4)")).otherwise(standard)
    off_stage = F.coalesce(F.col("probability") != standard, F.lit(True))
    off_weight = departs(F.col("weighted_monthly_rent"), F.col("expected_monthly_rent") * F.col("probability"))
    return pipeline.groupBy("stage").agg(
        F.count(F.lit(1)).alias("opportunity_count"),
        money(F.sum("expected_monthly_rent")).alias("expected_monthly_rent"),
        money(F.sum("weighted_monthly_rent")).alias("weighted_monthly_rent"),
        _count_if(off_stage).alias("probability_off_stage_count"),
        _count_if(off_weight).alias("weighted_rent_mismatch_count"),
    )
