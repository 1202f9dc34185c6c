"""Unresolved compliance findings with their manager and property workload.

Open findings have a non-null status other than exactly ``Resolved``.  Managers
are grouped by name, so two managers sharing a name merge.

Workload counts are computed at property grain first (one row per property with
open findings), then rolled up to manager names; the distinct property count of
a manager is then a plain count.  The finding rows, which carry long free text,
are joined once to that property-grain table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.functions import first_match, iso_date
from estatebook.operators.financials import property_attributes


def is_open(status: Column | None = None) -> Column:
    s = F.col("status") if status is None else status
    return s.isNotNull() & (s != "Resolved")


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def property_open_findings(reviews: DataFrame) -> DataFrame:
    """Per property with open findings: their number and how many are High."""
    return (
        reviews.where(is_open())
        .groupBy("property_id")
        .agg(
            F.count(F.lit(1)).alias("property_open_finding_count"),
            _count_if(F.col("severity") == "High").alias("property_high_severity_open_count"),
        )
    )


def _property_severity_counts(reviews: DataFrame) -> DataFrame:
    sev = F.col("severity")
    return (
        reviews.where(is_open())
        .groupBy("property_id")
        .agg(
            F.count(F.lit(1)).alias("open_n"),
            _count_if(sev == "High").alias("high_n"),
            _count_if(sev == "Medium").alias("medium_n"),
            _count_if(sev == "Low").alias("low_n"),
        )
    )


def _named_property_counts(reviews: DataFrame, properties: DataFrame, managers: DataFrame) -> DataFrame:
    names = managers.select("property_manager_id", "property_manager_name")
    return (
        _property_severity_counts(reviews)
        .join(properties.select("property_id", "property_manager_id"), "property_id")
        .join(names, "property_manager_id", "left")
    )


def manager_open_findings(reviews: DataFrame, properties: DataFrame, managers: DataFrame) -> DataFrame:
    """Per manager name: open findings by severity and the properties they touch.

    Reviews of unknown properties drop out; a missing manager forms the null name.
    """
    per_property = _named_property_counts(reviews, properties, managers)
    return per_property.groupBy("property_manager_name").agg(
        F.sum("open_n").cast("long").alias("open_finding_count"),
        F.sum("high_n").cast("long").alias("high_severity_open_count"),
        F.sum("medium_n").cast("long").alias("medium_severity_open_count"),
        F.sum("low_n").cast("long").alias("low_severity_open_count"),
        F.count(F.lit(1)).alias("properties_with_open_findings"),
    )


def compliance_findings(reviews: DataFrame, properties: DataFrame, managers: DataFrame) -> DataFrame:
    """Every open finding with its property, workload counts and follow-up priority."""
    attrs = property_attributes(properties, managers)
    per_property = _property_severity_counts(reviews).join(attrs, "property_id")
    manager_counts = (
        per_property.where(F.col("property_manager_name").isNotNull())
        .groupBy("property_manager_name")
        .agg(
            F.sum("open_n").cast("long").alias("manager_open_finding_count"),
            F.sum("high_n").cast("long").alias("manager_high_severity_open_count"),
            F.count(F.lit(1)).alias("properties_with_open_findings"),
        )
    )
    property_info = per_property.select(
        "property_id",
        "property_address",
        "borough",
        "neighborhood",
        "asset_type",
        "property_manager_name",
        F.col("open_n").alias("property_open_finding_count"),
        F.col("high_n").alias("property_high_severity_open_count"),
    ).join(manager_counts, "property_manager_name", "left")

    sev, status = F.col("severity"), F.col("status")
    follow_up = first_match(
        [
            ((sev == "High") & (status == "Open"), "Immediate action"),
            (sev == "High", "High priority follow-up"),
            (status == "Open", "Open item follow-up"),
        ],
        "Continue review",
    )
    findings = reviews.where(is_open()).withColumn("month", iso_date("month"))
    return findings.join(property_info, "property_id").select(
        "review_id",
        "month",
        "property_id",
        "property_address",
        "borough",
        "neighborhood",
        "asset_type",
        "property_manager_name",
        "manager_open_finding_count",
        "manager_high_severity_open_count",
        "properties_with_open_findings",
        "property_open_finding_count",
        "property_high_severity_open_count",
        F.col("owner").alias("finding_owner"),
        "review_type",
        "issue_category",
        "severity",
        "status",
        "finding_description",
        "recommendation",
        follow_up.alias("recommended_follow_up_priority"),
    )
