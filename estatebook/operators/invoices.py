"""Vendor invoice exceptions.

An invoice is an exception when its compliance, late-payment, potential
duplicate or missing-GL flag is true, or its approval status is exactly
``Pending`` or ``Rejected``.  Reports count every invoice row, repeats included.

The vendor report aggregates in two steps: first per (vendor id, vendor name as
written, property), then per vendor group.  The first step is map-side combined,
so a vendor holding a large share of all invoices still shuffles only one row
per property and partition; the second step turns the distinct property count
into a plain count.  The streaming job keeps the first step as its state and
reuses the second step unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.config import DEFAULT_THRESHOLDS, Thresholds
from estatebook.functions import first_match, half_up_ratio, iso_date, money, truthy

FLAG_COLUMNS = {
    "is_late_payment": "late_payment_flag",
    "is_potential_duplicate_review": "potential_duplicate_invoice_flag",
    "is_missing_gl_code": "missing_gl_code_flag",
    "is_compliance_exception": "compliance_flag",
}


def _status_is(label: str) -> Column:
    return F.coalesce(F.col("approval_status") == label, F.lit(False))


def exception_conditions() -> dict[str, Column]:
    """Boolean exception kinds of one invoice row, by output name."""
    conds = {name: truthy(src) for name, src in FLAG_COLUMNS.items()}
    conds["is_pending_approval"] = _status_is("Pending")
    conds["is_rejected"] = _status_is("Rejected")
    any_kind = None
    for c in conds.values():
        any_kind = c if any_kind is None else (any_kind | c)
    conds["has_invoice_exception"] = any_kind
    return conds


def truthy_flags(invoices: DataFrame) -> DataFrame:
    """The four text flags of each invoice as 1 or 0."""
    return invoices.select(
        "invoice_id", *[truthy(src).cast("int").alias(name) for name, src in FLAG_COLUMNS.items()]
    )


def invoice_exception_flags(invoices: DataFrame) -> DataFrame:
    """Each invoice with its six exception kinds and whether it is an exception."""
    return invoices.select(
        "invoice_id", *[c.cast("int").alias(name) for name, c in exception_conditions().items()]
    )


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


# Counts kept per partial group, with the exception kind each one counts.
PARTIAL_COUNTS = {
    "exception_invoice_count": "has_invoice_exception",
    "compliance_exception_count": "is_compliance_exception",
    "late_payment_count": "is_late_payment",
    "potential_duplicate_review_count": "is_potential_duplicate_review",
    "missing_gl_code_count": "is_missing_gl_code",
    "pending_approval_count": "is_pending_approval",
    "rejected_invoice_count": "is_rejected",
}


def vendor_property_partials(invoices: DataFrame) -> DataFrame:
    """Invoice measures per (vendor_id, vendor_name, property_id)."""
    conds = exception_conditions()
    valid_date = iso_date("invoice_date")
    return invoices.groupBy("vendor_id", "vendor_name", "property_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoice_amount").alias("total_invoice_amount"),
        *[_count_if(conds[kind]).alias(name) for name, kind in PARTIAL_COUNTS.items()],
        F.min(valid_date).alias("first_invoice_date"),
        F.max(valid_date).alias("latest_invoice_date"),
    )


def vendor_summary_from_partials(
    partials: DataFrame, vendors: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Roll the vendor x property partials up to the vendor exception report."""
    t = thresholds
    summary = partials.groupBy("vendor_id", "vendor_name").agg(
        F.sum("invoice_count").cast("long").alias("invoice_count"),
        F.count("property_id").cast("long").alias("properties_impacted"),
        F.sum("total_invoice_amount").alias("total_invoice_amount"),
        *[F.sum(name).cast("long").alias(name) for name in PARTIAL_COUNTS],
        F.min("first_invoice_date").alias("first_invoice_date"),
        F.max("latest_invoice_date").alias("latest_invoice_date"),
    )
    categories = vendors.select("vendor_id", "default_invoice_category")
    exc, n = F.col("exception_invoice_count"), F.col("invoice_count")
    status = first_match(
        [
            ((exc >= t.vendor_high_exceptions) | (exc * 100 >= n * t.vendor_high_rate_pct),
             "High vendor exception workload"),
            (exc >= t.vendor_moderate_exceptions, "Moderate vendor exception workload"),
        ],
        "Low vendor exception workload",
    )
    return summary.join(categories, "vendor_id", "left").select(
        "vendor_id",
        "vendor_name",
        "default_invoice_category",
        "invoice_count",
        "properties_impacted",
        money("total_invoice_amount").alias("total_invoice_amount"),
        "exception_invoice_count",
        half_up_ratio(exc * 100, n, 1).cast("decimal(9,1)").alias("exception_rate_pct"),
        "compliance_exception_count",
        "late_payment_count",
        "potential_duplicate_review_count",
        "missing_gl_code_count",
        "pending_approval_count",
        "rejected_invoice_count",
        "first_invoice_date",
        "latest_invoice_date",
        status.alias("vendor_exception_status"),
    )


def invoice_exceptions(
    invoices: DataFrame, vendors: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per vendor group: volume, spend, exception counts by kind, rate and class.

    Groups are (vendor_id, vendor_name as written on the invoice); the default
    category comes from the vendor master, null when the vendor is unknown.
    """
    return vendor_summary_from_partials(vendor_property_partials(invoices), vendors, thresholds)


def invoice_exceptions_by_category(invoices: DataFrame) -> DataFrame:
    """Per invoice category as written: volume, spend, exception counts and rate."""
    conds = exception_conditions()
    counts = {k: v for k, v in PARTIAL_COUNTS.items() if k != "compliance_exception_count"}
    # Pre-aggregate to (category, vendor, property) so the two distinct counts
    # run over a much smaller input than the invoice rows.
    partial = invoices.groupBy("invoice_category", "vendor_id", "property_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("invoice_amount").alias("amount"),
        *[_count_if(conds[kind]).alias(name) for name, kind in counts.items()],
    )
    out = partial.groupBy("invoice_category").agg(
        F.sum("n").cast("long").alias("invoice_count"),
        F.countDistinct("vendor_id").alias("vendors_involved"),
        F.countDistinct("property_id").alias("properties_impacted"),
        money(F.sum("amount")).alias("total_invoice_amount"),
        *[F.sum(name).cast("long").alias(name) for name in counts],
    )
    return out.withColumn(
        "exception_rate_pct",
        half_up_ratio(F.col("exception_invoice_count") * 100, F.col("invoice_count"), 1).cast("decimal(9,1)"),
    )
