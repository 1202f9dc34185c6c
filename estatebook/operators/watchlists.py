"""Analyst watchlists and the data behind the watchlist charts.

Each watchlist is a total order over a report (the report key breaks ties) and
a fixed number of rows, which Spark plans as a top-k (``TakeOrderedAndProject``)
rather than a full sort.  Some orders deliberately sort status labels as
binary text, so ``Performing within expected range`` lands above
``Management review recommended``, and severity sorts High < Low < Medium.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatebook.functions.formatting import short_label
from estatebook.functions.ranks import severity_display_order
from estatebook.operators.quality import union_all

A, D = F.asc_nulls_last, F.desc_nulls_last  # ascending / descending, nulls last


def budget_watchlist(budget: DataFrame, n: int = 10, by_urgency: bool = False) -> DataFrame:
    """The first ``n`` properties of the budget report's order.

    By default the priority label sorts as text (descending); with
    ``by_urgency`` properties needing review come first.
    """
    first = (
        F.when(F.col("budget_variance_priority") == "Management review recommended", 0).otherwise(1).asc()
        if by_urgency
        else D("budget_variance_priority")
    )
    return budget.orderBy(
        first, D("total_expense_variance"), A("total_income_variance"), A("property_id")
    ).limit(n).select(
        "property_id", "property_address", "borough", "property_manager_name",
        "total_income_variance", "income_budget_status", "total_expense_variance", "expense_budget_status",
        "latest_noi_change", "noi_trend_status", "latest_ebitda_change", "ebitda_trend_status",
        "budget_variance_priority",
    )


def ar_watchlist(ar: DataFrame, n: int = 12) -> DataFrame:
    return ar.orderBy(
        D("latest_outstanding_balance"), D("high_or_critical_months"), D("total_outstanding_balance"),
        A("property_id"), A("tenant_id"),
    ).limit(n).select(
        "property_id", "property_address", "property_manager_name", "tenant_id", "tenant_name",
        "tenant_category", "tenant_status", "latest_outstanding_balance", "latest_aging_bucket",
        "latest_collection_priority", "months_with_balance", "high_or_critical_months", "ar_risk_status",
    )


def vendor_order() -> list:
    return [D("exception_invoice_count"), D("exception_rate_pct"), D("total_invoice_amount"),
            A("vendor_id"), A("vendor_name")]


def vendor_watchlist(vendors: DataFrame, n: int = 10) -> DataFrame:
    return vendors.orderBy(*vendor_order()).limit(n).select(
        "vendor_id", "vendor_name", "default_invoice_category", "invoice_count", "total_invoice_amount",
        "exception_invoice_count", "exception_rate_pct", "late_payment_count", "potential_duplicate_review_count",
        "missing_gl_code_count", "pending_approval_count", "rejected_invoice_count", "vendor_exception_status",
    )


def backlog_watchlist(backlog: DataFrame, n: int = 12) -> DataFrame:
    return backlog.orderBy(
        D("overdue_active_backlog_count"), D("active_backlog_count"), D("critical_priority_count"), A("property_id")
    ).limit(n).select(
        "property_id", "property_address", "borough", "property_manager_name", "active_backlog_count",
        "open_work_orders", "in_progress_work_orders", "overdue_work_orders", "overdue_active_backlog_count",
        "critical_priority_count", "high_priority_count", "largest_active_backlog_category",
        "estimated_work_order_cost", "backlog_status",
    )


def manager_compliance_watchlist(findings: DataFrame, n: int = 10) -> DataFrame:
    grouped = findings.where(F.col("property_manager_name").isNotNull()).groupBy("property_manager_name").agg(
        F.count(F.lit(1)).alias("open_finding_count"),
        F.sum(F.when(F.col("severity") == "High", 1).otherwise(0)).cast("long").alias("high_severity_open_count"),
        F.countDistinct("property_id").alias("properties_with_open_findings"),
    )
    return grouped.orderBy(
        D("high_severity_open_count"), D("open_finding_count"), A("property_manager_name")
    ).limit(n).select(
        "property_manager_name", "open_finding_count", "high_severity_open_count", "properties_with_open_findings"
    )


def finding_watchlist(findings: DataFrame, n: int = 12, by_urgency: bool = False) -> DataFrame:
    """Open findings under the most loaded managers.

    By default severity sorts as text (High, Low, Medium); with ``by_urgency``
    it sorts High, Medium, Low, then anything else.
    """
    severity = severity_display_order("severity").asc() if by_urgency else A("severity")
    return findings.orderBy(
        D("manager_high_severity_open_count"), D("manager_open_finding_count"), severity, A("review_id")
    ).limit(n).select(
        "review_id", "month", "property_id", "property_address", "property_manager_name", "review_type",
        "issue_category", "severity", "status", "recommended_follow_up_priority",
    )


def _top(df: DataFrame, exposure: str, value: str, label: str, keys: list[str], secondary, n: int) -> DataFrame:
    order = [D(value), *[A(k) for k in keys]]
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.lit(exposure).alias("exposure"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        short_label(label).alias("label"),
        F.col(value).cast("decimal(18,2)").alias("value"),
        (secondary if secondary is not None else F.lit(None)).cast("long").alias("secondary"),
    )


def top_exposures(budget: DataFrame, ar: DataFrame, vendors: DataFrame, backlog: DataFrame, n: int = 10) -> DataFrame:
    """Four top-ten lists behind the watchlist charts, labels shortened to 42 characters."""
    high = F.when(F.col("ar_risk_status").isin("Critical AR risk", "High AR risk"), 1).otherwise(0)
    return union_all(
        [
            _top(budget, "expense_variance", "total_expense_variance", "property_address", ["property_id"], None, n),
            _top(ar, "ar_balance", "latest_outstanding_balance", "tenant_name", ["property_id", "tenant_id"], high, n),
            _top(vendors, "invoice_exceptions", "exception_invoice_count", "vendor_name",
                 ["vendor_id", "vendor_name"], None, n),
            _top(backlog, "active_backlog", "active_backlog_count", "property_address", ["property_id"],
                 F.col("overdue_active_backlog_count"), n),
        ]
    )


# Exception components of the stacked vendor chart, in stacking order.
EXCEPTION_COMPONENTS = (
    ("Late payment", "late_payment_count"),
    ("Potential duplicate review", "potential_duplicate_review_count"),
    ("Missing GL code", "missing_gl_code_count"),
    ("Pending approval", "pending_approval_count"),
    ("Rejected", "rejected_invoice_count"),
)


def vendor_exception_mix(vendors: DataFrame, n: int = 10) -> DataFrame:
    """Per top vendor group, each component's count and where its bar starts."""
    top = vendor_watchlist(vendors, n)
    parts, running = [], F.lit(0).cast("long")
    for label, col in EXCEPTION_COMPONENTS:
        parts.append(F.struct(F.lit(label).alias("component"), F.col(col).cast("long").alias("component_count"),
                              running.alias("offset")))
        running = running + F.coalesce(F.col(col), F.lit(0)).cast("long")
    return top.select("vendor_id", "vendor_name", F.explode(F.array(*parts)).alias("p")).select(
        "vendor_id", "vendor_name", "p.component", "p.component_count", "p.offset"
    )


def monthly_kpi_trend(report: DataFrame) -> DataFrame:
    """The monthly KPI trend series, months labelled ``yyyy-MM``."""
    return report.orderBy("month").select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "portfolio_noi", "portfolio_ebitda", "average_occupancy_rate", "ar_outstanding_balance",
        "critical_ar_count", "high_ar_count", "invoice_exception_count", "late_invoice_count",
        "potential_duplicate_review_count", "overdue_work_order_count", "open_compliance_finding_count",
        "weighted_monthly_rent", "primary_management_focus",
    )
