"""Monthly portfolio measures and the monthly management report.

Each fact is aggregated to month grain on its own and the six results are joined
on month, so no fact row is ever joined to another fact (no fan-out).  The
month-grain results are bounded by the number of reporting months.

Every function takes an optional ``groups`` mapping, a DataFrame of
``property_id`` plus grouping columns (for example the manager name or client
account).  With it, each fact is first combined to (property, month) grain,
joined to the mapping and re-aggregated per (group, month); facts of properties
outside the mapping drop out.  Without it, the portfolio is one group and the
facts are aggregated straight to month grain, orphans included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.config import DEFAULT_THRESHOLDS, Thresholds
from estatebook.functions import first_match, half_up_mean, iso_date, money, month_of_text, truthy
from estatebook.operators.compliance import is_open
from estatebook.operators.work_orders import is_active


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def _group_cols(groups: DataFrame | None) -> list[str]:
    return [] if groups is None else [c for c in groups.columns if c != "property_id"]


def _additive(
    rows: DataFrame,
    sums: dict[str, Column],
    groups: DataFrame | None,
) -> DataFrame:
    """Aggregate additive measures (sums and counts) to (group..., month).

    With groups, the rows are first combined per (property_id, month), which
    collapses hot properties before the join to the mapping.
    """
    if groups is None:
        return rows.groupBy("month").agg(*[e.alias(k) for k, e in sums.items()])
    partial = rows.groupBy("property_id", "month").agg(*[e.alias(k) for k, e in sums.items()])
    keys = _group_cols(groups)
    return (
        partial.join(groups, "property_id")
        .groupBy(*keys, "month")
        .agg(*[F.sum(k).alias(k) for k in sums])
    )


def _distinct_count(
    rows: DataFrame, value: str, name: str, groups: DataFrame | None
) -> DataFrame:
    """Distinct ``value`` per (group..., month), over rows already filtered."""
    if groups is None:
        return rows.groupBy("month").agg(F.countDistinct(value).alias(name))
    pairs = rows.select("property_id", "month", value).distinct()
    keys = _group_cols(groups)
    return pairs.join(groups, "property_id").groupBy(*keys, "month").agg(F.countDistinct(value).alias(name))


FINANCIAL_SUMS = {
    "portfolio_budget_income": "budget_income",
    "portfolio_actual_income": "actual_income",
    "portfolio_income_variance": "income_variance",
    "portfolio_budget_expenses": "budget_expenses",
    "portfolio_actual_expenses": "actual_expenses",
    "portfolio_expense_variance": "expense_variance",
    "portfolio_noi": "net_operating_income",
    "portfolio_ebitda": "ebitda",
}


def monthly_financial_metrics(financials: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Portfolio financial totals per month, late months included."""
    fin = financials.withColumn("month", iso_date("month"))
    sums = {k: F.sum(v) for k, v in FINANCIAL_SUMS.items()}
    sums["portfolio_management_fee"] = F.sum("management_fee")
    sums["_occ_sum"] = F.sum("occupancy_rate")
    sums["_occ_n"] = F.count("occupancy_rate")
    agg = _additive(fin, sums, groups)
    return agg.select(
        *_group_cols(groups),
        "month",
        *[money(k).alias(k) for k in FINANCIAL_SUMS],
        half_up_mean("_occ_sum", "_occ_n", 4).cast("decimal(9,4)").alias("average_occupancy_rate"),
        money("portfolio_management_fee").alias("portfolio_management_fee"),
    )


def monthly_ar_metrics(receivables: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Receivables per month: billed, paid, outstanding, Critical and High rows,
    and distinct tenants carrying a positive balance."""
    ar = receivables.withColumn("month", iso_date("month"))
    pr = F.col("collection_priority")
    sums = {
        "billed_rent": F.sum("billed_rent"),
        "amount_paid": F.sum("amount_paid"),
        "ar_outstanding_balance": F.sum("outstanding_balance"),
        "critical_ar_count": _count_if(pr == "Critical"),
        "high_ar_count": _count_if(pr == "High"),
    }
    keys = _group_cols(groups)
    if groups is None:
        sums["tenants_with_ar_balance"] = F.countDistinct(
            F.when(F.col("outstanding_balance") > 0, F.col("tenant_id"))
        )
        agg = ar.groupBy("month").agg(*[e.alias(k) for k, e in sums.items()])
    else:
        agg = _additive(ar, sums, groups).join(
            _distinct_count(
                ar.where(F.col("outstanding_balance") > 0), "tenant_id", "tenants_with_ar_balance", groups
            ),
            [*keys, "month"],
            "left",
        )
    return agg.select(
        *keys,
        "month",
        money("billed_rent").alias("billed_rent"),
        money("amount_paid").alias("amount_paid"),
        money("ar_outstanding_balance").alias("ar_outstanding_balance"),
        F.col("critical_ar_count").cast("long").alias("critical_ar_count"),
        F.col("high_ar_count").cast("long").alias("high_ar_count"),
        F.coalesce(F.col("tenants_with_ar_balance"), F.lit(0)).cast("long").alias("tenants_with_ar_balance"),
    )


def approx_tenants_with_balance(receivables: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct tenants with a positive balance per month (HyperLogLog++).

    A month with no such tenant gives 0.  The sketch merges map-side, so each
    task ships a fixed-size register array instead of its tenant ids.
    """
    ar = receivables.withColumn("month", iso_date("month"))
    return ar.groupBy("month").agg(
        F.approx_count_distinct(
            F.when(F.col("outstanding_balance") > 0, F.col("tenant_id")), relative_error
        ).cast("long").alias("tenants_with_ar_balance_estimate")
    )


INVOICE_COUNTS = {
    "invoice_exception_count": "compliance_flag",
    "late_invoice_count": "late_payment_flag",
    "potential_duplicate_review_count": "potential_duplicate_invoice_flag",
    "missing_gl_code_count": "missing_gl_code_flag",
}


def monthly_invoice_metrics(invoices: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Invoices per invoice month.  Only the compliance flag counts as an exception here."""
    inv = invoices.withColumn("month", month_of_text("invoice_date")).where(F.col("month").isNotNull())
    status = F.col("approval_status")
    sums = {
        "invoice_count": F.count(F.lit(1)),
        "invoice_amount": F.sum("invoice_amount"),
        **{k: _count_if(truthy(v)) for k, v in INVOICE_COUNTS.items()},
        "pending_invoice_count": _count_if(status == "Pending"),
        "rejected_invoice_count": _count_if(status == "Rejected"),
    }
    agg = _additive(inv, sums, groups)
    return agg.select(
        *_group_cols(groups),
        "month",
        F.col("invoice_count").cast("long").alias("invoice_count"),
        money("invoice_amount").alias("invoice_amount"),
        *[F.col(k).cast("long").alias(k) for k in INVOICE_COUNTS],
        F.col("pending_invoice_count").cast("long").alias("pending_invoice_count"),
        F.col("rejected_invoice_count").cast("long").alias("rejected_invoice_count"),
    )


def monthly_work_order_metrics(work_orders: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Work orders per opening month; active is today's status grouped by opening month."""
    wo = work_orders.withColumn("month", month_of_text("opened_date")).where(F.col("month").isNotNull())
    sums = {
        "work_order_count": F.count(F.lit(1)),
        "active_work_order_count": _count_if(is_active()),
        "overdue_work_order_count": _count_if(truthy("overdue_flag")),
        "critical_work_order_count": _count_if(F.col("priority") == "Critical"),
        "_cost_sum": F.sum("estimated_cost"),
        "_cost_n": F.count("estimated_cost"),
    }
    agg = _additive(wo, sums, groups)
    counts = [k for k in sums if not k.startswith("_")]
    return agg.select(
        *_group_cols(groups),
        "month",
        *[F.col(k).cast("long").alias(k) for k in counts],
        half_up_mean("_cost_sum", "_cost_n", 2).cast("decimal(18,2)").alias("average_estimated_work_order_cost"),
    )


def monthly_compliance_metrics(reviews: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Compliance reviews per review month: all, unresolved and unresolved High."""
    cr = reviews.withColumn("month", iso_date("month"))
    sums = {
        "compliance_review_count": F.count(F.lit(1)),
        "open_compliance_finding_count": _count_if(is_open()),
        "open_high_severity_finding_count": _count_if(is_open() & (F.col("severity") == "High")),
    }
    agg = _additive(cr, sums, groups)
    return agg.select(*_group_cols(groups), "month", *[F.col(k).cast("long").alias(k) for k in sums])


LEASING_MEASURES = (
    "leasing_opportunity_count",
    "expected_monthly_rent",
    "weighted_monthly_rent",
    "closed_won_count",
    "closed_lost_count",
)


def monthly_leasing_metrics(pipeline: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Leasing opportunities per expected lease-start month (stored rents, not recomputed)."""
    lp = pipeline.withColumn("month", month_of_text("expected_lease_start")).where(F.col("month").isNotNull())
    stage = F.col("stage")
    sums = {
        "leasing_opportunity_count": F.count(F.lit(1)),
        "expected_monthly_rent": F.sum("expected_monthly_rent"),
        "weighted_monthly_rent": F.sum("weighted_monthly_rent"),
        "closed_won_count": _count_if(stage == "Closed Won"),
        "closed_lost_count": _count_if(stage == "Closed Lost"),
    }
    agg = _additive(lp, sums, groups)
    return agg.select(
        *_group_cols(groups),
        "month",
        F.col("leasing_opportunity_count").cast("long").alias("leasing_opportunity_count"),
        money("expected_monthly_rent").alias("expected_monthly_rent"),
        money("weighted_monthly_rent").alias("weighted_monthly_rent"),
        F.col("closed_won_count").cast("long").alias("closed_won_count"),
        F.col("closed_lost_count").cast("long").alias("closed_lost_count"),
    )


REPORT_COLUMNS = (
    "month",
    "portfolio_budget_income",
    "portfolio_actual_income",
    "portfolio_income_variance",
    "portfolio_budget_expenses",
    "portfolio_actual_expenses",
    "portfolio_expense_variance",
    "portfolio_noi",
    "portfolio_ebitda",
    "average_occupancy_rate",
    "portfolio_management_fee",
    "billed_rent",
    "amount_paid",
    "ar_outstanding_balance",
    "critical_ar_count",
    "high_ar_count",
    "tenants_with_ar_balance",
    "invoice_count",
    "invoice_amount",
    "invoice_exception_count",
    "late_invoice_count",
    "potential_duplicate_review_count",
    "missing_gl_code_count",
    "pending_invoice_count",
    "rejected_invoice_count",
    "work_order_count",
    "active_work_order_count",
    "overdue_work_order_count",
    "critical_work_order_count",
    "average_estimated_work_order_cost",
    "compliance_review_count",
    "open_compliance_finding_count",
    "open_high_severity_finding_count",
    "leasing_opportunity_count",
    "expected_monthly_rent",
    "weighted_monthly_rent",
    "closed_won_count",
    "closed_lost_count",
    "primary_management_focus",
)


def management_focus(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """The month's primary management focus, first match; null measures match nothing."""
    t = thresholds
    return first_match(
        [
            (F.col("open_high_severity_finding_count") > 0, "Compliance and control follow-up"),
            (F.col("critical_ar_count") > 0, "Collections and AR risk"),
            (F.col("invoice_exception_count") >= t.focus_invoice_exceptions, "Vendor invoice exception review"),
            (F.col("overdue_work_order_count") >= t.focus_overdue_work_orders, "Work order SLA backlog"),
            ((F.col("portfolio_income_variance") < 0) | (F.col("portfolio_expense_variance") > 0),
             "Budget variance review"),
        ],
        "Routine monthly monitoring",
    )


def monthly_management_report(
    financials: DataFrame,
    receivables: DataFrame,
    invoices: DataFrame,
    work_orders: DataFrame,
    reviews: DataFrame,
    pipeline: DataFrame,
    groups: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """One row per reporting month (per group, when given) with all KPIs and the focus.

    The months are those of the financial rows; the other facts are left-joined
    to them, and only the five leasing measures default to 0.
    """
    parts = (
        monthly_financial_metrics(financials, groups),
        monthly_ar_metrics(receivables, groups),
        monthly_invoice_metrics(invoices, groups),
        monthly_work_order_metrics(work_orders, groups),
        monthly_compliance_metrics(reviews, groups),
        monthly_leasing_metrics(pipeline, groups),
    )
    return report_of_measures(*parts, group_columns=_group_cols(groups), thresholds=thresholds)


def report_of_measures(
    spine: DataFrame,
    *parts: DataFrame,
    group_columns: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The monthly management report from its six tables of monthly measures, the financial one first."""
    report = spine
    for part in parts:
        report = report.join(part, [*group_columns, "month"], "left")
    zero_fill = {
        "leasing_opportunity_count": F.lit(0).cast("long"),
        "expected_monthly_rent": F.lit(0).cast("decimal(18,2)"),
        "weighted_monthly_rent": F.lit(0).cast("decimal(18,2)"),
        "closed_won_count": F.lit(0).cast("long"),
        "closed_lost_count": F.lit(0).cast("long"),
    }
    report = report.withColumns({k: F.coalesce(F.col(k), v) for k, v in zero_fill.items()})
    report = report.withColumn("primary_management_focus", management_focus(thresholds))
    return report.select(*group_columns, *REPORT_COLUMNS)


def manager_groups(properties: DataFrame, managers: DataFrame) -> DataFrame:
    """property_id -> property_manager_name; properties without a known manager drop out."""
    names = managers.select("property_manager_id", "property_manager_name")
    return properties.select("property_id", "property_manager_id").join(names, "property_manager_id").select(
        "property_id", "property_manager_name"
    )


def client_groups(properties: DataFrame) -> DataFrame:
    """property_id -> client_account_id."""
    return properties.select("property_id", "client_account_id")


def client_monthly_kpis(financials: DataFrame, receivables: DataFrame, properties: DataFrame) -> DataFrame:
    """Monthly financial and receivable KPIs per client account.

    Months are those with financial rows for the client; receivable measures
    are null when the client has no receivable rows that month.
    """
    groups = client_groups(properties)
    fin = monthly_financial_metrics(financials, groups)
    ar = monthly_ar_metrics(receivables, groups).select(
        "client_account_id", "month", "ar_outstanding_balance", "critical_ar_count", "tenants_with_ar_balance"
    )
    return fin.join(ar, ["client_account_id", "month"], "left").select(
        "client_account_id",
        "month",
        *FINANCIAL_SUMS,
        "portfolio_management_fee",
        "average_occupancy_rate",
        "ar_outstanding_balance",
        "critical_ar_count",
        "tenants_with_ar_balance",
    )
