"""Named queries over a folder of portfolio inputs.

Each function takes a session and the folder holding the input tables, reads the
tables it needs with their declared schemas, and returns the lazy result.  These
are the units a scheduler or notebook calls; the operators they wrap take and
return DataFrames and can be composed directly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from estatebook.operators import (
    arrears,
    comparables,
    compliance,
    corrections,
    financials,
    invoices,
    leases,
    monthly,
    payables,
    quality,
    receivables,
    spend,
    variances,
    watchlists,
    work_orders,
    workload,
)
from estatebook.sources.catalog import read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


REPORT_FACTS = (
    "monthly_financials",
    "accounts_receivable",
    "vendor_invoices",
    "work_orders",
    "compliance_reviews",
    "leasing_pipeline",
)


# Flags and ranks -----------------------------------------------------------


def truthy_flags(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.truthy_flags(read_table(spark, folder, "vendor_invoices"))


def ordinal_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.ordinal_ranks(read_table(spark, folder, "accounts_receivable"))


def invoice_exception_flags(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.invoice_exception_flags(read_table(spark, folder, "vendor_invoices"))


# Building blocks -----------------------------------------------------------


def property_financial_totals(spark: SparkSession, folder: str) -> DataFrame:
    return financials.property_financial_totals(read_table(spark, folder, "monthly_financials"))


def property_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return financials.property_monthly_trends(read_table(spark, folder, "monthly_financials"))


def latest_period_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return financials.latest_period_snapshot(read_table(spark, folder, "monthly_financials"))


def tenant_ar_summary(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.tenant_ar_summary(read_table(spark, folder, "accounts_receivable"))


def top_backlog_category(spark: SparkSession, folder: str) -> DataFrame:
    return work_orders.top_backlog_category(read_table(spark, folder, "work_orders"))


def manager_open_findings(spark: SparkSession, folder: str) -> DataFrame:
    return compliance.manager_open_findings(
        *_t(spark, folder, "compliance_reviews", "property_base", "property_managers")
    )


def property_open_findings(spark: SparkSession, folder: str) -> DataFrame:
    return compliance.property_open_findings(read_table(spark, folder, "compliance_reviews"))


# Reports -------------------------------------------------------------------


def budget_variance(spark: SparkSession, folder: str) -> DataFrame:
    return financials.budget_variance(
        *_t(spark, folder, "monthly_financials", "property_base", "property_managers")
    )


def ar_aging(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.ar_aging(
        *_t(spark, folder, "accounts_receivable", "tenants", "property_base", "property_managers")
    )


def invoice_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.invoice_exceptions(*_t(spark, folder, "vendor_invoices", "vendor_master"))


def invoice_exceptions_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.invoice_exceptions_by_category(read_table(spark, folder, "vendor_invoices"))


def work_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return work_orders.work_order_backlog(*_t(spark, folder, "work_orders", "property_base", "property_managers"))


def compliance_findings(spark: SparkSession, folder: str) -> DataFrame:
    return compliance.compliance_findings(
        *_t(spark, folder, "compliance_reviews", "property_base", "property_managers")
    )


def monthly_financial_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_financial_metrics(read_table(spark, folder, "monthly_financials"))


def monthly_ar_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_ar_metrics(read_table(spark, folder, "accounts_receivable"))


def monthly_invoice_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_invoice_metrics(read_table(spark, folder, "vendor_invoices"))


def monthly_work_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_work_order_metrics(read_table(spark, folder, "work_orders"))


def monthly_compliance_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_compliance_metrics(read_table(spark, folder, "compliance_reviews"))


def monthly_leasing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_leasing_metrics(read_table(spark, folder, "leasing_pipeline"))


def approx_tenants_with_balance(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.approx_tenants_with_balance(read_table(spark, folder, "accounts_receivable"))


def monthly_management_report(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_management_report(*_t(spark, folder, *REPORT_FACTS))


def manager_monthly_management_report(spark: SparkSession, folder: str) -> DataFrame:
    props, mgrs = _t(spark, folder, "property_base", "property_managers")
    return monthly.monthly_management_report(
        *_t(spark, folder, *REPORT_FACTS), groups=monthly.manager_groups(props, mgrs)
    )


def client_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.client_monthly_kpis(
        *_t(spark, folder, "monthly_financials", "accounts_receivable", "property_base")
    )


# Validation ----------------------------------------------------------------


def _inputs(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    from estatebook.schemas import TABLE_NAMES
    from estatebook.sources.catalog import read_catalog

    return read_catalog(spark, folder, names or TABLE_NAMES, missing_ok=True)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_profile(_inputs(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(_inputs(spark, folder))


def check_table_contracts(spark: SparkSession, folder: str, expected_rows=None, tables=None) -> DataFrame:
    from estatebook.schemas import CONTRACTS
    from estatebook.sources.catalog import table_path

    present = quality.list_tables(spark, folder)
    stored = {n: spark.read.parquet(table_path(folder, n)).columns for n in present if n in CONTRACTS}
    return quality.check_table_contracts(
        spark, present, stored, row_counts=tables if tables is not None else _inputs(spark, folder),
        expected_rows=expected_rows,
    )


def check_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_duplicate_rows(_inputs(spark, folder))


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_nulls(_inputs(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(_inputs(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_inputs(spark, folder))


def check_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_date_parse(_inputs(spark, folder))


def check_month_coverage(spark: SparkSession, folder: str, months: Sequence[str] = quality.reporting_months()) -> DataFrame:
    return quality.check_month_coverage(_inputs(spark, folder), months)


def check_formulas(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_formulas(
        _inputs(spark, folder, ["monthly_financials", "accounts_receivable", "leasing_pipeline"])
    )


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ranges(_inputs(spark, folder, ["monthly_financials", "leasing_pipeline", "tenants"]))


def check_missing_gl_flag(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_missing_gl_flag(read_table(spark, folder, "vendor_invoices"))


def check_late_flag(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_late_flag(read_table(spark, folder, "vendor_invoices"))


def check_duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_duplicate_invoices(read_table(spark, folder, "vendor_invoices"))


def check_closed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_closed_dates(read_table(spark, folder, "work_orders"))


def check_overdue_flag(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_overdue_flag(read_table(spark, folder, "work_orders"))


def recomputed_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.recomputed_monthly_summary(
        *_t(spark, folder, "monthly_financials", "accounts_receivable", "vendor_invoices", "work_orders")
    )


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reconcile_summary(
        read_table(spark, folder, "monthly_summary_inputs"), recomputed_monthly_summary(spark, folder)
    )


def validation_checks(spark: SparkSession, folder: str, expected_rows: Mapping[str, int] | None = None,
                      months: Sequence[str] = quality.reporting_months()) -> DataFrame:
    """Every validation check row over the inputs of ``folder``.

    ``expected_rows`` gives row counts by table, and ``months`` the reporting
    months (``yyyy-MM``) that every monthly table must cover.
    Checks that need a missing table are skipped rather than failing the run.
    """
    tables = _inputs(spark, folder)
    frames = [
        check_table_contracts(spark, folder, expected_rows, tables),
        quality.check_duplicate_rows(tables),
        quality.row_level_checks(tables),
        quality.check_primary_keys(tables),
        quality.check_foreign_keys(tables, with_sample=False),
        quality.check_month_coverage(tables, months),
    ]
    if "vendor_invoices" in tables:
        frames.append(quality.check_duplicate_invoices(tables["vendor_invoices"]))
    needed = ("monthly_summary_inputs", "monthly_financials", "accounts_receivable", "vendor_invoices", "work_orders")
    if all(n in tables for n in needed):
        recomputed = quality.recomputed_monthly_summary(
            tables["monthly_financials"], tables["accounts_receivable"], tables["vendor_invoices"], tables["work_orders"]
        )
        frames.append(quality.reconcile_checks(quality.reconcile_summary(tables["monthly_summary_inputs"], recomputed)))
    return quality.union_all(frames)


def validation_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_scorecard(validation_checks(spark, folder))


def validation_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_exceptions(validation_checks(spark, folder))


def narrative_preflight(spark: SparkSession, folder: str) -> DataFrame:
    return quality.narrative_preflight(
        read_table(spark, folder, "monthly_summary_inputs"), monthly_management_report(spark, folder)
    )


# Workload, watchlists and BI tables ----------------------------------------


def manager_workload(spark: SparkSession, folder: str) -> DataFrame:
    return workload.manager_workload(
        budget_variance(spark, folder), ar_aging(spark, folder),
        work_order_backlog(spark, folder), compliance_findings(spark, folder),
    )


def budget_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.budget_watchlist(budget_variance(spark, folder))


def ar_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.ar_watchlist(ar_aging(spark, folder))


def vendor_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.vendor_watchlist(invoice_exceptions(spark, folder))


def backlog_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.backlog_watchlist(work_order_backlog(spark, folder))


def manager_compliance_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.manager_compliance_watchlist(compliance_findings(spark, folder))


def finding_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.finding_watchlist(compliance_findings(spark, folder))


def top_exposures(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.top_exposures(
        budget_variance(spark, folder), ar_aging(spark, folder),
        invoice_exceptions(spark, folder), work_order_backlog(spark, folder),
    )


def vendor_exception_mix(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.vendor_exception_mix(invoice_exceptions(spark, folder))


def monthly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.monthly_kpi_trend(monthly_management_report(spark, folder))


# Narrative -----------------------------------------------------------------


# Leases --------------------------------------------------------------------


def lease_rent_roll(spark: SparkSession, folder: str) -> DataFrame:
    return leases.lease_rent_roll(*_t(spark, folder, "tenants", "monthly_financials"))


def lease_expiry_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return leases.lease_expiry_watchlist(
        *_t(spark, folder, "tenants", "monthly_financials", "accounts_receivable", "property_base", "property_managers")
    )


def vendor_spend_by_property(spark: SparkSession, folder: str) -> DataFrame:
    return spend.vendor_spend_by_property(
        *_t(spark, folder, "vendor_invoices", "vendor_master", "property_base", "property_managers")
    )


def leasing_pipeline_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return spend.leasing_pipeline_by_stage(read_table(spark, folder, "leasing_pipeline"))


def comparable_income_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return comparables.comparable_income_benchmark(
        *_t(spark, folder, "raw_comparables", "property_base", "property_managers")
    )


def unit_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return leases.unit_occupancy(*_t(spark, folder, "tenants", "monthly_financials", "property_base"))


# Payments and movements ----------------------------------------------------


def payables_aging(spark: SparkSession, folder: str) -> DataFrame:
    return payables.payables_aging(*_t(spark, folder, "vendor_invoices", "vendor_master"))


def duplicate_payment_review(spark: SparkSession, folder: str) -> DataFrame:
    return payables.duplicate_payment_review(read_table(spark, folder, "vendor_invoices"))


def receivables_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.receivables_roll_rates(read_table(spark, folder, "accounts_receivable"))


def work_order_backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    return work_orders.work_order_backlog_history(read_table(spark, folder, "work_orders"))


def data_correction_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that fails a validation rule, with the rule and the values at fault."""
    return corrections.data_correction_list({n: df for n, df in _inputs(spark, folder).items() if n != "raw_comparables"})


def arrears_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's chance of carrying a balance next month, and the same for the latest month as a back-test."""
    return arrears.arrears_forecast(*_t(spark, folder, "accounts_receivable")).drop("share_before")


def arrears_forecast_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good the arrears forecast was for the latest month, beside the plain share of months in arrears."""
    return arrears.forecast_quality(arrears.arrears_forecast(*_t(spark, folder, "accounts_receivable")))


def variance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the few boroughs, asset types, managers or properties behind most of the variance against budget."""
    return variances.variance_drivers(*_t(spark, folder, "monthly_financials", "property_base"))


def unusual_property_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a property's income or expenses break from its own level and the season."""
    return variances.unusual_property_months(read_table(spark, folder, "monthly_financials"))


def overbooked_unit_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a property's leases cover more units than it has."""
    return leases.overbooked_unit_periods(*_t(spark, folder, "tenants", "property_base"))
