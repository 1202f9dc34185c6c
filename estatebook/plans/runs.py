"""Scheduled jobs: validation, report exports, BI exports, watchlists, narratives.

Outputs are versioned.  Every write goes to a new folder
``<out_dir>/<dataset>/run=<run id>``; Spark's output committer writes the
``_SUCCESS`` marker only once the whole dataset is in place, and readers always
take the newest run folder that has it.  A job stopped part-way therefore
leaves an incomplete folder nobody reads, and a rerun publishes a fresh complete
version; nothing is deleted or overwritten in place.  Retention of old versions
is left to the storage lifecycle policy.

Row counts come from ``observe`` during the write, so no dataset is computed
twice.  Jobs that consume earlier outputs reload them with their own schemas,
which also cuts the lineage between stages.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatebook.config import shared_dir
from estatebook.operators import dashboards, narrative, quality, watchlists, workload
from estatebook.plans import queries as q
from estatebook.sources import csv as csv_io

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "budget_variance": q.budget_variance,
    "ar_aging": q.ar_aging,
    "invoice_exceptions": q.invoice_exceptions,
    "work_order_backlog": q.work_order_backlog,
    "compliance_findings": q.compliance_findings,
    "monthly_management_report": q.monthly_management_report,
}


def report_order(name: str) -> list:
    """Row order a saved report is written in; the row key breaks remaining ties."""
    d, a = F.desc_nulls_last, F.asc_nulls_last
    risk = F.when(F.col("ar_risk_status") == "Critical AR risk", 1).when(
        F.col("ar_risk_status") == "High AR risk", 2).when(F.col("ar_risk_status") == "Monitor", 3).otherwise(4)
    severity = F.when(F.col("severity") == "High", 3).when(F.col("severity") == "Medium", 2).when(
        F.col("severity") == "Low", 1).otherwise(0)
    orders = {
        "budget_variance": [d("budget_variance_priority"), d("total_expense_variance"), a("total_income_variance"),
                            a("property_id")],
        "ar_aging": [risk.asc(), d("latest_outstanding_balance"), d("total_outstanding_balance"), a("property_id"),
                     a("tenant_id")],
        "invoice_exceptions": [d("exception_invoice_count"), d("exception_rate_pct"), d("total_invoice_amount"),
                               a("vendor_id"), a("vendor_name")],
        "work_order_backlog": [d("overdue_active_backlog_count"), d("active_backlog_count"),
                               d("critical_priority_count"), d("estimated_work_order_cost"), a("property_id")],
        "compliance_findings": [d("manager_high_severity_open_count"), d("manager_open_finding_count"), severity.desc(),
                                d("month"), a("property_id"), a("review_id")],
        "monthly_management_report": [a("month")],
    }
    return orders[name]


DASHBOARDS = (
    "dashboard_executive_kpis",
    "dashboard_budget_variance",
    "dashboard_ar_risk",
    "dashboard_invoice_exceptions",
    "dashboard_work_order_backlog",
    "dashboard_compliance_findings",
    "dashboard_manager_workload",
)


def default_out_dir(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/estatebook-outputs"


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_complete(spark: SparkSession, out_dir: str, dataset: str) -> str:
    """Path of the newest complete version of ``dataset``; an error if there is none."""
    base, fs = _fs(spark, f"{out_dir}/{dataset}")
    runs = [s.getPath() for s in fs.listStatus(base)] if fs.exists(base) else []
    for run in sorted(runs, key=lambda path: path.getName(), reverse=True):
        if run.getName().startswith("run=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run, "_SUCCESS")):
            return run.toString()
    raise FileNotFoundError(f"no complete output of {dataset!r} under {out_dir}")


def _observed_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def write_dataset(df: DataFrame, out_dir: str, dataset: str, run_id: str, fmt: str = "csv",
                  header_names: dict[str, str] | None = None) -> int:
    """Write one dataset version whole; returns its row count."""
    path = f"{out_dir}/{dataset}/run={run_id}"
    if fmt == "csv":
        return _observed_write(df, lambda d: csv_io.write_csv(d, path, header_names))
    return _observed_write(df, lambda d: d.write.mode("errorifexists").parquet(path))


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Reports -------------------------------------------------------------------


def report_schemas(spark: SparkSession, folder: str) -> dict[str, StructType]:
    """Each report's output schema (analysis only; nothing runs)."""
    return {name: csv_io.report_schema(fn(spark, folder)) for name, fn in REPORTS.items()}


def report_exports_run(spark: SparkSession, folder: str, out_dir: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Run the six management reports and write each as its own CSV dataset.

    After the last report, a list of all six is written for this input folder.
    Jobs that build on saved reports start from that list, so they see reports of
    one input and one finished run.
    """
    out_dir = out_dir or default_out_dir(spark)
    run_id = run_id or new_run_id()
    rows = []
    for name, fn in REPORTS.items():
        df = fn(spark, folder).orderBy(*report_order(name))
        try:
            n = write_dataset(df, out_dir, name, run_id)
        except Exception as exc:
            raise RuntimeError(f"report {name!r} failed") from exc
        rows.append((name, n, len(df.columns)))
    saved = _summary(spark, [(name, f"{out_dir}/{name}/run={run_id}") for name in REPORTS], "report_name string, path string")
    write_dataset(saved, out_dir, _report_list(folder), run_id, fmt="parquet")
    return _summary(spark, rows, "report_name string, row_count long, column_count int")


def _report_list(folder: str) -> str:
    """The dataset that lists the saved reports of one input folder."""
    return f"saved_reports/input={hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def reload_reports(spark: SparkSession, folder: str, out_dir: str) -> dict[str, DataFrame]:
    """The reports of the newest finished run over ``folder``, read back with their own schemas.

    It is an error if no run over this folder has finished, or if one of its
    reports is gone.
    """
    saved = spark.read.parquet(latest_complete(spark, out_dir, _report_list(folder))).collect()
    paths = {row["report_name"]: row["path"] for row in saved}
    return {name: csv_io.read_report(spark, paths[name], schema) for name, schema in report_schemas(spark, folder).items()}


def saved_or_new_reports(spark: SparkSession, folder: str, out_dir: str, run_id: str) -> dict[str, DataFrame]:
    """The saved reports of ``folder``; they are made first if no run over it has finished."""
    try:
        latest_complete(spark, out_dir, _report_list(folder))
    except FileNotFoundError:
        report_exports_run(spark, folder, out_dir, run_id)
    return reload_reports(spark, folder, out_dir)


def report_reload(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the reports as CSV, reload them and check the round trip is lossless.

    Each report and its saved copy are compared in one aggregate: equal rows
    cancel out.
    """
    out_dir = out_dir or f"{default_out_dir(spark)}/reload-{new_run_id()}"
    written = {r["report_name"]: int(r["row_count"]) for r in report_exports_run(spark, folder, out_dir).collect()}
    rows = []
    for name, back in reload_reports(spark, folder, out_dir).items():
        source = REPORTS[name](spark, folder)
        sides = source.withColumn("_side", F.lit(1)).unionByName(back.withColumn("_side", F.lit(-1)))
        balance = sides.groupBy(*source.columns).agg(F.sum("_side").alias("left"), F.count_if(F.col("_side") < 0).alias("read"))
        total = balance.agg(F.count_if(F.col("left") != 0).alias("different"), F.coalesce(F.sum("read"), F.lit(0)).alias("read")).first()
        rows.append((name, written[name], int(total["read"]), total["different"] == 0))
    return _summary(spark, rows, "report_name string, rows_written long, rows_read long, lossless boolean")


# BI tables -----------------------------------------------------------------


def dashboard_tables(reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven BI tables from (reloaded) reports."""
    wl = workload.manager_workload(
        reports["budget_variance"], reports["ar_aging"], reports["work_order_backlog"], reports["compliance_findings"]
    )
    return {
        "dashboard_executive_kpis": dashboards.dashboard_executive_kpis(reports["monthly_management_report"]),
        "dashboard_budget_variance": dashboards.dashboard_budget_variance(reports["budget_variance"]),
        "dashboard_ar_risk": dashboards.dashboard_ar_risk(reports["ar_aging"]),
        "dashboard_invoice_exceptions": dashboards.dashboard_invoice_exceptions(reports["invoice_exceptions"]),
        "dashboard_work_order_backlog": dashboards.dashboard_work_order_backlog(reports["work_order_backlog"]),
        "dashboard_compliance_findings": dashboards.dashboard_compliance_findings(reports["compliance_findings"]),
        "dashboard_manager_workload": dashboards.dashboard_manager_workload(wl),
    }


def dashboard_exports_run(spark: SparkSession, folder: str, out_dir: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Reload the saved reports, shape the seven BI tables and write them with display names.

    Reports are produced first when none has been saved for this input folder.
    """
    out_dir = out_dir or default_out_dir(spark)
    run_id = run_id or new_run_id()
    reports = saved_or_new_reports(spark, folder, out_dir, run_id)
    rows = []
    for name, df in dashboard_tables(reports).items():
        headers = {c: dashboards.display_name(c) for c in df.columns}
        rows.append((name, write_dataset(df, out_dir, name, run_id, header_names=headers), len(df.columns)))
    return _summary(spark, rows, "dashboard_name string, row_count long, column_count int")


# Validation ----------------------------------------------------------------


def source_validation_run(spark: SparkSession, folder: str, out_dir: str | None = None, run_id: str | None = None,
                          expected_rows: Mapping[str, int] | None = None,
                          months: Sequence[str] = quality.reporting_months()) -> DataFrame:
    """Validate the inputs; write the check rows, the scorecard and the exception list.

    ``expected_rows`` (by table) and ``months`` (``yyyy-MM``) say what this
    delivery should hold.  A FAIL is reported, never raised.  The scorecard and exception list are
    computed from the written check rows, so the checks run once.
    """
    out_dir = out_dir or default_out_dir(spark)
    run_id = run_id or new_run_id()
    write_dataset(q.validation_checks(spark, folder, expected_rows, months), out_dir, "validation_checks", run_id, fmt="parquet")
    checks = spark.read.parquet(f"{out_dir}/validation_checks/run={run_id}")
    write_dataset(quality.validation_scorecard(checks), out_dir, "validation_scorecard", run_id)
    write_dataset(quality.validation_exceptions(checks), out_dir, "validation_exceptions", run_id)
    return checks


# Watchlists ----------------------------------------------------------------


def watchlist_report_run(spark: SparkSession, folder: str, out_dir: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Reload the reports and write the analyst watchlists and chart data."""
    out_dir = out_dir or default_out_dir(spark)
    run_id = run_id or new_run_id()
    r = saved_or_new_reports(spark, folder, out_dir, run_id)
    lists = {
        "budget_watchlist": watchlists.budget_watchlist(r["budget_variance"]),
        "ar_watchlist": watchlists.ar_watchlist(r["ar_aging"]),
        "vendor_watchlist": watchlists.vendor_watchlist(r["invoice_exceptions"]),
        "backlog_watchlist": watchlists.backlog_watchlist(r["work_order_backlog"]),
        "manager_compliance_watchlist": watchlists.manager_compliance_watchlist(r["compliance_findings"]),
        "finding_watchlist": watchlists.finding_watchlist(r["compliance_findings"]),
        "top_exposures": watchlists.top_exposures(
            r["budget_variance"], r["ar_aging"], r["invoice_exceptions"], r["work_order_backlog"]
        ),
        "vendor_exception_mix": watchlists.vendor_exception_mix(r["invoice_exceptions"]),
        "monthly_kpi_trend": watchlists.monthly_kpi_trend(r["monthly_management_report"]),
        "executive_snapshot": narrative.executive_snapshot(r["monthly_management_report"]),
    }
    rows = [(name, write_dataset(df, out_dir, name, run_id), len(df.columns)) for name, df in lists.items()]
    return _summary(spark, rows, "dataset string, row_count long, column_count int")


# Narrative -----------------------------------------------------------------


def preflight_passed(spark: SparkSession, folder: str) -> bool:
    """True when all five narrative gate checks pass (five booleans reach the driver)."""
    return all(r["passed"] for r in q.narrative_preflight(spark, folder).collect())


def monthly_narrative_run(spark: SparkSession, folder: str, out_dir: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Gate on the preflight, then write one Markdown summary per report month.

    The documents are written as text partitioned by month, one folder per
    month.  When the gate fails nothing is written and the result is empty.
    """
    out_dir = out_dir or default_out_dir(spark)
    run_id = run_id or new_run_id()
    schema = "month date, operating_risk_level string, markdown_chars int"
    if not preflight_passed(spark, folder):
        return spark.createDataFrame([], schema)
    docs = q.monthly_narrative(spark, folder)
    path = f"{out_dir}/monthly_narrative/run={run_id}"
    _observed_write(
        docs.select(F.date_format("month", "yyyy-MM").alias("month"), "markdown"),
        lambda d: d.write.mode("errorifexists").partitionBy("month").text(path),
    )
    return docs.select("month", "operating_risk_level", F.length("markdown").cast("int").alias("markdown_chars"))


# Full refresh --------------------------------------------------------------


def portfolio_refresh(spark: SparkSession, folder: str, out_dir: str | None = None,
                      expected_rows: Mapping[str, int] | None = None,
                      months: Sequence[str] = quality.reporting_months()) -> DataFrame:
    """Validate, build reports, BI tables and narratives, and write them all.

    Validation comes first and never stops the run.  The narrative is skipped
    (row count 0) when its preflight fails.  All datasets of one refresh share a
    run id; a rerun after a stop publishes a complete new version.
    """
    out_dir = out_dir or default_out_dir(spark)
    run_id = new_run_id()
    checks = source_validation_run(spark, folder, out_dir, run_id, expected_rows, months)
    rows = [("validation_checks", checks.count())]
    rows += [(r["report_name"], r["row_count"]) for r in report_exports_run(spark, folder, out_dir, run_id).collect()]
    rows += [(r["dashboard_name"], r["row_count"]) for r in dashboard_exports_run(spark, folder, out_dir, run_id).collect()]
    narratives = monthly_narrative_run(spark, folder, out_dir, run_id)
    rows.append(("monthly_narrative", narratives.count()))
    return _summary(spark, [(n, int(c)) for n, c in rows], "dataset string, row_count long")
