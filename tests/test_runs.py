"""Scheduled jobs: whole versioned outputs, reruns, the narrative gate and streams."""

from __future__ import annotations

import glob
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from estatebook.plans import queries, runs
from estatebook.schemas import TABLE_NAMES
from estatebook.sources.catalog import read_table
from estatebook.streaming import invoices as invoice_stream
from estatebook.streaming import work_orders as work_order_stream
from estatebook.streaming.publish import read_published


def test_report_exports_write_every_report_whole(spark, sf0001, scratch):
    summary = {r.report_name: (r.row_count, r.column_count) for r in runs.report_exports_run(spark, sf0001, scratch).collect()}
    assert {k: v[1] for k, v in summary.items()} == {
        "budget_variance": 32, "ar_aging": 20, "invoice_exceptions": 17, "work_order_backlog": 22,
        "compliance_findings": 21, "monthly_management_report": 39}
    for name, (rows, _) in summary.items():
        path = runs.latest_complete(spark, scratch, name)
        assert os.path.exists(path.replace("file:", "") + "/_SUCCESS")
        assert rows == queries.__dict__[name](spark, sf0001).count()


def test_rerun_publishes_a_new_version_and_ignores_incomplete_ones(spark, sf0001, scratch):
    runs.report_exports_run(spark, sf0001, scratch, run_id="20000101T000000-a")
    # A version left behind by a stopped run: no _SUCCESS marker, newer id.
    os.makedirs(f"{scratch}/budget_variance/run=29990101T000000-stopped")
    latest = runs.latest_complete(spark, scratch, "budget_variance")
    assert latest.endswith("run=20000101T000000-a")
    runs.report_exports_run(spark, sf0001, scratch, run_id="20000102T000000-b")
    assert runs.latest_complete(spark, scratch, "budget_variance").endswith("run=20000102T000000-b")


def test_missing_output_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        runs.latest_complete(spark, scratch, "budget_variance")


def test_report_reload_is_lossless(spark, sf0001, scratch):
    rows = runs.report_reload(spark, sf0001, scratch).collect()
    assert len(rows) == 6 and all(r.lossless and r.rows_written == r.rows_read for r in rows)


def _copy_inputs(spark, src, dst, replace=None):
    for name in TABLE_NAMES:
        df = replace.get(name) if replace and name in replace else read_table(spark, src, name)
        df.write.parquet(f"{dst}/{name}.parquet")


def test_validation_never_stops_the_run(spark, sf0001, scratch):
    checks = runs.source_validation_run(spark, sf0001, scratch)
    statuses = {r.status for r in checks.select("status").distinct().collect()}
    assert statuses <= {"PASS", "WARN", "FAIL"} and "FAIL" in statuses
    card = spark.read.option("header", True).csv(runs.latest_complete(spark, scratch, "validation_scorecard"))
    assert card.count() == checks.select("area").distinct().count()


def test_validation_results_come_from_their_own_run(spark, sf0001, data_root, scratch):
    runs.source_validation_run(spark, f"{data_root}/odd", scratch, run_id="20990101T000000-later")
    checks = runs.source_validation_run(spark, sf0001, scratch, run_id="20000101T000000-earlier")
    assert checks.exceptAll(queries.validation_checks(spark, sf0001)).isEmpty()


def test_watchlists_are_written_from_saved_reports(spark, sf0001, scratch):
    made = {r.dataset: r.row_count for r in runs.watchlist_report_run(spark, sf0001, scratch).collect()}
    assert made["budget_watchlist"] == queries.budget_watchlist(spark, sf0001).count() > 0 and len(made) == 10


def test_invoice_stream_resumes_without_double_counting(spark, sf0001, scratch):
    invoices = read_table(spark, sf0001, "vendor_invoices")
    vendors = read_table(spark, sf0001, "vendor_master")
    src, out, ckpt = f"{scratch}/incoming", f"{scratch}/out", f"{scratch}/checkpoint"
    part = F.pmod(F.xxhash64("invoice_id"), F.lit(3))
    for k in range(3):
        invoices.where(part == k).write.mode("append").parquet(src)
        invoice_stream.start_invoice_exceptions_stream(spark, src, vendors, out, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    invoice_stream.start_invoice_exceptions_stream(spark, src, vendors, out, ckpt).awaitTermination()
    got = read_published(spark, out, invoice_stream.DATASET)
    want = queries.invoice_exceptions(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_take_waiting_files_together(spark, sf0001, scratch):
    read = lambda name: read_table(spark, sf0001, name)
    for name, start, lookups, dataset in (
        ("vendor_invoices", invoice_stream.start_invoice_exceptions_stream, ["vendor_master"], invoice_stream.DATASET),
        ("work_orders", work_order_stream.start_work_order_backlog_stream, ["property_base", "property_managers"], work_order_stream.DATASET),
    ):
        src, out = f"{scratch}/{name}", f"{scratch}/{name}-out"
        read(name).repartition(6).write.parquet(src)
        start(spark, src, *map(read, lookups), out, f"{scratch}/{name}-checkpoint").awaitTermination()
        assert len(list(Path(out, dataset).glob("run=*"))) == 1


def test_reports_are_written_in_report_order(spark, sf0001, scratch):
    from estatebook.sources import csv as csv_io

    runs.report_exports_run(spark, sf0001, scratch)
    path = runs.latest_complete(spark, scratch, "work_order_backlog")
    schema = csv_io.report_schema(queries.work_order_backlog(spark, sf0001))
    rows = csv_io.read_report(spark, path, schema).collect()
    keys = [(r.overdue_active_backlog_count, r.active_backlog_count) for r in rows]
    assert keys == sorted(keys, reverse=True)


def _sizes(rows):
    return {r.dashboard_name: r.row_count for r in rows.collect()}


def test_unfinished_runs_are_not_mixed_in_and_lost_reports_are_errors(spark, sf0001, scratch):
    runs.report_exports_run(spark, sf0001, scratch, run_id="20000101T000000-a")
    # A later run that stopped after its first report: there is no list of its reports.
    queries.budget_variance(spark, sf0001).limit(1).write.csv(f"{scratch}/budget_variance/run=20000102T000000-b", header=True)
    assert runs.reload_reports(spark, sf0001, scratch)["budget_variance"].count() > 1
    os.rename(f"{scratch}/ar_aging/run=20000101T000000-a", f"{scratch}/moved")
    with pytest.raises(FileNotFoundError):
        runs.dashboard_exports_run(spark, sf0001, scratch)


def test_missing_columns_and_unreadable_tables_are_errors(spark, sf0001, scratch):
    from estatebook.sources.catalog import read_catalog

    read_table(spark, sf0001, "tenants").drop("monthly_rent").write.parquet(f"{scratch}/tenants.parquet")
    with pytest.raises(ValueError, match="monthly_rent"):
        read_table(spark, scratch, "tenants")
    os.makedirs(f"{scratch}/work_orders.parquet")
    with pytest.raises(Exception, match="(?i)infer"):
        read_catalog(spark, scratch, ["work_orders"], missing_ok=True)
    assert read_catalog(spark, scratch, ["vendor_master"], missing_ok=True) == {}
