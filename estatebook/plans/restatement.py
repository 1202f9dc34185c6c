"""Keep the monthly management report up to date as late and corrected exports arrive.

The received rows are kept by table and month, and so are each table's monthly
measures.  A delivery replaces all earlier rows with its identifiers.  Only the
months that gain or lose rows are written and computed again; the others keep
their rows and measures.

Every delivery writes to new folders ``<dataset>/run=<run id>``, and last of
all a list of the months in force with the run that holds each.  A delivery that is stopped
part-way leaves that list as it was, and can be taken in again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from estatebook.functions import iso_date, month_of_text
from estatebook.operators import monthly
from estatebook.plans.runs import latest_complete, new_run_id, write_dataset
from estatebook.schemas import CONTRACTS

#: The list of months in force: which run holds a table's rows of a month.
STATE = "months_in_force"
UNDATED = "undated"


class Fact(NamedTuple):
    """How a table's rows fall into months, and the measures of a month."""

    month: Column
    measures: Callable[[DataFrame], DataFrame]


def facts() -> dict[str, Fact]:
    return {
        "monthly_financials": Fact(iso_date("month"), monthly.monthly_financial_metrics),
        "accounts_receivable": Fact(iso_date("month"), monthly.monthly_ar_metrics),
        "vendor_invoices": Fact(month_of_text("invoice_date"), monthly.monthly_invoice_metrics),
        "work_orders": Fact(month_of_text("opened_date"), monthly.monthly_work_order_metrics),
        "compliance_reviews": Fact(iso_date("month"), monthly.monthly_compliance_metrics),
        "leasing_pipeline": Fact(month_of_text("expected_lease_start"), monthly.monthly_leasing_metrics),
    }


def _month_key(month: Column) -> Column:
    return F.coalesce(F.date_format(month, "yyyy-MM-dd"), F.lit(UNDATED))


def _held_rows(spark: SparkSession, out_dir: str, name: str, held: Mapping[str, str]) -> DataFrame:
    """A table's rows of the given months, each from the run that holds it."""
    schema = CONTRACTS[name].schema
    if not held:
        return spark.createDataFrame([], schema).withColumn("month_key", F.lit(None).cast("string"))
    base = f"{out_dir}/received_{name}"
    paths = [f"{base}/run={run}/month_key={month}" for month, run in sorted(held.items())]
    return spark.read.schema(schema.add("month_key", "string")).option("basePath", base).parquet(*paths).select(*CONTRACTS[name].column_names, "month_key")


def _months(rows: DataFrame) -> set[str]:
    return {r["month_key"] for r in rows.select("month_key").distinct().collect()}


def _take_in_table(spark: SparkSession, out_dir: str, name: str, fact: Fact, delivered: DataFrame, held: dict[str, str], run_id: str) -> tuple[dict[str, str], set[str]]:
    """Write the months that the delivery changes; returns the run of every month, and the changed months."""
    key, path = CONTRACTS[name].column_names[0], f"{out_dir}/received_{name}/run={run_id}"
    new = delivered.select(*CONTRACTS[name].column_names).withColumn("month_key", _month_key(fact.month))
    ids = new.select(key).distinct()
    changed = _months(new) | _months(_held_rows(spark, out_dir, name, held).join(ids, key, "left_semi"))
    if not changed:
        return held, changed
    staying = _held_rows(spark, out_dir, name, {m: run for m, run in held.items() if m in changed}).join(ids, key, "left_anti")
    staying.unionByName(new).hint("rebalance", F.col("month_key")).write.partitionBy("month_key").parquet(path)
    written = _months(spark.read.schema("month_key string").parquet(path))
    return {m: run for m, run in held.items() if m not in changed} | dict.fromkeys(written, run_id), changed


def _state(spark: SparkSession, out_dir: str) -> list[Row]:
    """The months in force after the last finished delivery; none before the first."""
    try:
        return spark.read.parquet(latest_complete(spark, out_dir, STATE)).collect()
    except FileNotFoundError:
        return []


def take_in_delivery(spark: SparkSession, out_dir: str, delivery: Mapping[str, DataFrame], run_id: str | None = None) -> DataFrame:
    """Take in a delivery of report tables, publish the new monthly report and return it.

    ``delivery`` holds rows by table name, with the tables' own columns; tables
    may be missing.  Rows repeated within one delivery are kept, as the report counts every row.
    The same delivery taken in again changes nothing.
    """
    unknown = delivery.keys() - facts().keys()
    if unknown:
        raise ValueError(f"no report table: {', '.join(sorted(unknown))}")
    run_id = run_id or new_run_id()
    state = _state(spark, out_dir)
    before = state[0]["state_run"] if state else None
    in_force, parts = [], []
    for name, fact in facts().items():
        held = {r["month_key"]: r["run"] for r in state if r["table_name"] == name}
        changed: set[str] = set()
        if name in delivery:
            held, changed = _take_in_table(spark, out_dir, name, fact, delivery[name], held, run_id)
        measures = fact.measures(_held_rows(spark, out_dir, name, {m: run for m, run in held.items() if m in changed}).drop("month_key"))
        if before:
            earlier = spark.read.schema(measures.schema).parquet(f"{out_dir}/measures_{name}/run={before}")
            measures = earlier.where(~_month_key(F.col("month")).isin(*changed)).unionByName(measures)
        write_dataset(measures.coalesce(1), out_dir, f"measures_{name}", run_id, fmt="parquet")
        parts.append(spark.read.schema(measures.schema).parquet(f"{out_dir}/measures_{name}/run={run_id}"))
        in_force += [(name, month, run, run_id) for month, run in held.items()]
    write_dataset(monthly.report_of_measures(*parts), out_dir, "restated_monthly_report", run_id, fmt="parquet")
    listed = spark.createDataFrame(in_force, "table_name string, month_key string, run string, state_run string")
    write_dataset(listed, out_dir, STATE, run_id, fmt="parquet")
    return spark.read.parquet(f"{out_dir}/restated_monthly_report/run={run_id}")


def restated_figures(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Every figure that differs between two monthly reports: ``month``, ``measure``, both values and the change.

    A value is null where the month or the figure is missing.
    """
    names = [c for c in monthly.REPORT_COLUMNS if c not in ("month", "primary_management_focus")]
    figures = lambda report, name: report.select("month", F.inline(F.array(*(
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(22,4)").alias(name)) for c in names))))
    both = figures(reported, "reported_value").join(figures(restated, "restated_value"), ["month", "measure"], "full")
    change = (F.col("restated_value") - F.col("reported_value")).cast("decimal(22,4)")
    return both.where(~F.col("reported_value").eqNullSafe(F.col("restated_value"))).withColumn("change", change)


def monthly_restatement_run(spark: SparkSession, out_dir: str, delivery: Mapping[str, DataFrame]) -> DataFrame:
    """Take in a delivery and list every figure that it changed against the report before; all are new the first time."""
    state = _state(spark, out_dir)
    restated = take_in_delivery(spark, out_dir, delivery)
    reported = spark.read.parquet(f"{out_dir}/restated_monthly_report/run={state[0]['state_run']}") if state else restated.limit(0)
    return restated_figures(reported, restated)
