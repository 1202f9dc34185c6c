"""Taking in a monthly delivery of CSV exports before any report reads it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatebook.operators import quality
from estatebook.plans.runs import default_out_dir, new_run_id, report_exports_run
from estatebook.schemas import CONTRACTS, TableContract
from estatebook.sources import csv as csv_io
from estatebook.sources.catalog import table_path
from estatebook.sources.csv_records import csv_records, field_count

RESULT = ("table_name string, status string, record_count bigint, bad_record_count bigint, "
          "missing_columns array<string>, count_matches boolean, month_differences bigint")


class DeliveryIncomplete(ValueError):
    """A delivery that no report may be built from, with every table at fault."""


def record_counts(spark: SparkSession, path: str, width: int) -> tuple[int, int]:
    """How many records a CSV export has, and how many of them don't have ``width`` fields."""
    row = csv_records(spark, [path]).agg(F.count("*").alias("n"), F.count_if(field_count(F.col("record")) != width).alias("bad")).first()
    return row.n, row.bad


def publish(spark: SparkSession, path: str, header: list[str], contract: TableContract, folder: str) -> None:
    """Write an accepted export as Parquet with its declared types; other columns and their order don't matter."""
    text = csv_io.read_text_table(spark, path, header).select(*(F.col(f"`{c}`") for c in contract.column_names))
    try:
        csv_io.cast_to_contract(text, contract).write.parquet(table_path(folder, contract.name))
    except Exception as exc:
        raise ValueError(f"a value of {contract.name} does not have its declared type") from exc


def export_intake_run(spark: SparkSession, delivery: str, out_dir: str | None = None, run_id: str | None = None,
                      expected_rows: Mapping[str, int] | None = None, months: Sequence[str] = quality.reporting_months(),
                      contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """Accept, reject or report every table of a folder of CSV exports, and publish the accepted ones.

    Every record of every file is checked; a quoted field may hold line breaks.
    A table is rejected if its file is empty, lacks a declared column or has a
    record with another number of fields than the header.  ``expected_rows`` (by
    table) and ``months`` (``yyyy-MM``) say what the delivery should hold;
    differences are reported and reject nothing.  Accepted tables go to
    ``published_folder`` as Parquet.

    Returns one row for each expected or delivered table: ``status`` ('accepted',
    'rejected', 'missing' or 'unexpected'), ``record_count``, ``bad_record_count``,
    ``missing_columns``, ``count_matches`` (null without an expected count) and
    ``month_differences`` (months too many or too few in a monthly table that was accepted).
    """
    folder = published_folder(out_dir or default_out_dir(spark), run_id or new_run_id())
    expected_rows = expected_rows or {}
    delivered = {stem: (path, size) for stem, path, size in csv_io.list_csv_files(spark, delivery)}
    rows = []
    for name in sorted({*contracts, *delivered}):
        contract = contracts.get(name)
        if name not in delivered:
            rows.append([name, "missing", 0, 0, [], expected_rows[name] == 0 if name in expected_rows else None, None])
            continue
        path, size = delivered[name]
        header = csv_io.read_header(spark, path) if size else None
        count, bad = record_counts(spark, path, len(header)) if header else (0, 0)
        if contract is None:
            rows.append([name, "unexpected", count, bad, [], None, None])
            continue
        absent = [c for c in contract.column_names if c not in header] if header else []
        accepted = bool(header) and not bad and not absent
        matches = count == expected_rows[name] if name in expected_rows else None
        differences = None
        if accepted:
            publish(spark, path, header, contract, folder)
            if contract.month_column:
                table = spark.read.schema(contract.schema).parquet(table_path(folder, name))
                differences = quality.check_month_coverage({name: table}, months, contracts).first()["failures"]
        rows.append([name, "accepted" if accepted else "rejected", count, bad, absent, matches, differences])
    return spark.createDataFrame(rows, RESULT)


def published_folder(out_dir: str, run_id: str) -> str:
    """The input folder that an intake run makes for the reports."""
    return f"{out_dir}/accepted_exports/run={run_id}"


def faults(intake: DataFrame) -> list[str]:
    """What keeps reports from being built: each missing or rejected table with its fault."""
    out = []
    for row in intake.where(F.col("status").isin("missing", "rejected")).orderBy("table_name").collect():
        if row.status == "missing":
            fault = "no file"
        elif row.missing_columns:
            fault = "lacks " + ", ".join(row.missing_columns)
        elif row.bad_record_count:
            fault = f"{row.bad_record_count} of {row.record_count} records have a wrong number of fields"
        else:
            fault = "empty file"
        out.append(f"{row.table_name}: {fault}")
    return out


def reports_from_exports(spark: SparkSession, delivery: str, out_dir: str | None = None,
                         expected_rows: Mapping[str, int] | None = None,
                         months: Sequence[str] = quality.reporting_months()) -> DataFrame:
    """Take a delivery in and run the six management reports over it.

    No report starts while a table is missing or rejected; the error names all of them.
    """
    out_dir, run_id = out_dir or default_out_dir(spark), new_run_id()
    found = faults(export_intake_run(spark, delivery, out_dir, run_id, expected_rows, months))
    if found:
        raise DeliveryIncomplete("; ".join(found))
    return report_exports_run(spark, published_folder(out_dir, run_id), out_dir, run_id)
