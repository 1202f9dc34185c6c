"""CSV exports: catalog scan, strict line checks and lossless report files.

The files are written by hand in each test; their contents are made up.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from estatebook.plans import intake
from estatebook.schemas import CONTRACTS, TABLE_NAMES, VENDOR_MASTER, WORK_ORDERS
from estatebook.sources import csv as csv_io
from estatebook.sources.catalog import read_table
from estatebook.sources.csv_records import csv_lines

BOM = "﻿"


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_catalog_scan_reads_declared_types(spark, scratch):
    _write(f"{scratch}/vendor_master.csv",
           BOM + "vendor_id,vendor_name,default_invoice_category,synthetic_record\n"
           'V1,"Acme, Inc","He said ""hi""",True\n'
           "V2,,NA,\n"
           'V3,"two\nlines",HVAC,False\n')
    _write(f"{scratch}/notes.txt", "not a table\n")
    tables = csv_io.csv_catalog_scan(spark, scratch)
    assert set(tables) == {"vendor_master"}
    rows = {r.vendor_id: r for r in tables["vendor_master"].collect()}
    assert rows["V1"].vendor_name == "Acme, Inc" and rows["V1"].default_invoice_category == 'He said "hi"'
    assert rows["V2"].vendor_name is None and rows["V2"].default_invoice_category == "NA"
    assert rows["V3"].vendor_name == "two\nlines"
    summary = csv_io.catalog_summary(spark, tables).first()
    assert (summary.table_name, summary.row_count, summary.column_count) == ("vendor_master", 3, 4)


def test_integers_written_with_a_decimal_point_load(spark, scratch):
    header = ",".join(WORK_ORDERS.column_names)
    row = "WO-1,P1,,2025-01-01,,HVAC,High,Open,7.0,,no,12.50,V1,Vendor,True"
    _write(f"{scratch}/work_orders.csv", header + "\n" + row + "\n")
    r = csv_io.csv_catalog_scan(spark, scratch)["work_orders"].first()
    assert r.sla_days == 7 and r.days_to_close is None and r.estimated_cost == Decimal("12.50")


def test_empty_folder_and_wrong_header_are_errors(spark, scratch):
    with pytest.raises(FileNotFoundError):
        csv_io.csv_catalog_scan(spark, scratch)
    _write(f"{scratch}/vendor_master.csv", "vendor_name,vendor_id,default_invoice_category,synthetic_record\n")
    with pytest.raises(ValueError):
        csv_io.csv_catalog_scan(spark, scratch)


def test_bad_lines_are_listed_and_fail_a_strict_read(spark, scratch):
    header = ",".join(VENDOR_MASTER.column_names)
    lines = [f'V{i},"Name, {i}",Cat,True' for i in range(1, 8)]
    lines[2] = "V3,Name,Cat"                  # one field short
    lines[5] = 'V6,"a,b",Cat,True,extra'      # one field too many
    _write(f"{scratch}/vendor_master.csv", BOM + header + "\n" + "\n".join(lines) + "\n")
    _write(f"{scratch}/work_orders.csv", "")
    bad = sorted((r.file_name, r.line_number, r.field_count, r.expected_count)
                 for r in csv_io.bad_csv_lines(spark, scratch).collect())
    assert bad == [("vendor_master.csv", 3, 3, 4), ("vendor_master.csv", 6, 5, 4), ("work_orders.csv", 0, 0, 0)]
    with pytest.raises(Exception):
        csv_io.read_csv_table(spark, f"{scratch}/vendor_master.csv", VENDOR_MASTER).select("vendor_id").collect()


def test_written_reports_read_back_unchanged(spark, scratch):
    df = spark.createDataFrame(
        [("a,b", Decimal("12000000.00"), None, " padded "), ('q"uote', Decimal("-0.50"), 3, "line\nbreak")],
        "t string, m decimal(18,2), n bigint, s string")
    csv_io.write_csv(df, f"{scratch}/report")
    back = csv_io.read_report(spark, f"{scratch}/report", csv_io.report_schema(df))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(FileNotFoundError):
        csv_io.read_report(spark, f"{scratch}/missing", csv_io.report_schema(df))


def test_tables_without_a_contract_are_read_as_text(spark, scratch):
    _write(f"{scratch}/parking.csv", BOM + "space,fee\nA1,7\n")
    table = csv_io.csv_catalog_scan(spark, scratch)["parking"]
    assert table.dtypes == [("space", "string"), ("fee", "string")] and table.collect() == [("A1", "7")]


def test_line_breaks_and_long_text_in_quotes_are_no_bad_lines(spark, scratch):
    header = ",".join(VENDOR_MASTER.column_names)
    long = "word, " * 20_000
    _write(f"{scratch}/vendor_master.csv",
           f'{header}\nV1,"two, or\nthree, ""lines""\n",Cat,True\nV2,"{long}",Cat,True\nV3,Name,Cat\n')
    bad = [tuple(r) for r in csv_io.bad_csv_lines(spark, scratch).collect()]
    assert bad == [("vendor_master.csv", 3, 3, 4)]


def test_one_file_with_line_breaks_in_quotes_is_read_by_several_tasks(spark, scratch):
    rows = [(f"V{i}", f'name {i}\n"quoted",\n\nend' if i % 3 else "plain, one", "x\n" * (i % 50), None if i % 7 else "True") for i in range(4000)]
    rows[2000] = ("V2000", "line\n," * 9000, "longer than a split", "True")
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    body = "".join(",".join(map(quoted, r)) + ("\r\n" if i % 2 else "\n") for i, r in enumerate(rows))
    _write(f"{scratch}/vendor_master.csv", BOM + ",".join(VENDOR_MASTER.column_names) + "\n" + body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        table = csv_io.read_csv_table(spark, f"{scratch}/vendor_master.csv", VENDOR_MASTER)
        assert csv_lines(spark, [f"{scratch}/vendor_master.csv"]).select("block").distinct().count() > 10
        found = sorted(map(tuple, table.collect()), key=lambda r: int(r[0][1:]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [tuple(v or None for v in r) for r in rows]


def test_bad_lines_of_a_large_file_are_found_without_sorting_or_moving_text(spark, scratch):
    rows, bad = [], []
    for i in range(1, 6001):
        row = [f"V{i}", '"two, or\nthree ""lines""\n,"' if i % 3 else "plain", "Cat", "True"]
        if i == 3000:
            row[1] = '"' + "line\n," * 9000 + '"'
        if i % 1000 in (0, 1, 7):
            row = row[:3] if i % 2 else [*row, "", "more"]
            bad.append(("vendor_master.csv", i, len(row), 4))
        rows.append(",".join(row))
    _write(f"{scratch}/vendor_master.csv", BOM + ",".join(VENDOR_MASTER.column_names) + "\n" + "\n".join(rows) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        found = csv_io.bad_csv_lines(spark, scratch)
        assert sorted(map(tuple, found.collect())) == bad
        plan = found._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("value" in line or "mid" in line for line in windows)


def test_a_delivery_is_taken_in_table_by_table(spark, scratch):
    contracts = {name: CONTRACTS[name] for name in ("vendor_master", "property_managers", "work_orders", "tenants", "monthly_summary_inputs")}
    _write(f"{scratch}/vendor_master.csv", 'synthetic_record,vendor_id,more,vendor_name,default_invoice_category\nTrue,V1,x,"a\nb",HVAC\n')
    _write(f"{scratch}/property_managers.csv", ",".join(CONTRACTS["property_managers"].column_names) + "\nPM-1,Ann\n")
    _write(f"{scratch}/tenants.csv", "")
    _write(f"{scratch}/work_orders.csv", "work_order_id\nWO-1\nWO-2\n")
    _write(f"{scratch}/parking.csv", "space,fee\nA1\nA2,3\n")
    found = intake.export_intake_run(spark, scratch, f"{scratch}/out", "one", {"vendor_master": 1, "tenants": 5, "work_orders": 3}, contracts=contracts)
    rows = {r.table_name: tuple(r)[1:] for r in found.collect()}
    assert rows == {
        "vendor_master": ("accepted", 1, 0, [], True, None), "property_managers": ("rejected", 1, 1, [], None, None),
        "tenants": ("rejected", 0, 0, [], False, None), "monthly_summary_inputs": ("missing", 0, 0, [], None, None),
        "work_orders": ("rejected", 2, 0, CONTRACTS["work_orders"].column_names[1:], False, None), "parking": ("unexpected", 2, 1, [], None, None)}
    assert read_table(spark, intake.published_folder(f"{scratch}/out", "one"), "vendor_master").collect() == [("V1", "a\nb", "HVAC", "True")]
    with pytest.raises(intake.DeliveryIncomplete, match="leasing_pipeline: no file.*tenants: empty file"):
        intake.reports_from_exports(spark, scratch, f"{scratch}/out")


def test_reports_are_built_from_a_whole_delivery(spark, sf0001, scratch):
    for name in TABLE_NAMES:
        csv_io.write_csv(read_table(spark, sf0001, name), f"{scratch}/in/{name}.csv")
    made = intake.reports_from_exports(spark, f"{scratch}/in", f"{scratch}/out")
    assert made.count() == 6 and made.where("row_count = 0").isEmpty()
