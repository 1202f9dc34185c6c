"""Each validation check passes on clean rows and fires on its defect."""

from __future__ import annotations

from builders import prop, table
from estatebook.operators import quality


def _by_check(df):
    return {(r.area, r.check): r for r in df.collect()}


def test_duplicates_nulls_and_keys(spark):
    fin = table(spark, "monthly_financials", [
        {"financial_id": "F1", "occupancy_rate": None}, {"financial_id": "F1", "occupancy_rate": None},
        {"financial_id": None}, {"financial_id": None, "property_id": "other"},
    ])
    raw = table(spark, "raw_comparables", [{"boro_block_lot": "1"}, {"boro_block_lot": "1"}, {"year_built": None}])
    tables = {"monthly_financials": fin, "raw_comparables": raw}
    dups = _by_check(quality.check_duplicate_rows(tables))
    assert dups[("monthly_financials", "duplicate full rows")].failures == 1
    assert dups[("monthly_financials", "duplicate full rows")].status == "FAIL"
    assert dups[("raw_comparables", "duplicate full rows")].status == "WARN"
    keys = _by_check(quality.check_primary_keys(tables))
    # F1 repeated once, null key repeated once, plus two null keys.
    assert keys[("monthly_financials", "primary key financial_id")].failures == 4
    nulls = _by_check(quality.check_nulls(tables))
    assert nulls[("monthly_financials", "unexpected null values")].failures == 4
    assert ("monthly_financials", "documented nullable fields") not in nulls
    assert nulls[("raw_comparables", "documented nullable fields")].failures == 1
    profile = {r.table_name: r for r in quality.table_profile(tables).collect()}
    assert profile["monthly_financials"].duplicate_rows == 1 and profile["monthly_financials"].columns_with_missing == 2


def test_foreign_keys_count_and_sample(spark):
    props = table(spark, "property_base", [{"property_id": "P1"}])
    children = [{"tenant_id": f"T{i}", "property_id": f"X{i:02d}"} for i in range(11)] + [
        {"tenant_id": "T99", "property_id": "P1"}, {"tenant_id": "T98", "property_id": None}, {"tenant_id": "T97", "property_id": "X00"}]
    out = _by_check(quality.check_foreign_keys({"property_base": props, "tenants": table(spark, "tenants", children)}))
    row = out[("tenants", "foreign key property_id -> property_id")]
    assert row.failures == 11 and row.status == "FAIL"
    assert row.sample == [f"X{i:02d}" for i in range(10)]


def test_dates_formulas_ranges_and_flags(spark):
    inv = table(spark, "vendor_invoices", [
        {"invoice_id": "a", "invoice_date": "2025-02-30", "due_date": "2025-03-01", "paid_date": "2025-03-02",
         "late_payment_flag": "False", "gl_code": None, "missing_gl_code_flag": "no",
         "vendor_id": "V", "invoice_number": "N1", "invoice_amount": "5.00", "potential_duplicate_invoice_flag": "no"},
        {"invoice_id": "b", "invoice_date": "N/A", "due_date": "2025-03-01", "paid_date": None,
         "late_payment_flag": "True", "gl_code": "", "missing_gl_code_flag": "no",
         "vendor_id": "V", "invoice_number": "N1", "invoice_amount": "5.00", "potential_duplicate_invoice_flag": "yes"},
    ])
    dates = _by_check(quality.check_date_parse({"vendor_invoices": inv}))
    assert dates[("vendor_invoices", "date parse: invoice_date")].failures == 2
    assert dates[("vendor_invoices", "date parse: paid_date")].failures == 0
    assert quality.check_late_flag(inv).first().failures == 1
    assert quality.check_missing_gl_flag(inv).first().failures == 1  # empty text is not null
    assert quality.check_duplicate_invoices(inv).first().failures == 1
    fin = table(spark, "monthly_financials", [
        {"actual_income": "10.00", "budget_income": "8.00", "income_variance": "2.02", "occupancy_rate": "1.0001"},
        {"actual_income": "10.00", "budget_income": "8.00", "income_variance": "2.03", "occupancy_rate": "-0.1"},
    ])
    formulas = _by_check(quality.check_formulas({"monthly_financials": fin}))
    assert formulas[("monthly_financials", "income_variance = actual_income - budget_income")].failures == 1
    ranges = _by_check(quality.check_ranges({"monthly_financials": fin}))
    assert ranges[("monthly_financials", "occupancy_rate between 0 and 1")].failures == 2


def test_work_order_checks_and_coverage(spark):
    wo = table(spark, "work_orders", [
        {"status": "Closed", "closed_date": None, "days_to_close": 5, "sla_days": 3, "overdue_flag": "no"},
        {"status": "closed", "closed_date": "2025-01-01", "overdue_flag": "no"},
        {"status": None, "closed_date": "2025-01-01"},
        {"status": "Closed", "closed_date": "2025-01-02", "days_to_close": None, "sla_days": 3, "overdue_flag": "yes"},
    ])
    assert quality.check_closed_dates(wo).first().failures == 3
    assert quality.check_overdue_flag(wo).first().failures == 2
    cr = table(spark, "compliance_reviews", [{"month": f"2025-{m:02d}-01"} for m in range(1, 12)] + [{"month": "2024-12-01"}])
    row = quality.check_month_coverage({"compliance_reviews": cr}).first()
    assert (row.failures, row.status) == (2, "FAIL")


def test_contracts_inventory(spark):
    cols = {"tenants": ["tenant_id", "property_id"], "vendor_master": ["vendor_id", "vendor_name", "default_invoice_category", "synthetic_record"]}
    out = _by_check(quality.check_table_contracts(spark, ["tenants", "vendor_master", "extra_table"], cols))
    assert out[("inventory", "expected tables present")].failures == 10
    assert out[("inventory", "no unexpected tables")].status == "WARN"
    assert out[("tenants", "column order and names")].status == "FAIL"
    assert out[("vendor_master", "column order and names")].status == "PASS"


def test_scorecard_and_exceptions(spark):
    checks = spark.createDataFrame(
        [("a", "x", "PASS", 0, ""), ("a", "y", "WARN", 1, ""), ("b", "z", "FAIL", 2, ""), ("a", "w", "FAIL", 3, "")],
        "area string, check string, status string, failures long, detail string")
    card = {r.area: (r.fail_count, r.warn_count, r.pass_count) for r in quality.validation_scorecard(checks).collect()}
    assert card == {"a": (1, 1, 1), "b": (1, 0, 0)}
    assert [(r.area, r.check) for r in quality.validation_exceptions(checks).collect()] == [("a", "w"), ("b", "z"), ("a", "y")]


def test_repeated_rows_follow_the_null_pattern(spark):
    rows = [(1, None, "a"), (None, 1, "a"), (1, None, "a"), (None, None, None), (None, None, None), (None, None, None),
            (2, 2, "")]
    df = spark.createDataFrame(rows, "x int, y int, s string")
    brute = len(rows) - len(set(rows))
    assert quality.duplicate_row_count(df).first()._dups == brute == 3


def test_reference_check_without_parent_tables_is_empty(spark):
    tenants = table(spark, "tenants", [{"tenant_id": "T1", "property_id": "P9"}])
    assert quality.check_foreign_keys({"tenants": tenants}, with_sample=False).count() == 0
    props = table(spark, "property_base", [prop("P1")])
    rows = quality.check_foreign_keys({"tenants": tenants, "property_base": props}, with_sample=False).collect()
    assert [(r.area, r.failures, r.detail) for r in rows] == [("tenants", 1, "1 property_id values missing from property_base")]
