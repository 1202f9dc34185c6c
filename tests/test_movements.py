"""Payables, repeated invoices, aging moves and backlog history on small made-up rows; the latest-month filter."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import table

from estatebook.operators import financials, payables, receivables, work_orders
from estatebook.operators.quality import check_month_coverage, reporting_months


def invoice(i, **columns):
    return {"invoice_id": f"I{i}", "vendor_id": "V", "invoice_number": "7", "invoice_amount": 10, "invoice_date": "2025-01-01",
            "due_date": "2025-12-31", "paid_date": None, "approval_status": "Approved", **columns}


def test_owed_invoices_by_days_past_due(spark):
    rows = [invoice(1), invoice(1), invoice(2, due_date="2025-12-01"), invoice(3, due_date="2025-11-30"), invoice(4, due_date="bad"),
            invoice(5, due_date="2025-10-01"), invoice(6, paid_date="2025-12-31"), invoice(7, paid_date="2026-01-01", invoice_amount=-4),
            invoice(8, invoice_date="2026-01-01"), invoice(9, approval_status="Rejected"), invoice(10, approval_status=None, due_date="2025-10-02")]
    (r,) = payables.payables_aging(table(spark, "vendor_invoices", rows), table(spark, "vendor_master", [])).collect()
    assert r.unpaid_invoice_count == 7 and r.vendor_name is None
    assert [r.current_amount, r.days_1_30_amount, r.days_31_60_amount, r.days_61_90_amount, r.days_over_90_amount, r.undated_amount,
            r.total_amount] == [6, 10, 10, 10, 10, 10, 56]


def test_each_invoice_beyond_the_first_is_overpaid_or_preventable(spark):
    paid = {"paid_date": "2025-02-01"}
    rows = [invoice(1, **paid), invoice(2, **paid), invoice(3), invoice(3), invoice(4, invoice_number="8"), invoice(5, invoice_number="8"),
            invoice(6, invoice_number="9"), invoice(7, invoice_number="7", invoice_amount=11)]
    found = {r.invoice_number: r for r in payables.duplicate_payment_review(table(spark, "vendor_invoices", rows)).collect()}
    assert set(found) == {"7", "8"} and found["7"].invoice_ids == ["I1", "I2", "I3"]
    assert (found["7"].overpaid_amount, found["7"].preventable_amount) == (10, 10)
    assert (found["8"].overpaid_amount, found["8"].preventable_amount) == (0, 10)


def test_tenants_move_between_aging_buckets(spark):
    row = lambda t, m, b: {"ar_id": f"{t}{m}{b}", "property_id": "P", "tenant_id": t, "month": f"2025-{m:02d}-01", "aging_bucket": b}
    rows = [row("a", 1, "Current"), row("a", 1, "1-30"), row("a", 2, "31-60"), row("b", 1, "1-30"), row("b", 3, "Current"), row("c", 1, "1-30"),
            row("c", 2, "31-60"), {**row("d", 1, "90+"), "month": "2025-02-30"}]
    found = {tuple(r) for r in receivables.receivables_roll_rates(table(spark, "accounts_receivable", rows)).collect()}
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert found == {(january, 2, 3, 2, Decimal("0.6667")), (january, 2, None, 1, Decimal("0.3333")), (february, 3, None, 2, Decimal("1.0000"))}


def test_backlog_counts_carry_over_quiet_months(spark):
    row = lambda i, opened, closed=None, days=None, status="Open", sla=20: {
        "work_order_id": i, "property_id": "P", "opened_date": opened, "closed_date": closed, "days_to_close": days, "status": status, "sla_days": sla}
    rows = [row("1", "2024-12-20", "2025-03-05"), row("2", "2025-01-15", days=3), row("3", "2025-02-01", status="Closed"), row("4", "2025-04-10", "2025-04-01"),
            row("5", "N/A"), row("1", "2024-12-20", "2025-03-05"), row("6", "2025-03-11")]
    found = work_orders.work_order_backlog_history(table(spark, "work_orders", rows), ["2025-01", "2025-02", "2025-03", "2025-04"]).orderBy("month").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 1, 1, 1), (0, 0, 1, 1), (1, 1, 1, 0), (0, 0, 1, 1)]


def test_latest_month_filter_reaches_the_scan(spark, scratch):
    rows = [{"financial_id": str(i), "month": m} for i, m in enumerate(["2025-01-01", "2025-03-01", "2025-99-01", "N/A", "2025-03-01"])]
    table(spark, "monthly_financials", rows).write.parquet(f"{scratch}/f")
    latest = financials.latest_period_snapshot(spark.read.parquet(f"{scratch}/f"))
    assert {r.financial_id for r in latest.collect()} == {"1", "4"}
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(month,ScalarSubquery" in plan


def test_other_years_can_be_expected(spark):
    tables = {"monthly_summary_inputs": table(spark, "monthly_summary_inputs", [{"month": f"{m}-01"} for m in reporting_months(2026)])}
    assert [r.status for r in check_month_coverage(tables, reporting_months(2026)).collect()] == ["PASS"]
    assert [r.status for r in check_month_coverage(tables).collect()] == ["FAIL"]
