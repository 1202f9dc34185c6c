"""Vendor invoice exceptions: flags, thresholds, groups and a brute-force check."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from builders import table
from estatebook.operators import invoices as inv


def _invoices(vendor, n, exceptions, name="Vendor", **extra):
    rows = []
    for i in range(n):
        rows.append({"invoice_id": f"INV-{vendor}-{i}", "vendor_id": vendor, "vendor_name": name,
                     "property_id": f"P{i % 3}", "invoice_amount": "10.00", "invoice_date": "2025-03-05",
                     "approval_status": "Approved", "late_payment_flag": "yes" if i < exceptions else "no",
                     "potential_duplicate_invoice_flag": "False", "missing_gl_code_flag": "0",
                     "compliance_flag": "N", **extra})
    return rows


def test_workload_thresholds(spark):
    rows = (_invoices("V24", 200, 24) + _invoices("V25", 200, 25) + _invoices("V99", 400, 99)
            + _invoices("V100", 400, 100) + _invoices("R30", 10, 3) + _invoices("R2996", 247, 74))
    vendors = table(spark, "vendor_master", [{"vendor_id": "V24", "default_invoice_category": "HVAC"}])
    out = {r.vendor_id: r for r in inv.invoice_exceptions(table(spark, "vendor_invoices", rows), vendors).collect()}
    assert out["V24"].vendor_exception_status == "Low vendor exception workload"
    assert out["V25"].vendor_exception_status == "Moderate vendor exception workload"
    assert out["V99"].vendor_exception_status == "Moderate vendor exception workload"
    assert out["V100"].vendor_exception_status == "High vendor exception workload"
    assert out["R30"].vendor_exception_status == "High vendor exception workload"  # rate exactly 30
    # 74 / 247 = 29.96%: shown as 30.0 but classed on the unrounded rate.
    assert out["R2996"].exception_rate_pct == Decimal("30.0")
    assert out["R2996"].vendor_exception_status == "Moderate vendor exception workload"
    assert out["V24"].default_invoice_category == "HVAC"
    assert out["V25"].default_invoice_category is None
    assert out["V24"].properties_impacted == 3


def test_exception_kinds_and_name_groups(spark):
    rows = [
        {"invoice_id": "a", "vendor_id": "V1", "vendor_name": "Acme", "approval_status": "Pending"},
        {"invoice_id": "b", "vendor_id": "V1", "vendor_name": "Acme", "approval_status": "pending"},
        {"invoice_id": "c", "vendor_id": "V1", "vendor_name": "Acme ", "approval_status": "Pending "},
        {"invoice_id": "d", "vendor_id": "V1", "vendor_name": None, "approval_status": None, "gl_code": None,
         "missing_gl_code_flag": "TRUE"},
        {"invoice_id": "e", "vendor_id": "V1", "vendor_name": "Acme", "approval_status": "Rejected",
         "invoice_date": "2025-02-30"},
    ]
    df = table(spark, "vendor_invoices", [{"late_payment_flag": "False", "potential_duplicate_invoice_flag": "no",
                                           "missing_gl_code_flag": "0", "compliance_flag": None,
                                           "invoice_date": "2025-01-15", **r} for r in rows])
    flags = {r.invoice_id: r for r in inv.invoice_exception_flags(df).collect()}
    assert flags["a"].is_pending_approval == 1 and flags["a"].has_invoice_exception == 1
    assert flags["b"].is_pending_approval == 0 and flags["b"].has_invoice_exception == 0
    assert flags["c"].has_invoice_exception == 0
    assert flags["d"].is_missing_gl_code == 1
    assert flags["e"].is_rejected == 1
    groups = {(r.vendor_id, r.vendor_name): r for r in inv.invoice_exceptions(df, table(spark, "vendor_master", [])).collect()}
    assert set(groups) == {("V1", "Acme"), ("V1", "Acme "), ("V1", None)}
    acme = groups[("V1", "Acme")]
    assert (acme.invoice_count, acme.exception_invoice_count) == (3, 2)
    # The unparseable date is left out of the first and latest dates.
    assert str(acme.first_invoice_date) == "2025-01-15" and str(acme.latest_invoice_date) == "2025-01-15"


def test_matches_brute_force(spark, sf001):
    from estatebook.sources.catalog import read_table

    raw = read_table(spark, sf001, "vendor_invoices").collect()
    truth = {"true", "1", "yes"}
    expect = defaultdict(lambda: [0, 0, Decimal(0), set()])
    for r in raw:
        flags = [(r[c] or "").lower() in truth for c in
                 ("late_payment_flag", "potential_duplicate_invoice_flag", "missing_gl_code_flag", "compliance_flag")]
        exc = any(flags) or r.approval_status in ("Pending", "Rejected")
        e = expect[(r.vendor_id, r.vendor_name)]
        e[0] += 1
        e[1] += int(exc)
        e[2] += r.invoice_amount
        e[3].add(r.property_id)
    got = inv.invoice_exceptions(read_table(spark, sf001, "vendor_invoices"), read_table(spark, sf001, "vendor_master"))
    rows = {(r.vendor_id, r.vendor_name): r for r in got.collect()}
    assert set(rows) == set(expect)
    for k, (n, exc, amount, props) in expect.items():
        r = rows[k]
        assert (r.invoice_count, r.exception_invoice_count, r.total_invoice_amount, r.properties_impacted) == (
            n, exc, amount, len(props))
