"""Monthly report focus rules, the narrative's risk level, change sentences and groups."""

from __future__ import annotations

from builders import  table
from estatebook.operators import monthly


def _facts(spark, inv_rows=(), wo_rows=(), fin_rows=None, cr_rows=(), ar_rows=(), lp_rows=()):
    fin_rows = fin_rows if fin_rows is not None else [
        {"financial_id": "F1", "property_id": "P1", "month": "2025-01-01", "net_operating_income": 10},
        {"financial_id": "F2", "property_id": "P1", "month": "2025-02-01", "net_operating_income": 10},
    ]
    return (table(spark, "monthly_financials", fin_rows), table(spark, "accounts_receivable", list(ar_rows)),
            table(spark, "vendor_invoices", list(inv_rows)), table(spark, "work_orders", list(wo_rows)),
            table(spark, "compliance_reviews", list(cr_rows)), table(spark, "leasing_pipeline", list(lp_rows)))


def test_budget_and_collections_focus(spark):
    fin = [{"financial_id": "F1", "property_id": "P1", "month": "2025-01-01", "income_variance": -1},
           {"financial_id": "F2", "property_id": "P1", "month": "2025-02-01"}]
    ar = [{"ar_id": "a", "property_id": "P1", "tenant_id": "T1", "month": "2025-02-01",
           "collection_priority": "Critical", "outstanding_balance": "0.00"}]
    cr = [{"review_id": "c", "property_id": "P1", "month": "2025-03-01", "severity": "High", "status": "Open"}]
    out = {str(r.month): r for r in monthly.monthly_management_report(*_facts(spark, fin_rows=fin, ar_rows=ar, cr_rows=cr)).collect()}
    assert set(out) == {"2025-01-01", "2025-02-01"}  # March has no financial rows
    assert out["2025-01-01"].primary_management_focus == "Budget variance review"
    assert out["2025-02-01"].primary_management_focus == "Collections and AR risk"
    assert out["2025-02-01"].tenants_with_ar_balance == 0
