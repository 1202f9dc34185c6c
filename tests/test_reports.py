"""Budget variance, AR aging, work-order backlog and compliance findings on
hand-built rows that reach each rule branch."""

from __future__ import annotations

from builders import manager, prop, table
from estatebook.operators import compliance, financials, receivables, work_orders


def _dims(spark):
    props = table(spark, "property_base", [prop("P1"), prop("P2"), prop("P3", manager="PM-404"), prop("P4", manager="PM-2")])
    mgrs = table(spark, "property_managers", [manager("PM-1", "Avery"), manager("PM-2", "Avery")])
    return props, mgrs


def _fin(fid, pid, month, inc=0, exp=0, noi=0, ebitda=0, occ="0.9"):
    return {"financial_id": fid, "property_id": pid, "month": month, "income_variance": inc, "expense_variance": exp,
            "net_operating_income": noi, "ebitda": ebitda, "occupancy_rate": occ}


def test_budget_variance_latest_month_and_trends(spark):
    props, mgrs = _dims(spark)
    rows = [
        _fin("F1", "P1", "2025-10-01", noi=100, ebitda=90),
        _fin("F2", "P1", "2025-12-01", noi=80, ebitda=95),  # prior row across a gap
        _fin("F3", "P2", "2025-12-01", inc=5, exp=-5, noi=10, ebitda=10),  # only month: flat trends
        _fin("F4", "P3", "2025-11-01", noi=1),  # no latest-month row: absent
        _fin("F5", "P9", "2025-12-01"),  # orphan property: absent
        _fin("F6", "P4", "2025-12-01"), _fin("F6", "P4", "2025-12-01"),  # repeated row: two output rows
    ]
    out = financials.budget_variance(table(spark, "monthly_financials", rows), props, mgrs).collect()
    by = {}
    for r in out:
        by.setdefault(r.property_id, []).append(r)
    assert set(by) == {"P1", "P2", "P4"} and len(by["P4"]) == 2
    p1 = by["P1"][0]
    assert (int(p1.prior_month_noi), int(p1.latest_noi_change), p1.noi_trend_status) == (100, -20, "Declining NOI")
    assert p1.ebitda_trend_status == "Improving EBITDA" and p1.budget_variance_priority == "Management review recommended"
    assert p1.months_reported == 2 and p1.property_manager_name == "Avery"
    p2 = by["P2"][0]
    assert (p2.noi_trend_status, p2.income_budget_status, p2.expense_budget_status) == (
        "Flat NOI", "Over income budget", "Under expense budget")
    assert p2.budget_variance_priority == "Performing within expected range"
    assert by["P4"][0].income_budget_status == "On income budget"
    assert by["P4"][0].months_reported == 1


def test_ar_aging_risk_classes(spark):
    props, mgrs = _dims(spark)
    tenants = table(spark, "tenants", [{"tenant_id": t, "property_id": "P1"} for t in ("T1", "T2", "T3", "T4", "T5")])
    def ar(aid, tid, month, bal, bucket="Current", pr="Low"):
        return {"ar_id": aid, "property_id": "P1", "tenant_id": tid, "month": month, "outstanding_balance": bal,
                "aging_bucket": bucket, "collection_priority": pr}
    rows = [
        ar("a1", "T1", "2025-12-01", "0.00"), ar("a2", "T1", "2025-11-01", "-5.00"),  # Current: zero and negative
        ar("b1", "T2", "2025-12-01", "9.00"), ar("b2", "T2", "2025-11-01", "100.00"),  # 2 months -> Monitor
        ar("c1", "T3", "2025-12-01", "1.00"), ar("c2", "T3", "2025-11-01", "1.00"), ar("c3", "T3", "2025-10-01", "1.00"),
        ar("d1", "T4", "2025-12-01", "0.00", bucket="90+"),
        ar("e1", "T5", "2025-12-01", "0.00", pr="High"),
        ar("z1", "T9", "2025-12-01", "5.00"),  # unknown tenant drops out
    ]
    out = {r.tenant_id: r for r in receivables.ar_aging(table(spark, "accounts_receivable", rows), tenants, props, mgrs).collect()}
    assert set(out) == {"T1", "T2", "T3", "T4", "T5"}
    assert out["T1"].ar_risk_status == "Current" and out["T1"].months_with_balance == 0
    assert out["T2"].ar_risk_status == "Monitor" and out["T2"].months_with_balance == 2
    assert out["T3"].ar_risk_status == "High AR risk"
    assert out["T4"].ar_risk_status == "Critical AR risk"
    assert out["T5"].ar_risk_status == "High AR risk"


def test_backlog_branches(spark):
    props, mgrs = _dims(spark)
    def wo(wid, pid, status, cat="HVAC", pri="Low", overdue="False", days=None, vendor="V1"):
        return {"work_order_id": wid, "property_id": pid, "status": status, "work_order_category": cat,
                "priority": pri, "overdue_flag": overdue, "days_to_close": days, "vendor_id": vendor,
                "opened_date": "2025-05-01"}
    rows = [wo("c1", "P1", "Closed", pri="Critical", days=3)]  # only a closed Critical order
    rows += [wo(f"t{i}", "P2", "Open", cat="Plumbing" if i % 2 else "Electrical") for i in range(4)]  # tie
    rows += [wo("n1", "P2", None)]  # null status: not active
    rows += [wo(f"a{i}", "P3", "In Progress", vendor=f"V{i % 2}") for i in range(9)]
    rows += [wo(f"b{i}", "P4", "closed") for i in range(10)]  # 'closed' counts as active
    out = {r.property_id: r for r in work_orders.work_order_backlog(table(spark, "work_orders", rows), props, mgrs).collect()}
    assert out["P1"].backlog_status == "Immediate backlog review" and out["P1"].active_backlog_count == 0
    assert out["P1"].largest_active_backlog_category is None and str(out["P1"].average_days_to_close) == "3.0"
    assert out["P2"].largest_active_backlog_category == "Electrical" and out["P2"].largest_active_backlog_count == 2
    assert out["P2"].active_backlog_count == 4 and out["P2"].total_work_orders == 5 and out["P2"].average_days_to_close is None
    assert out["P3"].backlog_status == "Routine backlog monitoring" and out["P3"].vendors_assigned == 2
    assert out["P4"].backlog_status == "Elevated backlog monitoring"


def test_compliance_workload_and_priorities(spark):
    props, mgrs = _dims(spark)
    def cr(rid, pid, sev, status):
        return {"review_id": rid, "property_id": pid, "severity": sev, "status": status}
    rows = [cr("r1", "P1", "High", "Open"), cr("r2", "P1", "High", "In Review"), cr("r3", "P4", "Low", "Open"),
            cr("r4", "P4", "high", "In Review"), cr("r5", "P1", "Low", "Resolved"), cr("r6", "P3", "High", "Open"),
            cr("r7", "P1", "Low", None), cr("r8", "P9", "High", "Open")]
    out = {r.review_id: r for r in compliance.compliance_findings(table(spark, "compliance_reviews", rows), props, mgrs).collect()}
    assert set(out) == {"r1", "r2", "r3", "r4", "r6"}
    assert [out[k].recommended_follow_up_priority for k in ("r1", "r2", "r3", "r4")] == [
        "Immediate action", "High priority follow-up", "Open item follow-up", "Continue review"]
    # Two managers named Avery merge: P1 and P4 findings count together.
    assert (out["r1"].manager_open_finding_count, out["r1"].manager_high_severity_open_count,
            out["r1"].properties_with_open_findings) == (4, 2, 2)
    # Unknown manager: null name, null manager counts, property counts present.
    assert out["r6"].property_manager_name is None and out["r6"].manager_open_finding_count is None
    assert out["r6"].property_open_finding_count == 1
    per_manager = {r.property_manager_name: r for r in compliance.manager_open_findings(
        table(spark, "compliance_reviews", rows), props, mgrs).collect()}
    assert per_manager["Avery"].open_finding_count == 4 and per_manager[None].open_finding_count == 1
