"""Monthly reports that are brought up to date by deliveries, and arrears over spans of months."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from builders import prop, table
from estatebook.operators.monthly import monthly_management_report
from estatebook.plans import arrears_periods, restatement
from estatebook.plans.queries import REPORT_FACTS
from estatebook.sources.catalog import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_deliveries_add_up_to_a_full_report(spark, data_root, scratch):
    given = {name: read_table(spark, f"{data_root}/odd", name) for name in REPORT_FACTS}
    late = {name: F.coalesce(F.endswith(df.columns[0], F.lit("7")), F.lit(False)) for name, df in given.items()}
    restatement.take_in_delivery(spark, scratch, {name: df.where(~late[name]) for name, df in given.items()})
    second = {name: df.where(late[name]) for name, df in given.items()}
    changes = restatement.monthly_restatement_run(spark, scratch, second)
    assert changes.where("measure = 'invoice_count' AND restated_value > reported_value").count() > 0
    report = monthly_management_report(*given.values())
    assert same(restatement.take_in_delivery(spark, scratch, {}), report)
    again = restatement.monthly_restatement_run(spark, scratch, second)
    assert again.count() == 0 and same(restatement.take_in_delivery(spark, scratch, {}), report)


def test_a_correction_moves_a_row_and_leaves_other_months_alone(spark, scratch):
    month = lambda i, m, income: {"financial_id": f"F{i}", "month": m, "actual_income": income}
    take = lambda *rows: restatement.monthly_restatement_run(spark, scratch, {"monthly_financials": table(spark, "monthly_financials", list(rows))})
    take(month(1, "2025-01-01", 10), month(2, "2025-02-01", 20), month(3, "2025-03-01", 30))
    found = take(month(2, "2025-03-01", 25)).where("measure = 'portfolio_actual_income'").orderBy("month").collect()
    assert [(r.month, r.reported_value, r.restated_value, r.change) for r in found] == [
        (date(2025, 2, 1), 20, None, None), (date(2025, 3, 1), 30, 55, 25)]
    state = {r.month_key: r.run for r in restatement._state(spark, scratch)}
    assert sorted(state) == ["2025-01-01", "2025-03-01"] and state["2025-01-01"] < state["2025-03-01"]


def test_tenants_in_arrears_over_every_span(spark, data_root, scratch):
    receivables, properties = (read_table(spark, f"{data_root}/odd", n) for n in ("accounts_receivable", "property_base"))
    managers = {r.property_id: r.property_manager_id for r in properties.collect()}
    behind, months = defaultdict(set), set()
    for r in receivables.where("try_to_date(month, 'yyyy-MM-dd') IS NOT NULL").collect():
        months.add(r.month)
        if r.outstanding_balance is not None and r.outstanding_balance > 0:
            behind[managers.get(r.property_id), r.month].add(r.tenant_id)
    exact = {(m, a, b): len(set().union(*(behind.get((m, c), set()) for c in months if a <= c <= b)))
             for m in {m for m, _ in behind} for a in months for b in months if a <= b}
    # The months come in two halves; the second is stored without the first one's rows.
    middle = sorted(months)[len(months) // 2]
    for half in (F.col("month") < middle, F.col("month") >= middle):
        arrears_periods.store_months(receivables.where(half), properties, scratch)
    found = {(r.property_manager_id, str(r.first_month), str(r.last_month)): r.tenant_estimate
             for r in arrears_periods.tenants_by_period(arrears_periods.stored_summaries(spark, scratch)).collect()}
    assert found.keys() == {k for k, n in exact.items() if n}
    assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in found)


def test_a_month_that_is_stored_again_replaces_its_summary(spark, scratch):
    owed = lambda tenant, balance, month: {"property_id": "P1", "tenant_id": tenant, "outstanding_balance": balance, "month": month}
    store = lambda *rows: arrears_periods.store_months(table(spark, "accounts_receivable", list(rows)), table(spark, "property_base", [prop("P1")]), scratch)
    store(owed("T1", 5, "2025-01-01"), owed("T2", 5, "2025-01-01"), owed("T1", 5, "2025-02-01"))
    store(owed("T1", 0, "2025-01-01"), owed("T2", 0, "2025-01-01"))
    found = arrears_periods.tenants_by_period(arrears_periods.stored_summaries(spark, scratch)).collect()
    assert {(str(r.first_month), str(r.last_month)): r.tenant_estimate for r in found} == {("2025-01-01", "2025-02-01"): 1, ("2025-02-01", "2025-02-01"): 1}
