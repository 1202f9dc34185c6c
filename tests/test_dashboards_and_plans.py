"""BI table names, rounding and writing; plan shape of the queries."""

from __future__ import annotations

import glob

import pytest
from estatebook.plans import queries


PLAN_QUERIES = ["invoice_exceptions", "budget_variance", "ar_aging", "work_order_backlog", "compliance_findings",
                "monthly_management_report", "manager_workload", "validation_checks"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_stay_in_the_jvm(spark, sf001, name):
    plan = getattr(queries, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_scans_prune_columns(spark, sf001):
    import re

    plan = queries.monthly_invoice_metrics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    fields = {f.split("#")[0] for f in scanned.split(",")}
    assert fields == {"invoice_date", "invoice_amount", "approval_status", "late_payment_flag",
                      "potential_duplicate_invoice_flag", "missing_gl_code_flag", "compliance_flag"}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from estatebook.operators import work_orders
    from estatebook.sources.catalog import read_table

    wo, props, mgrs = (read_table(spark, sf001, n) for n in ("work_orders", "property_base", "property_managers"))
    a = work_orders.work_order_backlog(wo.repartition(1), props, mgrs)
    b = work_orders.work_order_backlog(wo.repartition(13, "vendor_id"), props.repartition(3), mgrs)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = a.collect()
    assert all(r.open_work_orders + r.in_progress_work_orders <= r.active_backlog_count for r in rows)


def test_watchlists_in_urgency_order(spark):
    from estatebook.operators import watchlists

    budget = spark.createDataFrame(
        [("P1", "Performing within expected range", 5), ("P2", "Management review recommended", 1)],
        "property_id string, budget_variance_priority string, total_expense_variance int",
    ).selectExpr("*", "0 as total_income_variance", "'' as property_address", "'' as borough",
                 "'' as property_manager_name", "'' as income_budget_status", "'' as expense_budget_status",
                 "0 as latest_noi_change", "'' as noi_trend_status", "0 as latest_ebitda_change", "'' as ebitda_trend_status")
    assert [r.property_id for r in watchlists.budget_watchlist(budget).collect()] == ["P1", "P2"]
    assert [r.property_id for r in watchlists.budget_watchlist(budget, by_urgency=True).collect()] == ["P2", "P1"]
