"""Records to correct, and the arrears forecast."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from builders import prop, table
from estatebook.functions.formatting import dollars_short
from estatebook.operators import arrears, corrections
from estatebook.plans import queries


def test_corrections_add_up_to_the_checks(spark, data_root):
    folder = f"{data_root}/odd"
    found = queries.data_correction_list(spark, folder)
    assert found.groupBy("area", "record_id", "check").count().where("count > 1").isEmpty()
    sums = {(r.area, r.check): r.n for r in found.groupBy("area", "check").agg(F.sum("failing_rows").alias("n")).collect()}
    other = ("primary key", "reconcile", "documented", "potential_duplicate", "row count", "column order", "foreign key", "unexpected null")
    wanted = {(r.area, r.check): r.failures for r in queries.validation_checks(spark, folder).where("failures > 0").collect()
              if not r.check.startswith(other) and "month coverage" not in r.check and r.area not in ("raw_comparables", "inventory")}
    assert {k: n for k, n in sums.items() if not k[1].startswith(other)} == wanted


def test_each_failing_record_is_listed_with_its_rules(spark):
    tenants = [{"tenant_id": "T1", "property_id": "P9", "lease_start_date": "2025-02-01", "lease_end_date": "2025-01-01"},
               {"tenant_id": "T2", "property_id": "P1", "lease_start_date": "soon", "lease_end_date": "2025-01-01", "tenant_name": None, "tenant_status": None}]
    tables = {"property_base": table(spark, "property_base", [prop("P1")]), "tenants": table(spark, "tenants", [tenants[0], *[tenants[1]] * 3])}
    found = {(r.record_id, r.check): (r.failing_rows, r.detail) for r in corrections.data_correction_list(tables).where("area = 'tenants'").collect()}
    assert found == {
        ("T1", "foreign key property_id -> property_id"): (1, "property_id=P9"),
        ("T1", "lease_end_date on or after lease_start_date"): (1, "lease_start_date=2025-02-01, lease_end_date=2025-01-01"),
        ("T2", "date parse: lease_start_date"): (3, "lease_start_date=soon"),
        ("T2", "unexpected null values"): (3, "null: tenant_name, tenant_status"),
        ("T2", "duplicate full rows"): (2, "the same row again"),
    }


def _ledger(spark, months):
    """A made-up ledger: every fifth tenant is mostly late, the others rarely."""
    rows = [{"ar_id": f"{t}-{m}", "tenant_id": f"T{t}", "month": f"2025-{m:02d}-01", "outstanding_balance": int((t * 31 + m * 17) % 10 < (8 if t % 5 == 0 else 1))}
            for t in range(400) for m in months if (t + m) % 11]
    return table(spark, "accounts_receivable", rows)


def test_later_rows_do_not_change_a_forecast(spark):
    short, long = (arrears.arrears_forecast(_ledger(spark, range(1, m))) for m in (9, 10))
    september = lambda forecast: {r.tenant_id: round(r.balance_probability, 9) for r in forecast.where("target_month = '2025-09-01'").collect()}
    assert len(september(short)) > 300 and september(short) == september(long)


def test_the_forecast_is_as_good_as_the_share_of_months_and_calibrated(spark, data_root):
    for ledger in (_ledger(spark, range(1, 13)), queries.read_table(spark, f"{data_root}/sf0.1", "accounts_receivable")):
        row = arrears.forecast_quality(arrears.arrears_forecast(ledger)).first()
        assert row.ranking >= row.ranking_by_share - 0.05 and abs(row.mean_probability - row.share_with_balance) < 0.1


def test_tenants_are_scored_without_functions_that_tasks_must_be_sent(spark):
    forecast = arrears.arrears_forecast(_ledger(spark, range(1, 9)))
    assert "UDF" not in forecast._jdf.queryExecution().optimizedPlan().toString()


def test_quality_is_measured_without_functions_that_tasks_must_be_sent(spark):
    quality = arrears.forecast_quality(arrears.arrears_forecast(_ledger(spark, range(1, 9))))
    assert "UDF" not in quality._jdf.queryExecution().optimizedPlan().toString()


def test_quality_is_measured_in_a_session_that_has_observed_data(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    arrears.forecast_quality(arrears.arrears_forecast(_ledger(spark, range(1, 9)))).write.format("noop").mode("overwrite").save()


def test_forecasts_without_much_history(spark):
    one = table(spark, "accounts_receivable", [{"ar_id": "a", "tenant_id": "T1", "month": "2025-03-01", "outstanding_balance": 5},
                                              {"ar_id": "b", "tenant_id": "T2", "month": "bad", "outstanding_balance": 5}])
    assert [(str(r.target_month), r.tenant_id, r.balance_probability, r.had_balance) for r in arrears.arrears_forecast(one).collect()] == [("2025-04-01", "T1", 0.75, None)]
    assert arrears.arrears_forecast(one.limit(0)).isEmpty()
    same = table(spark, "accounts_receivable", [{"ar_id": f"{m}", "tenant_id": "T1", "month": f"2025-0{m}-01", "outstanding_balance": 5} for m in range(1, 5)])
    assert all(0 <= r.balance_probability <= 1 for r in arrears.arrears_forecast(same).collect())


def test_amounts_are_shortened_by_their_size(spark):
    amounts = ["1250000", "-1000000", "999999.99", "12500", "-1000", "999.50", "0", None]
    rows = spark.createDataFrame([(i, None if a is None else Decimal(a)) for i, a in enumerate(amounts)], "i int, a decimal(18,2)")
    shown = [r.s for r in rows.orderBy("i").select(dollars_short("a").alias("s")).collect()]
    assert shown == ["$1.2M", "-$1.0M", "$1,000K", "$12K", "-$1K", "$1,000", "$0", None]
