"""How many different tenants were in arrears over any span of months, from small stored summaries.

For each manager and month a sketch of the tenants in arrears is stored: a few
kilobytes, however many tenants there are.  Sketches of several months can be
united without counting a tenant twice, so no later question reads the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatebook.functions import iso_date
from estatebook.plans import runs
from estatebook.sources.catalog import read_table

#: Two to this power is the number of registers of a sketch: the standard error is 0.8 %.
REGISTERS = 14
SUMMARIES = "tenants_in_arrears"


def arrears_summaries(receivables: DataFrame, properties: DataFrame) -> DataFrame:
    """``property_manager_id``, ``month`` and the sketch ``tenants`` of those with a balance above 0.

    Months in which a manager has receivables but nobody is in arrears have an
    empty sketch.  Properties that are unknown or have no manager come under null.
    """
    behind = F.when(F.col("outstanding_balance") > 0, F.col("tenant_id"))
    rows = receivables.select("property_id", iso_date("month").alias("month"), behind.alias("tenant_id")).where("month IS NOT NULL").distinct()
    managers = properties.groupBy("property_id").agg(F.min("property_manager_id").alias("property_manager_id"))
    return rows.join(managers, "property_id", "left").groupBy("property_manager_id", "month").agg(
        F.hll_sketch_agg("tenant_id", F.lit(REGISTERS)).alias("tenants"))


def store_months(receivables: DataFrame, properties: DataFrame, out_dir: str, run_id: str | None = None) -> int:
    """Store the summaries of all months in ``receivables``; months stored before stay, unless they are given again.

    Returns the number of summaries written.
    """
    return runs.write_dataset(arrears_summaries(receivables, properties), out_dir, SUMMARIES, run_id or runs.new_run_id(), fmt="parquet")


def stored_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each month's summaries as the newest run that holds the month wrote them."""
    kept = spark.read.schema("property_manager_id string, month date, tenants binary, run string").parquet(f"{out_dir}/{SUMMARIES}")
    newest = kept.groupBy("month").agg(F.max("run").alias("run"))
    return kept.join(F.broadcast(newest), ["month", "run"]).drop("run")


def tenants_by_period(summaries: DataFrame) -> DataFrame:
    """For each manager and every span of stored months, about how many different tenants were in arrears.

    Spans without any such tenant are left out.  For each first month the
    sketches are united month by month, so each span takes one step.
    """
    months = summaries.agg(F.sort_array(F.collect_set("month")).alias("months")).select("months").scalar()
    spans = summaries.select("property_manager_id").distinct().withColumn("last_month", F.explode(months))
    own = summaries.select(F.col("property_manager_id").alias("manager"), "month", "tenants")
    monthly = spans.join(own, F.col("manager").eqNullSafe(F.col("property_manager_id")) & (F.col("month") == F.col("last_month")), "left")
    begun = monthly.select("property_manager_id", "last_month", "tenants", F.explode(months).alias("first_month")).where("first_month <= last_month")
    through = Window.partitionBy("property_manager_id", "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return begun.select(
        "property_manager_id", "first_month", "last_month",
        F.hll_sketch_estimate(F.hll_union_agg("tenants").over(through)).cast("double").alias("tenant_estimate"),
    ).where("tenant_estimate > 0")


def tenants_in_arrears_by_period(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the summaries of a folder's receivables, then answer every span of months from the stored ones."""
    out_dir = out_dir or f"{runs.default_out_dir(spark)}/arrears-{runs.new_run_id()}"
    store_months(read_table(spark, folder, "accounts_receivable"), read_table(spark, folder, "property_base"), out_dir)
    return tenants_by_period(stored_summaries(spark, out_dir))
