"""Forecasting which tenants will carry a balance next month."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatebook.functions import month_of_text

#: What is known of a tenant after a month: the months with rows so far, those with a
#: balance, and whether this month and the one before had a balance.
STATE = ("months", "in_arrears", "last", "before")


def tenant_months(receivables: DataFrame) -> DataFrame:
    """One row per tenant and month with receivables: the tenant's ``STATE`` and what came next.

    ``target_month`` is the month after, and ``outcome`` whether the tenant had a
    balance then; it is null if the tenant has no row in that month.
    """
    months = receivables.select("tenant_id", month_of_text("month").alias("month"), "outstanding_balance").where("month IS NOT NULL").groupBy(
        "tenant_id", "month").agg(F.max(F.coalesce(F.col("outstanding_balance") > 0, F.lit(False)).cast("int")).alias("last"))
    order = Window.partitionBy("tenant_id").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    target = F.add_months("month", 1)
    return months.select(
        "tenant_id", target.alias("target_month"), F.count("*").over(so_far).alias("months"), F.sum("last").over(so_far).alias("in_arrears"),
        "last", F.coalesce(F.lag("last").over(order), "last").alias("before"),
        F.when(F.lead("month").over(order) == target, F.lead("last").over(order)).alias("outcome"),
    )


def arrears_share(months: str = "months", in_arrears: str = "in_arrears") -> Column:
    """The share of months in arrears, with half a month of either kind added."""
    return (F.col(in_arrears) + 0.5) / (F.col(months) + 1)


def estimated(states: DataFrame, target: Column) -> DataFrame:
    """``balance_probability`` of every tenant for one target month, learned from the months before it alone.

    A logistic regression on a tenant's past is fitted to all earlier months.
    Tenants with the same past count together, so the fit takes a small table
    however many tenants there are.  Without any earlier outcome the share of
    months in arrears is the estimate.
    """
    odds = F.log(arrears_share() / (1 - arrears_share()))
    inputs = {"odds": odds, "surer": odds * F.log(F.col("months")), "last": F.col("last"), "before": F.col("before")}
    past = states.where((F.col("target_month") < target) & F.col("outcome").isNotNull()).groupBy(*STATE, "outcome").agg(F.count("*").cast("double").alias("weight"))
    now = states.where(F.col("target_month") == target)
    if past.isEmpty():
        return now.withColumn("balance_probability", arrears_share())
    features = VectorAssembler(inputCols=[*inputs], outputCol="features").transform(past.withColumns(inputs))
    model = LogisticRegression(labelCol="outcome", weightCol="weight", regParam=1e-4).fit(features)
    # Tenants are scored by the fitted weights in plain columns, so no task has to be sent the model object.
    score = sum((F.lit(float(w)) * c for w, c in zip(model.coefficients, inputs.values())), F.lit(model.intercept))
    return now.withColumn("balance_probability", 1 / (1 + F.exp(-score)))


def arrears_forecast(receivables: DataFrame) -> DataFrame:
    """Each tenant's chance of carrying a balance in the latest month (as a back-test) and in the month after it.

    Every tenant with receivables in the month before has a row: ``target_month``,
    ``tenant_id``, ``balance_probability`` and ``had_balance``, which is null where
    the tenant has no row in the target month.  Rows of the target month or later
    don't influence its probabilities.  ``share_before`` is the tenant's plain share of
    earlier months with a balance, to compare with.  Rows without a readable month don't count.
    """
    states = tenant_months(receivables)
    latest = receivables.agg(F.max(month_of_text("month"))).first()[0]
    columns = ("target_month", "tenant_id", "balance_probability", F.col("outcome").cast("boolean").alias("had_balance"), (F.col("in_arrears") / F.col("months")).alias("share_before"))
    if latest is None:
        return states.withColumn("balance_probability", arrears_share()).select(*columns)
    return estimated(states, F.lit(latest)).select(*columns).union(estimated(states, F.add_months(F.lit(latest), 1)).select(*columns))


def ranking_quality(forecast: DataFrame, score: str) -> DataFrame:
    """One row: the chance that a tenant with a balance scores above one without; ties count half.

    Tenants are counted by score first, so only distinct scores are ordered.
    """
    counts = forecast.groupBy(score).agg(F.count_if("had_balance").alias("with"), F.count_if(~F.col("had_balance")).alias("without"))
    below = F.sum("without").over(Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("won", F.col("with") * (F.coalesce(below, F.lit(0)) + F.col("without") / 2)).agg(
        (F.sum("won") / F.nullif(F.sum("with") * F.sum("without"), F.lit(0))).alias("quality")
    )


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """One row on the months whose outcome is known.

    ``tenants``, ``mean_probability`` beside ``share_with_balance``, and
    ``ranking`` beside ``ranking_by_share``: the chance that a tenant with a
    balance is ranked above one without, by the forecast and by the plain share of
    earlier months.  Both are null unless both outcomes occur.
    """
    known = forecast.where("had_balance IS NOT NULL")
    return known.agg(
        F.count("*").alias("tenants"), F.avg("balance_probability").alias("mean_probability"),
        F.avg(F.col("had_balance").cast("double")).alias("share_with_balance"),
    ).crossJoin(ranking_quality(known, "balance_probability").withColumnRenamed("quality", "ranking")).crossJoin(
        ranking_quality(known, "share_before").withColumnRenamed("quality", "ranking_by_share"))
