"""Property budget variance: totals, month-over-month trends and the latest month.

All property-grain steps are keyed by ``property_id``: the totals come out of an
aggregate partitioned by it and the trends out of a window partitioned by it, so
joining them back together reuses that partitioning.  Descriptive attributes are
joined last, once per property, rather than to every financial row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatebook.functions import first_match, half_up_mean, iso_date, money, sign_label

MONEY_TOTALS = {
    "total_budget_income": "budget_income",
    "total_actual_income": "actual_income",
    "total_income_variance": "income_variance",
    "total_budget_expenses": "budget_expenses",
    "total_actual_expenses": "actual_expenses",
    "total_expense_variance": "expense_variance",
    "total_noi": "net_operating_income",
    "total_ebitda": "ebitda",
}


def with_month_date(df: DataFrame, column: str = "month") -> DataFrame:
    """Replace the ISO month text with a date."""
    return df.withColumn(column, iso_date(column))


def property_financial_totals(financials: DataFrame) -> DataFrame:
    """Per property: distinct months, full-period sums and mean occupancy."""
    fin = with_month_date(financials)
    agg = fin.groupBy("property_id").agg(
        F.countDistinct("month").alias("months_reported"),
        *[F.sum(src).alias(name) for name, src in MONEY_TOTALS.items()],
        F.sum("occupancy_rate").alias("_occ_sum"),
        F.count("occupancy_rate").alias("_occ_n"),
    )
    return agg.select(
        "property_id",
        "months_reported",
        *[money(name).alias(name) for name in MONEY_TOTALS],
        half_up_mean("_occ_sum", "_occ_n", 4).cast("decimal(9,4)").alias("average_occupancy_rate"),
    )


def property_monthly_trends(financials: DataFrame) -> DataFrame:
    """Each financial row with the previous row's NOI and EBITDA and the change.

    A property's rows are ordered by month, then financial_id; the previous row
    is used even across a gap in months or when it is an identical repeat.
    """
    fin = with_month_date(financials)
    w = Window.partitionBy("property_id").orderBy("month", "financial_id")
    prior_noi = F.lag("net_operating_income").over(w)
    prior_ebitda = F.lag("ebitda").over(w)
    return fin.select(
        "financial_id",
        "property_id",
        "month",
        "net_operating_income",
        prior_noi.alias("prior_month_noi"),
        (F.col("net_operating_income") - prior_noi).cast("decimal(18,2)").alias("noi_change"),
        "ebitda",
        prior_ebitda.alias("prior_month_ebitda"),
        (F.col("ebitda") - prior_ebitda).cast("decimal(18,2)").alias("ebitda_change"),
    )


def at_latest_month(df: DataFrame, source: DataFrame, column: str = "month") -> DataFrame:
    """Rows of ``df`` whose month is the greatest month of all of ``source``.

    The latest month is one row, so it is broadcast into a semi join; there is
    no per-entity latest month.
    """
    latest = source.agg(F.max(column).alias(column))
    return df.join(F.broadcast(latest), column, "left_semi")


def latest_month_rows(df: DataFrame, column: str = "month") -> DataFrame:
    """The rows of the table's latest month, which comes out as a date.

    The stored text is compared, so that the filter reaches the scan and older
    months' files and row groups are skipped.
    """
    latest = df.agg(F.max(iso_date(column)).cast("string"))
    return with_month_date(df.where(F.col(column) == latest.scalar()), column)


def latest_period_snapshot(financials: DataFrame) -> DataFrame:
    """The financial rows of the portfolio's latest month, repeats included."""
    return latest_month_rows(financials).select(
        "financial_id",
        "property_id",
        "month",
        "income_variance",
        "income_variance_pct",
        "expense_variance",
        "expense_variance_pct",
        "net_operating_income",
        "ebitda",
        "occupancy_rate",
    )


def property_attributes(properties: DataFrame, managers: DataFrame) -> DataFrame:
    """Property descriptive columns with the manager name (null when absent)."""
    names = managers.select("property_manager_id", "property_manager_name")
    return properties.select(
        "property_id",
        F.col("address").alias("property_address"),
        "borough",
        "neighborhood",
        "asset_type",
        "property_manager_id",
        "client_account_id",
    ).join(names, "property_manager_id", "left")


def budget_variance(financials: DataFrame, properties: DataFrame, managers: DataFrame) -> DataFrame:
    """Per property in the latest month: full-period budget against actual,
    latest variances, NOI and EBITDA change from the prior row, and a review flag."""
    fin = with_month_date(financials)
    totals = property_financial_totals(financials)
    w = Window.partitionBy("property_id").orderBy("month", "financial_id")
    trends = fin.select(
        "property_id",
        "month",
        "financial_id",
        "income_variance",
        "income_variance_pct",
        "expense_variance",
        "expense_variance_pct",
        "net_operating_income",
        "ebitda",
        F.lag("net_operating_income").over(w).alias("prior_month_noi"),
        F.lag("ebitda").over(w).alias("prior_month_ebitda"),
    )
    latest = at_latest_month(trends, fin)
    attrs = property_attributes(properties, managers)
    joined = latest.join(totals, "property_id").join(attrs, "property_id")

    noi_change = (F.col("net_operating_income") - F.col("prior_month_noi")).cast("decimal(18,2)")
    ebitda_change = (F.col("ebitda") - F.col("prior_month_ebitda")).cast("decimal(18,2)")
    inc, exp = F.col("total_income_variance"), F.col("total_expense_variance")
    priority = first_match(
        [
            ((inc < 0) | (exp > 0) | (noi_change < 0) | (ebitda_change < 0), "Management review recommended"),
        ],
        "Performing within expected range",
    )
    return joined.select(
        "property_id",
        "property_address",
        "borough",
        "neighborhood",
        "asset_type",
        "property_manager_name",
        "months_reported",
        "total_budget_income",
        "total_actual_income",
        "total_income_variance",
        sign_label(inc, "Under income budget", "Over income budget", "On income budget").alias(
            "income_budget_status"
        ),
        "total_budget_expenses",
        "total_actual_expenses",
        "total_expense_variance",
        sign_label(exp, "Under expense budget", "Over expense budget", "On expense budget").alias(
            "expense_budget_status"
        ),
        "total_noi",
        "total_ebitda",
        "average_occupancy_rate",
        F.col("month").alias("latest_month"),
        F.col("income_variance").alias("latest_income_variance"),
        F.col("income_variance_pct").alias("latest_income_variance_pct"),
        F.col("expense_variance").alias("latest_expense_variance"),
        F.col("expense_variance_pct").alias("latest_expense_variance_pct"),
        F.col("net_operating_income").alias("latest_noi"),
        "prior_month_noi",
        noi_change.alias("latest_noi_change"),
        sign_label(noi_change, "Declining NOI", "Improving NOI", "Flat NOI").alias("noi_trend_status"),
        F.col("ebitda").alias("latest_ebitda"),
        "prior_month_ebitda",
        ebitda_change.alias("latest_ebitda_change"),
        sign_label(ebitda_change, "Declining EBITDA", "Improving EBITDA", "Flat EBITDA").alias(
            "ebitda_trend_status"
        ),
        priority.alias("budget_variance_priority"),
    )
