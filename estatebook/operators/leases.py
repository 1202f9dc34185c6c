"""Lease-based views: the rent roll per property and month, and expiring leases.

Leases come from the tenant table.  A lease with an unparseable date, or one
that ends before it starts, is left out.  Each lease is expanded only across
the reporting window (the first to the last month of the financial rows), so
the expansion is bounded by the number of reporting months per lease however
long the lease runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatebook.functions import half_up_mean, half_up_ratio, iso_date
from estatebook.operators.financials import property_attributes


def _valid_leases(tenants: DataFrame) -> DataFrame:
    start, end = iso_date("lease_start_date"), iso_date("lease_end_date")
    return tenants.select(
        "tenant_id", "property_id", "tenant_name", "tenant_status", "occupied_sqft", "unit_count", "monthly_rent",
        start.alias("start"), end.alias("end"),
    ).where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") >= F.col("start")))


def lease_months(tenants: DataFrame, financials: DataFrame) -> DataFrame:
    """One row per lease and reporting month in which the lease is in force.

    A lease is in force in a month when it starts on or before the month's last
    day and ends on or after its first day.
    """
    months = financials.select(iso_date("month").alias("m")).where(F.col("m").isNotNull())
    window = months.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    lo, hi = window.select("lo").scalar(), window.select("hi").scalar()
    leases = _valid_leases(tenants)
    first = F.greatest(F.trunc("start", "month"), lo)
    last = F.least(F.trunc("end", "month"), hi)
    expanded = leases.where(first <= last).select(
        "property_id", "occupied_sqft", "monthly_rent", "unit_count",
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"),
    )
    reporting = months.select(F.col("m").alias("month")).distinct()
    return expanded.join(reporting, "month", "left_semi")


def lease_rent_roll(tenants: DataFrame, financials: DataFrame) -> DataFrame:
    """Per property and reporting month: leases in force, occupied square feet and
    contracted monthly rent."""
    return lease_months(tenants, financials).groupBy("property_id", "month").agg(
        F.count(F.lit(1)).alias("leases_in_force"),
        F.coalesce(F.sum("occupied_sqft"), F.lit(0)).cast("long").alias("occupied_sqft"),
        F.coalesce(F.sum("monthly_rent"), F.lit(0)).cast("decimal(18,2)").alias("contracted_monthly_rent"),
    )


def unit_occupancy(tenants: DataFrame, financials: DataFrame, properties: DataFrame) -> DataFrame:
    """Per property and month of its financial rows: units under lease against the
    property's total units, beside the occupancy rate the financial rows report.

    Leased units are the unit counts of the leases in force that month (zero
    when none).  More leased than total units means overlapping leases and
    shows as negative vacant units.  The reported rate is the mean of the
    month's financial rows; both rates have four places, rounded half up.
    """
    spine = (
        financials.select("property_id", iso_date("month").alias("month"), "occupancy_rate")
        .where(F.col("month").isNotNull())
        .groupBy("property_id", "month")
        .agg(F.sum("occupancy_rate").alias("occ_sum"), F.count("occupancy_rate").alias("occ_n"))
    )
    leased = lease_months(tenants, financials).groupBy("property_id", "month").agg(
        F.count(F.lit(1)).alias("leases_in_force"),
        F.coalesce(F.sum("unit_count"), F.lit(0)).cast("long").alias("leased_units"),
    )
    units = properties.select("property_id", "total_units")
    rows = spine.join(leased, ["property_id", "month"], "left").join(units, "property_id", "left")
    leases_in_force = F.coalesce(F.col("leases_in_force"), F.lit(0)).cast("long")
    leased_units = F.coalesce(F.col("leased_units"), F.lit(0)).cast("long")
    total = F.when(F.col("total_units") > 0, F.col("total_units"))
    unit_rate = half_up_ratio(leased_units, total, 4).cast("decimal(9,4)")
    reported = half_up_mean(F.col("occ_sum"), F.col("occ_n"), 4).cast("decimal(9,4)")
    return rows.select(
        "property_id",
        "month",
        F.col("total_units").cast("long").alias("total_units"),
        leases_in_force.alias("leases_in_force"),
        leased_units.alias("leased_units"),
        (F.col("total_units") - leased_units).cast("long").alias("vacant_units"),
        unit_rate.alias("unit_occupancy_rate"),
        reported.alias("reported_occupancy_rate"),
        (unit_rate - reported).cast("decimal(9,4)").alias("occupancy_gap"),
    )


def lease_expiry_watchlist(
    tenants: DataFrame,
    financials: DataFrame,
    receivables: DataFrame,
    properties: DataFrame,
    managers: DataFrame,
    months_ahead: int = 6,
) -> DataFrame:
    """Leases ending within ``months_ahead`` months after the latest reporting
    month, with rent, property, manager and the tenant's latest balance.

    The latest balance is the sum of the tenant's receivable rows in the latest
    receivables month (null when there are none).
    """
    latest = financials.select(F.max(iso_date("month")).alias("m")).select("m").scalar()
    horizon_end = F.last_day(F.add_months(latest, months_ahead))
    leases = _valid_leases(tenants).where((F.col("end") > F.last_day(latest)) & (F.col("end") <= horizon_end))
    ar = receivables.withColumn("month", iso_date("month"))
    ar_latest = ar.agg(F.max("month").alias("m")).select("m").scalar()
    balances = ar.where(F.col("month") == ar_latest).groupBy("tenant_id").agg(
        F.sum("outstanding_balance").cast("decimal(18,2)").alias("latest_outstanding_balance")
    )
    attrs = property_attributes(properties, managers).select("property_id", "property_address", "property_manager_name")
    return (
        leases.join(attrs, "property_id", "left")
        .join(balances, "tenant_id", "left")
        .select(
            "tenant_id",
            "tenant_name",
            "tenant_status",
            "property_id",
            "property_address",
            "property_manager_name",
            F.col("end").alias("lease_end_date"),
            F.months_between(F.trunc("end", "month"), F.trunc(latest, "month")).cast("int").alias("months_to_expiry"),
            "monthly_rent",
            "latest_outstanding_balance",
        )
    )


def overbooked_unit_periods(tenants: DataFrame, properties: DataFrame) -> DataFrame:
    """Periods in which a property's leases take more units than it has, each as long as possible.

    A lease takes its ``unit_count`` (1 if null) from its first to its last day,
    whatever its status.  ``peak_units`` is the most taken on one day,
    ``excess_unit_days`` adds up what is taken beyond ``total_units``, and
    ``lease_count`` counts the leases in force on any day of the period.
    Properties without a known number of units are left out.

    Leases are reduced to one row per property and day on which one begins or
    has ended, so a property's sweep is as long as its calendar and not as its list of leases.
    """
    units = F.coalesce("unit_count", F.lit(1)).cast("long")
    events = F.array(
        F.struct(F.col("start").alias("day"), units.alias("units"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.date_add("end", 1).alias("day"), (-units).alias("units"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
    )
    days = _valid_leases(tenants).select("property_id", F.inline(events)).groupBy("property_id", "day").agg(
        *(F.sum(c).alias(c) for c in ("units", "begun", "ended")))
    sizes = properties.groupBy("property_id").agg(F.max("total_units").alias("total_units"))
    by_day = Window.partitionBy("property_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    levels = days.select(
        "property_id", "day", F.lead("day").over(by_day).alias("until"), *(F.sum(c).over(so_far).alias(c) for c in ("units", "begun", "ended"))
    ).join(sizes, "property_id").withColumn("over", F.coalesce(F.col("units") > F.col("total_units"), F.lit(False)))
    # Stretches of one period follow the same number of stretches without overbooking.
    periods = levels.withColumn("period", F.count_if(~F.col("over")).over(so_far)).where("over")
    return periods.groupBy("property_id", "period").agg(
        F.min("day").alias("period_start"),
        F.date_sub(F.max("until"), 1).alias("period_end"),
        F.max("total_units").cast("int").alias("total_units"),
        F.max("units").alias("peak_units"),
        F.sum((F.col("units") - F.col("total_units")) * F.date_diff("until", "day")).cast("long").alias("excess_unit_days"),
        (F.max("begun") - F.min("ended")).alias("lease_count"),
    ).drop("period")
