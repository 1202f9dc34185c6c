"""Property work-order backlog.

Active orders have a non-null status other than exactly ``Closed``.  Critical
and High counts include closed orders, so a property with no backlog can still
need an immediate review.

The batch report aggregates once to (property, category) grain, map-side
combined, so a property holding a large share of all orders shuffles one row per
category and partition.  A single roll-up of that result gives every
per-property count and the largest active category; distinct vendors come from
a narrow (property, vendor) branch, and the two property-grain results join
without another shuffle.  The streaming backlog keeps (property, category,
vendor) partials as its state and finishes them with the same roll-up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatebook.config import DEFAULT_THRESHOLDS, Thresholds
from estatebook.functions import first_match, half_up_mean, iso_date, money, truthy
from estatebook.operators.financials import property_attributes


def is_active(status: Column | None = None) -> Column:
    s = F.col("status") if status is None else status
    return s.isNotNull() & (s != "Closed")


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def _measures(active: Column, overdue: Column) -> list[Column]:
    status = F.col("status")
    closed = status == "Closed"
    closed_days = F.when(closed, F.col("days_to_close"))
    return [
        F.count(F.lit(1)).alias("total_work_orders"),
        _count_if(active).alias("active_backlog_count"),
        _count_if(status == "Open").alias("open_work_orders"),
        _count_if(status == "In Progress").alias("in_progress_work_orders"),
        _count_if(closed).alias("closed_work_orders"),
        _count_if(overdue).alias("overdue_work_orders"),
        _count_if(overdue & active).alias("overdue_active_backlog_count"),
        _count_if(F.col("priority") == "Critical").alias("critical_priority_count"),
        _count_if(F.col("priority") == "High").alias("high_priority_count"),
        F.sum("estimated_cost").alias("estimated_cost_sum"),
        F.sum(closed_days).alias("closed_days_sum"),
        F.count(closed_days).alias("closed_days_n"),
        F.max(iso_date("opened_date")).alias("latest_opened_date"),
    ]


def backlog_partials(work_orders: DataFrame, keys: tuple[str, ...] = ("property_id", "work_order_category", "vendor_id")) -> DataFrame:
    """Work-order measures per ``keys`` (by default property, category and vendor)."""
    return work_orders.groupBy(*keys).agg(*_measures(is_active(), truthy("overdue_flag")))


COUNT_COLUMNS = (
    "total_work_orders",
    "active_backlog_count",
    "open_work_orders",
    "in_progress_work_orders",
    "closed_work_orders",
    "overdue_work_orders",
    "overdue_active_backlog_count",
    "critical_priority_count",
    "high_priority_count",
)


def _roll_up(category_level: DataFrame) -> DataFrame:
    """Per property from (property, category) measures: every count, and the
    commonest active category (ties to the first name) as ``min`` over the
    struct (negated count, name) of categories with active orders."""
    active = F.col("active_backlog_count")
    best = F.min(F.when(active > 0, F.struct((-active).alias("neg_n"), F.col("work_order_category").alias("cat"))))
    return category_level.groupBy("property_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS],
        F.sum("estimated_cost_sum").alias("estimated_cost_sum"),
        F.sum("closed_days_sum").alias("closed_days_sum"),
        F.sum("closed_days_n").alias("closed_days_n"),
        F.max("latest_opened_date").alias("latest_opened_date"),
        best.alias("_best"),
    ).select(
        "*",
        F.col("_best.cat").alias("largest_active_backlog_category"),
        (-F.col("_best.neg_n")).cast("long").alias("largest_active_backlog_count"),
    ).drop("_best")


def _sum_to_categories(partials: DataFrame) -> DataFrame:
    return partials.groupBy("property_id", "work_order_category").agg(
        *[F.sum(c).alias(c) for c in (*COUNT_COLUMNS, "estimated_cost_sum", "closed_days_sum", "closed_days_n")],
        F.max("latest_opened_date").alias("latest_opened_date"),
    )


def top_backlog_category(work_orders: DataFrame) -> DataFrame:
    """Per property with active orders: the commonest active category and its count."""
    per_cat = (
        work_orders.where(is_active())
        .groupBy("property_id", "work_order_category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_cat.groupBy("property_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("work_order_category").alias("cat"))).alias("b")
    )
    return best.select(
        "property_id",
        F.col("b.cat").alias("largest_active_backlog_category"),
        (-F.col("b.neg_n")).cast("long").alias("largest_active_backlog_count"),
    )


def _finish(
    per_property: DataFrame,
    vendors: DataFrame,
    properties: DataFrame,
    managers: DataFrame,
    thresholds: Thresholds,
) -> DataFrame:
    t = thresholds
    attrs = property_attributes(properties, managers)
    joined = per_property.join(vendors, "property_id").join(attrs, "property_id")
    active = F.col("active_backlog_count")
    status = first_match(
        [
            ((F.col("overdue_active_backlog_count") > 0) | (F.col("critical_priority_count") > 0),
             "Immediate backlog review"),
            ((active >= t.backlog_elevated_active) | (F.col("high_priority_count") >= t.backlog_elevated_high),
             "Elevated backlog monitoring"),
            (active > 0, "Routine backlog monitoring"),
        ],
        "No active backlog",
    )
    return joined.select(
        "property_id",
        "property_address",
        "borough",
        "neighborhood",
        "asset_type",
        "property_manager_name",
        *COUNT_COLUMNS,
        "largest_active_backlog_category",
        "largest_active_backlog_count",
        "vendors_assigned",
        money("estimated_cost_sum").alias("estimated_work_order_cost"),
        half_up_mean("closed_days_sum", "closed_days_n", 1).cast("decimal(9,1)").alias("average_days_to_close"),
        "latest_opened_date",
        status.alias("backlog_status"),
    )


def backlog_from_partials(
    partials: DataFrame,
    properties: DataFrame,
    managers: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The per-property backlog report from (property, category, vendor) partials."""
    vendors = partials.groupBy("property_id").agg(F.countDistinct("vendor_id").alias("vendors_assigned"))
    return _finish(_roll_up(_sum_to_categories(partials)), vendors, properties, managers, thresholds)


def work_order_backlog(
    work_orders: DataFrame,
    properties: DataFrame,
    managers: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Per property: counts by status and priority, overdue backlog, the largest
    active category, cost, closing time and a backlog class."""
    per_property = _roll_up(backlog_partials(work_orders, ("property_id", "work_order_category")))
    vendors = work_orders.groupBy("property_id").agg(F.countDistinct("vendor_id").alias("vendors_assigned"))
    return _finish(per_property, vendors, properties, managers, thresholds)


def work_order_backlog_history(
    orders: DataFrame, months: Sequence[str] = tuple(f"2025-{m:02d}" for m in range(1, 13))
) -> DataFrame:
    """Per month and property, work orders opened and closed, and those open and overdue at its end.

    ``months`` are written ``yyyy-MM``.  Each order becomes at most three changes
    of the counts: in the month it opens, the month it is first overdue at the
    end of, and the month it closes.  Changes are summed per property and month
    before anything is counted up, so a large property is as cheap as a small
    one.  An order without a valid closing date closes ``days_to_close`` after
    opening; orders that close before opening, or are marked closed without a
    closing day, are left out.
    """
    first, last = (F.lit(f"{m}-01").cast("date") for m in (min(months), max(months)))
    opened = iso_date("opened_date")
    timed = orders.select(
        "work_order_id", "property_id", "status", opened.alias("opened"),
        F.coalesce(iso_date("closed_date"), F.date_add(opened, F.col("days_to_close"))).alias("closed"),
        F.greatest(opened, F.date_add(opened, F.col("sla_days") + 1)).alias("late"),
    ).dropDuplicates(["work_order_id"]).where(
        "opened IS NOT NULL AND (closed >= opened OR closed IS NULL AND NOT status <=> 'Closed')"
    )

    def change(day: str, opened: int, closed: int, overdue: Column) -> Column:
        return F.struct(F.trunc(day, "month").alias("month"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"),
                        overdue.alias("overdue"))

    ever_late = F.coalesce(F.trunc("late", "month") < F.trunc("closed", "month"), F.col("late").isNotNull()).cast("int")
    changes = timed.select("property_id", F.inline(F.array(
        change("opened", 1, 0, F.lit(0)), change("late", 0, 0, ever_late), change("closed", 0, 1, -ever_late)
    ))).where(F.col("month") <= last)
    # All that happened before the first month is one change.
    summed = changes.groupBy("property_id", F.greatest("month", F.add_months(first, -1)).alias("month")).agg(
        *(F.sum(c).alias(c) for c in ("opened", "closed", "overdue"))
    )
    wanted = F.array(*(F.lit(f"{m}-01").cast("date") for m in months))
    quiet = summed.select("property_id").distinct().select(
        "property_id", F.explode(wanted).alias("month"), *(F.lit(0).cast("long").alias(c) for c in ("opened", "closed", "overdue"))
    )
    so_far = Window.partitionBy("property_id").orderBy("month")
    return (
        summed.unionByName(quiet).groupBy("property_id", "month")
        .agg(F.sum("opened").alias("opened_count"), F.sum("closed").alias("closed_count"), F.sum("overdue").alias("overdue"))
        .select("month", "property_id", "opened_count", "closed_count",
                F.sum(F.col("opened_count") - F.col("closed_count")).over(so_far).alias("open_count"),
                F.sum("overdue").over(so_far).alias("overdue_open_count"))
        .where(F.array_contains(wanted, F.col("month")) & (F.greatest("opened_count", "closed_count", "open_count") > 0))
    )
