"""Session settings and the shared output location.

Outputs and stream progress live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds of the reports, narrative and validation."""

    vendor_high_exceptions: int = 100
    vendor_high_rate_pct: int = 30
    vendor_moderate_exceptions: int = 25
    backlog_elevated_active: int = 10
    backlog_elevated_high: int = 5
    ar_months_critical: int = 3
    ar_months_high: int = 3
    focus_invoice_exceptions: int = 200
    focus_overdue_work_orders: int = 50
    formula_tolerance: str = "0.02"


DEFAULT_THRESHOLDS = Thresholds()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    conf = spark.sparkContext.getConf()
    value = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; outputs need a shared folder")
    return value.rstrip("/")


def tune_session(
    spark: SparkSession,
    shuffle_partitions: int | None = None,
    advisory_partition_bytes: str = "256m",
) -> None:
    """Session settings for large runs.

    Adaptive execution coalesces small shuffle partitions toward the advisory
    size, converts joins whose measured side is small into broadcast joins, and
    splits skewed partitions of sort-merge joins.  ``shuffle_partitions`` is the
    starting partition count before coalescing; size it so that the largest
    shuffle (the invoice partials) gives partitions of a few hundred megabytes.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
