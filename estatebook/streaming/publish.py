"""Publishing a streaming summary after each micro-batch.

Each batch writes a new version ``run=<batch id>-<attempt>`` of the summary.
A batch replayed after a failure writes another attempt with the same content,
and readers take the newest complete version, so the published summary never
mixes batches and is never partial.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_batch(summary: DataFrame, out_dir: str, dataset: str, batch_id: int) -> None:
    path = f"{out_dir}/{dataset}/run={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    summary.write.mode("errorifexists").parquet(path)


def read_published(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    """The newest complete published summary of a stream."""
    from estatebook.plans.runs import latest_complete

    return spark.read.parquet(latest_complete(spark, out_dir, dataset))
