"""Property work-order backlog kept current while work-order export files arrive.

The state is the (property, category, vendor) partial aggregate of the batch
report, so per-property counts, distinct vendors and the largest active
category all come out of the same roll-up as the batch backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from estatebook.operators.work_orders import backlog_from_partials, backlog_partials
from estatebook.schemas import WORK_ORDERS
from estatebook.streaming.publish import publish_batch

DATASET = "work_order_backlog_stream"


def start_work_order_backlog_stream(
    spark: SparkSession,
    source_dir: str,
    properties: DataFrame,
    managers: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    bytes_per_batch: int = 1 << 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet work-order files arriving in ``source_dir``.

    Waiting files are taken together up to ``bytes_per_batch``, as each batch
    writes the whole state and backlog again, however small its files are.
    """
    orders = (
        spark.readStream.schema(WORK_ORDERS.schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )
    partials = backlog_partials(orders)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish_batch(backlog_from_partials(batch, properties, managers), out_dir, DATASET, batch_id)
        finally:
            batch.unpersist()

    writer = (
        partials.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(DATASET)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
