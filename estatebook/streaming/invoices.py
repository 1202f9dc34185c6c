"""Vendor invoice exceptions kept current while invoice export files arrive.

The stream keeps the vendor x property partial aggregates of the batch report
as Structured Streaming state; after every micro-batch the complete partial
table is rolled up by the same code as the batch report and published as a new
version.  Progress and state live in the checkpoint folder, so a restart
resumes from the last committed batch and no file is counted twice or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from estatebook.operators.invoices import vendor_property_partials, vendor_summary_from_partials
from estatebook.schemas import VENDOR_INVOICES
from estatebook.streaming.publish import publish_batch

DATASET = "invoice_exceptions_stream"


def start_invoice_exceptions_stream(
    spark: SparkSession,
    source_dir: str,
    vendors: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    bytes_per_batch: int = 1 << 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet invoice files arriving in ``source_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they land.  Waiting files
    are taken together up to ``bytes_per_batch``, as each batch writes the whole
    state and summary again, however small its files are.
    """
    invoices = (
        spark.readStream.schema(VENDOR_INVOICES.schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )
    partials = vendor_property_partials(invoices)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(vendor_summary_from_partials(batch, vendors), out_dir, DATASET, batch_id)

    writer = (
        partials.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(DATASET)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
