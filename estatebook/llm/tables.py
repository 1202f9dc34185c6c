"""Intermediate results in the shared folder, and connected components of links."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors and the driver share.

    The session's ``spark.checkpoint.dir`` decides.  Without one, a local session
    gets a new temporary folder, and a cluster an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="run-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def pass_few_rows(spark: SparkSession, rows: int = 300) -> None:
    """From now on, hand Python functions at most so many rows at a time.

    Whole documents are long, and several stages run in the same Python
    processes; the usual 10,000 rows would fill an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


@contextmanager
def few_rows_at_a_time(spark: SparkSession, rows: int = 300) -> Iterator[None]:
    """Hand Python functions at most so many rows at a time in the jobs that run inside the block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from the shared folder from then on (for narrow results)."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back (for wide rows).

    Unlike a checkpoint the table is compressed, and later reads take only the
    columns that they need.  The storage's retention rule removes old tables.
    """
    path = f"{shared_folder(df.sparkSession)}/llm-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(names: DataFrame, most_bytes: int = 16_000_000) -> DataFrame:
    """Mark a column of distinct texts or ids for broadcasting if all of them together are small.

    Whole documents then stay where they are in a join with it.  A longer list is
    left to a shuffled join, where adaptive execution splits frequent keys.
    """
    names = settled(names)
    size = names.agg(F.sum(F.octet_length(names[0].cast("string")) + 32)).first()[0]
    return F.broadcast(names) if (size or 0) <= most_bytes else names


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` holds pairs of long ids; direction, repeats and self-links don't
    matter.  Returns ``node`` and ``component`` for nodes with a link to another
    node; nodes without one are left out.

    Large-star and small-star steps alternate: each node's neighbours are hung
    on the smallest of them until all links point at their component's minimum.
    Minima are aggregated before the shuffle and joined back, so no task ever
    holds all neighbours of a node.
    """
    ends = (F.col(left).cast("long"), F.col(right).cast("long"))
    edges = settled(
        links.select(F.greatest(*ends).alias("u"), F.least(*ends).alias("v")).where("u > v").distinct()
    )
    before = None
    while True:
        edges = settled(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = now


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    minima = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return larger.join(minima, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    minima = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(minima, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.union(minima.select("u", "m")).where("u > v").distinct()
