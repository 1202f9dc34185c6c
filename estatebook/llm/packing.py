"""Packing documents into token sequences of a fixed length."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatebook.llm.tables import stored
from estatebook.llm.tokens import encoder

END_ID = 0
#: Documents that are encoded at a time.
BLOCK = 500
#: Pieces of one length are ranked in groups of about this size.
RANK_GROUP = 10_000


@dataclass(frozen=True)
class Slot:
    """Where the pieces of one length with ranks from ``first_rank`` to before ``end_rank`` go.

    Each sequence takes ``copies`` of them, from ``offset`` on.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    offset: int


def pack_histogram(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Pack a histogram of lengths, longest first, always into the shortest pack that has room.

    Packs with the same content are one pattern with a count, so the work depends
    on the number of lengths and not on the number of pieces.  A new pack is
    opened only where no open one has room.
    """
    open_packs: list[tuple[int, int, int, tuple]] = []
    full, serial = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                used, _, count, content = heapq.heappop(open_packs)
                next_used = open_packs[0][0] if open_packs else capacity
            else:
                used, count, content, next_used = 0, left, (), capacity
            copies = min((capacity - used) // length, (next_used - used) // length + 1, left)
            taken = min(count, left // copies)
            if content and taken < count:
                heapq.heappush(open_packs, (used, serial, count - taken, content))
            left -= taken * copies
            serial += 1
            pattern = (used + copies * length, serial, taken, (*content, (length, copies, used)))
            if pattern[0] < capacity:
                heapq.heappush(open_packs, pattern)
            else:
                full.append(pattern)
    slots, ranks, sequence = [], defaultdict(int), 0
    for _, _, count, content in full + sorted(open_packs):
        for length, copies, offset in content:
            first = ranks[length]
            ranks[length] += count * copies
            slots.append(Slot(length, first, ranks[length], copies, sequence, offset))
        sequence += count
    return slots


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode whole documents and cut them into pieces of at most ``capacity`` tokens.

    Each document ends with the id 0; a null text is just that.  Returns
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` and ``ids``, the piece's ids as little-endian 32-bit numbers.
    """
    encode = encoder(documents.sparkSession.sparkContext, tokenizer_file)
    size, end = 4 * capacity, END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                yield pd.DataFrame([
                    (doc, start // 4, min(size, len(ids) - start) // 4, len(ids) // 4, ids[start : start + size])
                    for doc, ids in zip(part["doc_id"].tolist(), (i + end for i in encode(part["text"].fillna("").tolist())))
                    for start in range(0, len(ids), size)
                ], columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def _small_table(spark: SparkSession, rows: list[tuple[int, ...]], *names: str) -> DataFrame:
    """Rows of whole numbers as a table.

    It is made from an Arrow table: for plain rows every executor would start
    another set of Python processes, which then stay beside those of the functions.
    """
    columns = zip(*rows) if rows else [()] * len(names)
    return spark.createDataFrame(pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns)}))


def packed(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a place in a sequence: ``sequence_id`` and ``offset``.

    ``pieces`` needs a ``length`` of 1 to ``capacity``; its other columns stay.
    Sequences are numbered from 0 and have no gaps between pieces.  The packing
    is computed from the histogram of lengths alone.  Each piece then finds its
    slot by its rank among the pieces of its length.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    rows = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()))
    counts = {r.length: r.n for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _small_table(spark, [(s.length, s.first_rank, s.end_rank, s.copies, s.first_sequence, s.offset) for s in pack_histogram(counts, capacity)],
                         "slot_length", "first_rank", "end_rank", "copies", "first_sequence", "first_offset")
    groups = _small_table(spark, [(k, n // RANK_GROUP + 1) for k, n in counts.items()], "length", "groups")
    # Both tables have a bounded number of rows, whatever the number of pieces.
    grouped = rows.join(F.broadcast(groups), "length").withColumn("group", F.pmod(F.xxhash64("piece_id"), "groups"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "group").agg(F.count("*").alias("n")).select(
        "length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("group_start")
    )
    place = F.row_number().over(Window.partitionBy("length", "group").orderBy("piece_id")) - 1
    ranked = grouped.withColumn("place", place).join(starts, ["length", "group"]).withColumn("rank", F.col("group_start") + F.col("place"))
    nth = F.col("rank") - F.col("first_rank")
    fits = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return ranked.join(F.broadcast(slots), fits).select(
        *(c for c in pieces.columns if c not in ("sequence_id", "offset")),
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("copies") * F.col("length")).alias("offset"),
    )
