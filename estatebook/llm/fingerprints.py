"""Near-copies of documents by SimHash fingerprints, compared over tables of distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.llm.tables import connected_components, settled

HASH_SEED = 42
#: Reference fingerprints: every fingerprint's distances to them are computed once.
PIVOTS = [int(p) for p in np.random.default_rng(7).integers(-(2**63), 2**63 - 1, 16)]
#: Fingerprints that share a key with more than so many others are linked through common neighbours instead.
CROWD = 200


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = [b" ".join(words)] if len(words) < shingle_words else map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(p, HASH_SEED) for p in parts], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_of(text: Column, shingle_words: int) -> Column:
    """The fingerprint (long) of every text.

    Words are runs of characters other than space, tab and line breaks, with
    A-Z in lower case.  A text with fewer words than a shingle is one shingle.
    A null, empty or blank text has the fingerprint 0.
    """
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return of(text)


def pivot_distances(value: Column) -> list[Column]:
    """The distances to all pivots, eight to a number, one byte each."""
    bytes_ = [F.shiftleft(F.bit_count(value.bitwiseXOR(F.lit(p))).cast("long"), 8 * (i % 8)) for i, p in enumerate(PIVOTS)]
    return [reduce(Column.bitwiseOR, bytes_[i : i + 8]) for i in range(0, len(bytes_), 8)]


def _keys(value: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` bits share at least one.

    The bits are cut into ``max_bits + 2`` blocks.  So many differing bits leave
    two blocks untouched, and there is one key for each pair of blocks.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    return F.array(*(
        F.struct(F.lit(i).alias("blocks"), value.bitwiseAND(F.lit(signed(a | b))).alias("bits"))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ))


def near_pairs(values: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_bits`` bits of each other.

    Fingerprints that share a key are candidates.  Their distances to the same
    pivot differ by no more than their own distance, so a pair whose distances
    differ by more than ``max_bits`` at any pivot is discarded; the rest are
    compared bit by bit.  Keys shared by a crowd make no pairs, see ``_crowded``.
    """
    tables = [f"d{i}" for i in range(len(PIVOTS) // 8)]
    keyed = settled(
        values.select("fingerprint", *(d.alias(n) for d, n in zip(pivot_distances(F.col("fingerprint")), tables)),
                      F.explode(_keys(F.col("fingerprint"), max_bits)).alias("key"))
    )
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, "key")
    few = shared.where(F.col("size") <= CROWD).drop("size")
    left = few.select("key", *(F.col(c).alias(f"{c}_a") for c in ("fingerprint", *tables)))
    right = few.select("key", *(F.col(c).alias(f"{c}_b") for c in ("fingerprint", *tables)))
    near = F.col("fingerprint_a") < F.col("fingerprint_b")
    for i in range(len(PIVOTS)):
        a, b = (F.shiftrightunsigned(f"d{i // 8}_{side}", 8 * (i % 8)).bitwiseAND(F.lit(255)) for side in "ab")
        near &= F.abs(a - b) <= max_bits
    near &= F.bit_count(F.col("fingerprint_a").bitwiseXOR(F.col("fingerprint_b"))) <= max_bits
    pairs = left.join(right, "key").where(near).select(F.col("fingerprint_a").alias("a"), F.col("fingerprint_b").alias("b"))
    return pairs.union(_crowded(shared.where(F.col("size") > CROWD).select("fingerprint").distinct(), max_bits))


def _crowded(values: DataFrame, max_bits: int) -> DataFrame:
    """The same links among many close fingerprints, without comparing all of them.

    Two fingerprints within 2r bits have a common neighbour within r bits, and
    two with a common neighbour within r bits are within 2r bits.  So each one
    names its neighbours, and all that name the same one are linked to the
    smallest among them.  Only an odd ``max_bits`` needs a closer look: there
    one of the two sides names neighbours one bit farther away.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = lambda r: [sum(1 << i for i in c) for k in range(r + 1) for c in combinations(range(64), k)]
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    around = lambda r: values.select("fingerprint", F.explode(F.array(*(F.lit(signed(m)) for m in flips(r)))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre")
    )
    least = around(near).groupBy("centre").agg(F.min("fingerprint").alias("b"))
    return around(far).join(least, "centre").select(F.col("fingerprint").alias("a"), "b").where("a != b").distinct()


def near_copies(documents: DataFrame, shingle_words: int = 5, max_bits: int = 3, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document; see ``copy_groups``."""
    return copy_groups(documents, shingle_words, max_bits, doc_id, text).drop("component")


def copy_groups(documents: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (long), ``component_id``, the smallest
    id of the group, and ``component``, its smallest fingerprint, for every
    input row.  Groups share a ``component_id`` if different texts share an id,
    but never a ``component``.  Equal fingerprints are one
    node, however many documents share it, so exact copies cost nothing extra.
    Texts without words share the fingerprint 0 and thus one group.
    """
    prints = settled(documents.select(F.col(doc_id).alias("doc_id"), fingerprint_of(F.col(text), shingle_words).alias("fingerprint")))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_pairs(nodes, max_bits))
    named = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id", "component")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "component")
