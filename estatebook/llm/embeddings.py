"""Near-copies among embeddings: passes of random projections, sorted and compared with their neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.llm.tables import connected_components, settled

#: Hashes that a pass puts together to one sorting key.
BITS = 32
#: Vectors of one component that are compared with each other at a time.
TILE = 2048


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null nor zero, with finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def projection_keys(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """One row per vector and pass, with the vector's side of ``BITS`` random planes as a number."""
    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series(index=batch.index, dtype=object)
            for size, part in batch.groupby(batch.map(len)):
                planes = np.random.default_rng(seed).standard_normal((size, passes * BITS))
                sides = (unit_rows(part) @ planes > 0).reshape(-1, passes, BITS)
                out[part.index] = list(sides @ (1 << np.arange(BITS, dtype=np.int64)[::-1]))
            yield out

    return vectors.select("*", F.posexplode(keys("embedding")).alias("pass", "key"))


def _smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the first row that the links ``a``-``b`` lead to."""
    first = np.arange(count)
    while True:
        before = first.copy()
        np.minimum.at(first, a, before[b])
        np.minimum.at(first, b, before[a])
        first = first[first]
        if (first == before).all():
            return first


def window_links(keyed: DataFrame, min_cosine: float, window: int) -> DataFrame:
    """Sort each pass by label and key, and link each vector with those of the next ``window`` that are close.

    The links of a stretch of rows are handed on as links to the first vector
    that they lead to, so a dense group gives one row per vector and pass.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            rest = rows.tail(window)
            ids, run = rows["vec_id"].to_numpy(), rows.groupby(["pass", "label", "size"], sort=False).ngroup().to_numpy()
            a, b = [], []
            for group in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(run)) + 1):
                units = unit_rows(rows["embedding"].iloc[group])
                for step in range(1, min(window + 1, len(group))):
                    near = np.flatnonzero(np.einsum("ij,ij->i", units[:-step], units[step:]) >= min_cosine)
                    a.append(group[near])
                    b.append(group[near + step])
            first = _smallest_reachable(len(rows), np.concatenate(a), np.concatenate(b)) if a else np.arange(len(rows))
            linked = first != np.arange(len(rows))
            yield pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    order = ["pass", "label", "size", "key", "vec_id"]
    partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInPandas(compare, "a long, b long")


def linked_groups(nodes: DataFrame, min_cosine: float, passes: int, window: int, seed: int) -> DataFrame:
    """``node`` and ``component`` of every vector with a close one.

    How many close pairs a round of ``passes`` finds depends on how the vectors
    lie, and is lower where all point in similar directions.  So rounds with new
    projections follow until one joins no more groups.
    """
    groups = None
    while True:
        links = window_links(projection_keys(nodes, passes, seed), min_cosine, window)
        if groups is None:
            groups = connected_components(links)
        else:
            of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
            ends = (F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b"))
            joining = settled(links.distinct().join(of("a"), "a", "left").join(of("b"), "b", "left").select(*ends).where("a != b").distinct())
            if joining.isEmpty():
                return groups
            groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(joining))
        seed += 1


def count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """``links`` of every vector: the copies of all vectors in its component that are close to it, itself included.

    ``members`` holds ``component``, ``vec_id``, ``embedding`` and ``copies``.  A
    component is dealt into chunks of about ``TILE`` vectors, and each pair of
    chunks is compared as a whole; only counts leave a comparison.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _with_end(batches):
            rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            tile = rows.groupby(["component", "low", "high"], sort=False).ngroup().to_numpy()
            groups = np.split(np.arange(len(rows)), np.flatnonzero(np.diff(tile)) + 1)
            rest = None if batch is None else rows.iloc[groups.pop()]
            for group in groups:
                part = rows.iloc[group]
                units, copies, chunk = unit_rows(part["embedding"]), part["copies"].to_numpy(), part["chunk"].to_numpy()
                across = part["low"].iat[0] != part["high"].iat[0]
                links = np.empty(len(part), dtype=np.int64)
                for at in range(0, len(part), 256):
                    close = units[at : at + 256] @ units.T >= min_cosine
                    if across:
                        close &= chunk[at : at + 256, None] != chunk[None, :]
                    else:
                        close[np.arange(len(close)), np.arange(at, at + len(close))] = True
                    links[at : at + 256] = close @ copies
                yield pd.DataFrame({"vec_id": part["vec_id"], "links": links})

    chunks = members.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("chunks"))
    dealt = members.join(chunks, "component").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    )
    tile = ["component", "low", "high"]
    tiles = dealt.select("component", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                         "chunk", "vec_id", "embedding", "copies")
    counted = tiles.repartition(*tile).sortWithinPartitions(*tile).mapInPandas(count, "vec_id long, links long")
    return counted.groupBy("vec_id").agg(F.sum("links").alias("links"))


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The batches, then None if there was any."""
    batch = None
    for batch in batches:
        if len(batch):
            yield batch
    if batch is not None:
        yield None


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, passes: int = 12, window: int = 32,
                 seed: int = 11) -> DataFrame:
    """Link vectors with the same label whose cosine is at least ``min_cosine``.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``; other columns are
    not used.  Equal vectors are one node.  Each pass sorts the nodes by another
    random projection and compares neighbours; the links of all passes are
    united to components, until a round of ``passes`` joins no more.  Inside a component all vectors are then compared, so
    ``n_links`` misses a link only if no chain of found links joins its ends.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors that
    are close to it), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether it has that id).  Vectors without a direction or label
    link with nothing; a row without an id is not kept.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    usable = comparable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    nodes = settled(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding"))
    )
    groups = linked_groups(nodes, min_cosine, passes, window, seed)
    members = nodes.join(groups, nodes["vec_id"] == groups["node"]).select("component", "vec_id", "embedding", "copies")
    links = count_links(members, min_cosine).withColumnRenamed("vec_id", "linked_id")
    found = nodes.join(groups, nodes["vec_id"] == groups["node"], "left").join(
        links, nodes["vec_id"] == links["linked_id"], "left"
    ).select("label", "embedding", (F.coalesce("links", "copies") - 1).alias("n_links"),
             F.coalesce("component", "vec_id").alias("component_id"))
    linked = rows.where(usable).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
