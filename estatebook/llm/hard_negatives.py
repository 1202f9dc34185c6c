"""Hard negatives: vectors that score close to an anchor's positives but have another label.

Vectors are dealt to tasks, and each task keeps its own in a cover tree.  The tree
orders points by distance, while scores are inner products.  One more coordinate
gives all points of a tree the same norm; then the nearest point has the largest
inner product, and a node's covering radius bounds those of all points below it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatebook.llm.tables import settled

#: Vectors in one tree, and anchors that one task compares with it.
TREE = 8192
ANCHORS = 32_768
#: Children of a node at most, and points of a leaf, which are compared together.
CHILDREN = 16
LEAF = 1024


@dataclass(frozen=True)
class CoverTree:
    """Points in the order of their leaves, and nodes in the order of their levels.

    A node's points lie within its ``radius`` of its centre.  ``children`` and
    ``points`` hold the first and the end of what a node has; a leaf has no
    children.  ``level_norm`` is the square of all points' norm with the added coordinate.
    """

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    centres: np.ndarray
    radius: np.ndarray
    children: np.ndarray
    points: np.ndarray
    level_norm: float


def cover_tree(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> CoverTree:
    """Build a tree level by level.

    A node's children are centred on points as far from each other as possible, and
    every point goes to the nearest centre, so radii shrink from level to level.
    """
    norms = np.einsum("ij,ij->i", vectors, vectors)
    level_norm = float(norms.max())
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(level_norm - norms, 0))])
    distance = lambda rows, centre: np.linalg.norm(lifted[rows] - lifted[centre], axis=1)
    nodes, children = [(0, np.arange(len(vectors)))], []
    radius, order, points = [], [], []
    for centre, rows in nodes:
        away = distance(rows, centre)
        radius.append(away.max())
        if len(rows) <= LEAF or not radius[-1]:
            children.append((0, 0))
            points.append((len(order), len(order) + len(rows)))
            order.extend(rows.tolist())
            continue
        centres, nearest = [centre], np.zeros(len(rows), dtype=np.int64)
        while len(centres) < CHILDREN and away.max():
            centres.append(rows[away.argmax()])
            new = distance(rows, centres[-1])
            nearest[new < away] = len(centres) - 1
            away = np.minimum(away, new)
        children.append((len(nodes), len(nodes) + len(centres)))
        points.append((0, 0))
        nodes.extend((c, rows[nearest == i]) for i, c in enumerate(centres))
    return CoverTree(vectors[order], ids[order], labels[order], vectors[[c for c, _ in nodes]], np.array(radius),
                     np.array(children), np.array(points), level_norm)


def best_in_windows(tree: CoverTree, anchor: np.ndarray, anchor_id: int, label: int, same_label: bool,
                    low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the ``k`` points with the highest scores in it: their ids and scores.

    The search goes down from the node with the highest bound.  It leaves out nodes
    whose bounds lie outside all windows, or below the points that a window already has.
    """
    found = [(np.empty(0, np.int64), np.empty(0)) for _ in low]
    least = np.where(low <= high, low, np.inf)
    total = float(anchor @ anchor) + tree.level_norm
    slack = 1e-9 * (total + 1)

    def bounds(first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        away = np.sqrt(np.maximum(total - 2 * (tree.centres[first:end] @ anchor), 0))
        radius = tree.radius[first:end]
        return (total - np.maximum(away - radius, 0) ** 2) / 2 + slack, (total - (away + radius) ** 2) / 2 - slack

    def open_nodes(first: int, end: int) -> None:
        upper, lower = bounds(first, end)
        wanted = ((upper[:, None] >= least) & (lower[:, None] <= high)).any(axis=1)
        for i in np.flatnonzero(wanted).tolist():
            heapq.heappush(todo, (-upper[i], first + i))

    todo: list[tuple[float, int]] = []
    open_nodes(0, 1)
    while todo and -todo[0][0] >= least.min():
        _, node = heapq.heappop(todo)
        first, end = tree.children[node]
        if end:
            open_nodes(first, end)
            continue
        leaf = slice(*tree.points[node])
        scores = tree.vectors[leaf] @ anchor
        near = np.flatnonzero(scores >= least.min())
        scores, ids = scores[near], tree.ids[leaf][near]
        fits = ((tree.labels[leaf][near] == label) == same_label) & (ids != anchor_id)
        scores, ids = scores[fits], ids[fits]
        for i in range(len(low)):
            inside = (scores >= least[i]) & (scores <= high[i])
            if inside.any():
                all_ids, all_scores = np.append(found[i][0], ids[inside]), np.append(found[i][1], scores[inside])
                best = np.lexsort((all_ids, -all_scores))[:k]
                found[i] = all_ids[best], all_scores[best]
                if len(best) == k:
                    least[i] = max(least[i], all_scores[best[-1]])
    return found


def best_scores(anchors: DataFrame, vectors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` highest-scoring vectors for each window of each anchor: ``anchor_id``, ``window``, ``vec_id``, ``score``.

    ``anchors`` has ``low`` and ``high``, arrays with the ends of its windows.  All anchors
    meet all vectors, in blocks: a task holds one tree and takes in its anchors one after the other.
    """
    trees, blocks = vectors.count() // TREE + 1, anchors.count() // ANCHORS + 1
    part = lambda of, parts: F.pmod(F.xxhash64(of), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    nothing = F.array().cast("array<double>")
    rows = vectors.select(
        part("vec_id", trees).alias("tree"), every(blocks).alias("block"), F.lit(0).alias("kind"), "vec_id", "label", "embedding",
        nothing.alias("low"), nothing.alias("high"),
    ).union(anchors.select(every(trees), part("vec_id", blocks), F.lit(1), "vec_id", "label", "embedding", "low", "high"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, points, grown = None, [], {}
        for batch in batches:
            found = []
            for (tree, block, kind), part in batch.groupby(["tree", "block", "kind"]):
                if (tree, block) != now:
                    now, points = (tree, block), []
                if not kind:
                    points.append(part)
                    grown = {}
                    continue
                if points and not grown:
                    held = pd.concat(points, ignore_index=True)
                    for size, same in held.groupby(held["embedding"].str.len()):
                        grown[size] = cover_tree(np.stack(same["embedding"].tolist()).reshape(len(same), size), same["vec_id"].to_numpy(), same["label"].to_numpy())
                for row in part.itertuples():
                    if points and len(row.embedding) in grown:
                        best = best_in_windows(grown[len(row.embedding)], row.embedding, row.vec_id, row.label, same_label, row.low, row.high, k)
                        found += [(row.vec_id, i, *hit) for i, hits in enumerate(best) for hit in zip(*(h.tolist() for h in hits))]
            yield pd.DataFrame(found, columns=["anchor_id", "window", "vec_id", "score"])

    order = ["tree", "block", "kind"]
    hits = rows.repartition(trees * blocks, "tree", "block").sortWithinPartitions(*order).mapInPandas(
        search, "anchor_id long, window int, vec_id long, score double")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For every anchor and each of its positives, the highest-scoring vectors that are close but not too close.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on these columns.  Components are multiplied by ``scale`` and rounded down,
    so that scores, the inner products, are whole numbers and equal on every machine.
    Higher scores come first, and of equal ones the smaller ``vec_id``.  An
    anchor's positives are its first other vectors with the same label.  Its negatives for
    a positive have another label and from ``least_percent`` to ``most_percent`` of the
    positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no row.
    Rows without id, label or vector, or with a component that is null or not finite,
    take no part.  Of several rows with one id, the one with the smallest label and then
    the smallest vector counts.  Only vectors of the same length are compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("embedding")))
    usable = settled(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first.alias("row")).select("vec_id", "row.*")
    )
    # Of equal vectors with one label only the first ones can be among the best.
    copies = Window.partitionBy("label", "embedding").orderBy("vec_id")
    most = max(positives + 1, negatives)
    distinct = settled(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most).drop("copy"))
    anchors = usable.where(is_anchor)
    anywhere = lambda end: F.array(F.lit(end))
    near = best_scores(anchors.select("*", anywhere(float("-inf")).alias("low"), anywhere(float("inf")).alias("high")), distinct, True, positives)
    found = settled(near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    ends = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("known"))
    share = lambda percent: F.transform("known", lambda p: p["positive_score"] * percent / 100)
    windows = anchors.join(ends, anchors["vec_id"] == ends["anchor_id"]).select("vec_id", "label", "embedding", share(least_percent).alias("low"), share(most_percent).alias("high"))
    far = best_scores(windows, distinct, False, negatives)
    long = lambda name, to: F.col(name).cast("long").alias(to)
    return far.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), long("positive_score", "positive_score"), long("score", "negative_score")
    )
