"""Hard negatives for training embeddings, by cover trees over norm-augmented vectors.

A vector's score for an anchor is their inner product.  With one more
component, which brings all vectors to the same norm, the largest product
belongs to the nearest vector.  So distances bound scores: in a cover tree,
whose nodes know the radius that covers all that lies under them, a node can
hold no better score than the point of its ball that is nearest to the
anchor.  A search goes down the most promising nodes first, leaves out those
that lie outside the wanted window of scores, compares the vectors of a leaf
exactly, and ends when no node left can improve the result.

The upper level of the tree is shared by the cluster: cells around centres
that come from a bounded sample.  A cell with many vectors is dealt out over
several blocks of bounded size, each with a tree of its own.  An anchor goes
only to the cells that can hold a part of its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feewise.session import checkpoint_dir

SCALE = 256
SAMPLE_ROWS = 4096
CELLS = 256
BLOCK_ROWS = 8192
LEAF_ROWS = 64
FANOUT = 32
AT_ONCE = 16  # nodes that a search looks at in one step
FOUND = "anchor_id bigint, part int, vec_id bigint, score bigint"


def farthest_first(points: np.ndarray, most: int, radius: float = 0.0) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Centres, each the point farthest from those before it, until ``most`` or all points within ``radius``.

    Returns them with each point's nearest centre and its distance.
    """
    chosen, owner = [0], np.zeros(len(points), np.int64)
    near = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < most and near.max() > radius:
        far = int(near.argmax())
        distance = np.linalg.norm(points - points[far], axis=1)
        closer = distance < near
        owner[closer], near[closer] = len(chosen), distance[closer]
        chosen.append(far)
    return chosen, owner, near


def augmented(rows: np.ndarray, top: float) -> np.ndarray:
    """The rows with a component more, so that each has the squared norm ``top``."""
    return np.column_stack([rows, np.sqrt(np.maximum(top - (rows**2).sum(1), 0))])


def score_bounds(query: np.ndarray, centres: np.ndarray, radii: np.ndarray, top: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that vectors within ``radii`` of augmented ``centres`` can have."""
    distance = np.sqrt(((centres[:, :-1] - query) ** 2).sum(1) + centres[:, -1] ** 2)
    total = query @ query + top
    slack = 1 + 1e-9 * total
    return (total - (distance + radii) ** 2) / 2 - slack, (total - np.maximum(distance - radii, 0) ** 2) / 2 + slack


def exact_scores(rows: np.ndarray, query: np.ndarray, top: float) -> np.ndarray:
    """Inner products of vectors of integers; floating point is exact as long as no sum can pass 2 to the 53rd."""
    if top < 2.0**53:
        return (rows @ query).astype(np.int64)
    return rows.astype(np.int64) @ query.astype(np.int64)


@dataclass
class Request:
    """An anchor with the windows of scores ``[low, high]`` that it wants the ``k`` best of."""

    anchor_id: int
    label: object
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    k: int
    same_label: bool

    def accepts(self, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (ids != self.anchor_id) & ((labels == self.label) == self.same_label)

    def best(self, scores: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
        """For each window, the positions of its best rows in order."""
        order = np.lexsort((ids, -scores))
        ranked = scores[order]
        return [order[(ranked >= a) & (ranked <= b)][: self.k] for a, b in zip(self.low, self.high, strict=True)]

    def needed(self, scores: np.ndarray, best: list[np.ndarray]) -> float:
        """The least score with which another row could still change the result."""
        windows = zip(best, self.low, self.high, strict=True)
        return min((scores[own[-1]] if len(own) == self.k else a for own, a, b in windows if a <= b), default=math.inf)


class CoverTree:
    """Nested balls over the rows of a matrix of integers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, top: float):
        points = augmented(rows, top)
        order = np.arange(len(rows))
        centre, radius = [points[0]], [float(np.linalg.norm(points - points[0], axis=1).max())]
        below, held = [(0, 0)], [(0, len(rows))]  # children, and the rows of the node
        for node, (low, high) in enumerate(held):  # which grows meanwhile
            if high - low <= LEAF_ROWS or not radius[node]:
                continue
            own = order[low:high].copy()
            most = min(FANOUT, math.ceil((high - low) / LEAF_ROWS))
            chosen, owner, near = farthest_first(points[own], most, radius[node] / 2)
            below[node] = (len(held), len(held) + len(chosen))
            order[low:high] = own[np.argsort(owner, kind="stable")]
            for child, first in enumerate(chosen):
                size = int((owner == child).sum())
                held.append((low, low + size))
                below.append((0, 0))
                centre.append(points[own[first]])
                radius.append(float(near[owner == child].max()))
                low += size
        self.ids, self.labels, self.rows, self.top = ids[order], labels[order], rows[order], top
        self.centre, self.radius, self.below, self.held = np.stack(centre), np.array(radius), below, held

    def search(self, request: Request) -> Iterator[tuple[int, int, int]]:
        """``(window, id, score)`` of the best accepted rows."""
        low, high = request.low.min(), request.high.max()
        scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        best: list[np.ndarray] = [scores] * len(request.low)
        nodes, needed = np.zeros(1, np.int64), request.needed(scores, best)
        most = np.full(1, np.inf)
        while len(nodes):
            order = np.argsort(-most)
            now, nodes, most = nodes[order[:AT_ONCE]], nodes[order[AT_ONCE:]], most[order[AT_ONCE:]]
            children = [np.arange(*self.below[n]) for n in now]
            leaves = [np.arange(*self.held[n]) for n, own in zip(now, children, strict=True) if not len(own)]
            if leaves:
                at = np.concatenate(leaves)
                at = at[request.accepts(self.ids[at], self.labels[at])]
                scores = np.concatenate([scores, exact_scores(self.rows[at], request.vector, self.top)])
                ids = np.concatenate([ids, self.ids[at]])
                best = request.best(scores, ids)
                kept = np.unique(np.concatenate(best)).astype(np.int64)
                scores, ids = scores[kept], ids[kept]
                best = [np.searchsorted(kept, own) for own in best]
                needed = request.needed(scores, best)
            inner = np.concatenate([*children, np.zeros(0, np.int64)]).astype(np.int64)
            if len(inner):
                least, greatest = score_bounds(request.vector, self.centre[inner], self.radius[inner], self.top)
                inside = least <= high
                nodes, most = np.concatenate([nodes, inner[inside]]), np.concatenate([most, greatest[inside]])
            open_ = most >= needed
            nodes, most = nodes[open_], most[open_]
        for window, own in enumerate(best):
            yield from ((window, int(ids[i]), int(scores[i])) for i in own)


@dataclass
class Cells:
    """The shared upper level: centres with the radius and the blocks of their cells, and the sample they come from."""

    top: float
    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = augmented(rows, self.top)
        squares = (self.centres**2).sum(1) - 2 * points @ self.centres.T
        cell = squares.argmin(1)
        return cell, np.linalg.norm(points - self.centres[cell], axis=1)

    def visited(self, request: Request) -> list[int]:
        """The blocks of all cells that can hold a part of the result, given what the sample holds."""
        at = np.flatnonzero(request.accepts(self.ids, self.labels))
        scores = exact_scores(self.rows[at], request.vector, self.top)
        needed = request.needed(scores, request.best(scores, self.ids[at]))
        least, greatest = score_bounds(request.vector, self.centres, self.radii, self.top)
        cells = np.flatnonzero((greatest >= needed) & (least <= request.high.max()) & (self.blocks > 0))
        return [int(cell) << 32 | block for cell in cells for block in range(self.blocks[cell])]


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component multiplied by ``scale`` and rounded down.

    Rows in which one of the three is null, and vectors that hold a null, an
    infinity or a NaN, are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    return rows.select("vec_id", "label", F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def _cells(rows: DataFrame, width: int, top: float) -> tuple[Cells, DataFrame]:
    """Cells around centres from a sample of ``SAMPLE_ROWS``, and all rows with their ``cell``."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    matrix = _matrix(sample["vector"], width)
    points = augmented(matrix, top)
    most = min(CELLS, math.ceil(len(points) / LEAF_ROWS))
    centres = points[farthest_first(points, most)[0]]
    none = np.zeros(len(centres))
    cells = Cells(top, sample["vec_id"].to_numpy(), sample["label"].to_numpy(), matrix, centres, none, none.astype(np.int64))

    @F.pandas_udf("cell int, distance double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            yield pd.DataFrame(dict(zip(("cell", "distance"), cells.nearest(_matrix(vectors, width)), strict=True)))

    placed = rows.withColumn("at", nearest("vector")).select(*rows.columns, "at.*").checkpoint()
    for cell, n, radius in placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("distance")).collect():
        cells.blocks[cell], cells.radii[cell] = math.ceil(n / BLOCK_ROWS), radius
    return cells, placed


def _searched(rows: DataFrame, asked: DataFrame, cells: Cells, width: int, k: int, same_label: bool) -> DataFrame:
    """``FOUND``: the best rows in each window of each anchor, from all blocks that it visits, ``k`` from each.

    A partition gets its blocks one after another, each with its rows first;
    the anchors stream past the block's tree.
    """

    def request(anchor) -> Request:
        vector = np.zeros(width)
        vector[: len(anchor.vector)] = anchor.vector
        return Request(anchor.vec_id, anchor.label, vector, np.array(anchor.low), np.array(anchor.high), k, same_label)

    @F.pandas_udf("array<bigint>")
    def visited(asked: pd.DataFrame) -> pd.Series:
        return pd.Series([cells.visited(request(a)) for a in asked.itertuples()], dtype=object)

    count = F.element_at(F.lit(cells.blocks.tolist()), F.col("cell") + 1)
    block = F.shiftleft(F.col("cell").cast("bigint"), 32) + F.pmod(F.xxhash64("vec_id"), count)
    windows = F.lit(None).cast("array<double>")
    members = rows.select(block.alias("block"), "vec_id", "label", "vector", windows.alias("low"), windows.alias("high"))
    anchors = asked.select(F.explode(visited(F.struct(asked.columns))).alias("block"), "vec_id", "label", "vector", "low", "high")
    together = members.union(anchors).withColumn("asks", F.col("low").isNotNull())
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = together.repartition(partitions, "block").sortWithinPartitions("block", "asks")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, tree = None, [], None
        for batch in batches:
            found = []
            for (own, asks), part in batch.groupby(["block", "asks"], sort=True):
                if own != block:
                    block, held, tree = own, [], None
                if not asks:
                    held.append(part)
                    continue
                if not held:
                    continue  # a block that the hashes of the ids have left empty
                if tree is None:
                    all_ = pd.concat(held)
                    tree = CoverTree(all_["vec_id"].to_numpy(), all_["label"].to_numpy(), _matrix(all_["vector"], width), cells.top)
                found += [(a.vec_id, *hit) for a in part.itertuples() for hit in tree.search(request(a))]
            yield pd.DataFrame(found, columns=["anchor_id", "part", "vec_id", "score"])

    return together.mapInPandas(search, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that are not too close.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; see
    ``usable_vectors`` for the rows that take part.  ``anchors`` says which of
    them are anchors.  Scores are inner products of the rounded vectors, a
    shorter one filled up with zeros, and equal scores are ordered by id.  An
    anchor's positives are the ``positives`` best other rows of its label; a
    negative scores from ``least`` to ``most`` hundredths of the positive.
    The result is exact: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark: SparkSession = vectors.sparkSession
    checkpoint_dir(spark)
    rows = usable_vectors(vectors)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, top = rows.agg(F.max(F.size("vector")), F.max(norm)).first()
    if width is None:
        empty = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        return spark.createDataFrame([], empty)
    if top >= 2.0**63:
        raise ValueError("the vectors are too long for scores of 64 bits")
    cells, rows = _cells(rows, width, top)

    anchor = F.min(F.struct("label", "vector")).alias("row")  # of rows with one id, the first
    drawn = rows.filter(anchors).groupBy("vec_id").agg(anchor).select("vec_id", "row.*")
    everything = drawn.withColumns({"low": F.array(F.lit(-math.inf)), "high": F.array(F.lit(math.inf))})
    near = _ranked(_searched(rows, everything, cells, width, positives, True), positives)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near")).checkpoint()

    windows = drawn.join(near, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id",
        "label",
        "vector",
        F.transform("near.score", lambda s: F.ceil(s * least / 100).cast("double")).alias("low"),
        F.transform("near.score", lambda s: F.floor(s * most / 100).cast("double")).alias("high"),
    )
    far = _ranked(_searched(rows, windows, cells, width, negatives, False), negatives)
    positive = F.get("near", F.col("part"))
    return far.join(near, "anchor_id").select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
