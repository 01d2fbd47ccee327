"""Nearest neighbours by a forest of hash prefixes.

A vector's hash is a long string of bits, one for the side of each of many
random planes that it lies on, and a tree is the sorted array of such
strings.  A query descends in every tree to the strings that share its
longest prefix.  Then it ascends in all trees at once, a bit at a time, which
takes in more and more strings, until it has seen enough, and in some tree
enough different rows for a full answer.  The distances to
these candidates are exact.

The rows are dealt out in blocks of bounded size with a forest each, and the
queries, in blocks too, visit every block.  So the share of rows that a query
looks at, and with it the recall, is the same at every size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
BITS = 64
BLOCK_ROWS = 4096
SEEN = 1.5  # candidates to ask for, repeats between trees included, as a multiple of the block's rows


class PrefixForest:
    """Sorted arrays of hash strings over the rows of a matrix."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.rows, self.centre = rows, rows.mean(0)
        self.planes = rng.standard_normal((trees, rows.shape[1], BITS))
        keys = self._keys(rows)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, 1)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        sides = np.einsum("nd,tdb->tnb", rows - self.centre, self.planes, optimize=True) > 0
        return np.packbits(sides, axis=2).view(">u8")[:, :, 0].astype(np.uint64)

    def candidates(self, queries: np.ndarray, enough: float, different: int) -> list[np.ndarray]:
        """The rows to look at for each query: at least ``different`` ones, or all."""
        keys = self._keys(queries)
        low = np.zeros(keys.shape, np.int64)
        high = low.copy()
        left = np.arange(len(queries))
        different = min(different, len(self.rows))
        for dropped in range(BITS + 1):
            rest = np.uint64((1 << dropped) - 1)
            for tree, strings in enumerate(self.keys):
                own = keys[tree, left]
                low[tree, left] = np.searchsorted(strings, own & ~rest, "left")
                high[tree, left] = np.searchsorted(strings, own | rest, "right")
            seen = (high - low)[:, left]
            left = left[(seen.sum(0) < enough) | (seen.max(0) < different)]
            if not len(left):
                break
        return [
            np.unique(np.concatenate([order[a:b] for order, a, b in zip(self.order, low[:, q], high[:, q], strict=True)]))
            for q in range(len(queries))
        ]


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, seen: float) -> pd.DataFrame:
    """The ``k`` nearest rows found for each query, without the query itself."""
    found = []
    if len(rows) and len(queries):
        ids, matrix = rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(float)
        asked = np.stack(queries["vector"]).astype(float)
        own = int(np.unique(ids, return_counts=True)[1].max())  # rows that may be the query itself
        looks = PrefixForest(matrix, trees).candidates(asked, seen * len(matrix), k + own)
        for query, vector, at in zip(queries["vec_id"].to_numpy(), asked, looks, strict=True):
            at = at[ids[at] != query]
            score = np.sqrt(((matrix[at] - vector) ** 2).sum(1))
            best = np.lexsort((ids[at], score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][best], "score": score[best]}))
    empty = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
    return pd.concat([empty, *found], ignore_index=True)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = TREES, seen: float = SEEN
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the ``k`` nearest rows found.

    Both tables have ``vec_id`` and ``embedding``.  Rows whose id or vector
    is null, and vectors that are zero or hold a null, an infinity or a NaN,
    take no part, and only vectors of the same length are compared.  Equally
    near rows are ordered by id.
    """
    component = F.col("vector")
    usable = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.col("vec_id").isNotNull() & usable & F.exists(component, lambda x: x != 0)

    def clean(table: DataFrame) -> DataFrame:
        table = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        return table.filter(usable).withColumn("length", F.size("vector"))

    rows, asked = clean(vectors), clean(queries)
    blocks, parts = (max(1, math.ceil(table.count() / BLOCK_ROWS)) for table in (rows, asked))

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in a block of its own table, and once for every block of the other one."""
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own), every)

    key = ["length", "block", "part"]

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return search_block(a, b, k, trees, seen)

    found = (
        dealt(rows, "block", blocks, "part", parts)
        .groupBy(*key)
        .cogroup(dealt(asked, "part", parts, "block", blocks).groupBy(*key))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
