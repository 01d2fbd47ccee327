"""Benchmark decontamination by the q-gram lemma.

An item that occurs in a text with at most ``e`` edits shares all but ``q``
times ``e`` of its runs of ``q`` characters with it, and these lie on nearby
diagonals (position in the text less position in the item).  So shared runs
are counted in overlapping bands of diagonals, bands with too few are
dropped, and what is left is verified by an alignment that stays in its band.
Case, signs and white space do not count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.llm.text_arrays import LETTER, NUMBER, code_points, joined, kinds, lower, owners, runs

GRAM = 12
EDITS = 0.06
INDEX_CHARS = 20_000_000
FILTER_BITS = 22
OFFSET, CELLS = 1 << 20, 1 << 40

Match = tuple[int, int, int, int]  # item, start, end, edits


def plain(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Small letters and numbers with one space between words, and the position of each in the text."""
    points = code_points(text)
    kind = kinds()[points]
    solid = (kind == LETTER) | (kind == NUMBER)
    shown = np.flatnonzero(solid | np.concatenate(([False], solid[:-1]))[: len(solid)])
    return np.where(solid[shown], lower()[points[shown]], 32), shown


def grams(x: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` characters from each position, put together from runs of 1, 2, 4, ... characters."""
    h, size = x.astype(np.uint64), 1
    whole, done = None, 0
    while size <= GRAM and len(x) >= GRAM:
        if GRAM & size:
            whole = h if whole is None else _then(whole, h, done)
            done += size
        h = _then(h, h, size)
        size *= 2
    return x[:0].astype(np.uint64) if whole is None else whole


def _then(a: np.ndarray, b: np.ndarray, after: int) -> np.ndarray:
    """From hashes of runs of ``after`` characters, those of these runs with what follows."""
    n = min(len(a), max(len(b) - after, 0))
    h = a[:n] * np.uint64(0x9E3779B97F4A7C15) + b[after : after + n]
    return h ^ (h >> np.uint64(29))


class Items:
    """An index of the runs of characters of all benchmark items."""

    def __init__(self, ids: Sequence[int], texts: Sequence[str | None], edits: float = EDITS):
        self.ids = list(ids)
        self.texts = [np.trim_zeros(np.where((p := plain(t or "")[0]) == 32, 0, p)) for t in texts]
        self.texts = [np.where(t == 0, 32, t) for t in self.texts]
        length = np.array([len(t) for t in self.texts], np.int64)
        # Short items allow fewer edits, so that one shared run at least is asked for.
        self.edits = np.minimum((length * edits).astype(np.int64), np.maximum(length - GRAM, 0) // GRAM)
        self.needed = length - GRAM + 1 - GRAM * self.edits
        hashes = [grams(t) for t in self.texts]
        all_, size = np.concatenate([*hashes, np.zeros(0, np.uint64)]), [len(h) for h in hashes]
        order = np.argsort(all_, kind="stable")
        self.hashes = all_[order]
        self.item = np.repeat(np.arange(len(size)), size)[order]
        self.place = np.concatenate([*map(np.arange, size), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def shared(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position in ``x``, item and position in the item of every shared run."""
        hashes = grams(x)
        at = np.flatnonzero(self.maybe[self._slot(hashes)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        count = high - low
        entry = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(at, count), self.item[entry], self.place[entry]

    def regions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and first diagonal of each band with enough shared runs.

        Bands are two cells wide and each overlaps half of the next; where
        neighbours both have enough, the fuller one is taken.
        """
        at, item, place = self.shared(x)
        cell = (at - place + OFFSET) // (self.edits[item] + 1)
        band, count = np.unique(np.concatenate([item * CELLS + cell, item * CELLS + cell - 1]), return_counts=True)
        kept = count >= np.maximum(self.needed[band // CELLS], 1)
        band, count = band[kept], count[kept]
        near = np.diff(band) == 1
        worse = np.zeros(len(band), bool)
        worse[1:] |= near & (count[1:] <= count[:-1])
        worse[:-1] |= near & (count[:-1] < count[1:])
        item, cell = np.divmod(band[~worse], CELLS)
        return item, cell * (self.edits[item] + 1) - OFFSET

    def align(self, x: np.ndarray, item: np.ndarray, diagonal: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row of edits, item, start and end for each region where the item fits within its budget.

        ``ends`` are the places in ``x`` where its texts end; an item is
        looked for in one text only, that in which the middle of the region lies.

        All regions are aligned at once, one character of each item at a
        time, over the diagonals of the band and as many more on either side
        as there may be edits.
        """
        budget = self.edits[item]
        width = 4 * int(budget.max(initial=0)) + 3
        length = np.array([len(self.texts[i]) for i in item], np.int64)
        longest = int(length.max(initial=0))
        own = np.full((len(item), longest), -2, np.int64)
        for row, i in enumerate(item):
            own[row, : length[row]] = self.texts[i]
        middle = np.clip(diagonal + budget + length // 2, 0, len(x) - 1)
        own_text = np.searchsorted(ends, middle, "right")
        low, high = np.concatenate(([0], ends))[own_text], np.append(ends, len(x))[own_text]
        first = diagonal - budget
        place = first[:, None] + np.arange(longest + width)
        inside = (place >= low[:, None]) & (place < high[:, None])
        text = np.where(inside, x[np.clip(place, 0, len(x) - 1)].astype(np.int64), -1)
        step = np.arange(width)
        # cost[k] is for the item so far against the text up to position first + row + k.
        cost, start = np.zeros((len(item), width), np.int64), first[:, None] + step
        far = np.full((len(item), 1), longest + 1)
        for row in range(longest):
            change = cost + (text[:, row : row + width] != own[:, row, None])
            skip = np.concatenate([cost[:, 1:] + 1, far], axis=1)
            begun = np.where(skip < change, np.concatenate([start[:, 1:], far], axis=1), start)
            lead = np.minimum.accumulate((np.minimum(change, skip) - step) * width + step, axis=1)
            source = lead % width
            more = row < length[:, None]
            cost = np.where(more, (lead - source) // width + step, cost)
            start = np.where(more, np.take_along_axis(begun, source, 1), start)
        best = cost.argmin(1)
        row = np.arange(len(item))
        found = np.column_stack([cost[row, best], item, np.maximum(start[row, best], low), np.minimum(first + length + best, high)])
        return found[(found[:, 0] <= budget) & (found[:, 2] < found[:, 3])]

    def find(self, texts: Sequence[str | None]) -> Iterator[list[Match]]:
        """The items in each text with where they stand, in code points; the best place where several overlap."""
        for run in runs(texts):
            text, breaks = joined(run)
            x, shown = plain(text)
            found: list[list[Match]] = [[] for _ in run]
            if len(x):
                owner = owners(breaks)[shown]
                item, diagonal = self.regions(x)
                ends = np.searchsorted(shown, breaks, "right")
                each = [slice(k, k + 256) for k in range(0, len(item), 256)]
                hits = [row for k in each for row in self.align(x, item[k], diagonal[k], ends).tolist()]
                begin = np.concatenate(([0], breaks[:-1] + 1))
                for edits, item, a, b in sorted(hits):
                    of = owner[(a + b) // 2]
                    start, end = int(shown[a] - begin[of]), int(shown[b - 1] + 1 - begin[of])
                    if not any(i == self.ids[item] and s < end and start < e for i, s, e, _ in found[of]):
                        found[of].append((self.ids[item], max(start, 0), min(end, len(run[of])), edits))
            yield from (sorted(f, key=lambda m: m[1:]) for f in found)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` of every benchmark item in a document.

    An item may differ from the text in ``edits`` of its length.  Items
    without text, or with less than ``GRAM`` letters, are never found.  The
    index is broadcast; a benchmark of more than ``INDEX_CHARS`` characters
    is worked off in several parts of that size, each with its own pass.
    """
    spark = docs.sparkSession
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // INDEX_CHARS + 1
    results = []
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "text").toPandas()
        index = spark.sparkContext.broadcast(Items(own["item_id"].tolist(), own["text"].tolist(), edits))
        results.append(_matches(docs, index))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _matches(docs: DataFrame, index) -> DataFrame:
    @F.pandas_udf("array<struct<item_id: bigint, start: int, end: int, edits: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [[dict(zip(("item_id", "start", "end", "edits"), m, strict=True)) for m in f] for f in index.value.find(texts)]
            yield pd.Series(rows, dtype=object)

    return docs.select("doc_id", F.explode(find("text")).alias("m")).select("doc_id", "m.*")
