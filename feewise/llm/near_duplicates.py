"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its runs of five words.  Two documents meet in a
hash table when all min-hashes that form the table's key agree.  Computing
separate min-hashes for every table would cost much, so two small collections
of half-keys are computed, and each pair of a half-key from the one and a
half-key from the other is the key of a table: 2 x 7 half-keys serve 49
tables.  A lower limit takes more half-keys, so that links at the limit are
found as surely.  Documents that meet are only candidates; every link is confirmed on
the full sets.

Large groups stay cheap without losing links.  Equal sets count as one
document.  In each bucket, everything is first compared with the smallest
document only.  What is linked to it needs no more; the rest is compared with
the whole bucket: in pairs if the bucket is small, and otherwise block by
block, each pair of blocks in a task of bounded size that returns a few
links that connect what belongs together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.llm.text_arrays import mix, runs, word_hashes
from feewise.operators.graph import linked_components
from feewise.session import checkpoint_dir

WORDS = 5
PERCENT = 85
ROWS = 3  # min-hashes in each half-key
MISSED = 0.0013  # share of links at the limit that may agree in no half-key of a collection
SMALL_BUCKET = 24
BLOCK = 256

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
SMALL_LETTERS = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def shingle_sets(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of texts, the size of each text's set and the hashes of all sets, one set after another.

    A text with fewer than five words has its whole sequence of words as its
    only member; without words the set is empty.
    """
    for run in runs(texts):
        data = [t.encode("utf-8", "replace") for t in run]
        joined = SMALL_LETTERS[np.frombuffer(b"\n".join(data) + b"\n", np.uint8)]
        breaks = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)) + 1) - 1
        starts, _, word = word_hashes(joined, ~SPACES[joined])
        owner = np.searchsorted(breaks, starts)
        words = np.bincount(owner, minlength=len(run))
        factors = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
        padded = np.concatenate([word, np.zeros(WORDS, np.uint64)])
        of = np.concatenate([owner, np.full(WORDS, -1)])
        whole = np.zeros(len(word), np.uint64)
        for k in range(WORDS):
            same = of[k : k + len(word)] == owner
            whole += np.where(same, padded[k : k + len(word)] * factors[k], np.uint64(k))
        first = np.cumsum(words) - words
        place = np.arange(len(word)) - first[owner]
        held = place <= np.maximum(words[owner] - WORDS, 0)
        owner, hashes = owner[held], mix(whole[held])
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield np.bincount(owner[new], minlength=len(run)), hashes[new]


def half_keys(percent: int) -> int:
    """The half-keys that each collection needs for links from ``percent`` hundredths."""
    return 1 if percent >= 100 else math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def sketches(texts: Sequence[str | None], count: int) -> pd.DataFrame:
    """Size and fingerprint of each text's set, and its two collections of ``count`` half-keys (null for an empty set)."""
    parts = [pd.DataFrame({"size": [], "set_a": [], "set_b": [], "halves": []}).astype({"halves": object})]
    odd = mix(np.arange(100, 100 + 2 * count * ROWS, dtype=np.uint64)) | np.uint64(1)
    for sizes, hashes in shingle_sets(texts):
        some = np.flatnonzero(sizes)
        at = (np.cumsum(sizes) - sizes)[some]
        table = {"size": sizes, "set_a": np.zeros(len(sizes), np.uint64), "set_b": np.zeros(len(sizes), np.uint64)}
        halves = np.zeros((len(some), 2 * count), np.uint64)
        if len(some):
            table["set_a"][some] = np.add.reduceat(hashes, at)
            table["set_b"][some] = np.add.reduceat(mix(hashes + np.uint64(1)), at)
            for i, factor in enumerate(odd):
                least = np.minimum.reduceat(hashes * factor, at)
                halves[:, i // ROWS] = mix(halves[:, i // ROWS] + least)
        own = np.full(len(sizes), None, object)
        for i, keys in zip(some, halves.view(np.int64), strict=True):
            own[i] = keys
        parts.append(pd.DataFrame({k: v.astype(np.int64) for k, v in table.items()} | {"halves": own}))
    return pd.concat(parts[1:] or parts, ignore_index=True)


def _members(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        sets = [s for sizes, h in shingle_sets(texts) for s in np.split(h.view(np.int64), np.cumsum(sizes)[:-1])]
        yield pd.Series(sets, dtype=object)


def block_links(ids: np.ndarray, sets: Sequence[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect whatever similar sets connect: one for each id but the first of each component."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.diff(column, prepend=-1) > 0) - 1 if len(column) else column
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        both += part @ part.T
    near = 100 * both >= percent * (sizes[:, None] + sizes - both)
    links, left = [], np.ones(len(sets), bool)
    for i in range(len(sets)):
        if left[i]:
            left[i] = False
            todo = [i]
            while todo:
                at = todo.pop()
                new = np.flatnonzero(near[at] & left)
                left[new] = False
                links += [(int(ids[at]), int(ids[j])) for j in new]
                todo += new.tolist()
    return links


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` with ``linked``, by the full sets."""
    a, b = (sets.select(F.col("doc").alias(x), F.col("members").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - common
    return pairs.join(a, "a").join(b, "b").select("a", "b", (100 * common >= percent * either).alias("linked"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked when the intersection of their sets is at least
    ``percent`` hundredths of the union; ``component_id`` is the smallest
    document that links lead to, and only that one is ``kept``.  Null, empty
    and blank texts have an empty set and no links.  The sketch misses at most
    about one link in 400 at exactly ``percent`` hundredths, and fewer above.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    count = half_keys(percent)

    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield sketches(texts, count)

    sketch = F.pandas_udf(sketched, "size bigint, set_a bigint, set_b bigint, halves array<bigint>")
    member_hashes = F.pandas_udf(_members, "array<bigint>")
    drawn = docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*").checkpoint()

    same = ["size", "set_a", "set_b"]
    classes = drawn.filter("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.first("halves").alias("halves"))
    classes = classes.checkpoint()

    cells = F.flatten(
        F.transform(
            F.slice("halves", 1, count),
            lambda x, i: F.transform(F.slice("halves", count + 1, count), lambda y, j: F.xxhash64(i, j, x, y)),
        )
    )
    one = F.struct(F.col("first").alias("doc"), "size")
    tables = classes.select(F.explode(cells).alias("key"), one.alias("one"))
    buckets = tables.groupBy("key").agg(F.min("one").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = tables.join(buckets, "key").filter("one.doc <> hub.doc").checkpoint()

    alike = "100 * least({0}.size, {1}.size) >= {2} * greatest({0}.size, {1}.size)"
    pairs = met.filter(alike.format("one", "hub", percent)).select(F.col("hub.doc").alias("a"), F.col("one.doc").alias("b"))
    ids = met.select(F.col("one.doc").alias("doc_id")).union(met.select("hub.doc")).distinct()
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    sets = texts.select(F.col("doc_id").alias("doc"), member_hashes("text").alias("members")).checkpoint()
    tested = _confirmed(pairs.distinct(), sets, percent).filter("linked").select("a", "b").checkpoint()

    done = tested.select(F.struct("a", "b").alias("pair"), F.lit(True).alias("linked"))
    larger = met.filter("n > 2").withColumn("pair", F.struct(F.col("hub.doc").alias("a"), F.col("one.doc").alias("b")))
    members = larger.join(done, "pair", "left").select("key", "n", "one", F.col("linked").isNull().alias("open"))
    few, many = members.filter(F.col("n") <= SMALL_BUCKET), members.filter(F.col("n") > SMALL_BUCKET)

    left = few.filter("open").select("key", F.col("one").alias("x"))
    others = few.select("key", F.col("one").alias("y"))
    rest = left.join(others, "key").filter(f"x.doc <> y.doc and {alike.format('x', 'y', percent)}")
    rest = rest.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()
    links = tested.union(_confirmed(rest, sets, percent).filter("linked").select("a", "b"))
    links = links.union(_blockwise(many, sets, percent))

    found = linked_components(spark, links, "a", "b").withColumnRenamed("node", "first")
    groups = classes.select(*same, "first").join(found, "first", "left")
    groups = groups.select(*same, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return drawn.join(groups, same, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def _blockwise(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within large buckets that have open members, from every pair of blocks of a bucket.

    Tables often hold the same members in a bucket; such a bucket is
    compared once.
    """
    token = F.xxhash64("one.doc").cast("decimal(20,0)")
    seen = members.groupBy("key").agg(F.max("open").alias("open"), F.max("n").alias("n"), F.sum(token).alias("print"))
    once = seen.filter("open").groupBy("n", "print").agg(F.min("key").alias("key")).select("key")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("one.doc"), blocks).cast("int")
    spread = members.join(once, "key").select("key", F.col("one.doc").alias("doc"), own.alias("own"), blocks.alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = spread.select("key", "doc", "own", other.alias("other"))
    cells = cells.select("key", "doc", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(block_links(cell["doc"].to_numpy(), cell["members"].tolist(), percent), columns=["a", "b"])

    return cells.join(sets, "doc").groupBy("key", "i", "j").applyInPandas(compare, "a bigint, b bigint")
