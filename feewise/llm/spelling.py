"""Spelling variants: rare words beside the frequent word that they are one edit away from.

Two words that are one edit apart share a half.  So a word offers its two
halves as chunks, and every word looks for them among its own runs of letters
at the same place or, if it is the longer one by a letter, one place further
on.  Words that meet at a chunk are candidates, and an exact comparison
decides.

A chunk that very many words share is not compared in pairs.  What is left of
these words beside the chunk is halved by the same rule, as often as needed,
so that the groups stay small and no pair is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.llm.text_arrays import bound_batches
from feewise.session import checkpoint_dir

LETTERS = 6
OCCURRENCES = 5
TIMES = 5
GROUP_WORDS = 64
HELD_WORDS = 200_000

# Bytes of Latin-1: A-Z become small, other letters stay, and everything else parts words.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 0xC0 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1: runs of the letters A-Z, taken as small, a-z and U+00C0 to U+00FF."""
    return (text or "").encode("latin-1", "replace").translate(WORD_BYTES).split()


def word_counts(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """``word`` and its number ``n`` over all texts, for words with so many letters and occurrences at least."""

    bound_batches(docs.sparkSession)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            long = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= letters]
            found.clear()
            return pd.DataFrame(long, columns=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                found.update(words_of(text))
                if len(found) > HELD_WORDS:
                    yield rows()
        yield rows()

    parts = docs.select("text").mapInPandas(counted, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= occurrences)


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice: keyed by one half of its ``rest`` and left with the other.

    ``more`` is 1 for a word taken as the longer one of a pair: it has a
    letter more than the words it looks for, in the half that is left.
    """
    half = F.floor((F.length("rest") - F.col("more")) / 2).cast("int")
    after = half + F.col("more")

    def part(side: int, chunk: Column, rest: Column) -> Column:
        return F.struct(F.xxhash64("key", F.lit(side), chunk).alias("key"), rest.alias("rest"))

    first = part(0, F.left("rest", half), F.substring("rest", half + 1, F.length("rest")))
    second = part(1, F.substring("rest", after + 1, F.length("rest")), F.left("rest", after))
    return rows.select("word", "more", F.explode(F.array(first, second)).alias("part")).select("word", "more", "part.*")


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)`` for all pairs of different words in ``word`` that one inserted, deleted or replaced letter parts; once each."""
    checkpoint_dir(words.sparkSession)
    more = F.explode(F.array(F.lit(0), F.lit(1))).alias("more")
    start = words.select("word", more).withColumn("rest", F.col("word"))
    large = _halved(start.withColumn("key", (F.length("word") - F.col("more")).cast("bigint")))
    found = None
    while found is None or not large.isEmpty():
        sizes = large.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("more").alias("least")).filter("size > 1 and least = 0")
        # Words with one key have equally much left. With one letter left, they are no more than the alphabet allows.
        split = (F.col("size") > GROUP_WORDS) & (F.length("rest") - F.col("more") > 1)
        met = large.join(sizes, "key").select("key", "word", "more", "rest", split.alias("split")).checkpoint()
        small = met.filter("not split").select("key", "word", "more")
        a = small.filter("more = 0").select("key", F.col("word").alias("a"))
        b = small.select("key", F.col("word").alias("b"), "more")
        pairs = a.join(b, "key").filter("(more = 1 or a < b) and levenshtein(a, b, 1) = 1").select("a", "b")
        found = pairs if found is None else found.union(pairs)
        large = _halved(met.filter("split")).checkpoint()
    return found.distinct()


def _followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that ``form`` leads to; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = longer.select("word", "root")
        if longer.filter("next is not null").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES, times: int = TIMES
) -> DataFrame:
    """Every word of ``text`` with the more frequent spelling that it stands for.

    A word's ``form`` is, of the words one edit away, that with the largest
    number, ties to the first in code-point order, if it occurs ``times`` as
    often as the word or more; otherwise null.  ``root`` is where following
    forms ends, the word itself if it has none.  ``n``, ``n_near`` and
    ``form_n`` count the word, its near words and its form.  Null and empty
    texts have no words.
    """
    words = word_counts(docs, letters, occurrences).checkpoint()
    pairs = near_words(words).checkpoint()
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).union(pairs.select("b", "a"))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = both.join(counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    accepted = F.col("form_n") >= times * F.col("n")
    known = known.select(
        "word",
        F.when(accepted, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(accepted, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = _followed(known.filter("form is not null"))
    root = F.coalesce("root", "word").alias("root")
    return known.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")
