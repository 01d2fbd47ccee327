"""Quality classifier: Bradley-Terry ranking of documents.

A document's strength is a weighted sum of measures of its whole text, and
the chance that one document is preferred to another is the logistic
function of the difference of their strengths.  The weights are learned
from preference pairs, each of a document marked good and one marked bad,
by logistic loss on the differences of their measures.  The strength that
parts the two kinds best becomes the fixed point of the score.  Every
labelled document that is not held out takes part in both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.llm.samples import held_out
from feewise.llm.text_arrays import LETTER, NUMBER, SIGN, SPACE, code_points, joined, kinds, lower, owners, runs, word_hashes
from feewise.operators.rows import serial_ids
from feewise.session import checkpoint_dir

ACCEPTED = 0.7
PAIRS = 60_000
STEPS = 10_000  # into which the range of strengths is divided to find the cut
SIGNS = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


def measures(texts: Sequence[str | None]) -> np.ndarray:
    """One row of numbers for each text, all of them shares or logarithms. An empty text has zeros."""
    return np.concatenate([_measures(run) for run in runs(texts)] or [np.zeros((0, 1))])


def _measures(run: list[str]) -> np.ndarray:
    text, breaks = joined(run)
    points, owner, n = code_points(text), owners(breaks), len(run)
    kind = kinds()[points]

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    def count(flags: np.ndarray, of: np.ndarray = owner) -> np.ndarray:
        return np.bincount(of[flags], minlength=n).astype(float)

    chars = np.diff(breaks, prepend=-1) - 1.0
    letters = count(kind == LETTER)
    upper = count((kind == LETTER) & (lower()[points] != points))
    lines = count(points == 10)

    starts, ends, word = word_hashes(points, kind != SPACE)
    of = owner[starts]
    words = np.bincount(of, minlength=n).astype(float)
    order = np.lexsort((word, of))
    new = np.ones(len(order), bool)
    new[1:] = (word[order][1:] != word[order][:-1]) | (of[order][1:] != of[order][:-1])
    distinct = np.bincount(of[order][new], minlength=n)
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (of[1:] == of[:-1])

    last, head = points[ends - 1], points[starts]
    capital = lower()[head] != head
    long_words = (ends - starts) > 20
    columns = [
        share(letters, chars), share(count(kind == NUMBER), chars), share(count(kind == SIGN), chars),
        share(count(kind == SPACE) - 1, chars), share(upper, letters), share(letters, words) / 10, share(lines, words),
        share(distinct, words), share(count(again, of), words), share(distinct, np.sqrt(words)) / 10,
        share(count(capital, of), words), share(count(kinds()[last] == SIGN, of), words),
        share(count(long_words, of), words), share(count(ends - starts == 1, of), words),
        np.log1p(words) / 10, np.log1p(words) ** 2 / 100, (words == 0).astype(float),
    ]
    slot = np.full(128, -1)
    slot[SIGNS] = np.arange(len(SIGNS))
    sign = np.flatnonzero((points < 128) & (slot[np.minimum(points, 127)] >= 0))
    table = np.bincount(owner[sign] * len(SIGNS) + slot[points[sign]], minlength=n * len(SIGNS)).reshape(n, -1)
    return np.column_stack([*columns, np.sqrt(table / np.maximum(words, 1)[:, None])])


@dataclass
class Ranking:
    """Weights of the measures, and the strength that scores ``ACCEPTED``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    slope: float = 1.0

    def place(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -6, 6)

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return self.place(rows) @ self.weights

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """0 to 1, ``ACCEPTED`` or more for texts on the good side."""
        if not len(texts):
            return np.zeros(0)
        x = (self.strength(measures(texts)) - self.cut) * self.slope + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = PAIRS, rounds: int = 400, seed: int = 0) -> Ranking:
    """Learn from measures held in memory, of texts marked good (1) or bad (0); ``learn`` does so from tables.

    With one kind only, every text scores the same.
    """
    rows = rows.astype(float)
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        width = len(_measures([""])[0])
        side = 1.0 if good.any() or not len(good) else -1.0
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), cut=-side)
    model = Ranking(rows.mean(0), rows.std(0) + 1e-3, np.zeros(rows.shape[1]))
    x = model.place(rows)
    rng = np.random.default_rng(seed)
    better, worse = (rng.choice(np.flatnonzero(side), pairs) for side in (good, ~good))
    lead = (x[better] - x[worse]).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    speed = np.zeros_like(w)
    for _ in range(rounds):
        lost = 1 / (1 + np.exp(np.clip(lead @ w, -30, 30)))
        speed = 0.9 * speed + 0.1 * (lost @ lead / pairs - 1e-3 * w)
        w += speed
    model.weights = w.astype(float)

    strength = model.strength(rows)
    cuts = np.quantile(strength, np.linspace(0, 1, 1001))
    ranked_good, ranked_bad = np.sort(strength[good]), np.sort(strength[~good])
    right = 1 - np.searchsorted(ranked_good, cuts) / good.sum() + np.searchsorted(ranked_bad, cuts) / (~good).sum()
    best = np.flatnonzero(right >= right.max() - 1e-9)
    model.cut = float((cuts[best[0]] + cuts[best[-1]]) / 2)
    return model


def _pairs(known: DataFrame, n_bad: int, n_good: int) -> DataFrame:
    """``good_id`` and ``bad_id`` of as many pairs as the more frequent kind has documents; each document is in one at least."""
    most = max(n_bad, n_good)
    numbered = serial_ids(known.orderBy("good", F.xxhash64("doc_id"), "doc_id"), "place")

    def side(good: int, n: int, name: str) -> DataFrame:
        first = F.col("place") - (n_bad if good else 0) - 1
        own = numbered.filter(F.col("good") == good).select(F.col("doc_id").alias(name), first.alias("first"))
        return own.select(name, F.explode(F.sequence("first", F.lit(most - 1).cast("bigint"), F.lit(n).cast("bigint"))).alias("pair"))

    return side(1, n_good, "good_id").join(side(0, n_bad, "bad_id"), "pair")


def _cut(strengths: DataFrame) -> float:
    """The strength that parts ``good`` rows from others best, from counts of all of them in steps of equal width."""
    low, high = strengths.agg(F.min("strength"), F.max("strength")).first()
    width = (high - low) / STEPS or 1.0
    step = F.floor((F.col("strength") - low) / width).cast("int").alias("step")
    counts = np.zeros((2, STEPS + 2))
    for row in strengths.groupBy("good", step).count().collect():
        counts[row["good"], row["step"] + 1] = row["count"]
    below = counts.cumsum(1) / counts.sum(1, keepdims=True)
    right = below[0] - below[1]
    best = np.flatnonzero(right >= right.max() - 1e-9)
    return low + width * (best[0] + best[-1]) / 2


def learn(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all labelled documents that are not held out.

    Their measures stay on the executors.  Only sums, the weights and counts
    of strengths reach the driver.
    """
    checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("array<float>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(measures(texts).astype(np.float32)), dtype=object)

    marked = labels.filter(F.col("quality").isin(0, 1) & ~held_out("doc_id")).select("doc_id", F.col("quality").cast("int").alias("good"))
    texts = docs.filter(~held_out("doc_id")).select("doc_id", measured("text").alias("row"))
    rows = texts.join(marked.distinct(), "doc_id").checkpoint()
    known = rows.select("doc_id", "good").distinct()
    n = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(n) < 2:
        return fit(np.zeros((0, 0)), np.array(list(n)))

    spread = rows.select(Summarizer.metrics("mean", "std").summary(array_to_vector("row")).alias("s")).select("s.*").first()
    model = Ranking(spread["mean"].toArray(), spread["std"].toArray() + 1e-3, np.zeros(len(spread["mean"])))

    @F.pandas_udf("array<double>")
    def lead(better: pd.Series, worse: pd.Series) -> pd.Series:
        return pd.Series(list(model.place(np.stack(better)) - model.place(np.stack(worse))), dtype=object)

    pairs = _pairs(known, n[0], n[1])
    for side in ("good", "bad"):
        own = rows.filter(F.col("good") == int(side == "good")).select(F.col("doc_id").alias(f"{side}_id"), F.col("row").alias(side))
        pairs = pairs.join(own, f"{side}_id")
    # Every other pair is turned round, since a regression needs both outcomes.
    turned = F.col("pair") % 2 == 1
    first, second = F.when(turned, F.col("bad")).otherwise(F.col("good")), F.when(turned, F.col("good")).otherwise(F.col("bad"))
    examples = pairs.select(array_to_vector(lead(first, second)).alias("features"), F.when(turned, 0.0).otherwise(1.0).alias("label"))
    regression = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3, maxIter=100)
    model.weights = regression.fit(examples).coefficients.toArray()

    @F.pandas_udf("double")
    def strength(own: pd.Series) -> pd.Series:
        return pd.Series(model.strength(np.stack(own)))

    model.cut = float(_cut(rows.select("good", strength("row").alias("strength"))))
    return model


def quality_score(text: Column | str, model: Ranking) -> Column:
    """The score of each whole text. Null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    return score(text)
