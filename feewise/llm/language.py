"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of its letter pairs and triples
(hashed to a fixed number of places).  Each language has several centroids,
found by clustering its vectors, since one language comes in several kinds
of text.  A text takes the language of the centroid with the largest cosine;
one that is too far from every centroid can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.llm.samples import labelled_vectors
from feewise.llm.text_arrays import LETTER, code_points, joined, kinds, lower, mix, owners, runs

UNKNOWN = "und"
PLACES = 2048
PER_LANGUAGE = 600
RUN_TEXTS = 1024  # short texts to count at once; each takes a row of PLACES


def gram_counts(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Counts of the hashed letter pairs and triples, one row per text, a run of texts at a time."""
    for run in runs(texts, most=RUN_TEXTS):
        text, breaks = joined(run)
        points = code_points(text)
        letter = kinds()[points] == LETTER
        # Everything between two words is one space.
        shown = letter | np.concatenate(([True], letter[:-1]))
        owner = owners(breaks)[shown].astype(np.int64)
        x = np.where(letter, lower()[points], 32)[shown].astype(np.uint64)
        pair = x[:-1] * np.uint64(1 << 21) + x[1:]
        triple = pair[:-1] * np.uint64(1 << 21) + x[2:]
        table = np.zeros(len(run) * PLACES, np.float32)
        for grams in (pair, triple):
            n = len(grams)
            inside = (owner[:n] == owner[len(x) - n :]) & (x[:n] + x[len(x) - n :] != 64)
            place = (mix(grams) % np.uint64(PLACES)).astype(np.int64)
            table += np.bincount((owner[:n] * PLACES + place)[inside], minlength=len(table))
        yield table.reshape(len(run), PLACES)


@dataclass
class Centroids:
    """``vectors[i]`` stands for ``languages[i]``; both are empty if nothing was learned."""

    weight: np.ndarray
    vectors: np.ndarray
    languages: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.weight
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: Sequence[str | None], least: float = 0.0) -> pd.DataFrame:
        """``language`` and ``score`` (the cosine) of each text.

        A text without letters, or with a cosine below ``least``, is
        rejected: its language is ``UNKNOWN``; without letters its score is 0.
        """
        found = [pd.DataFrame({"language": np.zeros(0, object), "score": np.zeros(0)})]
        has_letter = iter([any(map(str.isalpha, t or "")) for t in texts])
        for counts in gram_counts(texts):
            some = np.array([next(has_letter) for _ in counts])
            near = self.place(counts) @ self.vectors.T if len(self.languages) else np.zeros((len(counts), 1))
            best = near.argmax(1)
            score = np.where(some, np.clip(near[np.arange(len(near)), best], 0, 1), 0.0).astype(float)
            names = self.languages[best] if len(self.languages) else np.full(len(counts), UNKNOWN, object)
            found.append(pd.DataFrame({"language": np.where(some & (score >= least), names, UNKNOWN), "score": score}))
        return pd.concat(found, ignore_index=True)


def fit(counts: np.ndarray, languages: Sequence[str], clusters: int = 4, rounds: int = 12) -> Centroids:
    """Cluster the vectors of each language, starting from texts far from one another. ``counts`` has a row per text."""
    names = np.asarray(languages, object)
    if not len(names):
        return Centroids(np.ones(PLACES), np.zeros((0, PLACES)), names)
    model = Centroids(np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1, np.zeros((0, PLACES)), names[:0])
    rows = model.place(counts)
    centres, owner = [], []
    for name in sorted(set(names)):
        own = rows[names == name]
        middle = own.mean(0, keepdims=True)
        while len(middle) < min(clusters, len(own)):
            middle = np.concatenate([middle, own[[(own @ middle.T).max(1).argmin()]]])
        for _ in range(rounds):
            nearest = (own @ middle.T).argmax(1)
            middle = np.stack([own[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(middle)])
            middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-9)
        centres.append(middle)
        owner += [name] * len(middle)
    return Centroids(model.weight, np.concatenate(centres), np.array(owner, object))


def learn(docs: DataFrame, per_language: int = PER_LANGUAGE) -> Centroids:
    """Fit on documents that are not held out, ``per_language`` at most for each language.

    The languages are those of the column ``lang``.  The model has a few
    vectors for each of them.
    """
    return fit(*labelled_vectors(docs, docs, "lang", per_language, gram_counts))


def detect_language(text: Column | str, model: Centroids, least: float = 0.0) -> Column:
    """A struct of ``language`` and ``score`` for each whole text; see ``Centroids.predict``."""

    @F.pandas_udf("language string, score double")
    def detected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.predict(texts, least)

    return detected(text)
