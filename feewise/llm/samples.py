"""Bounded, repeatable samples of labelled documents that models are fitted on."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for testing: a quarter of all, by a checksum of the id."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_vectors(
    docs: DataFrame, labels: DataFrame, label: str, per_value: int, vectors: Callable[[Sequence[str | None]], Iterable[np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of labelled texts, one row each, and their labels: ``per_value`` documents at most for each label.

    The documents are drawn by a hash of their id among those that are not
    held out, so the sample is the same on every run, and all labels are
    drawn in one pass.  ``vectors`` turns texts into blocks of rows on the
    executors.  Only the drawn ids are broadcast and only vectors reach the
    driver, ``per_value`` at most for each label.
    """
    known = labels.filter(~held_out("doc_id")).select("doc_id", F.col(label).alias("label")).dropna()
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_value).drop("place")

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [zlib.compress(row.astype("<f4").tobytes(), 1) for block in vectors(texts) for row in block]
            yield pd.Series(rows, dtype=object)

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = texts.select("doc_id", "label", packed("text").alias("vector")).toPandas().sort_values(["doc_id", "label", "vector"])
    rows = [np.frombuffer(zlib.decompress(v), "<f4") for v in sample["vector"]]
    return np.stack(rows) if rows else np.zeros((0, 0), np.float32), sample["label"].to_numpy()
