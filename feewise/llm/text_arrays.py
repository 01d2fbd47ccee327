"""Many texts as one array: the common first step of the vectorised text operators.

A batch of texts is cut into runs of bounded length (a longer text is a run
of its own), and each run is handled with whole-array operations.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

RUN_CHARS = 1 << 18
RUN_TEXTS = 1 << 13
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Kinds of code points.
LETTER, NUMBER, SIGN, SPACE = range(4)

# Unicode's white space.
SPACES = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

# First and last of the code points that Unicode 16 made letters or numbers; Python may know an earlier version.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
NEW_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
)


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python by so many bytes, and not by the row, unless the session has a bound of its own."""
    if int(spark.conf.get(BATCH_SETTING).rstrip("b")) > 2**40:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def runs(texts: Sequence[str | None], limit: int = RUN_CHARS, most: int = RUN_TEXTS) -> Iterator[list[str]]:
    """Cut texts, in order, into lists of at most ``limit`` characters and ``most`` texts, or of one text; null counts as empty."""
    run: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if run and (size + len(text) > limit or len(run) == most):
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def code_points(text: str) -> np.ndarray:
    """The code points of a text as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or SIGN for every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (by_category.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)), np.uint8
    )
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[list(SPACES)] = SPACE
    return table


@lru_cache(maxsize=1)
def lower() -> np.ndarray:
    """The lower-case form of every code point (itself where that is not one code point)."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for c in range(sys.maxunicode + 1):
        if len(small := chr(c).lower()) == 1:
            table[c] = ord(small)
    return table


def joined(run: Sequence[str]) -> tuple[str, np.ndarray]:
    """The texts of a run as one, a line break after each, and the positions of these breaks."""
    breaks = np.cumsum(np.fromiter(map(len, run), np.int64, len(run)) + 1) - 1
    return "\n".join(run) + "\n", breaks


def owners(breaks: np.ndarray) -> np.ndarray:
    """The number of the text that each position of the joined text belongs to."""
    return np.repeat(np.arange(len(breaks)), np.diff(breaks, prepend=-1))


def word_hashes(points: np.ndarray, ink: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, that is, of every run where ``ink`` holds.

    A hash is a polynomial of the word's code points, so it depends on their
    order; equal words have equal hashes wherever they stand.
    """
    edges = np.flatnonzero(np.diff(ink.astype(np.int8), prepend=np.int8(0), append=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    length = ends - starts
    powers = np.full(int(length.max(initial=0)), 0x9E3779B97F4A7C15, np.uint64).cumprod(dtype=np.uint64)
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    total = np.zeros(len(place) + 1, np.uint64)
    np.cumsum((points[ink].astype(np.uint64) + np.uint64(0x632BE59B)) * powers[place], out=total[1:])
    after = np.cumsum(length)
    return starts, ends, mix(total[after] - total[after - length])
