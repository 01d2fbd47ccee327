"""Byte-level BPE encoding and decoding.

Texts are cut into pieces (words with their leading space, numbers, runs of
signs, white space, English contractions) without a regular expression.
Every code point belongs to a class, and a class acts as a function from
the state before it to the state after it.  Composing such functions is
associative, so the state at every position comes from a prefix scan over
whole arrays, and each piece starts where the state table says so.  The byte
pairs of each distinct piece are then merged once and cached.

Token ids are kept packed, as little-endian unsigned 32-bit integers in a
binary column, with the byte offset at which each token ends beside them:
``numpy.frombuffer(token_ids, "<u4")`` reads them, and the bytes of any
range of tokens can be placed without decoding what comes before.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feewise.llm.text_arrays import LETTER, NUMBER, RUN_CHARS, SIGN, SPACE, bound_batches, code_points, joined, kinds, runs

ENCODED = "token_ids binary, token_ends binary"
CHECKSUMS = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
CACHED_PIECES = 300_000
SHORT_PIECE = 100
DECODED_AT_ONCE = 1 << 16
BETWEEN_WORDS = re.compile(r"(?<=[^\W_])[ \n]")

# Symbols: what a code point is, given the one or two after it.
SHORT, LONG, LAST_BLANK, LAST_SPACE, BREAK = range(4, 9)
# States: what the piece so far is. In DONE the next code point starts a new piece in any case.
DONE, WORD, DIGITS, SIGNS, LEAD, BLANKS, ONE_MORE, TWO_MORE = range(8)

# From a state that ends before the symbol, the symbol starts a piece in this state.
FRESH = {
    LETTER: WORD, NUMBER: DIGITS, SIGN: SIGNS, SHORT: ONE_MORE, LONG: TWO_MORE,
    SPACE: BLANKS, LAST_BLANK: DONE, LAST_SPACE: LEAD, BREAK: DONE,
}
# Where a piece goes on instead.
GOES_ON = {
    (WORD, LETTER): WORD, (DIGITS, NUMBER): DIGITS, (BLANKS, SPACE): BLANKS,
    (SIGNS, SIGN): SIGNS, (SIGNS, SHORT): SIGNS, (SIGNS, LONG): SIGNS,
    (LEAD, LETTER): WORD, (LEAD, NUMBER): DIGITS, (LEAD, SIGN): SIGNS, (LEAD, SHORT): SIGNS, (LEAD, LONG): SIGNS,
    (ONE_MORE, LETTER): DONE, (TWO_MORE, LETTER): ONE_MORE,
}


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions from state to state that symbols compose to: the number of each symbol's own
    function, the number of the composition of any two, and the state that each gives for each state."""
    symbols = [tuple(GOES_ON.get((state, s), FRESH[s]) for state in range(8)) for s in range(9)]
    known = {f: i for i, f in enumerate(dict.fromkeys(symbols))}
    todo = list(known)
    for f in todo:
        for g in symbols:
            if (h := tuple(g[x] for x in f)) not in known:
                known[h] = len(known)
                todo.append(h)
    order = list(known)
    then = np.array([[known[tuple(g[x] for x in f)] for g in order] for f in order], np.uint16)
    return np.array([known[s] for s in symbols], np.uint16), then, np.array(order, np.uint8)


def _states(symbols: np.ndarray, width: int = 256) -> np.ndarray:
    """The state before each symbol, by a prefix scan in columns of ``width`` symbols."""
    own, then, gives = _functions()
    n = len(symbols)
    columns = -(-n // width)
    padded = np.full(columns * width, BREAK, np.uint8)
    padded[:n] = symbols
    scan = np.ascontiguousarray(own[padded].reshape(columns, width).T)
    for row in range(1, width):
        scan[row] = then[scan[row - 1], scan[row]]
    total, reach = scan[-1].copy(), 1
    while reach < columns:
        total[reach:] = then[total[:-reach], total[reach:]]
        reach *= 2
    start = np.full(columns, DONE, np.uint8)
    start[1:] = gives[total[:-1], DONE]
    after = gives[scan, start].T.ravel()
    return np.concatenate(([np.uint8(DONE)], after[: n - 1]))


def piece_starts(text: str, breaks: np.ndarray) -> np.ndarray:
    """The positions at which pieces start. ``breaks`` are positions of characters that part two texts."""
    points = code_points(text)
    symbols = kinds()[points]
    symbols[breaks] = BREAK
    blank = symbols == SPACE
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & (symbols[1:] != BREAK))
    symbols[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(points == ord("'"))
    after = text + "  "
    for q in quotes.tolist():
        if after[q + 1] in "stmd":
            symbols[q] = SHORT
        elif after[q + 1 : q + 3] in ("re", "ve", "ll"):
            symbols[q] = LONG
    goes_on = np.zeros((8, 9), bool)
    goes_on[tuple(zip(*GOES_ON, strict=True))] = True
    return np.flatnonzero(~goes_on[_states(symbols), symbols])


class Pieces(dict):
    """The packed token ids of pieces, merged when a piece is first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) > CACHED_PIECES:
            self.clear()
        data = piece.encode("utf-8", "replace")
        if len(data) > SHORT_PIECE:  # not kept, so that the cache stays small
            return array("I", self.merge_long(data)).tobytes()
        ids = self[piece] = array("I", self.merge(data)).tobytes()
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Join neighbouring parts, the pair of the lowest rank first and of equal ones the leftmost."""
        rank, never = self.ranks.get, len(self.ranks) + 256
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], never) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < never:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], never)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], never)
        return [self.ranks[part] for part in parts]

    def merge_long(self, data: bytes) -> list[int]:
        """The same with a heap of pairs, whose time hardly grows faster than the piece."""
        ranks = self.ranks
        end = list(range(1, len(data) + 1))  # of the part that starts here; 0 if none does
        before = list(range(-1, len(data)))
        heap = [(ranks[p], i, i + 2) for i in range(len(data) - 1) if (p := data[i : i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, j = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= j or end[middle] != j:
                continue  # one of the two parts has been joined with another since
            end[i], end[middle] = j, 0
            before[j] = i
            if j < len(data) and (p := data[i : end[j]]) in ranks:
                heapq.heappush(heap, (ranks[p], i, end[j]))
            if i and (p := data[before[i] : j]) in ranks:
                heapq.heappush(heap, (ranks[p], before[i], j))
        ids, i = [], 0
        while i < len(data):
            ids.append(ranks[data[i : end[i]]])
            i = end[i]
        return ids


def parts(text: str, limit: int = RUN_CHARS) -> Iterator[str]:
    """A long text in parts of about ``limit`` characters; white space after a word starts a piece wherever it stands."""
    start = 0
    while cut := BETWEEN_WORDS.search(text, start + limit):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(texts: Sequence[str | None], pieces: Pieces) -> Iterator[bytes]:
    """The packed token ids of each text."""
    for run in runs(texts):
        if len(run[0]) > RUN_CHARS:
            yield b"".join(ids for part in parts(run[0]) for ids in _encode_run([part], pieces))
        else:
            yield from _encode_run(run, pieces)


def _encode_run(run: list[str], pieces: Pieces) -> Iterator[bytes]:
    if run:
        text, breaks = joined(run)
        starts = piece_starts(text, breaks)
        cuts = np.searchsorted(starts, breaks).tolist()
        starts = starts.tolist()
        first = 0
        for cut in cuts:
            yield b"".join([pieces[text[a:b]] for a, b in pairwise(starts[first : cut + 1])])
            first = cut + 1


class Vocabulary:
    """The bytes of all tokens in one array."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values(), default=-1) + 1
        self.length = np.zeros(size, np.int64)
        for token, i in ranks.items():
            self.length[i] = len(token)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.length[ids]).astype("<u4")

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of the tokens, each put where its offset says."""
        whole = []
        for low in range(0, len(ids), DECODED_AT_ONCE):
            own = ids[low : low + DECODED_AT_ONCE]
            length, begin = self.length[own], int(ends[low - 1]) if low else 0
            shift = np.repeat(self.start[own] - (ends[low : low + DECODED_AT_ONCE].astype(np.int64) - begin - length), length)
            whole.append(self.data[shift + np.arange(len(shift))].tobytes())
        return b"".join(whole)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class TokenCodec:
    """Column functions that encode and decode by one vocabulary.

    The vocabulary (a few MB, whatever the corpus) is read where the job is
    submitted and broadcast.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        bound_batches(spark)
        self.shared = spark.sparkContext.broadcast(ranks)

    def encode(self, text: Column | str) -> Column:
        """A struct of ``token_ids`` and ``token_ends``. Null and empty texts have no tokens (empty binaries).

        Every text is decoded again; one that does not come back whole stops the job.
        """
        shared = self.shared

        @F.pandas_udf(ENCODED)
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pieces, vocabulary = Pieces(shared.value), Vocabulary(shared.value)
            for texts in batches:
                both = []
                for text, packed in zip(texts, encode(texts, pieces), strict=True):
                    ids = np.frombuffer(packed, "<u4")
                    ends = vocabulary.ends(ids)
                    if vocabulary.decode(ids, ends) != (text or "").encode("utf-8", "replace"):
                        raise ValueError("a text did not come back from its tokens")
                    both.append((packed, ends.tobytes()))
                yield pd.DataFrame(both, columns=["token_ids", "token_ends"])

        return encoded(text)

    def checksums(self, text: Column | str) -> Column:
        """A struct of the number of tokens and the SHA-256 of the packed ids and of the bytes that they decode to."""
        shared = self.shared

        @F.pandas_udf(CHECKSUMS)
        def summed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pieces, vocabulary = Pieces(shared.value), Vocabulary(shared.value)
            for texts in batches:
                rows = []
                for packed in encode(texts, pieces):
                    ids = np.frombuffer(packed, "<u4")
                    data = vocabulary.decode(ids, vocabulary.ends(ids))
                    rows.append((len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(data).hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return summed(text)

    def decode(self, token_ids: Column | str, token_ends: Column | str) -> Column:
        """The bytes that the tokens stand for; null for a null."""
        shared = self.shared

        @F.pandas_udf("binary")
        def decoded(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            vocabulary = Vocabulary(shared.value)
            for ids, ends in batches:
                yield pd.Series(
                    [
                        None if a is None or b is None else vocabulary.decode(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"))
                        for a, b in zip(ids, ends, strict=True)
                    ],
                    dtype=object,
                )

        return decoded(token_ids, token_ends)
