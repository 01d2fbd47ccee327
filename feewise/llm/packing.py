"""Packing of documents into training sequences of like cost.

A sequence takes a fixed number of tokens, but its cost in training is not
fixed: it grows with the tokens and, through attention within each document,
with the square of every piece.  So documents are placed from the longest
down, each in the sequence that has cost least so far and still has room for
it.  A document that fits nowhere whole is cut where the roomiest sequence is
full, and its rest is placed in turn.

No sequence is padded.  Documents are packed in groups of a bounded number of
tokens, and the sequences of a group have just the room that its tokens need:
full ones, and a few shorter ones of lengths that are powers of two.  A group
is a run of the rows of one partition, so texts are read once and nothing is
shuffled.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feewise.llm.text_arrays import bound_batches

LENGTH = 2048
HIDDEN = 1024
GROUP_TOKENS = 1 << 20
END = 1
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


def cost(tokens: int, hidden: int = HIDDEN) -> float:
    """The work for a piece, in that of one token without attention, in a model of this width."""
    return tokens + tokens * tokens / (6 * hidden)


def rooms(tokens: int, length: int = LENGTH) -> list[int]:
    """The lengths of the sequences that take exactly so many tokens: full ones, then powers of two."""
    full, rest = divmod(tokens, length)
    return [length] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def place(sizes: list[int], length: int = LENGTH, hidden: int = HIDDEN) -> list[Piece]:
    """Places for all tokens of documents of the given sizes."""
    room = np.array(rooms(sum(sizes), length), np.int64)
    filled, spent = np.zeros_like(room), np.zeros(len(room))
    pieces = []
    todo = [(-size, document, 0) for document, size in enumerate(sizes) if size]
    heapq.heapify(todo)
    while todo:
        size, document, start = heapq.heappop(todo)
        size = -size
        at = int(np.where(room >= size, spent, np.inf).argmin())
        if room[at] < size:
            at = int(room.argmax())
            rest, size = size - int(room[at]), int(room[at])
            heapq.heappush(todo, (-rest, document, start + size))
        pieces.append((document, start, size, at, int(filled[at])))
        room[at] -= size
        filled[at] += size
        spent[at] += cost(size, hidden)
    return pieces


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], length: int = LENGTH, hidden: int = HIDDEN) -> DataFrame:
    """All token ids of ``docs``, in pieces with their place in a sequence.

    ``ranks`` is the byte-level BPE vocabulary (a few MB, broadcast); each
    text is followed by the id ``END``, so a null or empty one has that id
    only.  A row is a piece: ``length`` ids from ``start`` on of the
    document's ``doc_tokens``, as little-endian unsigned 32-bit integers in
    ``ids``, which stand at ``offset`` in the sequence ``sequence_id``.  The
    pieces of a sequence leave no gap.  Rows with the same id are packed as
    documents of their own.  Store the result before it is used twice:
    sequences follow the order of the rows that each partition is read in.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        sequence = TaskContext.get().partitionId() << 33
        group: list[tuple[int, bytes]] = []
        held = 0

        def finished() -> pd.DataFrame:
            nonlocal sequence
            sizes = [len(ids) // 4 for _, ids in group]
            rows = [
                (group[d][0], start, size, group[d][1][4 * start : 4 * (start + size)], sizes[d], sequence + own, offset)
                for d, start, size, own, offset in place(sizes, length, hidden)
            ]
            sequence += len(rooms(sum(sizes), length))
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = array("I", coder.encode_ordinary(text or ""))
                ids.append(END)
                group.append((doc_id, ids.tobytes()))
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield finished()
                    group, held = [], 0
        if group:
            yield finished()

    return docs.select("doc_id", "text").mapInPandas(packed, PIECES)
