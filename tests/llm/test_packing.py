import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feewise.llm import packing
from feewise.llm.bpe import read_ranks
from feewise.llm.packing import cost, pack_documents, place, rooms


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(folder):
    return read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def filled(pieces):
    """The pieces of each sequence by offset; fails on gaps."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    return [sum(n for _, n in own) for own in sequences.values()]


def test_every_id_is_packed_once_and_nothing_is_padded(documents, ranks, folder, prose, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 20_000)
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    texts = [prose(i, 10 + 37 * i % 900) for i in range(60)]
    texts += [None, "", " \n", "<|endoftext|>", "naïve 中文 😀　'll  x", "a" * 9000, prose(99, 12_000), texts[0]]
    got = [r.asDict() for r in pack_documents(documents(texts), ranks).collect()]
    own = defaultdict(list)
    for p in got:
        own[p["doc_id"]].append(p)
    for i, text in enumerate(texts):
        expected = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(own[i], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() == expected
        assert [p["start"] for p in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
        assert {p["doc_tokens"] for p in pieces} == {len(expected)}
    assert all(n == 2048 or n < 2048 and n & (n - 1) == 0 for n in filled(got))
    assert pack_documents(documents([]), ranks).count() == 0


def test_costs_differ_less_than_when_the_first_fit_is_taken():
    rnd = random.Random(5)
    sizes = [min(2048, int(rnd.lognormvariate(5, 1)) + 1) for _ in range(4000)]
    spent, pieces = defaultdict(float), defaultdict(int)
    for document, _, size, sequence, _ in place(sizes):
        spent[sequence] += cost(size)
        pieces[document] += 1
    full = [spent[i] for i, room in enumerate(rooms(sum(sizes))) if room == 2048]
    first_fit = []
    for size in sorted(sizes, reverse=True):
        own = next((own for own in first_fit if own[0] >= size), None)
        if own is None:
            first_fit.append(own := [2048, 0.0])
        own[0] -= size
        own[1] += cost(size)
    assert np.std(full) < 0.9 * np.std([c for _, c in first_fit[:-1]])
    assert sum(n == 1 for n in pieces.values()) > 0.9 * len(sizes)


def test_rooms_take_all_tokens():
    for tokens in (0, 1, 2047, 2048, 5000):
        assert sum(rooms(tokens)) == tokens
