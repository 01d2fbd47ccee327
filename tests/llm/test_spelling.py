import random
import re
from collections import Counter

import pytest

from feewise.llm import spelling
from feewise.llm.spelling import near_words, spelling_variants, word_counts

WORD = re.compile(r"[A-Za-zÀ-ÿ]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(texts):
    n = Counter(w for t in texts for w in WORD.findall((t or "").translate(SMALL)))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit_apart(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_a_comparison_of_all_words(spark, documents):
    rnd = random.Random(1)
    texts = [None, "", "short words only", "ÉCOLES écoles Écoles×x " * 3]
    # Made-up words with chains of ever rarer misspellings.
    for word in ["accommodation", "necessary", "calendar", "Straßen", "rhythms", "aaaaaaa", "bananas"]:
        for times in (400, 80, 16, 5, 5):
            texts.append(f"{word}, " * times)
            at = rnd.randrange(len(word))
            word = rnd.choice([word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "é" + word[at + 1 :]])
    got = {tuple(r) for r in spelling_variants(documents(texts)).collect()}
    assert got == brute_variants(texts)
    assert any(r[1] and r[1] != r[2] for r in got)
    assert spelling_variants(documents([None, ""])).count() == 0 == spelling_variants(documents([])).count()


@pytest.mark.parametrize("group", [2, 64])
def test_no_pair_is_lost_when_many_words_share_their_halves(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    rnd = random.Random(2)
    words = {"".join(rnd.choices("ab", k=rnd.randint(6, 9))) for _ in range(300)}
    words |= {f"common{x}{y}{z}ending" for x in "abcd" for y in "abcd" for z in "abcd"} | {"x" * 5000, "x" * 5001}
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    expected = {frozenset((a, b)) for a in words for b in words if abs(len(a) - len(b)) < 2 and a < b and one_edit_apart(a, b)}
    assert len(got) == len(expected) and {frozenset(r) for r in got} == expected


def test_counts_do_not_depend_on_how_many_words_are_held(documents, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = ["one longer sentence about nothing at all"] * 7
    assert {tuple(r) for r in word_counts(documents(texts)).collect()} == {("longer", 7), ("sentence", 7), ("nothing", 7)}
