import re

from corpus_pipeline import drop_near_duplicates
from feewise.llm.line_dedup import drop_repeated_passages, lines, repeated_runs
from feewise.llm.near_duplicates import half_keys, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def edited(text, places):
    words = text.split(" ")
    for p in places:
        words[p] = f"other{p}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark, documents, prose):
    base = prose(1, 150)
    # Copies with one to four changes each, more than fit in one block of a bucket.
    copies = [edited(base, [(k * 7 + 31 * j) % 150 for j in range(k % 4 + 1)]) for k in range(300)]
    texts = [*copies, *[prose(s) for s in range(2, 40)], base, base, None, "", " \n", "two words", "two  words", prose(3)]
    got = {r["doc_id"]: r for r in near_duplicates(documents(texts)).collect()}
    expected = brute_components(texts)
    assert [got[i]["component_id"] for i in range(len(texts))] == expected
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(got[i]["kept"] == (expected[i] == i) for i in got)
    assert near_duplicates(documents([])).count() == 0


def test_a_corpus_keeps_one_of_documents_that_agree_by_80_hundredths(spark, documents, prose):
    base = prose(1, 200)
    near = edited(base, [30, 90, 150, 180])
    common = len(shingles(base) & shingles(near))
    assert 0.80 <= common / (2 * len(shingles(base)) - common) < 0.85
    kept = drop_near_duplicates(spark, documents([base, near, prose(2)]), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2]
    for percent in (80, 85):
        assert 1 - (1 - (1 - (percent / 100) ** 3) ** half_keys(percent)) ** 2 < 1 / 380


def test_later_passages_go_and_the_first_stays(spark, documents, prose):
    passage = prose(100, 60)
    texts = [
        prose(1), f"{prose(2)} {passage} {prose(3)}", f"{prose(4)} words before {passage} and after it {prose(5)}",
        f"{passage}\n{prose(6)}", None, "", prose(1), "Short line.\nShort line.", f"{passage} {passage}",
    ]
    docs = documents(texts)
    got = {r["doc_id"]: r["text"] for r in drop_repeated_passages(docs).collect()}
    assert drop_repeated_passages(docs).columns == docs.columns
    assert {i: got[i] for i in (0, 1, 4, 5, 7)} == {i: texts[i] for i in (0, 1, 4, 5, 7)}
    inner = " ".join(passage.split()[15:-15])
    assert not any(inner in got[i] for i in (2, 3, 8)) and got[6] == ""
    assert prose(4) in got[2] and prose(5) in got[2] and got[3] == prose(6)
    assert repeated_runs(documents([])).count() == 0


def without_repeats(documents, texts):
    return [r["text"] for r in drop_repeated_passages(documents(texts)).orderBy("doc_id").collect()]


def test_passages_of_short_lines_go(spark, documents, prose):
    passage = " ".join(f"{word[:9]}!!" for word in prose(100, 60).split())
    got = without_repeats(documents, [f"{prose(1)} {passage} {prose(2)}", f"{prose(3)} {passage} {prose(4)}"])
    assert got[1] == f"{prose(3)} {prose(4)}"


def test_common_lines_that_stand_first_elsewhere_hide_no_passage(spark, documents, prose):
    common = [f"This is the well known phrase number {i}." for i in range(8)]
    passage = " ".join(common)
    texts = [*[f"{prose(i)} {line} {prose(i + 20)}" for i, line in enumerate(common)], f"{prose(50)} {passage}", f"{prose(51)} {passage}"]
    got = without_repeats(documents, texts)
    assert got[:9] == texts[:9] and got[9].rstrip() == prose(51)


def test_passages_of_one_or_two_long_lines_go(spark, documents, prose):
    for size in (1, 2):
        passages = [" ".join(prose(200 + 9 * i + j, 16).replace(".", "")[: 160 // size] + "." for j in range(size)) for i in range(12)]
        texts = [f"{prose(300 + i)} {p} {prose(400 + i)}" for i, p in enumerate(passages)]
        texts += [f"{prose(500 + i)} {p} {prose(600 + i)}" for i, p in enumerate(passages)]
        got = without_repeats(documents, texts)
        assert got[:12] == texts[:12] and not any(word in text for p, text in zip(passages, got[12:], strict=True) for word in [p[:40], p[-40:]])


def test_passages_that_begin_and_end_inside_a_line_go_whole(spark, documents, prose):
    middle = "Here is a whole line of it, there is one more like that, and this is the last one."
    passage = f"the end of some long sentence that was pasted. {middle} Then the passage goes on for a while and stops"
    got = without_repeats(documents, [f"{prose(1)} Here {passage} inside it.", f"{prose(2)} There {passage} somewhere else. {prose(3)}"])
    assert got[1] == f"{prose(2)} There somewhere else. {prose(3)}"


def test_lines_make_up_the_text(spark, documents):
    texts = ["a, b.\n\nc", "no end", "...", "\n", "", " x ! y"]
    rows = documents(texts).select("text", lines("text").alias("lines")).collect()
    assert all("".join(r["lines"]) == r["text"] for r in rows)
