import random

import numpy as np
import pandas as pd

from feewise.llm.decontaminate import Items, benchmark_matches
from feewise.llm.neighbours import nearest_neighbours


def test_items_are_found_with_few_edits_and_nothing_else(spark, documents, prose):
    items = {i: prose(500 + i, 30) for i in range(20)}
    rnd = random.Random(0)

    def changed(text, edits):
        chars = list(text)
        for p in rnd.sample(range(len(chars)), edits):
            chars[p] = rnd.choice(["", "q", chars[p] + "z"])
        return "".join(chars)

    texts = [f"{prose(i)} {changed(items[i], 6)}\n{prose(i + 50)}" for i in range(20)]
    texts += [items[3].upper().replace(" ", "\n - "), f"{items[4]} {items[4]}", prose(77), None, "", items[5][: len(items[5]) // 2]]
    rows = [*items.items(), (3, items[3]), (90, None), (91, ""), (92, "a b"), (None, "x")]
    benchmark = spark.createDataFrame(rows, "item_id bigint, text string")
    found = benchmark_matches(documents(texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [*((i, i) for i in range(20)), (20, 3), (21, 4), (21, 4)]
    whole = [r for r in found if r["doc_id"] == 21]
    assert [texts[21][r["start"] : r["end"]] for r in sorted(whole, key=lambda r: r["start"])] == [items[4].rstrip(".")] * 2
    assert benchmark_matches(documents([]), benchmark).count() == 0
    assert benchmark_matches(documents(texts), benchmark.limit(0)).count() == 0


def test_an_item_never_lies_across_two_documents(spark, documents, prose):
    items = [prose(500 + i, 30) for i in range(12)]
    texts = [prose(99)]
    for i, item in enumerate(items):
        cut = len(item) // 2 if i % 2 else len(item) - 2
        texts += [f"{prose(i)} {item[:cut]}", f"{item[cut:]} {prose(i + 50)}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    expected = {(1 + 2 * i, i) for i in range(0, 12, 2)}
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_matches(documents(texts), benchmark).collect()} == expected
    assert {
        (number, item) for number, text in enumerate(texts) for item, *_ in next(Items(range(12), items).find([text]))
    } == expected


def test_neighbours_are_exact_in_score_and_nearly_complete(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 24))
    matrix[10:30] = matrix[5]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0]), (None, [1.0] * 24)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 5 or vec_id >= 9000")).toPandas()
    assert set(got["query_id"]) == set(range(5, 3000, 50))
    hits = 0
    for query, own in got.groupby("query_id"):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], distance[own["vec_id"]])
        best = pd.DataFrame({"d": distance, "i": range(3000)}).drop(index=query).sort_values(["d", "i"])["i"].head(10)
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 10 * got["query_id"].nunique()
    assert got[got["query_id"] == 5].sort_values("rank")["vec_id"].tolist() == list(range(10, 20))
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_few_vectors_are_all_found(spark):
    rng = np.random.default_rng(2)
    for size in (2, 8, 11, 15, 40):
        rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((size, 24)))]
        vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
        counts = nearest_neighbours(vectors, vectors).groupBy("query_id").count().collect()
        assert [r["count"] for r in counts] == [min(10, size - 1)] * size
