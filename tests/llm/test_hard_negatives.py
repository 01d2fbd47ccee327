import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feewise.llm import hard_negatives as operator
from feewise.llm.hard_negatives import CoverTree, Request, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, rank int"


def brute_negatives(rows):
    usable = [(i, x, label) for i, x, label in rows if None not in (i, x, label) and all(v is not None and math.isfinite(v) for v in x)]
    width = max(len(x) for _, x, _ in usable)
    rounded = {i: [math.floor(256 * float(np.float32(v))) for v in x] + [0] * (width - len(x)) for i, x, _ in usable}
    label = {i: own for i, _, own in usable}
    found = set()
    for a in rounded:
        if a % 10 == 0:
            ranked = sorted((-sum(x * y for x, y in zip(rounded[a], rounded[b], strict=True)), b) for b in rounded if b != a)
            for p, positive in [(-s, b) for s, b in ranked if label[b] == label[a]][:5]:
                fit = [(-s, b) for s, b in ranked if label[b] != label[a] and 30 * p <= -100 * s <= 90 * p][:10]
                found |= {(a, positive, rank, b, p, s) for rank, (s, b) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_a_search_of_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(operator, "BLOCK_ROWS", 100)
    monkeypatch.setattr(operator, "LEAF_ROWS", 8)
    monkeypatch.setattr(operator, "SAMPLE_ROWS", 64)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=8)).tolist(), int(i % 12 % 5)) for i in range(500)]
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(150)]  # copies under other ids
    rows += [(2000, None, 1), (2010, [1.0] * 7 + [math.nan], 1), (2020, [None] * 8, 1), (2030, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [(2040, [0.0] * 8, 1), (2050, [1.0, 2.0], 2), (2060, [], 2), (2070, [-3.0] * 8, 99), (2080, [math.inf] * 8, 0)]
    table = spark.createDataFrame([(i, x, label, 1.0, 1) for i, x, label in rows], SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_negatives(rows)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_a_search_leaves_most_of_a_clustered_tree_out(monkeypatch):
    rng = np.random.default_rng(4)
    rows = np.floor(256 * (np.repeat(rng.normal(size=(64, 16)), 64, 0) + 0.02 * rng.normal(size=(4096, 16))))
    tree = CoverTree(np.arange(4096), np.zeros(4096, int), rows, float((rows**2).sum(1).max()))
    compared = []
    exact = operator.exact_scores
    monkeypatch.setattr(operator, "exact_scores", lambda r, *rest: compared.append(len(r)) or exact(r, *rest))
    for i in range(0, 4096, 100):
        request = Request(i, 0, rows[i], np.array([-np.inf]), np.array([np.inf]), 5, True)
        scores = rows @ rows[i]
        best = sorted((-s, j) for j, s in enumerate(scores) if j != i)[:5]
        assert [(-s, j) for _, j, s in tree.search(request)] == best
    assert sum(compared) < 0.5 * 41 * 4096
