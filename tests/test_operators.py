import random

from pyspark.sql import functions as F

from feewise.operators.graph import connected_components
from feewise.operators.rows import drop_last_rows, first_per_key, number_values, serial_ids


def test_first_per_key_is_deterministic_under_repartition(spark):
    rows = [(k % 7, random.Random(k).randint(0, 5), k) for k in range(500)]
    df = spark.createDataFrame(rows, "key int, v int, pos int")
    order = [F.col("v").desc(), F.col("pos")]
    a = first_per_key(df, ["key"], order).collect()
    b = first_per_key(df.repartition(13), ["key"], order).collect()
    assert sorted(a) == sorted(b)
    expected = {}
    for k, v, p in rows:
        best = expected.get(k)
        if best is None or (-v, p) < (-best[1], best[2]):
            expected[k] = (k, v, p)
    assert sorted(tuple(r) for r in a) == sorted(expected.values())


def test_drop_last_rows_is_per_document(spark):
    rows = [("a", i) for i in range(1, 21)] + [("b", i) for i in range(5, 15)]
    df = spark.createDataFrame(rows, "doc_id string, row_no int")
    kept = {tuple(r) for r in drop_last_rows(df, "doc_id", "row_no", 7).collect()}
    assert kept == {("a", i) for i in range(1, 14)} | {("b", i) for i in range(5, 8)}


def test_serial_ids_are_gap_free_and_unique(spark):
    rows = [(f"p{k % 11}", k) for k in range(300)]
    df = spark.createDataFrame(rows, "page string, pos int").repartition(5)
    ids = [r["id"] for r in serial_ids(df, "id").collect()]
    assert sorted(ids) == list(range(1, 301))


def test_number_values_orders_by_first_appearance(spark):
    df = spark.createDataFrame([("x", 3), ("y", 1), ("x", 0), (None, -1), ("z", 2)], "v string, pos int")
    got = {r["v"]: r["id"] for r in number_values(df, "v", [F.col("pos")], "id").collect()}
    assert got == {"x": 1, "y": 2, "z": 3}


def _brute_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for n, a in links:
        by_attr.setdefault(a, []).append(n)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comp.values() for n in c}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"s{i:03d}" for i in range(120)]
    links = [(rnd.choice(nodes), f"a{rnd.randint(0, 80)}") for _ in range(150)]
    # a chain that needs several rounds to settle
    links += [(f"s{i:03d}", f"chain{i}") for i in range(100, 119)] + [(f"s{i + 1:03d}", f"chain{i}") for i in range(100, 119)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "adm_no string")
    ldf = spark.createDataFrame(links, "adm_no string, attr string")
    got = {r["adm_no"]: r["component"] for r in connected_components(spark, ndf, ldf, "adm_no", "attr").collect()}
    assert got == _brute_components(nodes, links)


def test_a_chain_of_200_nodes_is_one_component(spark):
    nodes = spark.range(200).withColumnRenamed("id", "n")
    links = nodes.selectExpr("n", "n as a").union(nodes.filter("n > 0").selectExpr("n", "n - 1 as a"))
    got = connected_components(spark, nodes, links, "n", "a")
    assert [tuple(r) for r in got.groupBy("component").count().collect()] == [(0, 200)]
