import tempfile

import pytest

from feewise.operators.quality import ValidationError, assert_unique, assert_unique_days
from feewise.sources.store import TableStore


def test_replace_keeps_previous_version_and_rejects_invalid(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert store.replace("t", first, validate=lambda d: assert_unique(d, ["k"], "t")) == 2
    v1 = store.current_version("t")
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(ValidationError):
        store.replace("t", dup, validate=lambda d: assert_unique(d, ["k"], "t"))
    assert store.current_version("t") == v1
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    store.replace("t", second)
    assert [r["k"] for r in store.read("t").collect()] == [3]
    assert len(store.versions("t")) == 2 and store.versions("t")[0] == v1


def test_unfinished_version_is_not_current(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    store = TableStore(spark, root)
    store.replace("t", spark.createDataFrame([(1,)], "k int"))
    v1 = store.current_version("t")
    # a version folder without the commit marker, as left by a stopped job
    spark.createDataFrame([(9,)], "k int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/t/v=99999999T999999999999-stopped"
    )
    import os

    marker = f"{root}/t/v=99999999T999999999999-stopped/_SUCCESS"
    if os.path.exists(marker):
        os.remove(marker)
    assert store.current_version("t") == v1


def test_a_repeated_day_is_found_without_shuffling_every_day(spark):
    days = "select id, date_add(date'1969-06-01', d) day from (select explode(sequence(0, 400)) d), values ('1'), ('2'), (null) t(id)"
    table = spark.sql(days)
    assert_unique_days(table, "id", "day")
    for extra in ("'2', date'1969-06-01'", "'1', date'1970-01-01'", "null, date'1970-02-03'"):
        with pytest.raises(ValidationError, match="not unique"):
            assert_unique_days(table.union(spark.sql(f"select {extra}")), "id", "day")
    nulls = spark.sql("select '1' id, cast(null as date) day")
    assert_unique_days(table.union(nulls), "id", "day")
    with pytest.raises(ValidationError, match="not unique"):
        assert_unique_days(table.union(nulls).union(nulls), "id", "day")
