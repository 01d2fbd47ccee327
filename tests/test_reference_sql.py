"""Every query with reference SQL gives the same rows on Spark as on DuckDB,
on the regular sample and on the sample with nulls, repeats and repeated keys."""

import os

import pytest

from feewise import jobs
from feewise.oracles import ORACLE_SQL
from oracle_compare import compare

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    ok, msg = compare(getattr(jobs, name)(spark, base), ORACLE_SQL[name], base)
    assert ok, msg
