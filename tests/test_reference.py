"""Every job with reference SQL must return the rows DuckDB returns for it."""

import pytest

from compare import compare, duck
from panelwright.plans import jobs
from panelwright.plans.reference_sql import QUERY_SQL

BATCH = sorted(n for n in QUERY_SQL if hasattr(jobs, n))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference(spark, folder, name):
    rel = duck(folder).sql(QUERY_SQL[name])
    want_cols, want = rel.columns, rel.fetchall()
    df = getattr(jobs, name)(spark, folder)
    diff = compare([tuple(r) for r in df.collect()], df.columns, want, want_cols)
    assert diff is None, diff
