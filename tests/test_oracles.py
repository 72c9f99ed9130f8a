"""Every query with a SQL statement of its result returns the same rows as DuckDB."""

import os

import pytest

from quarry.plans import (
    classification,
    examples_reports,
    ratings_reports,
    recommendation,
    text_ingest,
)
from quarry.plans.oracles import oracle_queries
from quarry.streaming import jobs as streaming_jobs
from tests.compare import assert_same_rows

QUERIES = {}
for module in (ratings_reports, examples_reports, text_ingest, recommendation, classification,
               streaming_jobs):
    for name in oracle_queries():
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            QUERIES[name] = fn


def test_every_oracle_has_a_query():
    assert set(oracle_queries()) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_oracle(spark, data_root, scale, name, tmp_path):
    data_dir = os.path.join(data_root, scale)
    fn = QUERIES[name]
    kwargs = {"out_dir": str(tmp_path)} if "out_dir" in fn.__code__.co_varnames else {}
    df = fn(spark, data_dir, **kwargs)
    assert_same_rows(df, data_dir, oracle_queries()[name])
