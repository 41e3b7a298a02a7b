"""Check that every query with an exact result returns the same rows as its equivalent DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snapshot_lake.queries.directory import QUERIES, get_equivalent_sql
from tests.support import assert_same_table, data_dir, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]


@pytest.fixture(scope="module")
def folders(awkward_dir):
    return {"awkward": awkward_dir, "sample": data_dir("sf0.01")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test case. Queries run concurrently as a small one leaves most cores idle."""

    def run_query(name, data):
        return QUERIES[name](spark, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_query_matches_its_sql(results, folders, name, data):
    expected = run_sql(folders[data], get_equivalent_sql(name))
    assert expected.num_rows > 0
    assert_same_table(results.pop((name, data)).result(), expected)


def test_only_approximate_and_ml_queries_lack_sql():
    assert set(QUERIES).difference(QUERIES_WITH_SQL) == {
        "approx_class_counts",
        "approx_weight_quantiles",
        "frequent_tickers",
        "predict_index_exits",
        "cluster_indices",
        "snapshot_anomalies",
    }
