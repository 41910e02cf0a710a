"""Compare each query with its reference SQL on the sample, edge-case and empty datasets.

The edge-case dataset (``awkward_dir``) runs with broadcast joins disabled, so it gets the same plans
as large tables. No plan, for the result or for any write, may contain an unscalable operator.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.plans.catalog import QUERIES, expected_sql
from tests.support.compare import assert_matches_sql
from tests.support.plans import (
    recording_writes,
    run_and_capture_writes,
    find_unscalable_operators,
)
from tests.support.sessions import NO_BROADCAST, configured

SPARK_CONF_BY_DATASET = {"sample_dir": {}, "awkward_dir": NO_BROADCAST, "empty_dir": {}}


def check(spark, name: str, data_dir: str) -> None:
    result_df, written_dfs = run_and_capture_writes(
        lambda: QUERIES[name](spark, data_dir)
    )
    assert [
        op for df in [*written_dfs, result_df] for op in find_unscalable_operators(df)
    ] == []
    assert_matches_sql(result_df, expected_sql(QUERIES[name]), data_dir)


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def checks(request, spark):
    """Run the selected checks for one dataset concurrently, since each leaves most cores idle."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    )
    query_names = [case["name"] for case in cases if case["checks"] == request.param]
    data_dir = request.getfixturevalue(request.param)
    with configured(spark, SPARK_CONF_BY_DATASET[request.param]), recording_writes():
        pool = ThreadPoolExecutor(6, initializer=spark.builder.getOrCreate)
        yield {name: pool.submit(check, spark, name, data_dir) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if expected_sql(query)]
)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
