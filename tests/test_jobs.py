"""Test every job against its reference SQL query on sample, edge-case and empty data."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelcart.plans.catalog import JOBS
from tests.support import CLUSTER_LIKE_CONFIG, assert_matches_sql, settings

SQL_STATEMENTS = {
    name: getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}

SORTED_JOBS = {
    "category_revenue",
    "customer_segments_exact",
    "gender_gap_movies",
    "orders_by_country",
    "orders_by_month",
    "segment_sizes",
    "seller_ranking",
    "top_sellers",
    "yearly_stats",
}


def verify_job(spark, name, data_dir):
    """Compare a job with its reference SQL. Jobs with no exact result are only smoke-tested here and have dedicated tests."""
    result_df = JOBS[name](spark, data_dir)
    if SQL_STATEMENTS[name] is None:
        result_df.collect()
    else:
        assert_matches_sql(
            result_df, data_dir, SQL_STATEMENTS[name], ordered=name in SORTED_JOBS
        )


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected test cases concurrently, since a single small job leaves most cores idle."""
    cluster_session = spark.newSession()
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (cluster_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in selected_tests
    ]

    def run_case(dataset, job_name):
        session, data_dir = inputs[dataset]
        verify_job(session, job_name, data_dir)

    with settings(cluster_session, CLUSTER_LIKE_CONFIG), ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job(checks, data, name):
    checks[data, name].result()
