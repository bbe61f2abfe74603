"""The physical plans are the ones the design relies on."""

from __future__ import annotations

import contextlib
import io

from reviewhouse import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_current_reviews_limit_before_shuffle_and_pruned_scan(spark, sf001):
    plan = _plan(jobs.product_popularity(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "TakeOrderedAndProject" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("title" not in s and "text:" not in s for s in schemas)


def test_analyses_stay_in_the_jvm(spark, sf001):
    for job in [jobs.product_popularity, jobs.temporal_trends, jobs.user_behavior, jobs.rating_distribution,
                jobs.quarantine_bad_records, jobs.normalize_helpful_votes, jobs.review_version_history]:
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_distinct_estimates_skip_deduplication(spark, sf001):
    plan = _plan(jobs.approx_unique_users(spark, sf001))
    assert "Window" not in plan and "Exchange hashpartitioning(asin" not in plan


def test_key_check_filters_stored_rows_before_shuffle(spark, sf001):
    plan = _plan(jobs.existing_keys(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    for job in (jobs.existing_keys, jobs.insert_if_absent):
        assert job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().count("broadcast") == 1  # fingerprints, not keys


def test_counts_and_heavy_hitters_read_the_log_without_windows_or_python(spark, sf001):
    for job in (jobs.total_reviews, jobs.unique_products, jobs.unique_users):
        assert "Window" not in _plan(job(spark, sf001)), job.__name__
    assert "Python" not in _plan(jobs.approx_top_products(spark, sf001)) and "MapInPandas" not in _plan(jobs.approx_top_products(spark, sf001))
