"""Key checks and estimates, against exact answers computed another way."""

from __future__ import annotations

import pytest

from reviewhouse import jobs
from tests.helpers import duckdb_frame

SCALES = ["sf0.01", "odd"]

EXACT_KEYS_SQL = """
SELECT DISTINCT r.asin, r.user_id, r.parent_asin,
       EXISTS (SELECT 1 FROM stored_reviews s WHERE s.asin = r.asin AND s.user_id = r.user_id
               AND s.parent_asin = r.parent_asin) AS stored
FROM review_records r
WHERE r.asin IS NOT NULL AND r.user_id IS NOT NULL AND r.parent_asin IS NOT NULL"""


@pytest.mark.parametrize("scale", SCALES)
def test_maybe_stored_has_no_false_negatives(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r.asin, r.user_id, r.parent_asin): r.maybe_stored for r in jobs.approx_existing_keys(spark, folder).collect()}
    exact = duckdb_frame(folder, EXACT_KEYS_SQL)
    truth = {(a, u, p): bool(s) for a, u, p, s in exact.itertuples(index=False, name=None)}
    assert set(got) == set(truth)
    assert all(got[k] for k, stored in truth.items() if stored)
    absent = [k for k, stored in truth.items() if not stored]
    false_alarms = sum(1 for k in absent if got[k])
    assert false_alarms <= 0.01 * max(1, len(absent))


@pytest.mark.parametrize("scale", SCALES)
def test_existing_and_absent_split_incoming_keys(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    existing = {tuple(r) for r in jobs.existing_keys(spark, folder).collect()}
    exact = duckdb_frame(folder, EXACT_KEYS_SQL)
    stored = {(a, u, p) for a, u, p, s in exact.itertuples(index=False, name=None) if s}
    assert existing == stored


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimates_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    users = jobs.unique_users(spark, folder).first()[0]
    products = jobs.unique_products(spark, folder).first()[0]
    assert abs(jobs.approx_unique_users(spark, folder).first()[0] - users) <= 0.05 * users
    assert abs(jobs.approx_unique_products(spark, folder).first()[0] - products) <= 0.05 * products


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_estimates_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {(r.year, r.month): r for r in jobs.temporal_trends(spark, folder).collect()}
    est = {(r.year, r.month): r for r in jobs.approx_monthly_unique_users(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, e in est.items():
        assert e.review_count == exact[k].review_count
        assert abs(e.est_users - exact[k].unique_users) <= 0.05 * exact[k].unique_users
        assert abs(e.est_products - exact[k].unique_products) <= 0.05 * exact[k].unique_products


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    counts = {r.asin: r.review_count for r in jobs.product_stats_all(spark, folder).collect()}
    total = jobs.total_reviews(spark, folder).first()[0]
    all_counts = {
        r.asin: r.n
        for r in jobs.current_reviews(spark, folder).groupBy("asin").count().withColumnRenamed("count", "n").collect()
    }
    got = {r.asin: r.est_count for r in jobs.approx_top_products(spark, folder).collect()}
    for asin, n in all_counts.items():
        if n >= 0.01 * total:
            assert asin in got and abs(got[asin] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert asin not in got
    assert counts
