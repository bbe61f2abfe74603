"""Every analysis over the current reviews equals its SQL twin in DuckDB."""

from __future__ import annotations

import pytest

from reviewhouse import jobs
from reviewhouse.plans import analytics as A
from reviewhouse.plans import audit as AU
from reviewhouse.plans import charts as C
from reviewhouse.plans import trends as TR
from tests.helpers import assert_matches_sql

CASES = [
    (jobs.dedup_reviews_latest, A.DEDUP_REVIEWS_LATEST_SQL, False),
    (jobs.dedup_images_last, A.DEDUP_IMAGES_LAST_SQL, False),
    (jobs.adhoc_sql, jobs.DEFAULT_ADHOC_SQL_TWIN, False),
    (jobs.total_reviews, A.TOTAL_REVIEWS_SQL, False),
    (jobs.unique_products, A.UNIQUE_PRODUCTS_SQL, False),
    (jobs.unique_users, A.UNIQUE_USERS_SQL, False),
    (jobs.date_range, A.DATE_RANGE_SQL, False),
    (jobs.basic_overview, A.BASIC_OVERVIEW_SQL, False),
    (jobs.rating_distribution, A.RATING_DISTRIBUTION_SQL, True),
    (jobs.verified_vs_unverified, A.VERIFIED_VS_UNVERIFIED_SQL, False),
    (jobs.product_popularity, A.PRODUCT_POPULARITY_SQL, True),
    (jobs.product_stats_all, A.PRODUCT_STATS_ALL_SQL, False),
    (jobs.temporal_trends, A.TEMPORAL_TRENDS_SQL, True),
    (jobs.user_behavior, A.USER_BEHAVIOR_SQL, True),
    (jobs.user_stats_all, A.USER_STATS_ALL_SQL, False),
    (jobs.parent_product_popularity, A.PARENT_PRODUCT_POPULARITY_SQL, True),
    (jobs.product_monthly_trends, A.PRODUCT_MONTHLY_TRENDS_SQL, False),
    (jobs.monthly_rating_distribution, A.MONTHLY_RATING_DISTRIBUTION_SQL, False),
    (jobs.top_products_by_month, A.TOP_PRODUCTS_BY_MONTH_SQL, False),
    (jobs.verified_rating_by_product, A.VERIFIED_RATING_BY_PRODUCT_SQL, False),
    (jobs.helpful_vote_distribution, A.HELPFUL_VOTE_DISTRIBUTION_SQL, False),
    (jobs.review_version_history, A.REVIEW_VERSION_HISTORY_SQL, False),
    (jobs.orphan_images, A.ORPHAN_IMAGES_SQL, False),
    (jobs.reviews_with_images, A.REVIEWS_WITH_IMAGES_SQL, False),
    (jobs.month_start_dates, C.MONTH_START_DATES_SQL, False),
    (jobs.monthly_series, C.MONTHLY_SERIES_SQL, True),
    (jobs.rating_bars, C.RATING_BARS_SQL, True),
    (jobs.user_verified_ratio, C.USER_VERIFIED_RATIO_SQL, False),
    (jobs.user_helpfulness_ratio, C.USER_HELPFULNESS_RATIO_SQL, False),
    (jobs.user_activity_points, C.USER_ACTIVITY_POINTS_SQL, False),
    (jobs.hist_reviews_per_user, C.HIST_REVIEWS_PER_USER_SQL, True),
    (jobs.hist_user_avg_rating, C.HIST_USER_AVG_RATING_SQL, True),
    (jobs.hist_verified_ratio, C.HIST_VERIFIED_RATIO_SQL, True),
    (jobs.top20_products, C.TOP20_PRODUCTS_SQL, True),
    (jobs.product_sample, C.PRODUCT_SAMPLE_SQL, False),
    (jobs.audit_store, AU.AUDIT_STORE_SQL, False),
    (jobs.rating_turning_points, TR.RATING_TURNING_POINTS_SQL, False),
    (jobs.load_summary, A.LOAD_SUMMARY_SQL, False),
    (jobs.monthly_verified_share, A.MONTHLY_VERIFIED_SHARE_SQL, False),
    (jobs.rating_revisions, A.RATING_REVISIONS_SQL, False),
    (jobs.product_rating_spread, A.PRODUCT_RATING_SPREAD_SQL, False),
    (jobs.reviewer_activity, A.REVIEWER_ACTIVITY_SQL, False),
    (jobs.image_share_by_month, A.IMAGE_SHARE_BY_MONTH_SQL, False),
    (jobs.parent_rating_trend, A.PARENT_RATING_TREND_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, scale, job, sql, ordered):
    folder = f"{data_dir}/{scale}"
    assert_matches_sql(job(spark, folder), folder, sql, ordered=ordered)
