"""Analyses on a ten-row table whose answers are worked out by hand.

B1 has five reviews and B2 four, U1 three and U2 two, so the minimum-review
cut-offs of the product and reviewer reports fall exactly on the boundary.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from reviewhouse.operators.dedup import latest_reviews
from reviewhouse.plans import analytics as A
from reviewhouse.plans import charts as C

ROWS = [
    ("U1", "B1", "P1", 5, 4, True, "2020-01-31 23:59:59"),
    ("U2", "B1", "P1", 4, -1, True, "2020-02-01 00:00:00"),
    ("U3", "B1", "P1", 3, None, False, "2020-02-10 00:00:00"),
    ("U4", "B1", "P1", 5, 0, True, "2020-02-11 00:00:00"),
    ("U5", "B1", "P1", 1, 2, False, "2021-01-01 00:00:00"),
    ("U1", "B2", "P1", 2, -3, False, "2020-01-05 00:00:00"),
    ("U1", "B2", "P2", 5, 6, True, "2021-01-02 00:00:00"),
    ("U2", "B2", "P1", 5, None, True, "2020-02-20 00:00:00"),
    ("U6", "B2", "P1", 4, 0, True, "2021-01-03 00:00:00"),
    ("U6", "B3", "P3", 5, 1, True, "2021-01-04 00:00:00"),
]


@pytest.fixture()
def current(spark):
    df = spark.createDataFrame(
        [(u, a, p, r, v, vp, ts, i) for i, (u, a, p, r, v, vp, ts) in enumerate(ROWS)],
        "user_id string, asin string, parent_asin string, rating smallint, helpful_vote bigint, "
        "verified_purchase boolean, ts string, line_seq bigint",
    )
    stored = df.select(
        "*",
        F.col("ts").cast("timestamp_ntz").alias("timestamp"),
        F.lit(1).cast("bigint").alias("load_id"),
        F.lit("f").alias("source_file"),
    ).drop("ts")
    return latest_reviews(stored)


def _t(s):
    return datetime.datetime.fromisoformat(s)


def test_counts_and_range(current):
    assert A.total_reviews(current).first()[0] == 10
    assert A.unique_products(current).first()[0] == 3
    assert A.unique_users(current).first()[0] == 6
    assert tuple(A.date_range(current).first()) == (_t("2020-01-05 00:00:00"), _t("2021-01-04 00:00:00"))


def test_rating_distribution_sums_to_100(current):
    rows = [tuple(r) for r in A.rating_distribution(current).collect()]
    assert rows == [(1, 1, 10.0), (2, 1, 10.0), (3, 1, 10.0), (4, 2, 20.0), (5, 5, 50.0)]
    assert sum(r[2] for r in rows) == pytest.approx(100.0)


def test_verified(current):
    got = {r.verified_purchase: (r["count"], r.avg_rating) for r in A.verified_vs_unverified(current).collect()}
    assert got[False] == (3, 2.0)
    assert got[True][0] == 7 and got[True][1] == pytest.approx(33 / 7)


def test_product_popularity_boundary(current):
    assert [tuple(r) for r in A.product_popularity(current).collect()] == [("B1", 5, 3.6, 1, 5, 6, -1, 5)]


def test_temporal_trends(current):
    got = [tuple(r) for r in A.temporal_trends(current).collect()]
    assert got == [(2020, 1, 2, 3.5, 2, 1), (2020, 2, 4, 4.25, 2, 3), (2021, 1, 4, 3.75, 3, 3)]


def test_user_behavior_boundary(current):
    assert [tuple(r) for r in A.user_behavior(current).collect()] == [("U1", 3, 4.0, 2, 5, 2, 10, -3, 2)]


def test_ratios(current):
    ratio = C.user_verified_ratio(current).first()
    assert ratio.verified_ratio == pytest.approx(2 / 3)
    assert C.user_helpfulness_ratio(current).first().helpfulness_ratio == 10.0


def test_single_value_histogram_widens(current):
    rows = C.hist_user_avg_rating(current).collect()
    assert rows[0].bin_lo == 3.5 and rows[-1].bin_hi == 4.5
    assert [r.bin for r in rows if r["count"]] == [10] and sum(r["count"] for r in rows) == 1


def test_monthly_shares_sum_to_100(current):
    rows = A.monthly_rating_distribution(current).collect()
    months = {}
    for r in rows:
        months[(r.year, r.month)] = months.get((r.year, r.month), 0) + r.percentage
    assert all(v == pytest.approx(100.0) for v in months.values())


def test_overview_bundle(current):
    parts = A.overview_bundle(current)
    assert parts["total_reviews"].first()[0] == 10
    assert set(parts) == {"total_reviews", "unique_products", "unique_users", "date_range",
                          "rating_distribution", "verified_vs_unverified"}
    partial = A.overview_bundle(current.drop("rating"))
    assert partial["rating_distribution"] is None and partial["verified_vs_unverified"] is None
    assert partial["unique_users"].first()[0] == 6
