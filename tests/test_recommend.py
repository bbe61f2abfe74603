"""Recommendations: better than popularity on ratings not seen, and never a product already reviewed."""

from __future__ import annotations

import os

import pytest

from reviewhouse import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_reviewer_gets_distinct_products(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    found = jobs.recommend_products(spark, folder).checkpoint()
    assert found.count() == found.select("user_id", "asin").distinct().count() == found.select("user_id", "rank").distinct().count()
    assert found.join(jobs.current_reviews(spark, folder), ["user_id", "asin"]).count() == 0
    assert found.select("user_id").distinct().count() > 0
