"""The report command writes every analysis and records failures."""

from __future__ import annotations

import os

from reviewhouse import jobs
from reviewhouse.plans import report as RP


def test_every_analysis_written(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    manifest = {r.name: r for r in jobs.generate_report(spark, sf001, out_folder=out).collect()}
    assert set(manifest) == set(RP.ANALYSES)
    for name, row in manifest.items():
        assert row.status == "ok", name
        assert row.row_count == getattr(jobs, name)(spark, sf001).count(), name
        assert spark.read.parquet(os.path.join(out, name)).count() == row.row_count
    again = {r.name: r.row_count for r in jobs.generate_report(spark, sf001, out_folder=out).collect()}
    assert again == {n: r.row_count for n, r in manifest.items()}


def test_failure_is_recorded_and_dependents_skipped(spark, sf001, scratch_dir, monkeypatch):
    def broken(_):
        raise RuntimeError("made-up failure for the test")

    analyses = dict(RP.ANALYSES)
    analyses["user_behavior"] = (("current",), broken)
    monkeypatch.setattr(RP, "ANALYSES", analyses)
    manifest = {r.name: r for r in jobs.generate_report(spark, sf001, out_folder=os.path.join(scratch_dir, "r")).collect()}
    assert manifest["user_behavior"].status == "failed" and manifest["user_behavior"].row_count is None
    for name in ["user_verified_ratio", "user_helpfulness_ratio", "user_activity_points", "hist_reviews_per_user",
                 "hist_user_avg_rating", "hist_verified_ratio"]:
        assert manifest[name].status == "skipped", name
    assert manifest["product_popularity"].status == "ok"
    assert manifest["top20_products"].status == "ok"
