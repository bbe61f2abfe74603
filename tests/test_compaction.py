"""Compacted snapshots plus later loads give exactly the current rows of the whole log."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from reviewhouse.operators.dedup import last_images
from reviewhouse.plans import ingest as IG
from reviewhouse.sources.tables import read_table
from reviewhouse.sources.warehouse import Warehouse

T = datetime.datetime(2024, 1, 1)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_plus_later_loads_equals_full_resolution(spark, sf001, scratch_dir):
    records = read_table(spark, sf001, "review_records")
    names = sorted(r[0] for r in records.select("source_file").distinct().collect())
    half = names[: len(names) // 2]
    first_half = records.where(F.col("source_file").isin(half))
    second_half = records.where(~F.col("source_file").isin(half))

    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="compaction_a")
    IG.load_records(wh, IG.assess_records(records), 1, T)
    IG.load_records(wh, IG.assess_records(first_half), 2, T)
    assert wh.compact("reviews") is not None and wh.compact("review_images") is not None
    assert wh.compact("reviews") is None

    IG.load_records(wh, IG.assess_records(second_half), 3, T)
    _same(wh.current_reviews(), wh.current_reviews_from_log())
    _same(wh.current_images(), last_images(wh.images()))

    assert wh.compact("reviews") is not None
    _same(wh.current_reviews(), wh.current_reviews_from_log())
    assert wh.current_reviews().count() == wh.current_reviews_from_log().count()

    IG.load_records(wh, IG.assess_records(second_half.limit(0)), 2, T)
    wh.compact("reviews", from_log=True)
    _same(wh.current_reviews(), wh.current_reviews_from_log())


def test_reattached_warehouse_reads_its_snapshots(spark, sf001, scratch_dir):
    records = read_table(spark, sf001, "review_records")
    root = os.path.join(scratch_dir, "wh")
    wh = Warehouse(spark, root, database="compaction_b")
    IG.load_records(wh, IG.assess_records(records), 1, T)
    wh.compact("reviews")
    other = Warehouse(spark, root, database="compaction_c")
    other.create_tables()
    _same(other.current_reviews(), wh.current_reviews_from_log())
