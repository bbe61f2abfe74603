"""Continuous load and running counts: stream equals batch, across restarts."""

from __future__ import annotations

import datetime
import gzip
import os

import pytest
from pyspark.sql import functions as F

from reviewhouse.plans import ingest as IG
from reviewhouse.plans import records as RC
from reviewhouse.plans import upsert as U
from reviewhouse.sources.tables import read_table
from reviewhouse.sources.warehouse import Warehouse
from reviewhouse.streaming import aggregates as AG
from reviewhouse.streaming import load as LD
from reviewhouse.streaming.upsert import write_current

BUSINESS = ["user_id", "parent_asin", "asin", "title", "text", "rating", "helpful_vote", "verified_purchase",
            "timestamp", "source_file", "line_seq"]


def _deliver(records, landing, name, files=2):
    records.repartition(files, "source_file").sortWithinPartitions("source_file", "line_no").write.parquet(
        os.path.join(landing, name)
    )


def _split(spark, folder):
    """Two deliveries of review_records, split by source file, together holding every row."""
    records = read_table(spark, folder, "review_records")
    names = sorted(r[0] for r in records.select("source_file").distinct().collect())
    first = set(names[: len(names) // 2])
    return records, records.where(F.col("source_file").isin(list(first))), records.where(
        ~F.col("source_file").isin(list(first))
    )


def test_stream_load_equals_batch_across_restart(spark, sf001, scratch_dir):
    records, first, second = _split(spark, sf001)
    landing = os.path.join(scratch_dir, "landing")
    root, ckpt = os.path.join(scratch_dir, "wh"), os.path.join(scratch_dir, "ckpt")

    _deliver(first, landing, "d1")
    LD.start_load(LD.record_stream(spark, os.path.join(landing, "*"), 1), root, ckpt, "stream_a", 100).awaitTermination()
    wh = Warehouse(spark, root, "stream_a")
    after_first = wh.reviews().count()

    LD.start_load(LD.record_stream(spark, os.path.join(landing, "*"), 1), root, ckpt, "stream_a", 100).awaitTermination()
    assert wh.reviews().count() == after_first

    _deliver(second, landing, "d2")
    LD.start_load(LD.record_stream(spark, os.path.join(landing, "*"), 1), root, ckpt, "stream_a", 100).awaitTermination()

    stored = wh.reviews()
    expected = RC.ingest_rows(records, 0, datetime.datetime(2000, 1, 1))
    assert stored.select(*BUSINESS).exceptAll(expected.select(*BUSINESS)).count() == 0
    assert expected.select(*BUSINESS).exceptAll(stored.select(*BUSINESS)).count() == 0
    load_ids = sorted(r[0] for r in stored.select("load_id").distinct().collect())
    assert load_ids[0] >= 100 and load_ids == list(range(load_ids[0], load_ids[0] + len(load_ids)))
    assert wh.images().count() == RC.extract_first_image(records).count()
    assert wh.rejects().count() == RC.quarantine_bad_records(records).count()


def test_replayed_micro_batch_replaces_its_rows(spark, sf001, scratch_dir):
    records = read_table(spark, sf001, "review_records")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), "stream_b")
    wh.create_tables()
    writer = LD.StreamLoad(wh.root, "stream_b", "records", 50, lines=False)
    writer(records, 0)
    writer(records, 0)
    assert wh.reviews().count() == RC.ingest_rows(records, 0, datetime.datetime(2000, 1, 1)).count()
    assert {r[0] for r in wh.reviews().select("load_id").distinct().collect()} == {50}


def test_stream_upsert_equals_batch_upsert(spark, sf001, scratch_dir):
    records = read_table(spark, sf001, "review_records")
    landing = os.path.join(scratch_dir, "landing")
    _deliver(records, landing, "d1", files=3)
    root, ckpt = os.path.join(scratch_dir, "wh"), os.path.join(scratch_dir, "ckpt")
    LD.start_load(LD.record_stream(spark, os.path.join(landing, "*"), 1), root, ckpt, "stream_c", 100).awaitTermination()
    stored = read_table(spark, sf001, "stored_reviews")
    stored_images = read_table(spark, sf001, "stored_images")
    reviews, images = write_current(stored, stored_images, Warehouse(spark, root, "stream_c"), os.path.join(scratch_dir, "current"))
    assessed = IG.assess_records(records)
    for streamed, batch in ((reviews, U.upsert_reviews(stored, assessed)), (images, U.upsert_images(stored_images, assessed))):
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("build,key", [(AG.rating_counts, "rating"), (AG.reject_counts, "reject_reason")])
def test_running_counts_survive_restart(spark, sf001, scratch_dir, build, key):
    records, first, second = _split(spark, sf001)
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _deliver(first, landing, "d1")
    AG.run_complete(build(LD.record_stream(spark, os.path.join(landing, "*"), 1)), out, ckpt).awaitTermination()
    _deliver(second, landing, "d2")
    AG.run_complete(build(LD.record_stream(spark, os.path.join(landing, "*"), 1)), out, ckpt).awaitTermination()
    got = {r[key]: r.records for r in AG.latest(spark, out).collect()}
    batch = {r[key]: r.records for r in build(records).collect()}
    assert got == batch and sum(got.values()) > 0


def test_monthly_volume_counts_late_rows_in_their_month(spark, sf001, scratch_dir):
    records = read_table(spark, sf001, "review_records")
    landing = os.path.join(scratch_dir, "landing")
    _deliver(records.orderBy(F.col("timestamp").desc()), landing, "d1", files=3)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    AG.run_complete(AG.monthly_volume(LD.record_stream(spark, os.path.join(landing, "*"), 1)), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in AG.latest(spark, out).collect())
    batch = sorted(tuple(r) for r in AG.monthly_volume(records).collect())
    assert len(got) == len(batch)
    for g, b in zip(got, batch):
        assert g[:3] == b[:3] and abs(g[3] - b[3]) < 1e-9


def test_landing_line_stream_loads_gzip_files(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(landing, "2023", "10"))
    # Made-up review lines for the test.
    good = ('{"user_id":"U1","asin":"B1","parent_asin":"P1","title":"t","text":"x","rating":5,'
            '"helpful_vote":"2","verified_purchase":"true","timestamp":1600000000000}')
    with gzip.open(os.path.join(landing, "2023", "10", "a.jsonl.gz"), "wt") as fh:
        fh.write(good + "\n\n" + '{"broken' + "\n" + good.replace("U1", "U2") + "\n")
    with open(os.path.join(landing, "skip.txt"), "w") as fh:
        fh.write(good + "\n")
    root, ckpt = os.path.join(scratch_dir, "wh"), os.path.join(scratch_dir, "ckpt")
    LD.start_load(LD.landing_line_stream(spark, landing), root, ckpt, "stream_d", 1).awaitTermination()
    wh = Warehouse(spark, root, "stream_d")
    assert sorted((r.source_file, r.line_seq, r.user_id) for r in wh.reviews().collect()) == [
        ("2023/10/a.jsonl.gz", 1, "U1"),
        ("2023/10/a.jsonl.gz", 4, "U2"),
    ]
    assert [(r.line_seq, r.reject_reason) for r in wh.rejects().collect()] == [(3, "malformed_json")]


def test_new_bytes_under_a_seen_path_are_not_read_again(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Made-up review lines for the test.
    line = ('{{"user_id":"{u}","asin":"B1","parent_asin":"P1","title":"t","text":"x","rating":5,'
            '"helpful_vote":"2","verified_purchase":"true","timestamp":1600000000000}}')
    with gzip.open(os.path.join(landing, "a.jsonl.gz"), "wt") as fh:
        fh.write(line.format(u="U1") + "\n")
    root, ckpt = os.path.join(scratch_dir, "wh"), os.path.join(scratch_dir, "ckpt")
    LD.start_load(LD.landing_line_stream(spark, landing), root, ckpt, "stream_e", 1).awaitTermination()
    with gzip.open(os.path.join(landing, "a.jsonl.gz"), "wt") as fh:
        fh.write(line.format(u="U2") + "\n")
    with gzip.open(os.path.join(landing, "b.jsonl.gz"), "wt") as fh:
        fh.write(line.format(u="U3") + "\n")
    LD.start_load(LD.landing_line_stream(spark, landing), root, ckpt, "stream_e", 1).awaitTermination()
    wh = Warehouse(spark, root, "stream_e")
    assert sorted((r.source_file, r.user_id) for r in wh.reviews().collect()) == [
        ("a.jsonl.gz", "U1"),
        ("b.jsonl.gz", "U3"),
    ]
    assert sorted(r[0] for r in wh.reviews().select("load_id").distinct().collect()) == [1, 2]
