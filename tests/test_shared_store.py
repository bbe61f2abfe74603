"""Batch loads, streams and withdrawals in one store: no load loses or repeats another's rows."""

from __future__ import annotations

import datetime
import gzip
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from reviewhouse import jobs
from reviewhouse.plans import ingest as IG
from reviewhouse.plans import withdraw as W
from reviewhouse.sources.tables import read_table
from reviewhouse.sources.warehouse import Warehouse
from reviewhouse.streaming import load as LD

T0 = datetime.datetime(2024, 3, 1, 12, 0, 0)

# Made-up review lines for the test.
LINE = ('{{"user_id":"{u}","asin":"B1","parent_asin":"P1","title":"t","text":"{t}","rating":{r},'
        '"helpful_vote":"1","verified_purchase":"true","timestamp":{ts}}}')


def _write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _line(user, text="x", rating=5, ts=1600000000000):
    return LINE.format(u=user, t=text, r=rating, ts=ts)


def test_batch_load_with_an_id_taken_before_a_stream_keeps_the_streamed_rows(spark, scratch_dir):
    landing, root, name = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "wh"), "shared_a"
    wh = Warehouse(spark, root, name)
    wh.create_tables()
    early = wh.next_load_id()
    _write(os.path.join(landing, "a.jsonl.gz"), _line("U1"))
    LD.start_load(LD.landing_line_stream(spark, landing), root, os.path.join(scratch_dir, "ck"), name).awaitTermination()
    _write(os.path.join(landing, "b.jsonl.gz"), _line("U2"))
    result = IG.load_folder(wh, landing, early, T0)
    assert {(r.user_id, r.load_id) for r in wh.reviews().collect()} == {("U1", 1), ("U2", 2)} and result.load_id == 2
    assert {(r.name, r.load_id) for r in wh.ledger().collect()} == {("a.jsonl.gz", 1), ("b.jsonl.gz", 2)}


def test_loads_at_the_same_time_get_ids_of_their_own(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), "shared_b")
    wh.create_tables()
    with ThreadPoolExecutor(4) as pool:
        ids = list(pool.map(lambda n: wh.reserve_load_id(f"load {n}"), range(8)))
    assert len(set(ids)) == 8


def test_loads_written_at_the_same_time_keep_all_rows(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), "shared_c")
    for n in range(4):
        _write(os.path.join(scratch_dir, f"l{n}", "a.jsonl.gz"), *(_line(f"U{n}-{i}") for i in range(50)))
    wh.create_tables()
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: IG.load_folder(wh, os.path.join(scratch_dir, f"l{n}"), None, T0), range(4)))
    assert wh.reviews().count() == 200 == wh.reviews().select("user_id").distinct().count()


def test_stream_skips_files_that_a_batch_load_has_recorded(spark, scratch_dir):
    landing, root, name = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "wh"), "shared_d"
    _write(os.path.join(landing, "a.jsonl.gz"), _line("U1"), _line("U2"))
    wh = Warehouse(spark, root, name)
    IG.load_folder(wh, landing, None, T0)
    _write(os.path.join(landing, "b.jsonl.gz"), _line("U3"), "", "{broken")
    ck = os.path.join(scratch_dir, "ck")
    LD.start_load(LD.landing_line_stream(spark, landing), root, ck, name).awaitTermination()
    assert sorted(r.user_id for r in wh.reviews().collect()) == ["U1", "U2", "U3"]
    assert [(r.name, r.total_processed, r.images_processed, r.errors) for r in LD.loaded_files(wh, ck).collect()] == [
        ("b.jsonl.gz", 1, 0, 1)
    ]
    assert [r.line_seq for r in wh.rejects().collect()] == [3]
    assert IG.load_folder(wh, landing, None, T0) is None


def test_stream_of_records_loads_pending_files_once(spark, sf001, scratch_dir):
    """Records of one file come in two micro-batches, and the stream is started again in between."""
    records, files = read_table(spark, sf001, "review_records"), read_table(spark, sf001, "feed_files")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), "shared_e")
    known = read_table(spark, sf001, "file_ledger").where("load_id % 2 = 0")
    wh.adopt_ledger(known)
    arrived, ck = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ck")
    for part in (0, 1):
        records.where(F.col("line_no") % 2 == part).coalesce(1).write.parquet(os.path.join(arrived, f"d{part}"))
        LD.start_load(LD.record_stream(spark, os.path.join(arrived, "*")), wh.root, ck, wh.database,
                      listing=lambda session: files).awaitTermination()
    pending = IG.pending_files(files, known).select(F.col("path").alias("source_file"))
    expected = IG.file_stats(IG.assess_records(records)).join(pending, "source_file", "left_semi")
    columns = ["total_processed", "images_processed", "errors"]
    got = {tuple(r) for r in LD.loaded_files(wh, ck).select("name", *columns).collect()}
    assert got == {tuple(r) for r in expected.select("source_file", *columns).collect()} and len(got) > 1
    assert wh.reviews().count() == sum(r[1] for r in got)
    top = known.agg(F.max("load_id")).first()[0]
    assert wh.reviews().agg(F.min("load_id")).first()[0] > top
    sent = files.join(records.select(F.col("source_file").alias("path")).distinct(), "path", "left_semi")
    assert IG.pending_files(sent, wh.ledger()).count() == 0


def test_first_load_wins_stores_each_new_key_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), "shared_f")
    image = ',"images":[{"small_image_url":"s","medium_image_url":"m","large_image_url":"%s","attachment_type":"IMAGE"}]}'
    _write(os.path.join(landing, "a.jsonl.gz"), _line("U1", "old"))
    IG.load_folder(wh, landing, None, T0)
    _write(os.path.join(landing, "b.jsonl.gz"), _line("U1", "newer", ts=1700000000000)[:-1] + image % "first",
           _line("U2", "one"), _line("U2", "two", ts=1700000000000)[:-1] + image % "second", _line("U2", "bad", r"9999"))
    result = IG.load_folder(wh, landing, None, T0, first_load_wins=True)
    assert {(r.user_id, r.text) for r in wh.reviews().collect()} == {("U1", "old"), ("U2", "one")}
    assert {(r.user_id, r.large_image_url) for r in wh.images().collect()} == {("U1", "first"), ("U2", "second")}
    assert (result.reviews_written, result.images_written, result.rejects_written) == (1, 2, 1)
    again = IG.load_records(wh, IG.assess_records(spark.createDataFrame(
        [("c", 1, "U2", "P1", "B1", "t", "three", 5.0, "1", "true", 1800000000000, None)], LD.POSITIONED_RECORD)), 9, T0,
        first_load_wins=True)
    assert (again.reviews_written, again.images_written) == (0, 0)


def test_withdrawn_file_stays_out_until_it_is_corrected(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), "shared_g")
    _write(os.path.join(landing, "good.jsonl.gz"), _line("U1", "good", 5))
    IG.load_folder(wh, landing, None, T0)
    bad = os.path.join(landing, "bad.jsonl.gz")
    _write(bad, _line("U1", "bad", 1, 1700000000000), _line("U2", "bad", 1, 1700000000000))
    IG.load_folder(wh, landing, None, T0)
    wh.compact("reviews")
    changes = {(r.user_id, r.outcome, r.withdrawn_rating, r.restored_rating) for r in W.withdraw(wh, "bad.jsonl.gz").collect()}
    assert changes == {("U1", "restored", 1, 5), ("U2", "removed", 1, None)}
    assert [(r.user_id, r.text) for r in wh.current_reviews().collect()] == [("U1", "good")]
    assert W.withdraw(wh, "bad.jsonl.gz").count() == 0
    assert IG.load_folder(wh, landing, None, T0) is None
    _write(bad, _line("U2", "corrected", 4))
    IG.load_folder(wh, landing, None, T0)
    assert {(r.user_id, r.text) for r in wh.current_reviews().collect()} == {("U1", "good"), ("U2", "corrected")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_quality_adds_up(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = jobs.source_quality(spark, folder).collect()
    lines = jobs.ingest_file_stats(spark, folder).agg(F.sum("total_processed"), F.sum("errors")).first()
    rejected = jobs.quarantine_bad_records(spark, folder).count() + lines[1]
    assert sum(r.records for r in rows) == read_table(spark, folder, "review_records").count() + sum(lines)
    assert sum(r.rejected for r in rows) == rejected
    late = jobs.late_reviews(spark, folder).count()
    assert sum(r.late for r in rows) >= late > 0 or scale == "odd"
    assert len({r.source for r in rows}) == len(rows)


def test_later_load_restates_no_month(spark, sf001):
    from reviewhouse.operators.dedup import latest_reviews
    from reviewhouse.plans import records as RC
    from reviewhouse.plans import trends as TR

    records = read_table(spark, sf001, "review_records")
    stored = read_table(spark, sf001, "stored_reviews")
    both = stored.unionByName(RC.ingest_rows(records, 10_000, T0)).checkpoint()
    again = TR.restated_months(TR.month_totals(latest_reviews(both)), both, IG.assess_records(records))
    assert again.count() == 0
