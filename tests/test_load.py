"""The batch load into the warehouse, from parsed records and from raw lines."""

from __future__ import annotations

import datetime
import glob
import gzip
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewhouse import jobs
from reviewhouse.plans import ingest as IG
from reviewhouse.plans import records as RC
from reviewhouse.sources.tables import read_table
from reviewhouse.sources.warehouse import Warehouse

LOAD_TIME = datetime.datetime(2024, 2, 3, 4, 5, 6)

# Made-up review lines for the test: one good line per rule, one line for
# each way a line goes wrong, blank lines, and a repeated line.
IMG = {"small_image_url": "s1", "medium_image_url": "m1", "large_image_url": "l1", "attachment_type": "IMAGE"}
LINES = [
    json.dumps({"user_id": "U1", "asin": "B1", "parent_asin": "P1", "title": "t", "text": "a<br /><br />b",
                "rating": 5.0, "helpful_vote": 3, "verified_purchase": True, "timestamp": 1600000000138,
                "images": [IMG, {"small_image_url": "s2", "medium_image_url": "m2", "large_image_url": "l2",
                                 "attachment_type": "IMAGE"}]}),
    json.dumps({"user_id": "U2", "asin": "B1", "parent_asin": "P1", "title": "t", "text": "a<br /><br />b",
                "rating": 4.7, "helpful_vote": "", "verified_purchase": 0, "timestamp": 1600000001000,
                "images": []}),
    json.dumps({"user_id": "U1", "asin": "B1", "parent_asin": "P1", "title": "t", "text": "old", "rating": 1,
                "helpful_vote": 0, "verified_purchase": True, "timestamp": 1500000000000,
                "images": [{"small_image_url": "s3", "medium_image_url": "m3", "large_image_url": "l3",
                            "attachment_type": "IMAGE"}]}),
    '{"user_id":"U3","asin":"B1","parent_asin":"P1","title":"t","text":"x","rating":2.0,"helpful_vote":"NULL",'
    '"verified_purchase":true,"timestamp":1600000002900}',
    '{"timestamp":1600000002100,"asin":"B1","user_id":"U3","parent_asin":"P1","title":"t","text":"y",'
    '"rating":3.0,"helpful_vote":-2,"verified_purchase":"true","images":null,"extra":{"a":1}}',
    json.dumps({"user_id": "U4", "asin": "B2", "parent_asin": "P1", "title": "t", "text": None, "rating": 5.0,
                "helpful_vote": 0, "verified_purchase": True, "timestamp": 1600000003000, "images": [IMG]}),
    json.dumps({"user_id": "U5", "asin": "B2", "parent_asin": "P1", "title": "t", "text": "x", "rating": 5.0,
                "helpful_vote": 0, "verified_purchase": True, "timestamp": 1600000004000,
                "images": [{"small_image_url": "s5"}]}),
    '{"user_id":"U9", broken',
    "",
    "   \t",
    json.dumps({"user_id": "U6", "asin": "B2", "parent_asin": "P1", "title": None, "text": "z", "rating": 5,
                "helpful_vote": "1", "verified_purchase": "false", "timestamp": 1600000005000, "images": []},
               ensure_ascii=True),
    json.dumps({"user_id": "U6", "asin": "B2", "parent_asin": "P1", "title": None, "text": "z", "rating": 5,
                "helpful_vote": "1", "verified_purchase": "false", "timestamp": 1600000005000, "images": []},
               ensure_ascii=True),
    '{"user_id":"U7","asin":"B3","parent_asin":"P3","title":"t","text":"q","rating":"5","helpful_vote":1,'
    '"verified_purchase":true,"timestamp":1600000006000}',
    '{"user_id":"U8","asin":"B3","parent_asin":"P3","title":"t","text":"\\u00e9 caf\\u00e9","rating":3,'
    '"helpful_vote":"1e3","verified_purchase":"yes","timestamp":1600000007000}',
    "{'user_id':'U10','asin':'B4','parent_asin':'P4','title':'t','text':'q','rating':5,'helpful_vote':'1',"
    "'verified_purchase':'true','timestamp':1600000008000}",
    '{"user_id":"U11","asin":"B4","parent_asin":"P4","title":"t","text":"q","rating":NaN,"helpful_vote":"1",'
    '"verified_purchase":"true","timestamp":1600000009000}',
    '{"user_id":"U12","asin":"B4","parent_asin":"P4","title":"t","text":"q","rating":5,"helpful_vote":"1",'
    '"verified_purchase":"true","timestamp":1600000009000} {"user_id":"U13"}',
    '{"user_id":"U14","asin":"B4","parent_asin":"P4","title":"t","text":"a} {b","rating":5,"helpful_vote":"1",'
    '"verified_purchase":"true","timestamp":1600000009000,"extra":{"x":{"y":1}}}',
]


def _lines_df(spark, name="nested/a.jsonl.gz"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(LINES)],
                                 "source_file string, line_no bigint, line string")


def test_line_outcomes(spark):
    assessed = IG.assess_lines(_lines_df(spark))
    got = {r.line_no: r.reject_reason for r in IG.line_outcomes(assessed).collect()}
    assert got == {
        1: None, 2: None, 3: None, 4: None, 5: None,
        6: "null_text_with_image", 7: "incomplete_image", 8: "malformed_json",
        11: None, 12: None, 13: "malformed_json", 14: "bad_helpful_vote",
        15: "malformed_json", 16: "malformed_json", 17: "malformed_json", 18: None,
    }


def test_load_writes_tables_and_rerun_replaces(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="load_test_a", max_rows_per_file=2)
    assessed = IG.assess_lines(_lines_df(spark))
    first = IG.load_records(wh, assessed, 5, LOAD_TIME)
    assert (first.reviews_written, first.images_written, first.rejects_written) == (8, 2, 8)
    again = IG.load_records(wh, assessed, 5, LOAD_TIME)
    assert (again.reviews_written, again.images_written, again.rejects_written) == (8, 2, 8)
    assert wh.reviews().count() == 8 and wh.rejects().count() == 8

    current = {r.user_id: r for r in wh.current_reviews().collect()}
    assert current["U1"].text == "a\nb" and current["U1"].helpful_vote == 3
    assert current["U2"].text == "a<br /><br />b" and current["U2"].rating == 4
    assert current["U2"].helpful_vote is None and current["U2"].verified_purchase is False
    assert current["U3"].text == "y" and current["U3"].helpful_vote == -2
    assert current["U6"].title == ""
    assert current["U1"].ingest_ts == LOAD_TIME
    images = wh.current_images().collect()
    assert [(r.user_id, r.small_image_url) for r in images] == [("U1", "s3")]
    rejects = {r.line_seq: (r.reject_reason, r.record) for r in wh.rejects().collect()}
    assert rejects[8] == ("malformed_json", '{"user_id":"U9", broken')

    files = glob.glob(os.path.join(scratch_dir, "wh", "reviews", "load_id=5", "*.parquet"))
    for path in files:
        table = pq.read_table(path, columns=["asin", "user_id", "parent_asin"])
        assert table.num_rows <= 2
        keys = list(zip(*[table.column(c).to_pylist() for c in ["asin", "user_id", "parent_asin"]]))
        assert keys == sorted(keys)

    second = IG.load_records(wh, IG.assess_lines(_lines_df(spark, "other.jsonl.gz")), 6, LOAD_TIME)
    assert second.reviews_written == 8
    assert wh.reviews().count() == 16
    assert wh.current_reviews().count() == 5
    assert {r.load_id for r in wh.current_images().collect()} == {6}


def test_reattach_recovers_loads(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    wh = Warehouse(spark, root, database="load_test_b")
    IG.load_records(wh, IG.assess_lines(_lines_df(spark)), 1, LOAD_TIME)
    other = Warehouse(spark, root, database="load_test_c")
    other.create_tables()
    assert other.reviews().count() == 8


def test_file_counters(spark):
    lines = _lines_df(spark).unionByName(
        spark.createDataFrame([("blank.jsonl.gz", 1, "  ")], "source_file string, line_no bigint, line string")
    )
    stats = {r.source_file: r for r in IG.file_stats(IG.assess_lines(lines), 5, lines=lines).collect()}
    a = stats["nested/a.jsonl.gz"]
    assert (a.total_processed, a.total_inserted, a.batches_processed, a.images_processed, a.errors) == (8, 8, 2, 2, 8)
    b = stats["blank.jsonl.gz"]
    assert (b.total_processed, b.batches_processed, b.errors) == (0, 0, 0)


def test_empty_load_writes_nothing(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="load_test_d")
    empty = spark.createDataFrame([], "source_file string, line_no bigint, line string")
    result = IG.load_records(wh, IG.assess_lines(empty), 3, LOAD_TIME)
    assert (result.reviews_written, result.images_written, result.rejects_written) == (0, 0, 0)


def test_landing_listing_skips_other_files(spark, scratch_dir):
    from reviewhouse.plans.files import list_landing_files

    landing = os.path.join(scratch_dir, "landing")
    for rel in ["a/x.jsonl.gz", "y.jsonl.gz", "y.jsonl", "y.JSONL.GZ", "z.jsonl.gz.tmp", "_staging/q.jsonl.gz",
                ".hidden.jsonl.gz", "notes.txt"]:
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"data")
    got = sorted(r.path for r in list_landing_files(spark, landing).collect())
    assert got == ["a/x.jsonl.gz", "y.jsonl.gz"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_job_stores_every_accepted_record(spark, data_dir, scale, scratch_dir):
    folder = f"{data_dir}/{scale}"
    stored = jobs.ingest_reviews(spark, folder, warehouse_root=os.path.join(scratch_dir, "wh"), load_id=11,
                                 load_time=LOAD_TIME)
    expected = RC.ingest_rows(read_table(spark, folder, "review_records"), 11, LOAD_TIME)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_load_balances(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    recon = jobs.load_reconciliation(spark, folder).collect()
    assert recon and all(r.balanced for r in recon)
    lines = read_table(spark, folder, "feed_lines")
    outcomes = IG.line_outcomes(IG.assess_lines(lines))
    blank = lines.where(F.col("line").rlike(r"^[ \t\n\x0B\f\r]*$")).count()
    assert outcomes.count() + blank == lines.count()


def test_load_keeps_file_counters(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="load_test_e")
    result = IG.load_records(wh, IG.assess_lines(_lines_df(spark)), 4, LOAD_TIME, batch_size=5)
    rows = result.file_stats.collect()
    assert [(r.source_file, r.total_processed, r.batches_processed, r.images_processed, r.errors) for r in rows] == [
        ("nested/a.jsonl.gz", 8, 2, 2, 8)
    ]


def test_landing_listing_of_missing_and_empty_folders(spark, scratch_dir):
    from reviewhouse.plans.files import list_landing_files

    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    assert list_landing_files(spark, empty).count() == 0
    with pytest.raises(Exception):
        list_landing_files(spark, os.path.join(scratch_dir, "missing")).count()


def test_landing_listing_times_are_utc(spark, scratch_dir):
    from reviewhouse.plans.files import list_landing_files

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    path = os.path.join(landing, "a.jsonl.gz")
    with open(path, "wb") as fh:
        fh.write(b"x")
    os.utime(path, (1600000000, 1600000000))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for tz in ["UTC", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            got.append(list_landing_files(spark, landing).first().modified_at)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [datetime.datetime(2020, 9, 13, 12, 26, 40)] * 2
