"""Per-record cleaning steps, key checks, upserts and file queries equal their SQL twins."""

from __future__ import annotations

import datetime

import pytest

from reviewhouse import jobs
from reviewhouse.plans import files as FL
from reviewhouse.plans import records as RC
from reviewhouse.plans import texts as TX
from reviewhouse.plans import trends as TR
from reviewhouse.plans import upsert as U
from reviewhouse.plans import withdraw as W
from reviewhouse.sources.tables import read_table
from tests.helpers import assert_matches_sql

CASES = [
    (jobs.cast_rating, RC.CAST_RATING_SQL),
    (jobs.cast_verified_purchase, RC.CAST_VERIFIED_PURCHASE_SQL),
    (jobs.clean_review_text, RC.CLEAN_REVIEW_TEXT_SQL),
    (jobs.normalize_helpful_votes, RC.NORMALIZE_HELPFUL_VOTES_SQL),
    (jobs.epoch_to_timestamp, RC.EPOCH_TO_TIMESTAMP_SQL),
    (jobs.split_review, RC.SPLIT_REVIEW_SQL),
    (jobs.extract_first_image, RC.EXTRACT_FIRST_IMAGE_SQL),
    (jobs.quarantine_bad_records, RC.QUARANTINE_BAD_RECORDS_SQL),
    (jobs.existing_keys, RC.EXISTING_KEYS_SQL),
    (jobs.insert_if_absent, RC.INSERT_IF_ABSENT_SQL),
    (jobs.load_first_wins, RC.FIRST_WINS_SQL),
    (jobs.withdraw_file, W.WITHDRAWN_REVIEWS_SQL),
    (jobs.restated_months, TR.RESTATED_MONTHS_SQL),
    (jobs.reviewer_retention, TR.REVIEWER_RETENTION_SQL),
    (jobs.word_ratings, TX.WORD_RATINGS_SQL),
    (jobs.copied_reviews, TX.COPIED_REVIEWS_SQL),
    (jobs.late_reviews, RC.LATE_REVIEWS_SQL),
    (jobs.snapshot_changes, U.SNAPSHOT_CHANGES_SQL),
    (jobs.upsert_snapshot, U.UPSERT_SNAPSHOT_SQL),
    (jobs.upsert_images_snapshot, U.UPSERT_IMAGES_SNAPSHOT_SQL),
    (jobs.scan_folder, FL.SCAN_FOLDER_SQL),
    (jobs.duplicate_deliveries, FL.DUPLICATE_DELIVERIES_SQL),
    (jobs.pending_files, FL.PENDING_FILES_SQL),
    (jobs.rewritten_files, FL.REWRITTEN_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_rows_match_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    load_time = datetime.datetime(2024, 5, 6, 7, 8, 9)
    rows = RC.ingest_rows(read_table(spark, folder, "review_records"), 42, load_time)
    assert_matches_sql(rows, folder, RC.ingest_rows_sql(42, "2024-05-06 07:08:09"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_loaded_files_matches_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    at = datetime.datetime(2024, 1, 2, 3, 4, 5)
    got = jobs.record_loaded_files(spark, folder, load_id=99, recorded_at=at)
    assert_matches_sql(got, folder, FL.record_loaded_files_sql(99, "2024-01-02 03:04:05"))


def test_recording_twice_adds_nothing(spark, sf001):
    at = datetime.datetime(2024, 1, 2, 3, 4, 5)
    files = read_table(spark, sf001, "feed_files")
    once = FL.record_loaded_files(files, read_table(spark, sf001, "file_ledger"), 7, at)
    twice = FL.record_loaded_files(files, once, 7, at)
    assert twice.count() == once.count()
    assert FL.pending_files(files, once).count() == 0


def test_loading_twice_equals_loading_once(spark, sf001):
    from reviewhouse.plans import ingest as IG

    records = read_table(spark, sf001, "review_records")
    stored = read_table(spark, sf001, "stored_reviews")
    once = U.upsert_reviews(stored, IG.assess_records(records))
    twice = U.upsert_reviews(stored, IG.assess_records(records.unionByName(records)))
    business = [c for c in once.columns if c != "source_file"]
    assert once.select(*business).exceptAll(twice.select(*business)).count() == 0
    assert twice.select(*business).exceptAll(once.select(*business)).count() == 0
