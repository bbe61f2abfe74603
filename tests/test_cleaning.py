"""Column functions of the load, on small made-up rows with odd values."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from reviewhouse.functions import cleaning as fc
from reviewhouse.schemas import RAW_RECORD


def _one_column(spark, values, ddl, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_rating_truncates_and_bounds(spark):
    values = [4.7, 255.9, 256.0, -0.5, -1.0, None, float("nan"), 0.0, 5.0, 1e300, -1e300]
    got = _one_column(spark, values, "double", fc.rating_smallint)
    assert got == [4, 255, None, 0, None, None, None, 0, 5, None, None]


def test_verified_spellings(spark):
    values = ["true", "T", " yes ", "Y", "1", "false", "F", "no", "N", "0", " FALSE\t", "2", "maybe", "", None]
    got = _one_column(spark, values, "string", fc.verified_boolean)
    assert got == [True, True, True, True, True, False, False, False, False, False, False, None, None, None, None]


VOTES = [
    (None, None, True),
    ("", None, True),
    ("   ", None, True),
    ("\t", None, True),
    ("null", None, True),
    ("NULL", None, True),
    ("Null", None, True),
    (" null ", None, False),
    ("12abc", None, False),
    ("3.0", None, False),
    ("1e3", None, False),
    ("12345678901234567890", None, False),
    ("-5", -5, True),
    ("007", 7, True),
    ("0", 0, True),
    ("-", None, False),
    ("+5", None, False),
    ("9223372036854775807", 9223372036854775807, True),
    ("-9223372036854775808", -9223372036854775808, True),
    ("9223372036854775808", None, False),
]


def test_votes(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in VOTES], "helpful_vote string")
    rows = df.select(fc.vote_value().alias("v"), fc.vote_ok().alias("ok")).collect()
    assert [(r.v, r.ok) for r in rows] == [(v, ok) for _, v, ok in VOTES]


def test_epoch_to_timestamp_is_utc_whole_seconds(spark):
    values = [1600000000138, -1, -999, -1000, 4294967295999, 4294967296000, None, 0, 1600000000999]
    df = spark.createDataFrame([(v,) for v in values], "timestamp bigint")
    got = [r[0] for r in df.select(fc.epoch_ms_to_timestamp()).collect()]
    epoch = datetime.datetime(1970, 1, 1)
    assert got == [
        datetime.datetime(2020, 9, 13, 12, 26, 40),
        epoch,
        epoch,
        None,
        epoch + datetime.timedelta(seconds=4294967295),
        None,
        None,
        epoch,
        datetime.datetime(2020, 9, 13, 12, 26, 40),
    ]


def test_epoch_result_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1600000000138,)], "timestamp bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for tz in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            out.append(df.select(fc.epoch_ms_to_timestamp()).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(set(out)) == 1


def _record(**kw):
    base = dict(
        user_id="U1", parent_asin="P1", asin="B1", title="t", text="x", rating=5.0, helpful_vote="1",
        verified_purchase="true", timestamp=1600000000000, images=None,
    )
    base.update(kw)
    return tuple(base[f.name] for f in RAW_RECORD.fields)


IMG = ("s", "m", "l", "IMAGE")


def test_clean_text_only_with_image(spark):
    rows = [
        _record(text="a<br /><br />b", images=[IMG]),
        _record(text="<br /><br /><br /><br /><br /><br /><br /><br />", images=[IMG]),
        _record(text="a<br />b", images=[IMG]),
        _record(text="<br /><br /><br />", images=[IMG]),
        _record(text="a<br /><br />b", images=[]),
        _record(text="a<br /><br />b", images=None),
        _record(text=None, images=None),
        _record(text=None, images=[IMG]),
        _record(text="  Ünïcode 好 😀  ", images=[IMG]),
    ]
    df = spark.createDataFrame(rows, RAW_RECORD)
    got = [r[0] for r in df.select(fc.clean_text()).collect()]
    assert got == [
        "a\nb",
        "\n\n\n\n",
        "a<br />b",
        "\n<br />",
        "a<br /><br />b",
        "a<br /><br />b",
        "",
        None,
        "  Ünïcode 好 😀  ",
    ]


REASON_CASES = [
    (dict(), None),
    (dict(images=[IMG], text=None), "null_text_with_image"),
    (dict(images=[("s", None, "l", "IMAGE")]), "incomplete_image"),
    (dict(images=[None]), "incomplete_image"),
    (dict(images=[IMG, ("s", None, None, None)]), None),
    (dict(images=[("s", None, "l", "IMAGE")], text=None), "null_text_with_image"),
    (dict(asin=None), "missing_key"),
    (dict(user_id=None, rating=None), "missing_key"),
    (dict(asin="", user_id=" ", parent_asin="p "), None),
    (dict(rating=None), "bad_rating"),
    (dict(rating=300.0), "bad_rating"),
    (dict(rating=0.0), None),
    (dict(verified_purchase="2"), "bad_verified"),
    (dict(verified_purchase=None, helpful_vote="x"), "bad_verified"),
    (dict(helpful_vote="3.0"), "bad_helpful_vote"),
    (dict(helpful_vote=" null "), "bad_helpful_vote"),
    (dict(helpful_vote="NULL"), None),
    (dict(timestamp=None), "bad_timestamp"),
    (dict(timestamp=-5000), "bad_timestamp"),
    (dict(timestamp=1600000000), None),
    (dict(title=None), None),
    (dict(text=None), None),
]


def test_reject_reason_first_match_wins(spark):
    df = spark.createDataFrame([_record(**kw) for kw, _ in REASON_CASES], RAW_RECORD)
    got = [r[0] for r in df.select(fc.reject_reason()).collect()]
    assert got == [reason for _, reason in REASON_CASES]


def test_image_flags(spark):
    rows = [_record(images=None), _record(images=[]), _record(images=[IMG]), _record(images=[IMG] * 6)]
    df = spark.createDataFrame(rows, RAW_RECORD)
    got = [(r[0], r[1]) for r in df.select(fc.has_image(), fc.image_count()).collect()]
    assert got == [(False, 0), (False, 0), (True, 1), (True, 6)]


@pytest.mark.parametrize("value", [math.inf, -math.inf])
def test_rating_infinities_are_rejected(spark, value):
    assert _one_column(spark, [value], "double", fc.rating_smallint) == [None]
