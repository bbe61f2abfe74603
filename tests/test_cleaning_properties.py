"""Cleaning rules against plain Python versions on random inputs.

Each example is a whole list of values checked in one Spark job, so a few
examples cover thousands of values.
"""

from __future__ import annotations

import datetime
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewhouse.functions import cleaning as fc

WS = " \t\n\x0b\f\r"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

vote_text = st.one_of(
    st.none(),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.sampled_from(["", " ", "\t", "null", "NULL", "nUlL", " null ", "3.0", "1e3", "12abc", "-", "+4", "007", "-0"]),
    st.text(alphabet="0123456789-+ .eanulNUL\t", max_size=8),
)


def py_vote(v):
    if v is None or v.strip(WS) == "" or v.lower() == "null":
        return None, True
    if re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63:
        return int(v), True
    return None, False


@SETTINGS
@given(st.lists(vote_text, min_size=1, max_size=400))
def test_votes_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "helpful_vote string")
    got = [(r[0], r[1]) for r in df.select(fc.vote_value(), fc.vote_ok()).collect()]
    assert got == [py_vote(v) for v in values]


flag_text = st.one_of(
    st.none(),
    st.builds(
        lambda pad1, word, pad2: pad1 + word + pad2,
        st.text(alphabet=WS, max_size=2),
        st.sampled_from(["true", "TRUE", "t", "Yes", "y", "1", "false", "F", "no", "N", "0", "2", "yes!", "", "tru"]),
        st.text(alphabet=WS, max_size=2),
    ),
)


def py_flag(v):
    if v is None:
        return None
    w = v.strip(WS).lower()
    if w in {"true", "t", "yes", "y", "1"}:
        return True
    if w in {"false", "f", "no", "n", "0"}:
        return False
    return None


@SETTINGS
@given(st.lists(flag_text, min_size=1, max_size=400))
def test_flags_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "verified_purchase string")
    assert [r[0] for r in df.select(fc.verified_boolean()).collect()] == [py_flag(v) for v in values]


ratings = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64),
                    st.floats(min_value=-2, max_value=258))


def py_rating(r):
    if r is None or math.isnan(r) or math.isinf(r):
        return None
    t = math.trunc(r)
    return t if 0 <= t <= 255 else None


@SETTINGS
@given(st.lists(ratings, min_size=1, max_size=400))
def test_ratings_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    assert [r[0] for r in df.select(fc.rating_smallint()).collect()] == [py_rating(v) for v in values]


epochs = st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62),
                   st.integers(min_value=-5000, max_value=4294967296 * 1000 + 5000))


def py_time(ms):
    if ms is None:
        return None
    s = abs(ms) // 1000 * (1 if ms >= 0 else -1)
    if not 0 <= s <= 4294967295:
        return None
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=s)


@SETTINGS
@given(st.lists(epochs, min_size=1, max_size=400))
def test_review_times_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "timestamp bigint")
    assert [r[0] for r in df.select(fc.epoch_ms_to_timestamp()).collect()] == [py_time(v) for v in values]


pieces = st.sampled_from(["<br />", "<br /><br />", "a", "\n", " ", "é", "<", "br", "/>"])
texts = st.lists(st.one_of(st.none(), st.lists(pieces, max_size=12).map("".join)), min_size=1, max_size=200)


@SETTINGS
@given(texts, st.lists(st.booleans(), min_size=200, max_size=200))
def test_text_cleaning_matches_python(spark, values, flags):
    rows = [(v, f) for v, f in zip(values, flags)]
    df = spark.createDataFrame(rows, "text string, img boolean")
    got = [r[0] for r in df.select(fc.clean_text("text", F.col("img"))).collect()]
    want = [(v.replace("<br /><br />", "\n") if v is not None else None) if f else (v if v is not None else "")
            for v, f in rows]
    assert got == want
