"""Parsing raw lines equals a plain line-by-line parse with Python's json module."""

from __future__ import annotations

import json
import re

import pytest

from reviewhouse import jobs
from reviewhouse.schemas import IMAGE_FIELDS
from reviewhouse.sources.tables import read_table

TEXT_FIELDS = ["user_id", "parent_asin", "asin", "title", "text", "helpful_vote", "verified_purchase"]


def _scalar_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    raise ValueError("not a scalar")


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _expected(line: str):
    """(malformed, fields) for one non-blank line, by the rules of the load."""
    try:
        obj = json.loads(line, parse_constant=_reject_constant)
        if not isinstance(obj, dict):
            raise ValueError("not an object")
        out = {f: _scalar_text(obj.get(f)) for f in TEXT_FIELDS}
        rating = obj.get("rating")
        if rating is not None and (isinstance(rating, bool) or not isinstance(rating, (int, float))):
            raise ValueError("rating")
        out["rating"] = None if rating is None else float(rating)
        ts = obj.get("timestamp")
        if ts is not None and (isinstance(ts, bool) or not isinstance(ts, int)):
            raise ValueError("timestamp")
        out["timestamp"] = ts
        images = obj.get("images")
        if images is not None:
            if not isinstance(images, list):
                raise ValueError("images")
            items = []
            for item in images:
                if item is None:
                    items.append(None)
                    continue
                if not isinstance(item, dict):
                    raise ValueError("image item")
                items.append(tuple(_scalar_text(item.get(f)) for f in IMAGE_FIELDS))
            images = items
        out["images"] = images
        return False, out
    except ValueError:
        return True, None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_json_module(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    lines = {(r.source_file, r.line_no): r.line for r in read_table(spark, folder, "feed_lines").collect()}
    parsed = {(r.source_file, r.line_no): r for r in jobs.parse_review_lines(spark, folder).collect()}
    non_blank = {k for k, v in lines.items() if v.strip(" \t\n\x0b\f\r") != ""}
    assert set(parsed) == non_blank
    mismatches = []
    for key in sorted(non_blank):
        malformed, fields = _expected(lines[key])
        row = parsed[key]
        if row.malformed != malformed:
            mismatches.append((key, "malformed", row.malformed, lines[key][:120]))
            continue
        if malformed:
            assert row.user_id is None and row.images is None
            continue
        for f, v in fields.items():
            got = row[f]
            if f == "images" and got is not None:
                got = [None if i is None else tuple(i) for i in got]
            if got != v:
                mismatches.append((key, f, got, v))
    assert not mismatches, mismatches[:10]


WS = " \t\n\x0b\f\r"
TRUE = {"true", "t", "yes", "y", "1"}
FALSE = {"false", "f", "no", "n", "0"}


def _vote_ok(v):
    if v is None or v.strip(WS) == "" or v.lower() == "null":
        return True
    if not re.fullmatch(r"-?[0-9]+", v):
        return False
    return -(2**63) <= int(v) < 2**63


def _reason(malformed, f):
    """First reject reason of one parsed line, in plain Python."""
    if malformed:
        return "malformed_json"
    images = f["images"]
    has_image = bool(images)
    if has_image and f["text"] is None:
        return "null_text_with_image"
    if has_image and (images[0] is None or any(x is None for x in images[0])):
        return "incomplete_image"
    if f["asin"] is None or f["user_id"] is None or f["parent_asin"] is None:
        return "missing_key"
    r = f["rating"]
    if r is None or not (-1 < r < 256):
        return "bad_rating"
    v = f["verified_purchase"]
    if v is None or v.strip(WS).lower() not in TRUE | FALSE:
        return "bad_verified"
    if not _vote_ok(f["helpful_vote"]):
        return "bad_helpful_vote"
    ts = f["timestamp"]
    if ts is None:
        return "bad_timestamp"
    seconds = abs(ts) // 1000 * (1 if ts >= 0 else -1)
    if not 0 <= seconds <= 4294967295:
        return "bad_timestamp"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_outcomes_and_counters_match_plain_python(spark, data_dir, scale, scratch_dir):
    folder = f"{data_dir}/{scale}"
    lines = {(r.source_file, r.line_no): r.line for r in read_table(spark, folder, "feed_lines").collect()}
    expected = {}
    for key, line in lines.items():
        if line.strip(WS) == "":
            continue
        malformed, fields = _expected(line)
        expected[key] = _reason(malformed, fields), (not malformed and bool(fields["images"]))

    got = {
        (r.source_file, r.line_no): (r.status, r.reject_reason)
        for r in jobs.ingest_review_lines(spark, folder, warehouse_root=f"{scratch_dir}/wh", load_id=9).collect()
    }
    assert got == {k: ("accepted" if r is None else "rejected", r) for k, (r, _) in expected.items()}

    summary = {(r.source_file, r.reject_reason): (r.rejected, r.first_line_no)
               for r in jobs.reject_summary(spark, folder).collect()}
    want = {}
    for (f, n), (reason, _) in sorted(expected.items()):
        if reason is not None:
            count, first = want.get((f, reason), (0, n))
            want[(f, reason)] = (count + 1, min(first, n))
    assert summary == want

    stats = {r.source_file: r for r in jobs.ingest_file_stats(spark, folder).collect()}
    assert set(stats) == {f for f, _ in lines}
    for f, row in stats.items():
        mine = [v for (ff, _), v in expected.items() if ff == f]
        accepted = sum(1 for reason, _ in mine if reason is None)
        assert row.total_processed == accepted == row.total_inserted
        assert row.batches_processed == -(-accepted // 5000)
        assert row.images_processed == sum(1 for reason, img in mine if reason is None and img)
        assert row.errors == sum(1 for reason, _ in mine if reason is not None)
