"""The ingest command over a real landing folder, with its file ledger."""

from __future__ import annotations

import datetime
import gzip
import os
import shutil

import pytest

from reviewhouse.plans import ingest as IG
from reviewhouse.sources.warehouse import Warehouse

T0 = datetime.datetime(2024, 3, 1, 12, 0, 0)

# Made-up review lines for the test.
LINE = ('{{"user_id":"{u}","asin":"B1","parent_asin":"P1","title":"t","text":"{t}","rating":{r},'
        '"helpful_vote":"1","verified_purchase":"true","timestamp":{ts}}}')


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_ledger_makes_loads_incremental(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _write(os.path.join(landing, "2024", "a.jsonl.gz"),
           [LINE.format(u="U1", t="one", r=5, ts=1600000000000), LINE.format(u="U2", t="two", r=4, ts=1600000000000)])
    _write(os.path.join(landing, "_staging", "skip.jsonl.gz"), [LINE.format(u="U9", t="no", r=1, ts=1)])
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="folder_load_a")

    first = IG.load_folder(wh, landing, 1, T0)
    assert first.reviews_written == 2
    assert sorted(r.source_file for r in wh.reviews().collect()) == ["2024/a.jsonl.gz", "2024/a.jsonl.gz"]
    assert [(r.name, r.load_id) for r in wh.ledger().collect()] == [("2024/a.jsonl.gz", 1)]

    assert IG.load_folder(wh, landing, 2, T0) is None

    shutil.copy(os.path.join(landing, "2024", "a.jsonl.gz"), os.path.join(landing, "copy.jsonl.gz"))
    third = IG.load_folder(wh, landing, 3, T0)
    assert third.reviews_written == 2
    assert {(r.user_id, r.text) for r in wh.current_reviews().collect()} == {("U1", "one"), ("U2", "two")}

    _write(os.path.join(landing, "2024", "a.jsonl.gz"), [LINE.format(u="U1", t="newer", r=3, ts=1700000000000)])
    fourth = IG.load_folder(wh, landing, 4, T0)
    assert fourth.reviews_written == 1
    assert {(r.user_id, r.text) for r in wh.current_reviews().collect()} == {("U1", "newer"), ("U2", "two")}
    assert wh.ledger().where("name = '2024/a.jsonl.gz'").count() == 2


def test_failure_before_ledger_leaves_files_pending(spark, scratch_dir, monkeypatch):
    landing = os.path.join(scratch_dir, "landing")
    _write(os.path.join(landing, "a.jsonl.gz"), [LINE.format(u="U1", t="one", r=5, ts=1600000000000)])
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="folder_load_b")

    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(Warehouse, "write_ledger", broken)
    with pytest.raises(RuntimeError):
        IG.load_folder(wh, landing, 1, T0)
    monkeypatch.undo()
    assert wh.ledger().count() == 0
    again = IG.load_folder(wh, landing, 1, T0)
    assert again.reviews_written == 1
    assert wh.reviews().count() == 1 and wh.ledger().count() == 1


def test_command_line(spark, scratch_dir, capsys):
    from reviewhouse.__main__ import main

    landing = os.path.join(scratch_dir, "landing")
    _write(os.path.join(landing, "a.jsonl.gz"), [LINE.format(u=f"U{i}", t="x", r=i % 5 + 1, ts=1600000000000)
                                                 for i in range(12)])
    wh_root = os.path.join(scratch_dir, "wh")
    main(["ingest", "--warehouse", wh_root, "--database", "cli_db", "--landing", landing])
    main(["ingest", "--warehouse", wh_root, "--database", "cli_db", "--landing", landing])
    main(["compact", "--warehouse", wh_root, "--database", "cli_db"])
    main(["generate_report", "--warehouse", wh_root, "--database", "cli_db", "--report",
          os.path.join(scratch_dir, "report")])
    main(["sql", "--warehouse", wh_root, "--database", "cli_db", "--query",
          "SELECT count(*) AS n FROM reviews r LEFT JOIN review_images i USING (asin, user_id, parent_asin)"])
    out = capsys.readouterr().out
    assert "load 1: 12 reviews" in out and "nothing pending" in out
    assert "|12 |" in out
    assert spark.read.parquet(os.path.join(scratch_dir, "report", "total_reviews")).first()[0] == 12


def test_rewrite_with_equal_size_and_time_loads(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landing", "a.jsonl.gz")
    _write(path, [LINE.format(u="U1", t="one", r=5, ts=1600000000000)])
    before = os.stat(path)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="folder_load_c")
    assert IG.load_folder(wh, os.path.dirname(path), 1, T0).reviews_written == 1
    _write(path, [LINE.format(u="U2", t="one", r=5, ts=1600000000000)])
    os.utime(path, ns=(before.st_atime_ns, before.st_mtime_ns))
    assert IG.load_folder(wh, os.path.dirname(path), 2, T0).reviews_written == 1
    assert IG.load_folder(wh, os.path.dirname(path), 3, T0) is None
    assert {r.user_id for r in wh.reviews().collect()} == {"U1", "U2"}


def test_file_names_with_special_characters(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    names = ["br[1].jsonl.gz", "sp ace.jsonl.gz", "per%20cent+.jsonl.gz", "st*r{a}.jsonl.gz"]
    for i, name in enumerate(names):
        _write(os.path.join(landing, name), [LINE.format(u=f"U{i}", t="x", r=5, ts=1600000000000)])
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="folder_load_d")
    assert IG.load_folder(wh, landing, 1, T0).reviews_written == len(names)
    assert {r.source_file for r in wh.reviews().collect()} == {r.name for r in wh.ledger().collect()} == set(names)


def test_stream_and_batch_loads_share_ids_and_ledger(spark, scratch_dir):
    from reviewhouse.streaming import load as LD

    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "wh")
    wh = Warehouse(spark, root, database="folder_load_e")
    stream = lambda: LD.start_load(LD.landing_line_stream(spark, landing), root, os.path.join(scratch_dir, "ckpt"), "folder_load_e", 1).awaitTermination()
    _write(os.path.join(landing, "a.jsonl.gz"), [LINE.format(u="U1", t="one", r=5, ts=1600000000000)])
    stream()
    assert IG.load_folder(wh, landing, wh.next_load_id(), T0) is None
    _write(os.path.join(landing, "b.jsonl.gz"), [LINE.format(u="U2", t="two", r=5, ts=1600000000000)])
    assert IG.load_folder(wh, landing, wh.next_load_id(), T0).load_id == 2
    _write(os.path.join(landing, "c.jsonl.gz"), [LINE.format(u="U3", t="three", r=5, ts=1600000000000)])
    stream()
    assert {"U1", "U2", "U3"} == {r.user_id for r in wh.reviews().collect()}


def test_snapshot_is_not_used_after_a_covered_load_is_written_again(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="folder_load_f")
    _write(os.path.join(landing, "a.jsonl.gz"), [LINE.format(u="U1", t="one", r=5, ts=1600000000000)])
    IG.load_folder(wh, landing, 1, T0)
    wh.compact("reviews")
    _write(os.path.join(landing, "b.jsonl.gz"), [LINE.format(u=f"U{i}", t="two", r=5, ts=1600000000000) for i in (2, 3)])
    IG.load_folder(wh, landing, 1, T0)
    assert {r.user_id for r in wh.current_reviews().collect()} == {r.user_id for r in wh.reviews().collect()} == {"U2", "U3"}
    wh.compact("reviews")
    assert wh.current_reviews().count() == 2


def test_first_load_wins_and_every_file_is_counted(spark, scratch_dir, caplog):
    landing = os.path.join(scratch_dir, "landing")
    _write(os.path.join(landing, "a.jsonl.gz"), [LINE.format(u="U1", t="one", r=5, ts=1600000000000)])
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database="folder_load_first")
    IG.load_folder(wh, landing, 1, T0)
    _write(os.path.join(landing, "b.jsonl.gz"),
           [LINE.format(u="U1", t="newer", r=3, ts=1700000000000), LINE.format(u="U2", t="two", r=4, ts=1600000000000), "{broken"])
    _write(os.path.join(landing, "blank.jsonl.gz"), ["", " "])
    with caplog.at_level("INFO", logger="reviewhouse.plans.ingest"):
        result = IG.load_folder(wh, landing, 2, T0, first_load_wins=True)
    assert (result.reviews_written, result.rejects_written) == (1, 1)
    assert {(r.user_id, r.text) for r in wh.current_reviews().collect()} == {("U1", "one"), ("U2", "two")}
    assert "blank.jsonl.gz: 0 records stored in 0 batches, 0 images, 0 errors" in caplog.text
    assert "stored 1 reviews and 0 images, rejected 1 records of 2 files" in caplog.text
