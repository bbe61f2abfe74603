"""Paths relative to a landing folder, and where scratch folders go."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reviewhouse.sources import workspace as W


def test_relative_paths_local_and_remote(spark):
    local = os.path.abspath("/data/landing")
    rows = [
        (f"file:{local}/2024/a.jsonl.gz",),
        (f"file://{local}/b.jsonl.gz",),
        ("s3a://bucket/landing/2024/c.jsonl.gz",),
        ("file:/elsewhere/d.jsonl.gz",),
    ]
    df = spark.createDataFrame(rows, "p string")
    got_local = [r[0] for r in df.select(W.relative_to(F.col("p"), "/data/landing/")).collect()]
    assert got_local[:2] == ["2024/a.jsonl.gz", "b.jsonl.gz"]
    assert got_local[3] == "/elsewhere/d.jsonl.gz"
    got_remote = [r[0] for r in df.select(W.relative_to(F.col("p"), "s3a://bucket/landing")).collect()]
    assert got_remote[2] == "2024/c.jsonl.gz"


def test_fresh_folders_are_new_and_under_the_checkpoint_root(spark):
    root = W.checkpoint_root(spark)
    a, b = W.fresh_folder(spark, "x"), W.fresh_folder(spark, "x")
    assert a != b and a.startswith(root) and not os.path.exists(a)


class _RemoteSession:
    """A stand-in session that runs on a cluster and names no checkpoint folder."""

    class conf:
        @staticmethod
        def get(key, default=None):
            return {"spark.master": "yarn"}.get(key, default)

        @staticmethod
        def set(key, value):
            raise AssertionError("must not set a folder on a cluster")


def test_cluster_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError):
        W.checkpoint_root(_RemoteSession())
