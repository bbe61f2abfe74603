"""Where jobs put intermediate and output folders.

Jobs that cut lineage or write snapshots use the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder; on a cluster the setting must be
given, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reviewhouse-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable in this session.

    With a remote (Spark Connect) session there is no local SparkContext;
    the server then checkpoints to its own ``spark.checkpoint.dir``.
    """
    try:
        context = spark.sparkContext
    except Exception:
        return
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(spark))


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def folder_prefix(folder: str) -> str:
    """``folder`` as the prefix Spark's file paths start with, ending in '/'.

    Local folders are made absolute; URIs with a scheme are kept as given.
    """
    base = folder if "://" in folder else os.path.abspath(folder)
    return base.rstrip("/") + "/"


def file_path() -> Column:
    """Path of the file that a row was read from, as it's named (``_metadata.file_path`` is URL-encoded)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def literal_path(path: str) -> str:
    """A path for Spark's readers, which would otherwise take some characters as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def relative_to(path: Column, folder: str) -> Column:
    """Path of each file relative to ``folder`` (paths from ``file_path``)."""
    base = folder_prefix(folder)
    plain = path if "://" in folder else F.regexp_replace(path, r"^file:(//)?", "")
    return F.when(plain.startswith(base), F.substring(plain, len(base) + 1, 1 << 30)).otherwise(plain)
