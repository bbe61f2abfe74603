"""Reading the stored tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = [
    "review_records",
    "feed_lines",
    "feed_files",
    "file_ledger",
    "file_sources",
    "stored_reviews",
    "stored_images",
]


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(folder, name))
