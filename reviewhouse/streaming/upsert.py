"""Streaming upsert: one latest review per key while files stream in.

The stream appends every accepted record to the reviews log (see
``streaming.load``); uniqueness per key is a property of the read view, not
of the write.  ``current_view`` folds the stored log with the streamed loads:
the latest review time wins, and equal times go to the later arrival, where
every stored row arrived before every streamed row and streamed rows arrive
in ``(source_file, line_seq)`` order.  Older versions that arrive late never
replace a newer one, and a re-sent record equal to a stored one changes
nothing.  Image rows go by arrival alone.  ``write_current`` stores both views.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from reviewhouse.plans.upsert import resolve_images, resolve_reviews, write_snapshot
from reviewhouse.sources.warehouse import Warehouse


def current_view(stored_reviews: DataFrame, streamed_reviews: DataFrame) -> DataFrame:
    return resolve_reviews(stored_reviews, streamed_reviews)


def current_images_view(stored_images: DataFrame, streamed_images: DataFrame) -> DataFrame:
    return resolve_images(stored_images, streamed_images)


def write_current(stored_reviews: DataFrame, stored_images: DataFrame, streamed: Warehouse, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the current reviews and images as new tables under ``folder`` and read them back."""
    reviews = write_snapshot(current_view(stored_reviews, streamed.reviews()), os.path.join(folder, "reviews"))
    images = write_snapshot(current_images_view(stored_images, streamed.images()), os.path.join(folder, "images"))
    return reviews, images
