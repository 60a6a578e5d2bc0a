"""Validating and scaling image rows (``image_id, pixels array<int>``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 784


def _width() -> Column:
    return F.coalesce(F.size("pixels"), F.lit(0)).cast("int")


def _is_valid(width: int) -> Column:
    ok_values = F.forall("pixels", lambda x: x.isNotNull() & (x >= 0) & (x <= 255))
    valid = F.col("pixels").isNotNull() & (_width() == width) & ok_values
    return F.coalesce(valid, F.lit(False))


def check_images(images: DataFrame, width: int = WIDTH) -> DataFrame:
    """``image_id, width, is_valid``: valid rows have ``width`` values, all in 0..255, none null."""
    return images.select("image_id", _width().alias("width"), _is_valid(width).alias("is_valid"))


def split_images(images: DataFrame, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` image rows; invalid rows are set aside, never repaired.

    Both sides are plain filters of one scan, so no join or shuffle is involved.
    """
    return (images.where(_is_valid(width)).select("image_id", "pixels"),
            images.where(~_is_valid(width)).select("image_id", "pixels", _width().alias("width")))


def rescale(valid: DataFrame, scale: float = 255.0) -> DataFrame:
    """``image_id, vec``: every pixel divided by ``scale`` as a double."""
    return valid.select("image_id", F.transform("pixels", lambda x: x.cast("double") / F.lit(scale)).alias("vec"))


def as_bytes(valid: DataFrame) -> DataFrame:
    """``image_id, vec``: every pixel as one byte that stands for its share of 255.

    An eighth of the size of ``rescale``; the vector operators read both alike.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pixels = batch.column("pixels")
                starts = pixels.offsets.to_numpy()
                parts = (starts - starts[0]).astype(np.int32), pixels.flatten().to_numpy().astype(np.uint8)
                packed = pa.Array.from_buffers(pa.binary(), len(pixels), [None, *map(pa.py_buffer, parts)])
                yield pa.RecordBatch.from_arrays([batch.column("image_id"), packed], ["image_id", "vec"])

    return valid.select("image_id", "pixels").mapInArrow(pack, "image_id bigint, vec binary")


def l2_normalize(vectors: DataFrame) -> DataFrame:
    """``image_id, vec`` scaled to unit Euclidean length; an all-zero vector stays zero."""
    # The norm is its own column so that it is computed once per row, not once per element.
    with_norm = vectors.select("image_id", "vec", F.sqrt(F.aggregate(
        "vec", F.lit(0.0), lambda acc, x: acc + x * x)).alias("_norm"))
    scaled = F.when(F.col("_norm") == 0, F.col("vec")).otherwise(
        F.transform("vec", lambda x: x / F.col("_norm")))
    return with_norm.select("image_id", scaled.alias("vec"))
