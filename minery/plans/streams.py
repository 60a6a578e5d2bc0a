"""Streaming jobs: counts kept up to date while order lines or ratings arrive.

Each job reads its table's folder as a stream, keeps exact running state in
Spark's state store, and upserts the changed keys of every micro-batch into a
keyed output table (see ``minery.streaming.upsert``). Progress lives in a
checkpoint folder, so stopping and restarting at any point neither skips nor
double-counts a row. Neither job drops late rows: there is no watermark,
because the results must equal the batch jobs over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minery.session import scratch_path
from minery.streaming.upsert import read_stream, read_upserts, run_upsert

ORDER_MARKER = -1


def support_counts_stream(lines: DataFrame) -> DataFrame:
    """Update-mode aggregate of a stream of order lines: ``item, orders``.

    Every line yields its (order, product) pair and an (order, marker) pair;
    one streaming ``dropDuplicates`` keeps each pair once, however the
    order's lines are spread over batches, and one streaming count per item
    gives the orders holding each product and, under the marker, the number
    of distinct orders. A line without a product still counts its order.
    """
    pairs = lines.select("order_id", F.explode(F.array_compact(F.array(
        F.col("product_id").cast("bigint"), F.lit(ORDER_MARKER).cast("bigint")))).alias("item"))
    return pairs.dropDuplicates(["order_id", "item"]).groupBy("item").agg(F.count(F.lit(1)).alias("orders"))


def product_support_from_counts(counts: DataFrame) -> DataFrame:
    """``product_id, orders, support`` from the upserted counts (marker row = all orders)."""
    marker = counts.where(F.col("item") == ORDER_MARKER).select("orders").first()
    total = float(marker[0]) if marker else 0.0
    products = counts.where(F.col("item") != ORDER_MARKER)
    return products.select(
        F.col("item").alias("product_id"), F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders") / F.lit(total)).alias("support"))


def basket_support_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                          checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Product supports maintained from ``basket_lines`` read as a stream.

    ``output`` is the keyed upsert table and ``checkpoint`` the query's
    progress; both default to fresh folders under ``spark.checkpoint.dir``.
    Calling again with the same folders resumes without reprocessing.
    Returns the current supports.
    """
    output = output or scratch_path(spark, "basket-support")
    checkpoint = checkpoint or os.path.join(output.rstrip("/") + "-checkpoint")
    lines = read_stream(spark, data_dir, "basket_lines.parquet", files_per_trigger)
    run_upsert(support_counts_stream(lines), output, checkpoint, ["item"])
    return product_support_from_counts(read_upserts(spark, output, ["item"]))


def rating_matrix_stream(ratings: DataFrame) -> DataFrame:
    """Update-mode aggregate of a stream of ratings per (user, movie): rating sum,
    count and latest ``rated_at`` over rows with a rating."""
    rated = ratings.where(F.col("rating").isNotNull())
    return rated.groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"), F.max("rated_at").alias("last_rated_at"))


def rating_stream_matrix(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per-pair mean ratings maintained from ``movie_ratings`` read as a stream.

    Late rows are kept: the state holds exact sums per pair. Returns
    ``user_id, movie_id, rating, n, last_rated_at`` from the upsert table.
    """
    output = output or scratch_path(spark, "rating-matrix")
    checkpoint = checkpoint or os.path.join(output.rstrip("/") + "-checkpoint")
    ratings = read_stream(spark, data_dir, "movie_ratings.parquet", files_per_trigger)
    run_upsert(rating_matrix_stream(ratings), output, checkpoint, ["user_id", "movie_id"])
    current = read_upserts(spark, output, ["user_id", "movie_id"])
    return current.select("user_id", "movie_id", (F.col("total") / F.col("n")).alias("rating"),
                          F.col("n").cast("bigint").alias("n"), "last_rated_at")
