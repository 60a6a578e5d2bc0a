"""Streaming jobs: restarts mid-stream give the batch result, nothing twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from minery.plans import baskets, movies, streams
from minery.sources.tables import read_table
from tests.oracle import rows_of


def _chunked_copy(spark, data_dir, table, target, pieces):
    """The table split into ``pieces`` files, in table order, under ``target``."""
    df = read_table(spark, data_dir, table).withColumn("_row", F.col("_metadata.row_index"))
    n = df.count()
    size = -(-n // pieces)
    for i in range(pieces):
        part = df.where((F.col("_row") >= i * size) & (F.col("_row") < (i + 1) * size)).drop("_row")
        part.coalesce(1).write.parquet(os.path.join(target, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(target, f"part{i}")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(target, f"part{i}", src), os.path.join(target, f"{table}-{i:03d}.parquet"))


def test_basket_support_stream_restarts(spark, sf0001, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    _chunked_copy(spark, sf0001, "basket_lines", src, 2)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    lines = streams.read_stream(spark, src, "basket_lines-*.parquet")
    streams.run_upsert(streams.support_counts_stream(lines), out, ckpt, ["item"], epoch_batches=2)
    _chunked_copy_more = os.path.join(src, "late")
    os.makedirs(_chunked_copy_more)
    _chunked_copy(spark, sf0001, "basket_lines", _chunked_copy_more, 3)
    for f in os.listdir(_chunked_copy_more):
        if f.endswith(".parquet"):
            os.replace(os.path.join(_chunked_copy_more, f), os.path.join(src, "again-" + f))
    # The second half replays the same lines: deduplicated state must absorb them.
    lines = streams.read_stream(spark, src, "*.parquet")
    streams.run_upsert(streams.support_counts_stream(lines), out, ckpt, ["item"], epoch_batches=2)
    got = streams.product_support_from_counts(streams.read_upserts(spark, out, ["item"]))
    assert rows_of(got) == rows_of(baskets.product_support(spark, sf0001))


def test_rating_stream_matches_batch_after_restart(spark, sf0001, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    _chunked_copy(spark, sf0001, "movie_ratings", src, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = sorted(os.listdir(src))[0]
    lines = streams.read_stream(spark, src, first)
    streams.run_upsert(streams.rating_matrix_stream(lines), out, ckpt, ["user_id", "movie_id"], epoch_batches=2)
    lines = streams.read_stream(spark, src, "movie_ratings-*.parquet")
    streams.run_upsert(streams.rating_matrix_stream(lines), out, ckpt, ["user_id", "movie_id"], epoch_batches=2)
    current = streams.read_upserts(spark, out, ["user_id", "movie_id"])
    got = current.select("user_id", "movie_id", (F.col("total") / F.col("n")).alias("rating"), "n")
    want = movies.user_movie_rating_matrix(spark, sf0001)
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("job", [streams.basket_support_stream, streams.rating_stream_matrix])
def test_jobs_run_on_a_table_folder(spark, sf0001, job):
    assert job(spark, sf0001).count() > 0


@pytest.mark.parametrize(("files_per_trigger", "batches"), [(None, 1), (2, 3)])
def test_small_files_share_a_batch(spark, sf0001, tmp_path, files_per_trigger, batches):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    _chunked_copy(spark, sf0001, "basket_lines", src, 6)
    lines = streams.read_stream(spark, src, "basket_lines-*.parquet", files_per_trigger)
    streams.run_upsert(streams.support_counts_stream(lines), out, str(tmp_path / "ckpt"), ["item"])
    assert len(os.listdir(os.path.join(out, "_epoch=0"))) == batches
    got = streams.product_support_from_counts(streams.read_upserts(spark, out, ["item"]))
    assert rows_of(got) == rows_of(baskets.product_support(spark, sf0001))


def test_rating_job_reads_small_files_together(spark, sf0001, tmp_path):
    table, out = str(tmp_path / "movie_ratings.parquet"), str(tmp_path / "out")
    read_table(spark, sf0001, "movie_ratings").repartition(5).write.parquet(table)
    assert rows_of(streams.rating_stream_matrix(spark, str(tmp_path), out).drop("last_rated_at")) == rows_of(
        movies.user_movie_rating_matrix(spark, sf0001))
    assert len(os.listdir(os.path.join(out, "_epoch=0"))) == 1
