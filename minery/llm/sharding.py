"""Shuffle a corpus into training shards without sorting it as a whole.

Two passes: records are first scattered by seeded hashes into buckets that fit
into one task's memory, then each bucket is shuffled in memory (Fisher-Yates)
and written. A record's shard follows from its id and the number of shards
alone, and when a shard is added, records move only into the new one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minery.llm.tables import materialize
from minery.session import scratch_path

BUCKET_BYTES = 64 << 20
RECORD_BYTES = 16  # what a record weighs beside its text


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Consistent shard numbers for 64-bit keys: each jumps ahead at random until past the last shard.

    With one more shard a key either stays or jumps into the new one.
    """
    key = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
    moving = np.ones(len(key), bool)
    while moving.any():
        shard[moving] = ahead[moving]
        key = key * np.uint64(2862933555777941757) + np.uint64(1)
        ahead = np.floor((shard + 1) * (float(1 << 31) / ((key >> np.uint64(33)).astype(float) + 1))).astype(np.int64)
        moving &= ahead < n_shards
    return shard


def shard_of(key: Column, n_shards: int) -> Column:
    """The shard of a 64-bit key column."""

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), n_shards))

    return place(key)


def number_copies(rows: DataFrame, same: str, size: str, max_bytes: int) -> DataFrame:
    """Add ``_copy``: it numbers rows equal in ``same`` that weigh over ``max_bytes`` together from 0, and is 0 for others.

    Copies are counted per written part, so no task has to see all of them.
    """
    crowds = materialize(rows.groupBy(same).agg(F.sum(size).alias("_bytes")).where(F.col("_bytes") > max_bytes).select(same), "crowds")
    if crowds.isEmpty():
        return rows.withColumn("_copy", F.lit(0).cast("long"))
    # At most one crowd per ``max_bytes`` of text, so always small enough to broadcast.
    alone = rows.join(F.broadcast(crowds), same, "left_anti").withColumn("_copy", F.lit(0).cast("long"))
    copies = materialize(rows.join(F.broadcast(crowds), same, "left_semi").withColumn("_part", F.spark_partition_id()), "copies")
    earlier = Window.partitionBy(same).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (copies.groupBy(same, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(same, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(same, "_part").orderBy(size))
    numbered = (copies.withColumn("_within", within).join(starts, [same, "_part"])
                .withColumn("_copy", F.col("_start") + F.col("_within") - 1))
    return alone.unionByName(numbered.select(*alone.columns))


def scatter(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text: str = "text", seed: int = 3,
            bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``size``, ``shard``, ``grown_shard``, ``_key`` and ``_bucket``; a bucket of a shard holds about ``bucket_bytes`` at most.

    Equal rows share a shard, but many of them are dealt over all its buckets.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.lit(seed), F.col(id_col))).otherwise(F.xxhash64(F.lit(seed), F.col(text)))
    own = ("size", "shard", "grown_shard", "slot", "_key", "_same", "_copy", "_part", "_bucket", "_first")
    rows = (docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in own], size.alias("size"), key.alias("_key"),
                        F.xxhash64(F.lit(~seed), F.col(id_col), F.col(text)).alias("_same"))
            .withColumns({"shard": shard_of(F.col("_key"), n_shards), "grown_shard": shard_of(F.col("_key"), n_shards + 1)}))
    weights = dict(rows.groupBy("shard").agg(F.sum("size")).collect())
    n_buckets = F.array(*[F.lit(max(1, -(-weights.get(shard, 0) // bucket_bytes))) for shard in range(n_shards)])
    bucket = F.pmod(F.xxhash64("_same", "_copy"), F.element_at(n_buckets, F.col("shard") + 1)).cast("int")
    return number_copies(rows, "_same", "size", bucket_bytes // 16).withColumn("_bucket", bucket).drop("_same", "_copy")


def shuffle_into_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text: str = "text", seed: int = 3,
                        bucket_bytes: int = BUCKET_BYTES, path: str | None = None) -> DataFrame:
    """Write ``docs`` in random order as one folder per shard under ``path``, and read them back.

    Adds ``size`` (UTF-8 bytes plus ``RECORD_BYTES``), ``shard``, ``grown_shard``
    (with one more shard) and ``slot``, the place within the shard, gapless from 0.
    The same rows and seed always give the same order. A null text has no bytes; a
    row without id is placed by its text. ``path`` defaults to a new folder beside
    the checkpoints.
    """
    scattered = scatter(docs, n_shards, id_col, text, seed, bucket_bytes)

    # One row per bucket, that is, per ``bucket_bytes`` of text.
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (scattered.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first")))
    placed = scattered.join(F.broadcast(firsts), ["shard", "_bucket"])

    kept = [c for c in scattered.columns if c not in ("_key", "_bucket")]
    schema = StructType([scattered.schema[c] for c in kept]).add("slot", "long")

    def shuffle(rows: pa.Table) -> pa.Table:
        texts = _checksums(rows.column(text))
        first, shard, part = (rows.column(c)[0].as_py() for c in ("_first", "shard", "_bucket"))
        order = np.lexsort((texts, rows.column("_key").to_numpy()))  # the same start wherever rows came from
        np.random.default_rng([seed, shard, part]).shuffle(order)
        return rows.select(kept).take(order).append_column("slot", pa.array(np.arange(first, first + len(order))))

    path = path or scratch_path(docs.sparkSession, "shards")
    (placed.groupBy("shard", "_bucket").applyInArrow(shuffle, schema)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def _checksums(texts: pa.ChunkedArray) -> np.ndarray:
    """A checksum per text, which orders rows that share an id."""
    return np.array([zlib.crc32(t) if t else 0 for t in texts.cast(pa.binary()).to_pylist()], np.int64)
