"""Exact positions in a sort order without funnelling rows through one task.

A global ``row_number()`` moves every row into one partition. Instead the rows
are range-partitioned and sorted on the key, each partition numbers its own
rows, and a small table of per-partition counts turns local numbers into global
ones. With ``by`` columns the numbering restarts in each group, still without a
window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minery.session import cut_lineage


def with_position(df: DataFrame, order_by: Sequence[str], by: Sequence[str] = (),
                  name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``by`` group,
    in ascending ``order_by`` order. ``order_by`` must make the order total.

    The sorted rows are written to the checkpoint folder first. Range bounds come
    from a sample, so counting and numbering have to see one and the same split.
    """
    by = list(by)
    keys = by + list(order_by)
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    counts = (tagged.groupBy("_pid", *by)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    w = Window.partitionBy(*by).orderBy("_pid") if by else Window.orderBy("_pid")
    # One row per (partition, group): small, bounded by partitions x groups.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_pid", *by, "_first", "_offset")),
                         on=["_pid", *by], how="inner")
    return (joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: a row's file and index within it (parquet sources).

    Together they are the order in which the rows were written, whatever the
    split of files into tasks.
    """
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))


def running_max_before(df: DataFrame, value: str, name: str = "max_before",
                       chunk_rows: int = 1 << 20) -> DataFrame:
    """Add ``name``: the largest ``value`` among all rows *before* each row in table order.

    Rows are cut into chunks of ``chunk_rows`` consecutive rows of one file. A
    small table of chunk maxima gives each chunk the maximum of every earlier
    chunk; within a chunk a window carries the running maximum. No step holds
    more than one chunk, and the chunk table has rows / ``chunk_rows`` entries.
    Requires the ``_file`` and ``_row`` columns of ``with_table_order``.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk_rows)))
    maxima = chunked.groupBy("_file", "_chunk").agg(F.max(value).alias("_cmax"))
    earlier = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select("_file", "_chunk", F.max("_cmax").over(earlier).alias("_prefix"))
    inner = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.withColumn("_inner", F.max(value).over(inner))
    joined = within.join(F.broadcast(prefix), ["_file", "_chunk"])
    best = F.greatest(F.col("_prefix"), F.col("_inner"))
    return joined.withColumn(name, best).drop("_chunk", "_prefix", "_inner")
