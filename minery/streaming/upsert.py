"""Structured Streaming helpers: reading a parquet folder as a stream and a
keyed upsert table written from ``foreachBatch``.

The upsert table is merge-on-read. Each micro-batch writes the rows whose
keys changed into its own folder ``_epoch=<no>/_batch=<id>`` with mode
``overwrite``, so a batch that is re-run after a failure replaces its own output
instead of adding to it (the sink is idempotent). The first batch of an epoch
also carries over all other keys, so reading takes, for each key, the row of
the latest batch of the newest epoch and never scans more than one epoch. A restarted query resumes from its checkpoint, so no input
row is counted twice and the state (kept by Spark's state store, shared
storage on a cluster) carries the totals across restarts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH_BATCHES = 100
BATCH_BYTES = 256 << 20
# State grows with the number of keys, so it lives on disk behind a bounded cache, not on the heap.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files below ``folder`` as a stream, oldest first.

    A micro-batch takes files of about ``BATCH_BYTES`` together or, where given,
    ``files_per_trigger`` files. Every batch has a fixed cost, so many small files
    are better read together.
    With ``file_glob`` only matching entries of ``folder`` are read. A match may be
    a file or a table folder of part files.
    """
    matches = os.path.join(folder, file_glob) if file_glob else folder
    probe = spark.read.parquet(matches)
    if file_glob and all(f.count(".parquet") > 1 for f in probe.inputFiles()):
        folder, file_glob = matches, None  # part files lie inside the matching folders
    reader = (spark.readStream.schema(probe.schema)
              .option("latestFirst", "false"))
    reader = (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger
              else reader.option("maxBytesPerTrigger", BATCH_BYTES))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def upsert_writer(path: str, keys: Sequence[str], epoch_batches: int = EPOCH_BATCHES):
    """A ``foreachBatch`` function writing each batch's changed rows; ``keys`` are never null."""
    def write(batch: DataFrame, batch_id: int) -> None:
        epoch = batch_id // epoch_batches
        rows = batch.persist()
        if epoch and batch_id % epoch_batches == 0:
            before = _latest(batch.sparkSession.read.parquet(os.path.join(path, f"_epoch={epoch - 1}")), keys)
            rows = batch.unionByName(before.join(batch.select(*keys), list(keys), "left_anti"))
        rows.write.mode("overwrite").parquet(os.path.join(path, f"_epoch={epoch}", f"_batch={batch_id}"))
        batch.unpersist()
    return write


def run_upsert(stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str], available_now: bool = True,
               timeout_s: float | None = None, epoch_batches: int = EPOCH_BATCHES) -> None:
    """Run ``stream`` (an update-mode aggregate by ``keys``) into the upsert table at ``path``.

    With ``available_now`` the query consumes everything present and stops;
    a later call with the same ``checkpoint`` resumes where it stopped.
    """
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_writer(path, keys, epoch_batches)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    spark = stream.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = writer.start()  # takes a copy of the settings; an old checkpoint keeps its own state store
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination(timeout_s)
    if not available_now:
        query.stop()


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key of one epoch, the values written by its latest batch."""
    values = [c for c in log.columns if c not in {*keys, "_batch", "_epoch"}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, the values written last."""
    log = spark.read.parquet(path)
    newest = log.agg(F.max("_epoch")).first()[0]
    return _latest(log.where(F.col("_epoch") == F.lit(newest)), keys)
