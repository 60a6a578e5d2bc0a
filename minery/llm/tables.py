"""Intermediate tables and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minery.session import scratch_path

# White space as the word rules of this subpackage see it: space and \t \n \v \f \r.
SPACES = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 1024  # rows whose Python values exist at one time
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from the written rows, survive lost executors, and
    know the table's true size, so Spark broadcasts it only when it is small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


def append_columns(df: DataFrame, inputs: Sequence[str], added: StructType,
                   compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add the columns ``added``, computed batch by batch from the columns ``inputs``.

    ``compute`` gets a record batch with ``inputs`` and returns one array per
    added column. A column of ``df`` that has an added column's name is replaced.
    """
    taken = {f.name.lower() for f in added.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    n_kept, n_in = len(kept), len(inputs)
    frame = df.select(*[F.col(f"`{f.name}`") for f in kept],
                      *[F.col(f"`{c}`").alias(f"_in{i}") for i, c in enumerate(inputs)])
    names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                given = pa.RecordBatch.from_arrays(batch.columns[n_kept:n_kept + n_in], names=list(inputs))
                yield pa.RecordBatch.from_arrays([*batch.columns[:n_kept], *compute(given)], names=names)

    return frame.mapInArrow(run, StructType([*kept, *added.fields]))


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow column, null kept as None."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()
