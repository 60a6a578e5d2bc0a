"""Counts of frequent values from summaries of fixed size, with a stated absolute error.

Every task keeps a limited number of counters (Misra and Gries). When there are
more values than counters, all counts fall by the same amount and empty counters
go. With ``k`` counters each such step removes more than ``k`` times its amount, so
over ``total`` rows no count falls by more than ``total / k``. Summaries are merged
by adding counts, and their errors add up to the same bound however rows are dealt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BATCH_ROWS = 1 << 18  # rows gathered before they are counted


def summary_size(total: float, max_error: float) -> int:
    """Counters with which no count over ``total`` rows is more than ``max_error`` too low."""
    return max(1, math.ceil(total / max_error)) if total else 1


def fold(counts: pa.Table, keys: Sequence[str], size: int) -> pa.Table:
    """Add up column ``n`` per key and lower all counts until at most ``size`` are left."""
    summed = counts.group_by(list(keys), use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
    if summed.num_rows <= size:
        return summed
    fall = int(np.partition(summed["n"].to_numpy(), -size - 1)[-size - 1])
    lowered = summed.set_column(len(keys), "n", pc.subtract(summed["n"], fall))
    return lowered.filter(pc.greater(lowered["n"], 0))


def frequent_counts(rows: DataFrame, keys: Sequence[str], total: float, max_error: float, name: str = "orders") -> DataFrame:
    """``keys`` and ``name``: how often each key occurs in ``rows``, never too high and at most ``max_error`` too low.

    ``total`` is the number of rows or more. Keys that occur at most ``max_error`` times may be missing.
    """
    size = summary_size(total, max_error)
    frame = rows.select(*keys)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            ones = pa.repeat(pa.scalar(1, pa.int64()), batch.num_rows)
            held.append(pa.Table.from_arrays([*batch.columns, ones], names=[*keys, "n"]))
            waiting += batch.num_rows
            if waiting >= max(BATCH_ROWS, size):
                held, waiting = [fold(pa.concat_tables(held), keys, size)], 0
        if held:
            yield from fold(pa.concat_tables(held), keys, size).combine_chunks().to_batches()

    parts = frame.mapInArrow(summarize, StructType([*frame.schema.fields]).add("n", LongType()))
    return parts.groupBy(*keys).agg(F.sum("n").alias(name))
