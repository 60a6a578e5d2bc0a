"""Counts per month, year and overall from monthly summaries that can be stored and merged.

A summary holds a row count and one HyperLogLog sketch per counted column. Sketches add
up: years and the total come from the months alone, and new rows only need a summary of
their own, so no row is ever read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 13  # 8,192 registers: a standard error of about 1%


def _utc_day(rows: DataFrame, time_col: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    if dict(rows.dtypes)[time_col] == "timestamp_ntz":
        return F.to_date(time_col)
    return F.date_from_unix_date(F.floor(F.unix_seconds(time_col) / 86400).cast("int"))


def summarize_months(rows: DataFrame, time_col: str, counted: Sequence[str], bits: int = SKETCH_BITS) -> DataFrame:
    """``month, rows`` and a sketch of the distinct values of each ``counted`` column, one row per month."""
    return rows.groupBy(F.date_format(_utc_day(rows, time_col), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.hll_sketch_agg(c, bits).alias(c) for c in counted])


def merge_months(*summaries: DataFrame) -> DataFrame:
    """One summary per month from several tables of summaries, such as a stored one and that of new rows."""
    every = summaries[0]
    for more in summaries[1:]:
        every = every.unionByName(more)
    return _merged(every, "month")


def _merged(summaries: DataFrame, key: str) -> DataFrame:
    counted = [c for c in summaries.columns if c not in ("month", "period", "rows")]
    return summaries.groupBy(key).agg(F.sum("rows").alias("rows"), *[F.hll_union_agg(c).alias(c) for c in counted])


def count_periods(summaries: DataFrame) -> DataFrame:
    """``period, rows`` and the estimated distinct values, for every month, every year and ``all``."""
    periods = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all")))
    merged = _merged(summaries.withColumn("period", periods), "period")
    return merged.select("period", "rows", *[F.hll_sketch_estimate(c).alias(c) for c in merged.columns[2:]])
