"""Writing job results.

Predictions are written one value per line in key order. The sort is a range
partitioning, so each output file holds a contiguous key range and the files
read back in order; a single file is produced only on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result table as parquet."""
    df.write.mode(mode).parquet(path)


def write_predictions(df: DataFrame, path: str, key: str, value: str,
                      single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``value`` as text, one line per row in ascending ``key`` order."""
    ordered = df.orderBy(key)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.select(F.col(value).cast("string").alias("value")).write.mode(mode).text(path)
