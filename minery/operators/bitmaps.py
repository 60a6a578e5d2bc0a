"""Counting sets of items by intersecting bitmaps of the baskets that hold each item.

Baskets are dealt into chunks and numbered there, and every item of a chunk gets one
bitmap with a bit per basket. A set's baskets are the common bits of its items, so the
work follows from the number of candidate sets and chunks. An order that holds every
product costs one bit per item, not one row for each of its combinations.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minery.session import cut_lineage

CHUNK_BASKETS = 30_000  # a little under the 32,768 bits of a bitmap
CANDIDATES_AT_ONCE = 500_000  # sets sent to the tasks at a time
SETS_PER_STEP = 4096


def basket_bitmaps(arrays: DataFrame, items: str = "items") -> DataFrame:
    """``chunk, part, item, bits`` from one row per basket with an array of distinct ``items``.

    A chunk with more baskets than a bitmap has bits continues in a further part.
    """
    chunks = max(1, math.ceil(arrays.count() / CHUNK_BASKETS))
    dealt = arrays.select(F.pmod(F.xxhash64(items, "basket"), F.lit(chunks)).alias("chunk"), items, "basket")
    place = F.row_number().over(Window.partitionBy("chunk").orderBy("basket"))
    numbered = dealt.withColumn("_place", place.cast("long"))
    return (numbered.select("chunk", F.bitmap_bucket_number("_place").alias("part"),
                            F.bitmap_bit_position("_place").alias("_bit"), F.explode(items).alias("item"))
            .groupBy("chunk", "part", "item").agg(F.bitmap_construct_agg("_bit").alias("bits")))


def count_sets(bitmaps: DataFrame, candidates: DataFrame) -> DataFrame:
    """``candidates`` (one column per item, all of one type) with ``orders``, the baskets that hold the whole set.

    Sets found in no basket are left out. Candidates reach the tasks in portions of
    about ``CANDIDATES_AT_ONCE``, so neither the driver nor a task ever holds all of them.
    """
    columns, kinds = candidates.columns, dict(candidates.dtypes)
    candidates = cut_lineage(candidates)
    portions = max(1, math.ceil(candidates.count() / CANDIDATES_AT_ONCE))
    schema = ", ".join([*[f"{c} {kinds[c]}" for c in columns], "orders long"])
    spark, counted = candidates.sparkSession, []
    for portion in range(portions):
        wanted = candidates.where(F.pmod(F.xxhash64(*columns), F.lit(portions)) == portion).toPandas()
        shared = spark.sparkContext.broadcast(wanted)

        def count(rows: pd.DataFrame) -> pd.DataFrame:
            rows, asked = rows.sort_values("item"), shared.value
            held = rows["item"].to_numpy()
            bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
            asked = asked[np.logical_and.reduce([asked[c].isin(held) for c in columns])]
            places = [np.searchsorted(held, asked[c].to_numpy()) for c in columns]
            orders = np.zeros(len(asked), np.int64)
            for at in range(0, len(asked), SETS_PER_STEP):
                common = reduce(np.bitwise_and, [bits[p[at:at + SETS_PER_STEP]] for p in places])
                orders[at:at + SETS_PER_STEP] = np.bitwise_count(common).sum(axis=1)
            return asked.assign(orders=orders)[orders > 0]

        per_chunk = bitmaps.groupBy("chunk", "part").applyInPandas(count, schema)
        counted.append(cut_lineage(per_chunk.groupBy(*columns).agg(F.sum("orders").alias("orders"))))
        shared.destroy()
    return reduce(DataFrame.unionByName, counted)
