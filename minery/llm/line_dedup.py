"""Drop lines that too many documents share.

Lines are compared by a key: white space stripped at both ends, A-Z lower-cased.
Only 128-bit hashes of the keys are shuffled to count documents; the texts move
once, when each document meets the marks of its own lines and is put together
again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minery.llm.tables import SPACES, ascii_lower, materialize


def _hash(value: Column, salt: str = "line") -> Column:
    """Two independent 64-bit hashes, so that even trillions of keys hardly collide."""
    return F.struct(F.xxhash64(value).alias("x"), F.xxhash64(F.lit(salt), value).alias("y"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_documents: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """Drop, everywhere, lines whose key occurs in at least ``min_documents`` rows.

    Keys shorter than ``min_chars`` characters are never dropped. The rest is
    joined by newlines again; ``n_lines`` (before) and ``n_dropped`` are added.
    A null text stays null and counts as one empty line. A line repeated within a
    row counts once; repeated rows count as documents of their own.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    keys = F.transform(lines, lambda line: F.when(
        F.char_length(F.btrim(line, F.lit(SPACES))) >= min_chars, _hash(ascii_lower(F.btrim(line, F.lit(SPACES))))))
    # Equal id and text mean equal marks, so this pair identifies a row well enough.
    row = _hash(F.struct(F.col(id_col), F.col(text)), "row")
    keyed = materialize(docs.select(row.alias("row"), keys.alias("keys")), "line-keys")

    shared = materialize(
        keyed.select(F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
        .groupBy("key").count().where(F.col("count") >= min_documents).select("key"), "shared-lines")
    hits = (keyed.select("row", F.posexplode("keys").alias("position", "key")).where("key IS NOT NULL")
            .join(shared, "key"))
    marks = (hits.groupBy("row").agg(F.sort_array(F.collect_set("position")).alias("_dropped"))
             .select(F.col("row").alias("_row"), "_dropped"))

    # A run of kept lines lies between two dropped ones; slices of runs keep this linear.
    n = F.size("_lines")
    bounds_from = F.concat(F.array(F.lit(-1)), F.col("_dropped"))
    bounds_to = F.concat(F.col("_dropped"), F.array(n))
    kept = F.flatten(F.zip_with(bounds_from, bounds_to,
                                lambda a, b: F.slice(F.col("_lines"), a + 2, b - a - 1)))
    joined = (docs.withColumn("_row", row).join(marks, "_row", "left").withColumn("_lines", lines))
    return joined.select(
        *[(F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(c)
           if c == text else F.col(f"`{c}`")) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        n.cast("long").alias("n_lines"), F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
