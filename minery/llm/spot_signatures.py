"""Fingerprints of documents from the content words that follow common words.

A common word (an article, preposition or the like) that stands before a content
word is an anchor. It and the next content words, common ones between them left
out, form one signature. Menus and lists have few anchors, running text has many,
so the set of signatures follows what a document says. The two sets of a given pair
are compared by their Jaccard similarity, unless their lengths alone show that they
cannot be similar.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
LANGUAGES = ("english", "french", "german", "spanish")


def common_words(languages: tuple[str, ...] = LANGUAGES) -> list[str]:
    """Spark's own stop words of these languages; needs a running session."""
    return sorted({w for name in languages for w in StopWordsRemover.loadDefaultStopWords(name)})


def with_signatures(docs: DataFrame, text: str, name: str, anchors: list[str], chain: int = 3) -> DataFrame:
    """Add ``name``: the sorted set of signature hashes of column ``text``.

    A text with words but no signature has one for all its words together; a null
    text, or one without words, has an empty set.
    """
    words, content, links = (f"_{part}_{name}" for part in ("words", "content", "links"))
    # The lowest bit of a word's hash says whether the word is common.
    marked = F.transform(F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), 0),
                         lambda w: F.when(w.isin(anchors), F.xxhash64(w).bitwiseOR(F.lit(1)))
                         .otherwise(F.xxhash64(w).bitwiseAND(F.lit(-2))))
    common = lambda w: w.bitwiseAND(F.lit(1)) == 1
    pairs = F.zip_with(F.col(words), F.concat(F.array(F.lit(0).cast("long")), F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))),
                       lambda w, before: F.when(~common(w), F.struct(w.alias("word"), F.when(common(before), before).alias("anchor"))))
    df = (docs.withColumn(words, marked).withColumn(content, F.filter(pairs, lambda p: p.isNotNull()))
          .withColumn(links, F.transform(content, lambda p: F.when(p["anchor"].isNotNull(), F.xxhash64(p["anchor"], p["word"])))))
    for step in range(1, chain):
        later = F.slice(content, step + 1, F.size(content))
        df = df.withColumn(links, F.zip_with(links, later, lambda link, p: F.when(
            link.isNotNull() & p.isNotNull(), F.xxhash64(link, p["word"]))))
    found = F.array_sort(F.array_distinct(F.array_compact(links)))
    return (df.withColumn(links, found)
            .withColumn(name, F.when((F.size(links) == 0) & (F.size(words) > 0), F.array(F.xxhash64(words))).otherwise(F.col(links)))
            .drop(words, content, links))


def fingerprint(signatures: Column) -> Column:
    """A short name of a signature set: its length and a 128-bit hash."""
    part = lambda *c: F.lpad(F.lower(F.hex(F.xxhash64(*c))), 16, "0")
    return F.concat(F.size(signatures).cast("string"), F.lit("-"), part(signatures), part(F.lit("set"), signatures))


def likeness(a: Column, b: Column, min_likeness: float = 0.05) -> Column:
    """Jaccard similarity of two signature sets, 0 where lengths keep it under ``min_likeness``.

    Two empty sets are alike; an empty set is unlike any other.
    """
    possible = F.least(F.size(a), F.size(b)) >= min_likeness * F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(~possible, 0.0)
            .otherwise(shared / (F.size(a) + F.size(b) - shared)))


def with_next_row(docs: DataFrame, columns: dict[str, str], id_col: str = "doc_id", text: str = "text",
                  n_ranges: int | None = None) -> DataFrame:
    """Add, under new names, ``columns`` of the row that follows in id order; the first row follows the last.

    Numeric ids are cut into ranges of about equal counts, and each range also gets
    the first row of the next, so no task sorts more than a range. Rows without id
    come first; rows that share an id are ordered by a hash of their text.
    """
    n = n_ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [i / (n + 1) for i in range(1, n + 1)], 100 * n)).first()[0] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast(f"array<{docs.schema[id_col].dataType.simpleString()}>")
    ranged = docs.withColumns({
        "_range": F.coalesce(F.size(F.filter(bounds, lambda c: c <= F.col(id_col))), F.lit(0)),
        "_place": F.struct(F.col(id_col), F.xxhash64(text))})
    # One row per range: its first place, and the range before it.
    rising = Window.orderBy("_range")
    heads = (ranged.groupBy("_range").agg(F.min("_place").alias("_first"))
             .withColumn("_before", F.coalesce(F.lag("_range").over(rising), F.max("_range").over(Window.partitionBy()))))
    own = F.struct(F.lit(False).alias("guest"), F.col("_range").alias("range"))
    guest = F.struct(F.lit(True).alias("guest"), F.col("_before").alias("range"))
    dealt = ranged.join(F.broadcast(heads), "_range").withColumn(
        "_in", F.explode(F.when(F.col("_place").eqNullSafe(F.col("_first")), F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_in.range").orderBy("_in.guest", "_place")
    return (dealt.withColumns({new: F.lead(old).over(order) for old, new in columns.items()})
            .where("NOT _in.guest").drop("_range", "_place", "_first", "_before", "_in"))
