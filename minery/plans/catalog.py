"""Catalogue counts and checks of the raw rating file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minery.functions.ordering import running_max_before, with_table_order
from minery.operators import activity
from minery.session import scratch_path
from minery.sources.tables import read_table
from minery.sources.writers import write_table


def _counts(spark: SparkSession, data_dir: str, distinct) -> DataFrame:
    ratings = read_table(spark, data_dir, "movie_ratings")
    lines = read_table(spark, data_dir, "basket_lines")
    parts = [(ratings, "user_id", "user"), (ratings, "movie_id", "movie"),
             (lines, "order_id", "order"), (lines, "product_id", "product")]
    out = None
    for table, col, entity in parts:
        row = table.agg(distinct(col).cast("bigint").alias("count")).select(
            F.lit(entity).alias("entity"), "count")
        out = row if out is None else out.unionByName(row)
    return out


def catalog_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of distinct users, movies, orders and products."""
    return _counts(spark, data_dir, F.count_distinct)


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """The same counts from HyperLogLog++ sketches (relative standard deviation ``rsd``).

    Sketches merge map-side, so no shuffle carries the distinct values.
    """
    return _counts(spark, data_dir, lambda c: F.approx_count_distinct(c, rsd))


def rating_activity_by_period(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``period, ratings, users, movies`` for every month, every year and ``all``; users and movies are estimates.

    The monthly summaries are written to ``output``, by default a new folder beside the
    checkpoints. ``operators.activity.merge_months`` adds the summary of later ratings.
    """
    path = output or scratch_path(spark, "rating-months")
    write_table(activity.summarize_months(read_table(spark, data_dir, "movie_ratings"), "rated_at", ["user_id", "movie_id"]), path)
    return activity.count_periods(spark.read.parquet(path)).withColumnsRenamed(
        {"rows": "ratings", "user_id": "users", "movie_id": "movies"})


def _valid_rating(col: F.Column) -> F.Column:
    return (col >= 0.5) & (col <= 5.0) & ((col * 2) == F.floor(col * 2))


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows with a null or out-of-range rating go to quarantine."""
    ok = F.col("rating").isNotNull() & _valid_rating(F.col("rating"))
    return ratings.where(ok), ratings.where(~ok).withColumn(
        "problem", F.when(F.col("rating").isNull(), F.lit("null_rating")).otherwise(F.lit("out_of_range")))


def rating_file_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Counts of null, out-of-range, exactly repeated, doubly rated and late rating rows.

    ``late`` rows have ``rated_at`` earlier than the largest ``rated_at`` of the
    rows before them in file order. The null and out-of-range rows
    are written to ``quarantine``, by default a new folder beside the checkpoints.
    """
    ratings = read_table(spark, data_dir, "movie_ratings")
    _, bad = split_ratings(ratings)
    write_table(bad, quarantine or scratch_path(spark, "rating-quarantine"))
    cols = ratings.columns
    rating = F.col("rating")
    simple = ratings.agg(
        F.count(F.when(rating.isNull(), 1)).alias("null_rating"),
        F.count(F.when(rating.isNotNull() & ~_valid_rating(rating), 1)).alias("out_of_range"),
        F.count(F.lit(1)).alias("_rows"))
    distinct_rows = ratings.select(*cols).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    pairs = (ratings.where(rating.isNotNull()).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_pair")))
    ordered = running_max_before(with_table_order(ratings), "rated_at", "_max_before")
    late = ordered.agg(F.count(F.when(F.col("rated_at") < F.col("_max_before"), 1)).alias("late"))
    s, d, p, lt = simple.first(), distinct_rows.first(), pairs.first(), late.first()
    rows = [("null_rating", s["null_rating"]), ("out_of_range", s["out_of_range"]),
            ("exact_repeat", s["_rows"] - d["_distinct"]), ("repeated_pair", p["repeated_pair"]),
            ("late", lt["late"])]
    return spark.createDataFrame(rows, "problem string, count bigint")


# DuckDB statements of the same results, over views named after the tables.

CATALOG_DISTINCT_COUNTS_SQL = """
SELECT 'user' AS entity, count(DISTINCT user_id)::BIGINT AS count FROM movie_ratings
UNION ALL SELECT 'movie', count(DISTINCT movie_id)::BIGINT FROM movie_ratings
UNION ALL SELECT 'order', count(DISTINCT order_id)::BIGINT FROM basket_lines
UNION ALL SELECT 'product', count(DISTINCT product_id)::BIGINT FROM basket_lines
"""

RATING_FILE_VALIDATION_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS pos FROM movie_ratings),
m AS (SELECT *, max(rated_at) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM r)
SELECT 'null_rating' AS problem, count(*) FILTER (WHERE rating IS NULL)::BIGINT AS count FROM movie_ratings
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE rating IS NOT NULL AND
    (rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2)))::BIGINT FROM movie_ratings
UNION ALL SELECT 'exact_repeat', ((SELECT count(*) FROM movie_ratings)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings)))::BIGINT
UNION ALL SELECT 'repeated_pair', count(*)::BIGINT FROM (SELECT user_id, movie_id FROM movie_ratings
    WHERE rating IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'late', count(*) FILTER (WHERE rated_at < mb)::BIGINT FROM m
"""
