"""Movie jobs: rating matrix, neighbours, rating prediction and movie profiles.

Tables: ``movie_ratings``, ``rating_requests``, ``movie_actors``,
``movie_directors``, ``movie_genres``, ``movie_tags``, ``tag_names``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minery.functions.ordering import with_position
from minery.functions.random import hash32
from minery.functions.text import english_stop_words
from minery.operators import recommend as rc
from minery.operators import text as tx
from minery.operators.cosine import sparse_vectors, top_cosine
from minery.session import cut_lineage, scratch_path
from minery.sources.tables import read_table
from minery.sources.writers import write_predictions

USER_NEIGHBORS = 454
CONTENT_NEIGHBORS = 1654
CV_KS = (25, 455, 1655)
CV_FOLDS = 10
SEED = 42


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def user_movie_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One averaged rating per (user, movie); null ratings ignored, repeats averaged."""
    return rc.rating_matrix(_ratings(spark, data_dir)).select(
        "user_id", "movie_id", "rating", F.col("n").cast("bigint"))


def normalize_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating centred on the user's mean and divided by the user's range."""
    return rc.normalize_ratings(rc.rating_matrix(_ratings(spark, data_dir)))


def user_cosine_neighbors(spark: SparkSession, data_dir: str, n: int = USER_NEIGHBORS) -> DataFrame:
    """Each user's ``n`` most similar users by cosine of normalised ratings, zeros included."""
    matrix = rc.rating_matrix(_ratings(spark, data_dir))
    return rc.cosine_lists(rc.normalize_ratings(matrix), n)


def user_pearson_neighbors(spark: SparkSession, data_dir: str, n: int = USER_NEIGHBORS) -> DataFrame:
    """Each user's ``n`` most correlated users over zero-filled rating vectors."""
    ratings = _ratings(spark, data_dir)
    matrix = rc.rating_matrix(ratings)
    n_movies = ratings.select("movie_id").distinct().count()
    lists = rc.pearson_neighbors(matrix, n_movies, n)
    return lists.select("user_id", "rank", "neighbor_id", F.col("similarity").alias("corr"))


def _cf_predictions(matrix: DataFrame, requests: DataFrame, n_neighbors: int) -> DataFrame:
    near = rc.cosine_lists(rc.normalize_ratings(matrix), n_neighbors, requests)
    return rc.predict(requests, near.where("similarity <> 0"), matrix, "user_id", "neighbor_id", "user_id", n_neighbors)


def _written(spark: SparkSession, predictions: DataFrame, output: str | None) -> DataFrame:
    """The predictions, after writing them in request order."""
    predictions = cut_lineage(predictions)
    write_predictions(predictions, output or scratch_path(spark, "ratings"), "request_id", "prediction")
    return predictions


def movie_rating_prediction_pearson(spark: SparkSession, data_dir: str, n_neighbors: int = USER_NEIGHBORS,
                                    output: str | None = None) -> DataFrame:
    """Integer rating 0..5 for each request from the users whose ratings correlate most with its user's.

    Correlations are signed and rounded to 9 decimals. The predictions are also
    written one per line in request order to ``output``, by default a new folder
    beside the checkpoints.
    """
    ratings = _ratings(spark, data_dir)
    matrix = cut_lineage(rc.rating_matrix(ratings))
    requests = read_table(spark, data_dir, "rating_requests").select("request_id", "user_id", "movie_id")
    near = rc.pearson_neighbors(matrix, ratings.select("movie_id").distinct().count(), n_neighbors, requests)
    rated = matrix.select(F.col("user_id").alias("neighbor_id"), "movie_id", "rating")
    weight = F.round("similarity", 9)
    sums = (requests.join(near, "user_id").join(rated, ["neighbor_id", "movie_id"]).groupBy("request_id")
            .agg(F.round(F.sum(weight * F.col("rating")), 9).alias("num"), F.round(F.sum(weight), 9).alias("den")))
    result = requests.join(sums, "request_id", "left").select(
        "request_id", "user_id", "movie_id", rc.clamp_prediction(F.col("num"), F.col("den"), 3.0))
    return _written(spark, result, output)


def movie_rating_prediction_cf(spark: SparkSession, data_dir: str, n_neighbors: int = USER_NEIGHBORS,
                               output: str | None = None) -> DataFrame:
    """Integer rating 0..5 for each request from its user's most similar users.

    The predictions are also written one per line in request order to ``output``,
    by default a new folder beside the checkpoints.
    """
    matrix = rc.rating_matrix(_ratings(spark, data_dir))
    requests = read_table(spark, data_dir, "rating_requests").select("request_id", "user_id", "movie_id")
    preds = _cf_predictions(matrix, requests, n_neighbors)
    result = requests.join(preds, "request_id").select("request_id", "user_id", "movie_id", "prediction")
    return _written(spark, result, output)


def movie_recommendations(spark: SparkSession, data_dir: str, n: int = 10, min_raters: int = 10,
                          n_neighbors: int = USER_NEIGHBORS) -> DataFrame:
    """``user_id, rank, movie_id, score, raters``: the ``n`` unrated movies that similar users like best."""
    matrix = cut_lineage(rc.rating_matrix(_ratings(spark, data_dir)))
    near = rc.cosine_lists(rc.normalize_ratings(matrix), n_neighbors)
    return rc.recommend(near, matrix, n, min_raters)


# ----------------------------------------------------------------------------- profiles

def top3_actors_per_movie(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """First ``n`` actors of each movie by billing rank; identical repeated rows count once."""
    actors = read_table(spark, data_dir, "movie_actors").select(
        "movie_id", "actor_id", "actor_name", "ranking").dropDuplicates()
    order = Window.partitionBy("movie_id").orderBy(F.col("ranking").asc_nulls_last(), F.col("actor_id").asc(),
                                                   F.col("actor_name").asc_nulls_last())
    return (actors.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= n)
            .select("movie_id", "position", "actor_id", "actor_name", "ranking"))


def resolve_movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag uses with their text; uses of tags missing from the dictionary are dropped."""
    tags = read_table(spark, data_dir, "movie_tags")
    names = read_table(spark, data_dir, "tag_names").select("tag_id", "tag")
    source = F.when(F.col("user_id").isNotNull(), F.lit("user")).otherwise(F.lit("curated"))
    return tags.join(names, "tag_id").select("movie_id", "tag_id", "user_id", source.alias("source"), "tag")


def movie_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses of each tag on each movie by source, with the tag text."""
    return (resolve_movie_tags(spark, data_dir)
            .groupBy("movie_id", "tag_id", "source", "tag")
            .agg(F.count(F.lit(1)).cast("bigint").alias("uses")))


def movie_attribute_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-joined actors, directors, genres, user tags and curated tags per movie.

    Actors follow billing position; the other lists are in ascending order.
    Repeats are kept; NULL names are skipped.

    All five sources are stacked into one long table and gathered with a single
    grouping on the movie, instead of a chain of full outer joins.
    """
    actors = top3_actors_per_movie(spark, data_dir).select(
        "movie_id", F.lit("actors").alias("attr"), F.col("position").cast("string").alias("_key"),
        F.col("actor_name").alias("_value"))
    directors = read_table(spark, data_dir, "movie_directors").select(
        "movie_id", F.lit("directors").alias("attr"), F.col("director_name").alias("_key"),
        F.col("director_name").alias("_value"))
    genres = read_table(spark, data_dir, "movie_genres").select(
        "movie_id", F.lit("genres").alias("attr"), F.col("genre").alias("_key"), F.col("genre").alias("_value"))
    tags = resolve_movie_tags(spark, data_dir).select(
        "movie_id", F.concat("source", F.lit("_tags")).alias("attr"), F.col("tag").alias("_key"),
        F.col("tag").alias("_value"))
    stacked = actors.unionByName(directors).unionByName(genres).unionByName(tags)

    def gather(attr: str) -> F.Column:
        # Missing names are skipped; a list with no names at all is NULL.
        entries = F.collect_list(F.when((F.col("attr") == attr) & F.col("_value").isNotNull(),
                                        F.struct("_key", "_value")))
        values = F.transform(F.array_sort(entries), lambda e: e["_value"])
        return F.when(F.size(values) > 0, F.array_join(values, ",")).alias(attr)

    return stacked.groupBy("movie_id").agg(gather("actors"), gather("directors"), gather("genres"),
                                           gather("user_tags"), gather("curated_tags"))


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per movie: its five lists lower-cased without spaces, joined by spaces."""
    lists = movie_attribute_lists(spark, data_dir)

    def squeeze(col: str) -> F.Column:
        return F.coalesce(F.regexp_replace(F.lower(F.col(col)), r"[\s\p{Z}]", ""), F.lit(""))

    profile = F.concat_ws(" ", *[squeeze(c) for c in ("actors", "directors", "genres", "user_tags",
                                                      "curated_tags")])
    return lists.select("movie_id", profile.alias("profile"))


def _content_lists(spark: SparkSession, data_dir: str, n: int, stop_words: Sequence[str] | None = None,
                   wanted: DataFrame | None = None) -> DataFrame:
    """``movie_id, rank, neighbor_id, similarity``: lists of every movie, or of the ``movie_id`` values in ``wanted``."""
    stops = english_stop_words() if stop_words is None else stop_words
    profiles = cut_lineage(movie_profiles(spark, data_dir))
    counts = tx.term_counts(profiles, "movie_id", "profile", stops)
    vocab = tx.fit_vocabulary(counts, tx.document_counts(profiles), None)
    weights = tx.tfidf_weights(counts, vocab, "movie_id", capped=False)
    every = asked = cut_lineage(sparse_vectors(weights, "movie_id", "term", "weight", ids=profiles))
    if wanted is not None:
        asked = every.join(wanted.select(F.col("movie_id").alias("id")).distinct(), "id", "left_semi")
    return top_cosine(asked, n, every, skip_same=True).select(
        F.col("id").alias("movie_id"), "rank", "neighbor_id", F.col("score").alias("similarity"))


def movie_content_neighbors(spark: SparkSession, data_dir: str, n_neighbors: int = CONTENT_NEIGHBORS,
                            stop_words: Sequence[str] | None = None) -> DataFrame:
    """Each movie's ``n_neighbors`` most similar movies by TF-IDF cosine of profiles, zeros included."""
    return _content_lists(spark, data_dir, n_neighbors, stop_words)


def movie_rating_prediction_content(spark: SparkSession, data_dir: str,
                                    n_neighbors: int = CONTENT_NEIGHBORS,
                                    output: str | None = None) -> DataFrame:
    """Integer rating 0..5 for each request from the user's ratings of the most similar movies."""
    matrix = rc.rating_matrix(_ratings(spark, data_dir))
    requests = read_table(spark, data_dir, "rating_requests").select("request_id", "user_id", "movie_id")
    ranked = _content_lists(spark, data_dir, n_neighbors, wanted=requests).where("similarity > 0")
    preds = rc.predict(requests, ranked, matrix, "movie_id", "neighbor_id", "movie_id", n_neighbors)
    result = requests.join(preds, "request_id").select("request_id", "user_id", "movie_id", "prediction")
    return _written(spark, result, output)


# ----------------------------------------------------------------------------- evaluation

def _rmse(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    err = (F.col("prediction").cast("double") - F.col("rating"))
    return pred.groupBy(*by).agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def _pairs_with_position(matrix: DataFrame, seed: int, tag: str) -> DataFrame:
    keyed = matrix.withColumn("_h", hash32(seed, "user_id", "movie_id", tag=tag))
    return with_position(keyed, ["_h", "user_id", "movie_id"])


def recommender_holdout_rmse(spark: SparkSession, data_dir: str, test_share: float = 0.25,
                             n_neighbors: int = USER_NEIGHBORS, seed: int = SEED) -> DataFrame:
    """RMSE of user-based predictions on a seeded quarter of the rating pairs, fitted on the rest,
    beside the RMSE of always predicting 3."""
    matrix = rc.rating_matrix(_ratings(spark, data_dir))
    n = matrix.count()
    n_test = int(round(test_share * n))
    placed = _pairs_with_position(matrix, seed, "holdout")
    test = placed.where(F.col("position") < n_test)
    train = placed.where(F.col("position") >= n_test).select("user_id", "movie_id", "rating", "n")
    requests = test.select(F.concat_ws(":", "user_id", "movie_id").alias("request_id"), "user_id", "movie_id",
                           "rating")
    preds = _cf_predictions(train, requests.select("request_id", "user_id", "movie_id"), n_neighbors)
    scored = requests.join(preds, "request_id")
    err = F.col("prediction").cast("double") - F.col("rating")
    const = F.lit(3.0) - F.col("rating")
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("pairs"),
                      F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.sqrt(F.avg(const * const)).alias("rmse_constant"))


def recommender_cross_validation(spark: SparkSession, data_dir: str, ks: Sequence[int] = CV_KS,
                                 folds: int = CV_FOLDS, seed: int = SEED) -> DataFrame:
    """Mean of ten fold RMSEs for user-based and content-based prediction at each ``k``.

    Pairs are split once into folds by a seeded shuffle. All folds run in one
    plan keyed by ``cv``: each training pair is copied to the nine folds it
    trains. Neighbours are ranked once per fold to the largest ``k`` and every
    ``k`` (``n_neighbors = k - 1``) reads its prefix. Movie similarity does not
    depend on ratings and is computed once.
    """
    matrix = rc.rating_matrix(_ratings(spark, data_dir))
    placed = _pairs_with_position(matrix, seed, "kfold").withColumn("fold", (F.col("position") % folds).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    train = placed.select(F.explode(others).alias("cv"), "user_id", "movie_id", "rating", "n")
    held = placed.select(F.col("fold").alias("cv"), F.concat_ws(":", "user_id", "movie_id").alias("request_id"),
                         "user_id", "movie_id", "rating")
    requests = held.select("cv", "request_id", "user_id", "movie_id")
    max_n = max(ks) - 1
    grid = F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")
    by = ["cv"]

    user_ranked = cut_lineage(rc.cosine_lists(rc.normalize_ratings(train, by), max_n, requests, by).where("similarity <> 0"))
    content_ranked = cut_lineage(_content_lists(spark, data_dir, max_n).where("similarity > 0"))

    def predict_all(ranked: DataFrame, key: str, rated_by: str, method: str) -> DataFrame:
        with_k = ranked.select("*", grid).where(F.col("rank") <= F.col("k") - 1)
        cand = requests.join(with_k.select(*([] if key == "movie_id" else by), key, "neighbor_id",
                                           "similarity", "k"),
                             ([*by, key] if key == "user_id" else [key]))
        if rated_by == "user_id":
            rates = train.select("cv", F.col("user_id").alias("neighbor_id"), "movie_id", "rating")
            joined = cand.join(rates, ["cv", "neighbor_id", "movie_id"])
        else:
            rates = train.select("cv", "user_id", F.col("movie_id").alias("neighbor_id"), "rating")
            joined = cand.join(rates, ["cv", "user_id", "neighbor_id"])
        sums = joined.groupBy("cv", "request_id", "k").agg(
            F.sum(F.col("similarity") * F.col("rating")).alias("_num"), F.sum("similarity").alias("_den"))
        every = held.select("cv", "request_id", "rating", grid)
        preds = every.join(sums, ["cv", "request_id", "k"], "left").select(
            "cv", "k", "rating", rc.clamp_prediction(F.col("_num"), F.col("_den")))
        per_fold = _rmse(preds, ["k", "cv"])
        return per_fold.groupBy("k").agg(F.avg("rmse").alias("mean_rmse")).select(
            F.lit(method).alias("method"), F.col("k").cast("int"), "mean_rmse")

    return (predict_all(user_ranked, "user_id", "user_id", "user_cf")
            .unionByName(predict_all(content_ranked, "movie_id", "movie_id", "content")))


# DuckDB statements of the same results, over views named after the tables.

USER_MOVIE_RATING_MATRIX_SQL = """
SELECT user_id, movie_id, avg(rating) AS rating, count(*)::BIGINT AS n
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""

NORMALIZE_USER_RATINGS_SQL = """
WITH m AS (SELECT user_id, movie_id, avg(rating) AS rating FROM movie_ratings
           WHERE rating IS NOT NULL GROUP BY user_id, movie_id),
s AS (SELECT user_id, avg(rating) AS mean, min(rating) AS lo, max(rating) AS hi FROM m GROUP BY user_id)
SELECT user_id, movie_id, CASE WHEN hi = lo THEN 0.0 ELSE (rating - mean) / (hi - lo) END AS value
FROM m JOIN s USING (user_id)
"""

TOP3_ACTORS_PER_MOVIE_SQL = """
WITH a AS (SELECT DISTINCT movie_id, actor_id, actor_name, ranking FROM movie_actors),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id
                                   ORDER BY ranking ASC NULLS LAST, actor_id, actor_name)::INT AS position FROM a)
SELECT movie_id, position, actor_id, actor_name, ranking FROM r WHERE position <= 3
"""

RESOLVE_MOVIE_TAGS_SQL = """
SELECT t.movie_id, t.tag_id, t.user_id, CASE WHEN t.user_id IS NOT NULL THEN 'user' ELSE 'curated' END AS source,
       n.tag
FROM movie_tags t JOIN tag_names n ON t.tag_id = n.tag_id
"""

MOVIE_TAG_COUNTS_SQL = """
SELECT t.movie_id, t.tag_id, CASE WHEN t.user_id IS NOT NULL THEN 'user' ELSE 'curated' END AS source,
       n.tag, count(*)::BIGINT AS uses
FROM movie_tags t JOIN tag_names n ON t.tag_id = n.tag_id GROUP BY ALL
"""

_LISTS_CTE = """
a AS (SELECT DISTINCT movie_id, actor_id, actor_name, ranking FROM movie_actors),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id
                                   ORDER BY ranking ASC NULLS LAST, actor_id, actor_name) AS position FROM a),
act AS (SELECT movie_id, string_agg(actor_name, ',' ORDER BY position) AS actors FROM r
        WHERE position <= 3 GROUP BY movie_id),
dir AS (SELECT movie_id, string_agg(director_name, ',' ORDER BY director_name) AS directors
        FROM movie_directors GROUP BY movie_id),
gen AS (SELECT movie_id, string_agg(genre, ',' ORDER BY genre) AS genres FROM movie_genres GROUP BY movie_id),
tg AS (SELECT t.movie_id, t.user_id IS NOT NULL AS by_user, n.tag
       FROM movie_tags t JOIN tag_names n ON t.tag_id = n.tag_id),
ut AS (SELECT movie_id, string_agg(tag, ',' ORDER BY tag) AS user_tags FROM tg WHERE by_user GROUP BY movie_id),
ct AS (SELECT movie_id, string_agg(tag, ',' ORDER BY tag) AS curated_tags FROM tg WHERE NOT by_user
       GROUP BY movie_id),
ids AS (SELECT movie_id FROM act UNION SELECT movie_id FROM dir UNION SELECT movie_id FROM gen
        UNION SELECT movie_id FROM ut UNION SELECT movie_id FROM ct),
lists AS (SELECT ids.movie_id, actors, directors, genres, user_tags, curated_tags FROM ids
          LEFT JOIN act USING (movie_id) LEFT JOIN dir USING (movie_id) LEFT JOIN gen USING (movie_id)
          LEFT JOIN ut USING (movie_id) LEFT JOIN ct USING (movie_id))
"""

MOVIE_ATTRIBUTE_LISTS_SQL = "WITH " + _LISTS_CTE + " SELECT * FROM lists"

MOVIE_PROFILES_SQL = ("WITH " + _LISTS_CTE + """
SELECT movie_id, concat_ws(' ',
  coalesce(regexp_replace(lower(actors), '[\\s\\p{Z}]', '', 'g'), ''),
  coalesce(regexp_replace(lower(directors), '[\\s\\p{Z}]', '', 'g'), ''),
  coalesce(regexp_replace(lower(genres), '[\\s\\p{Z}]', '', 'g'), ''),
  coalesce(regexp_replace(lower(user_tags), '[\\s\\p{Z}]', '', 'g'), ''),
  coalesce(regexp_replace(lower(curated_tags), '[\\s\\p{Z}]', '', 'g'), '')) AS profile
FROM lists
""")
