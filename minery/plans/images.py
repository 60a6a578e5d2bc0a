"""Image clustering and neighbour jobs over ``digit_images``.

Rows with exactly 784 pixel values in 0..255 are valid; the others are set
aside (quarantined), never repaired. Valid pixels are divided by 255 and every
job below works on those rescaled vectors. Clustering is correlation k-means:
points go to the centre with the highest Pearson correlation, centres move to
the plain mean of their points. All runs of a job (restarts, or every K of an
elbow curve) advance together, one pass over the cached vectors per round.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from minery.operators import cluster as km
from minery.operators.vectors import block_neighbors, projected_neighbors
from minery.session import cut_lineage, scratch_path
from minery.sources.images import WIDTH, as_bytes, check_images, l2_normalize, rescale, split_images
from minery.sources.tables import read_table
from minery.sources.writers import write_predictions, write_table

K = 8
SEED = 42
RESTARTS = 10
ELBOW_KS = tuple(range(2, 20))
NEIGHBORS = 5

# DuckDB statements of the same results, over views named after the tables.
VALID_IMAGE_SQL = """coalesce(len(pixels) = 784 AND list_bool_and(
    list_transform(pixels, lambda x: x IS NOT NULL AND x BETWEEN 0 AND 255)), false)"""

READ_IMAGE_VECTORS_SQL = f"""
SELECT image_id, CAST(coalesce(len(pixels), 0) AS INTEGER) AS width, {VALID_IMAGE_SQL} AS is_valid
FROM digit_images
"""

RESCALE_PIXELS_SQL = f"""
SELECT image_id, list_transform(pixels, lambda x: CAST(x AS DOUBLE) / 255.0) AS vec
FROM digit_images WHERE {VALID_IMAGE_SQL}
"""

L2_NORMALIZE_IMAGES_SQL = f"""
WITH v AS ({RESCALE_PIXELS_SQL}),
n AS (SELECT image_id, vec, sqrt(list_sum(list_transform(vec, lambda x: x * x))) AS norm FROM v)
SELECT image_id, CASE WHEN norm = 0 THEN vec ELSE list_transform(vec, lambda x: x / norm) END AS vec FROM n
"""


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = split_images(_images(spark, data_dir))
    return rescale(valid)


def _byte_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_bytes(split_images(_images(spark, data_dir))[0])


def _cached_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images, a byte per pixel, kept for the rounds of an iterative job.

    A lost cached block is recomputed from the scan, so the cache needs no
    checkpoint: its lineage is one read, one filter and one projection.
    """
    return _byte_vectors(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def read_image_vectors(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """``image_id, width, is_valid`` for every image row.

    The invalid rows (wrong width, a value outside 0..255 or a null) are written as
    parquet to ``quarantine``, by default a new folder beside the checkpoints.
    """
    images = _images(spark, data_dir)
    write_table(split_images(images)[1], quarantine or scratch_path(spark, "image-quarantine"))
    return check_images(images)


def rescale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``image_id, vec``: every valid image's pixels divided by 255."""
    return _vectors(spark, data_dir)


def l2_normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """``image_id, vec``: rescaled vectors at unit Euclidean length; zero rows stay zero."""
    return l2_normalize(_vectors(spark, data_dir))


def kmeans_plus_plus_seeds(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """``seed_no, image_id``: K centres drawn by k-means++ (squared Euclidean weights)."""
    vectors = _cached_vectors(spark, data_dir)
    ids = km.kmeans_pp(vectors, k, {0: seed})[0]
    vectors.unpersist()
    return spark.createDataFrame([(i + 1, int(v)) for i, v in enumerate(ids)], "seed_no int, image_id bigint")


def _fixed_start(vectors: DataFrame, k: int) -> np.ndarray:
    return km.lowest_id_centres(vectors, k)[1]


def image_cluster_assignment(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """``image_id, cluster, corr``: best of the K lowest-id images as centres (0..K-1)."""
    vectors = _byte_vectors(spark, data_dir)
    starts = _fixed_start(vectors, k)
    return km.labels(vectors, {0: starts}).select("image_id", "cluster", "corr")


def image_centroid_update(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """``cluster, size, centroid``: centres after one assignment round from the fixed start."""
    vectors = _cached_vectors(spark, data_dir)
    starts = _fixed_start(vectors, k)
    state = km.kmeans(vectors, {0: starts}, max_rounds=1)[0]
    sizes = km.sse(vectors, {0: state})
    vectors.unpersist()
    rows = [(c, sizes.get((0, c), (0, 0.0))[0], [float(v) for v in state["centres"][c]]) for c in range(k)]
    return spark.createDataFrame(rows, "cluster int, size bigint, centroid array<double>")


def _fixed_run(spark: SparkSession, data_dir: str, k: int) -> tuple[DataFrame, dict]:
    vectors = _cached_vectors(spark, data_dir)
    state = km.kmeans(vectors, {0: _fixed_start(vectors, k)})
    return vectors, state


def image_kmeans_fixed_start(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """``image_id, cluster, rounds``: correlation k-means from the K lowest-id images."""
    vectors, state = _fixed_run(spark, data_dir, k)
    rounds = state[0]["rounds"]
    return (km.labels(vectors, {0: state[0]["assigned"]})
            .select("image_id", "cluster", F.lit(rounds).cast("int").alias("rounds")))


def image_cluster_sse(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """``cluster, size, sse`` per final cluster, plus ``cluster = -1`` with the totals."""
    vectors, state = _fixed_run(spark, data_dir, k)
    per = km.sse(vectors, state)
    vectors.unpersist()
    rows = [(c, *per.get((0, c), (0, 0.0))) for c in range(k)]
    rows.append((-1, sum(r[1] for r in rows), float(sum(r[2] for r in rows))))
    return spark.createDataFrame(rows, "cluster int, size bigint, sse double")


def image_cluster_silhouette(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """``silhouette, clusters``: mean silhouette (distance 1 - correlation) of the fixed-start run."""
    vectors, state = _fixed_run(spark, data_dir, k)
    score, used = km.silhouette(vectors, {0: state[0]["assigned"]})[0]
    vectors.unpersist()
    return spark.createDataFrame([(float(score), used)], "silhouette double, clusters int")


def image_cluster_profiles(spark: SparkSession, data_dir: str, k: int = K, top: int = 5) -> DataFrame:
    """``cluster, size, mean_image, top_images, top_corr`` of the fixed-start clusters.

    Lists each cluster's ``top`` images that correlate most with its mean. An empty
    cluster shows the centre it kept and no images.
    """
    vectors, state = _fixed_run(spark, data_dir, k)
    means = state[0]["centres"]
    placed = km.labels(vectors, {0: state[0]["assigned"]}, measured={0: means})
    sizes = {r["cluster"]: r["count"] for r in placed.groupBy("cluster").count().collect()}
    order = Window.partitionBy("cluster").orderBy(F.round("corr", 9).desc(), "image_id")
    best: dict[int, list] = {c: [] for c in range(k)}
    for r in placed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).orderBy("rank").collect():
        best[r["cluster"]].append((r["image_id"], r["corr"]))
    vectors.unpersist()
    rows = [(c, sizes.get(c, 0), means[c].tolist(), [i for i, _ in best[c]], [v for _, v in best[c]]) for c in range(k)]
    return spark.createDataFrame(rows, "cluster int, size bigint, mean_image array<double>, top_images array<bigint>, "
                                       "top_corr array<double>")


def image_clustering_by_metric(spark: SparkSession, data_dir: str, k: int = K, output: str | None = None) -> DataFrame:
    """``metric, clusters, sse, silhouette`` of fixed-start k-means by three ways to compare images.

    The silhouette uses distance 1 - correlation throughout, so that rows compare.
    Every image's final cluster under each metric is written to ``output``, by
    default a new folder beside the checkpoints.
    """
    vectors = _cached_vectors(spark, data_dir)
    start, rows, placed = {0: _fixed_start(vectors, k)}, [], []
    for metric in km.METRICS:
        state = km.kmeans(vectors, start, metric=metric)
        assigned = {0: state[0]["assigned"]}
        total = sum(part for _, part in km.sse(vectors, state, metric=metric).values())
        score, used = km.silhouette(vectors, assigned, metric=metric)[0]
        rows.append((metric, used, float(total), float(score)))
        placed.append(km.labels(vectors, assigned, metric=metric).select(F.lit(metric).alias("metric"), "image_id", "cluster"))
    write_table(reduce(DataFrame.unionByName, placed), output or scratch_path(spark, "image-clusters-by-metric"))
    vectors.unpersist()
    return spark.createDataFrame(rows, "metric string, clusters int, sse double, silhouette double")


def image_elbow_curve(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = ELBOW_KS) -> DataFrame:
    """``k, sse, silhouette, rounds`` of fixed-start correlation k-means for every K in ``ks``."""
    vectors = _cached_vectors(spark, data_dir)
    _, lowest = km.lowest_id_centres(vectors, max(ks))
    state = km.kmeans(vectors, {k: lowest[:k] for k in ks})
    per = km.sse(vectors, state)
    sil = km.silhouette(vectors, {k: s["assigned"] for k, s in state.items()})
    vectors.unpersist()
    rows = []
    for k in ks:
        total = float(sum(v[1] for (r, _), v in per.items() if r == k))
        rows.append((k, total, float(sil.get(k, (0.0, 0))[0]), int(state[k]["rounds"])))
    return spark.createDataFrame(rows, "k int, sse double, silhouette double, rounds int")


def best_of_runs(vectors: DataFrame, k: int = K, restarts: int = RESTARTS, seed: int = SEED
                 ) -> tuple[DataFrame, dict]:
    """Restarted correlation k-means; ``image_id, cluster_by_silhouette, cluster_by_sse`` (1..K).

    Run ``r`` is seeded by k-means++ with seed ``seed + r``. The run with the
    highest silhouette and the run with the lowest total SSE label the images,
    ties to the lower run. Also returns per-run scores.
    """
    seeds = {r: seed + r for r in range(restarts)}
    picked = km.kmeans_pp(vectors, k, seeds)
    starts = {r: km.centres_of(vectors, ids) for r, ids in picked.items()}
    state = km.kmeans(vectors, starts)
    per = km.sse(vectors, state)
    sil = km.silhouette(vectors, {r: s["assigned"] for r, s in state.items()})
    scores = {r: {"sse": float(sum(v[1] for (rr, _), v in per.items() if rr == r)),
                  "silhouette": float(sil[r][0]), "rounds": int(state[r]["rounds"])} for r in state}
    by_sil = min(scores, key=lambda r: (-scores[r]["silhouette"], r))
    by_sse = min(scores, key=lambda r: (scores[r]["sse"], r))
    wide = km.label_columns(vectors, {"cluster_by_silhouette": state[by_sil]["assigned"],
                                      "cluster_by_sse": state[by_sse]["assigned"]}, first=1)
    return wide, {"scores": scores, "by_silhouette": by_sil, "by_sse": by_sse}


def image_clustering_best_of(spark: SparkSession, data_dir: str, k: int = K, restarts: int = RESTARTS,
                             seed: int = SEED, output: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """Best-of-``restarts`` correlation k-means labels (1..K) for every valid image.

    The invalid image rows are written to ``quarantine``, and both labellings as
    text, one line per image in ``image_id`` order, to ``output/by_silhouette`` and
    ``output/by_sse``. Both default to new folders beside the checkpoints.
    """
    images = _images(spark, data_dir)
    valid, bad = split_images(images, WIDTH)
    write_table(bad, quarantine or scratch_path(spark, "image-quarantine"))
    vectors = as_bytes(valid).persist(StorageLevel.MEMORY_AND_DISK)
    wide, _ = best_of_runs(vectors, k, restarts, seed)
    wide, output = cut_lineage(wide), output or scratch_path(spark, "image-clusters")
    write_predictions(wide, f"{output.rstrip('/')}/by_silhouette", "image_id", "cluster_by_silhouette")
    write_predictions(wide, f"{output.rstrip('/')}/by_sse", "image_id", "cluster_by_sse")
    return wide


def image_nearest_neighbors(spark: SparkSession, data_dir: str, k: int = NEIGHBORS) -> DataFrame:
    """``image_id, rank, neighbor_id, distance``: exact k nearest other images (Euclidean)."""
    found = block_neighbors(_byte_vectors(spark, data_dir), "image_id", "vec", k, metric="euclidean")
    return found.select(F.col("id").alias("image_id"), "rank", "neighbor_id", F.col("score").alias("distance"))


def image_correlation_neighbors(spark: SparkSession, data_dir: str, k: int = NEIGHBORS) -> DataFrame:
    """``image_id, rank, neighbor_id, corr``: the k other images of highest Pearson correlation."""
    found = block_neighbors(_byte_vectors(spark, data_dir), "image_id", "vec", k, metric="correlation")
    return found.select(F.col("id").alias("image_id"), "rank", "neighbor_id", F.col("score").alias("corr"))


def image_approx_neighbors(spark: SparkSession, data_dir: str, k: int = NEIGHBORS,
                           project_dim: int = 48, candidates: int = 24, seed: int = SEED) -> DataFrame:
    """Approximate k nearest Euclidean neighbours: candidates from the nearest cells of
    an index over random Gaussian projections. Reported distances are exact."""
    found = projected_neighbors(_vectors(spark, data_dir), "image_id", "vec", k,
                                project_dim=project_dim, candidates=candidates, seed=seed)
    return found.select(F.col("id").alias("image_id"), "rank", "neighbor_id", F.col("score").alias("distance"))

