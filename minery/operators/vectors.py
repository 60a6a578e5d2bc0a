"""Dense-vector helpers shared by clustering and nearest-neighbour search.

Dense vectors (784 pixels) are best multiplied in blocks with NumPy rather
than element by element in SQL. Each helper here works on one Arrow batch or
one pair of blocks that Spark hands to a pandas function; Spark does the
partitioning, grouping and shuffling around them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minery.session import cut_lineage

ROUND = 9
SLICE_ROWS = 1024
QUERY_ROWS = 16_384  # queries of a task in the exact neighbour search
PAIRS_AT_ONCE = 4096


def _raw(column) -> np.ndarray:
    """A column of equal-length arrays as an ``n x d`` matrix, of small integers where it holds bytes."""
    rows = list(column)
    if not rows:
        return np.zeros((0, 0))
    if isinstance(rows[0], (bytes, bytearray)):
        return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
    return np.stack([np.asarray(v, dtype=np.float64) for v in rows])


def _values(raw: np.ndarray) -> np.ndarray:
    return raw / 255.0 if raw.dtype == np.uint8 else raw


def stack(column) -> np.ndarray:
    """A column of equal-length vectors as an ``n x d`` float matrix.

    A vector is an array of numbers, or bytes that stand for shares of 255.
    """
    return _values(_raw(column))


def slices(batches: Iterator[pd.DataFrame], rows: int = SLICE_ROWS) -> Iterator[pd.DataFrame]:
    """The same rows in pieces of at most ``rows``, so that work on a piece takes little memory."""
    for pdf in batches:
        for at in range(0, len(pdf), rows):
            yield pdf.iloc[at:at + rows]


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length; zero rows stay 0."""
    norm = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return np.divide(x, norm, out=np.zeros_like(x), where=norm > 0)


def centred_unit(x: np.ndarray) -> np.ndarray:
    """Rows centred on their own mean and scaled to unit length; constant rows become 0.

    The dot product of two such rows is their Pearson correlation, and 0 when
    either row is constant.
    """
    if x.size == 0:
        return x
    return unit(x - x.mean(axis=1, keepdims=True))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All squared Euclidean distances between rows of ``a`` and ``b`` (clipped at 0)."""
    d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * (a @ b.T)
    return np.maximum(d, 0.0)


def _top_k_rows(keys: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """For each row of ``keys`` (smaller is better), the column indices of the ``k``
    best entries ordered by (key, id); every entry tied with the k-th is kept
    before the final cut so that ties are broken by id exactly."""
    out = []
    m = keys.shape[1]
    for row in keys:
        if m <= k:
            cand = np.arange(m)
        else:
            part = np.argpartition(row, k - 1)[:k]
            limit = row[part].max()
            cand = np.nonzero(row <= limit)[0]
        order = np.lexsort((ids[cand], row[cand]))
        out.append(cand[order][:k])
    return out


def _exact_nearest(keys: np.ndarray, distances: np.ndarray, a: np.ndarray, b: np.ndarray, ids: np.ndarray,
                   k: int, slack: float = 1e-6) -> list[np.ndarray]:
    """The ``k`` nearest columns per row, measured by subtraction.

    ``distances`` come from an expanded square, whose rounding error can set equal
    vectors apart. Every column within ``slack`` of the ``k``-th is measured again;
    ``distances`` then hold the new values.
    """
    picks = []
    for row, key in enumerate(keys):
        limit = np.partition(key, k - 1)[k - 1] if len(key) > k else np.inf
        near = np.flatnonzero(np.isfinite(key) & (key <= limit + slack))
        exact = np.sqrt(((b[near] - a[row]) ** 2).sum(axis=1))
        distances[row, near] = exact
        picks.append(near[np.lexsort((ids[near], np.round(exact, ROUND)))][:k])
    return picks


def _local_top(metric: str, k: int):
    """A pandas function ranking, for each left row of one block pair, the right
    rows, keeping the local best ``k`` (self excluded)."""

    def score(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if metric == "correlation":
            return centred_unit(a) @ centred_unit(b).T
        return np.sqrt(squared_distances(a, b))

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        lpdf, rpdf = pdf[pdf["_side"] == 0], pdf[pdf["_side"] == 1]
        if len(lpdf) == 0 or len(rpdf) == 0:
            return pd.DataFrame({"id": pd.Series([], dtype="int64"),
                                 "neighbor_id": pd.Series([], dtype="int64"),
                                 "score": pd.Series([], dtype="float64")})
        a, b = stack(lpdf["_vec"]), stack(rpdf["_vec"])
        lid, rid = lpdf["_id"].to_numpy(), rpdf["_id"].to_numpy()
        s = score(a, b)
        keys = np.round(s, ROUND)
        if metric == "correlation":
            keys = -keys
        keys[lid[:, None] == rid[None, :]] = np.inf
        picks = _exact_nearest(keys, s, a, b, rid, k) if metric == "euclidean" else _top_k_rows(keys, rid, k)
        ids, nbrs, vals = [], [], []
        for i, cols in enumerate(picks):
            cols = cols[np.isfinite(keys[i, cols])]
            ids.extend([lid[i]] * len(cols))
            nbrs.extend(rid[cols].tolist())
            vals.extend(s[i, cols].tolist())
        return pd.DataFrame({"id": np.array(ids, dtype="int64"),
                             "neighbor_id": np.array(nbrs, dtype="int64"),
                             "score": np.array(vals, dtype="float64")})

    return fn


def _rank(scored: DataFrame, k: int, metric: str) -> DataFrame:
    key = F.round("score", ROUND)
    order = key.desc() if metric == "correlation" else key.asc()
    w = Window.partitionBy("id").orderBy(order, F.col("neighbor_id"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("id", "rank", "neighbor_id", "score"))


class _Nearest:
    """The ``k`` nearest candidates of every query of a block, while candidates pass by.

    Scores are first multiplied in single precision. Pairs that could belong to the best,
    given the largest possible rounding error, are then measured in double precision.
    """

    def __init__(self, raw: np.ndarray, ids: np.ndarray, k: int, metric: str):
        self.raw, self.ids, self.k, self.metric = raw, ids, k, metric
        self.single = np.empty(raw.shape, np.float32)
        self.square = np.empty(len(raw))
        for at in range(0, len(raw), SLICE_ROWS):
            x = self._compared(raw[at:at + SLICE_ROWS])
            self.single[at:at + SLICE_ROWS], self.square[at:at + SLICE_ROWS] = x, (x * x).sum(axis=1)
        self.flat = np.flatnonzero(self.square == 0) if metric == "correlation" else np.empty(0, np.int64)
        self.apart = np.full((len(raw), k), np.inf)  # distance or negative correlation, best first
        self.found = np.full((len(raw), k), np.iinfo(np.int64).max)

    def _compared(self, raw: np.ndarray) -> np.ndarray:
        return centred_unit(_values(raw)) if self.metric == "correlation" else _values(raw)

    def add(self, raw: np.ndarray, ids: np.ndarray) -> None:
        """Take in at most a few thousand candidates."""
        x = self._compared(raw)
        square = (x * x).sum(axis=1)
        score = self.single @ x.astype(np.float32).T
        worst = self.apart[:, -1] + 10.0 ** -ROUND
        if self.metric == "correlation":
            least = -worst
        else:  # a @ b - b @ b / 2 is the larger, the nearer b is to a
            score -= (square / 2).astype(np.float32)
            least = (self.square - worst * worst) / 2
        slack = (x.shape[1] + 8) * 2.0 ** -23 * (np.sqrt(self.square * square.max()) + square.max())
        score[self.ids[:, None] == ids] = -np.inf
        if len(self.flat):  # correlates 0 with all, so only the lowest ids can be among its best
            lowest = np.argsort(ids)[:self.k + 1]
            kept = score[np.ix_(self.flat, lowest)]
            score[self.flat] = -np.inf
            score[np.ix_(self.flat, lowest)] = kept
        new = np.flatnonzero(np.isinf(worst))
        if len(new) and len(ids) > self.k:
            least[new] = np.partition(score[new], -self.k, axis=1)[:, -self.k] - slack[new]
        floor = np.nextafter(np.maximum(least - slack, np.finfo(np.float32).min).astype(np.float32), np.float32(-np.inf))
        rows, columns = np.nonzero((score >= floor[:, None]) & (score > -np.inf))
        apart = np.empty(len(rows))
        for at in range(0, len(rows), PAIRS_AT_ONCE):
            part = slice(at, at + PAIRS_AT_ONCE)
            one, two = self._compared(self.raw[rows[part]]), x[columns[part]]
            apart[part] = -(one * two).sum(axis=1) if self.metric == "correlation" else np.sqrt(((two - one) ** 2).sum(axis=1))
        self._keep(rows, ids[columns], apart)

    def _keep(self, rows: np.ndarray, ids: np.ndarray, apart: np.ndarray) -> None:
        touched = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(touched, self.k)])
        ids = np.concatenate([ids, self.found[touched].ravel()])
        apart = np.concatenate([apart, self.apart[touched].ravel()])
        order = np.lexsort((ids, np.round(apart, ROUND), rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = place < self.k
        self.apart[rows[best], place[best]] = apart[order][best]
        self.found[rows[best], place[best]] = ids[order][best]

    def result(self) -> pd.DataFrame:
        rows, places = np.nonzero(np.isfinite(self.apart))
        apart = self.apart[rows, places]
        return pd.DataFrame({"id": self.ids[rows], "neighbor_id": self.found[rows, places],
                             "score": 0.0 - apart if self.metric == "correlation" else apart})


def _distinct_enough(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """Of equal vectors only the ``k + 1`` lowest ids can be among anyone's ``k`` nearest others."""
    if not len(pdf) or not isinstance(pdf["_vec"].iloc[0], (bytes, bytearray)):
        return pdf
    pdf = pdf.sort_values("_id")
    return pdf[pdf.groupby("_vec", sort=False).cumcount() <= k]


def block_neighbors(points: DataFrame, id_col: str, vec_col: str, k: int, metric: str = "euclidean",
                    block_rows: int = QUERY_ROWS) -> DataFrame:
    """Each point's ``k`` nearest other points, exactly.

    Points are hashed into blocks of at most about ``block_rows`` queries, smaller ones
    where cores would idle. A block's task reads its queries, then all points one batch
    after another, and keeps each query's best ``k``. So a point is copied once per block,
    and a task holds one block of queries, whatever the number of points or their skew.

    ``metric`` is ``euclidean`` (distance ascending) or ``correlation``
    (Pearson correlation descending, 0 for a constant vector). Keys are rounded
    to 9 places and ties go to the lower id. Returns ``id, rank, neighbor_id, score``.
    Exact search is quadratic in the number of points; see ``projected_neighbors``.
    """
    points = cut_lineage(points.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec")))
    n = points.count()
    cores = points.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n / block_rows), min(2 * cores, math.ceil(n / SLICE_ROWS)))
    sides = (points.select(F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int").alias("_block"), F.lit(0).alias("_side"), "_id", "_vec")
             .unionByName(points.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"),
                                        F.lit(1).alias("_side"), "_id", "_vec")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asking, nearest = [], None
        for batch in batches:
            asked = batch[batch["_side"] == 0]
            if len(asked):
                asking.append((_raw(asked["_vec"]), asked["_id"].to_numpy(np.int64)))
            known = _distinct_enough(batch[batch["_side"] == 1], k)
            if len(known) and nearest is None and asking:
                nearest = _Nearest(*map(np.concatenate, zip(*asking)), k, metric)
            if nearest is not None:
                for part in slices(iter([known]), SLICE_ROWS // 2):
                    nearest.add(_raw(part["_vec"]), part["_id"].to_numpy(np.int64))
        if nearest is not None:
            yield nearest.result()

    # Sorted this way, the rows of a task begin with its queries.
    found = (sides.repartition("_block").sortWithinPartitions("_block", "_side").groupBy("_block")
             .applyInPandas(search, "id long, neighbor_id long, score double"))
    return _rank(found, k, metric)


def random_projection(points: DataFrame, id_col: str, vec_col: str, dim: int, out_dim: int,
                      seed: int = 42) -> DataFrame:
    """``id_col, proj``: each vector times a seeded ``dim x out_dim`` Gaussian matrix
    scaled by ``1 / sqrt(out_dim)``, which keeps Euclidean distances in expectation
    (Johnson-Lindenstrauss). The matrix is broadcast (``dim x out_dim`` doubles)."""
    rng = np.random.default_rng(seed)
    matrix = rng.standard_normal((dim, out_dim)) / math.sqrt(out_dim)
    bc = points.sparkSession.sparkContext.broadcast(matrix)

    def fn(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            proj = stack(pdf["_vec"]) @ bc.value
            yield pd.DataFrame({"_id": pdf["_id"].to_numpy(), "_vec": list(proj)})

    return (points.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"))
            .mapInPandas(fn, "_id long, _vec array<double>")
            .withColumnRenamed("_id", id_col).withColumnRenamed("_vec", "proj"))


def cell_neighbors(points: DataFrame, id_col: str, vec_col: str, k: int, probes: int = 8, seed: int = 42,
                   block_rows: int = 2048, max_cells: int = 16384) -> DataFrame:
    """Approximate ``k`` nearest points by an inverted index of cells.

    About ``sqrt(n)`` points, at most ``max_cells``, are drawn as cell centres and
    broadcast. Every point belongs to the cell of its nearest centre and is
    compared with the members of its ``probes`` nearest cells, so the number of
    compared pairs grows with ``n ** 1.5``. A crowded cell is cut into parts of
    about ``block_rows`` points that meet in tasks of their own. Returns
    ``id, rank, neighbor_id, score``.
    """
    n_cells = min(max_cells, math.ceil(math.sqrt(points.count())))
    drawn = points.orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), id_col).limit(n_cells).select(vec_col).collect()
    if not drawn:
        return points.select(F.col(id_col).alias("id"), F.lit(0).alias("rank"), F.col(id_col).alias("neighbor_id"),
                             F.lit(0.0).alias("score"))
    centres = points.sparkSession.sparkContext.broadcast(np.array([r[0] for r in drawn], dtype=np.float64))

    def find_cells(batches):
        for pdf in batches:
            if len(pdf):
                nearest = np.argsort(squared_distances(stack(pdf["_vec"]), centres.value), axis=1, kind="stable")[:, :probes]
                yield pdf.assign(_cells=list(nearest.astype(np.int32)))

    placed = cut_lineage(points.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"))
                         .mapInPandas(find_cells, "_id long, _vec array<double>, _cells array<int>"))
    asks = placed.select(F.explode("_cells").alias("_cell"), "_id", "_vec")
    members = placed.select(F.col("_cells")[0].alias("_cell"), "_id", "_vec")
    parts = lambda rows, name: rows.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))
    sizes = F.broadcast(parts(asks, "_asking").join(parts(members, "_held"), "_cell"))  # at most max_cells rows
    own = lambda n: F.pmod(F.xxhash64("_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = (asks.join(sizes, "_cell").select("_cell", own("_asking").alias("_lb"), each("_held").alias("_rb"),
                                              F.lit(0).alias("_side"), "_id", "_vec")
             .unionByName(members.join(sizes, "_cell").select("_cell", each("_asking").alias("_lb"), own("_held").alias("_rb"),
                                                              F.lit(1).alias("_side"), "_id", "_vec")))
    found = sides.groupBy("_cell", "_lb", "_rb").applyInPandas(
        _local_top("euclidean", k), "id long, neighbor_id long, score double")
    return _rank(found, k, "euclidean")


def projected_neighbors(points: DataFrame, id_col: str, vec_col: str, k: int, project_dim: int = 48,
                        candidates: int = 24, probes: int = 8, seed: int = 42, block_rows: int = 2048) -> DataFrame:
    """Approximate ``k`` nearest Euclidean neighbours with exact reported distances.

    Vectors are first projected to ``project_dim`` dimensions; ``cell_neighbors``
    searches the projections and keeps ``candidates`` per point, so only short
    vectors are compared, and each with a small share of the others. The
    candidate pairs then fetch both full vectors by two equi-joins and are
    scored exactly in SQL; a neighbour missed by the search is the only error.
    Returns ``id, rank, neighbor_id, score``.
    """
    first = points.select(vec_col).first()
    proj = cut_lineage(random_projection(points, id_col, vec_col, len(first[0]) if first else 0, project_dim, seed))
    cands = cell_neighbors(proj, id_col, "proj", candidates, probes, seed, block_rows)
    full = points.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"))
    pairs = (cands.select("id", "neighbor_id")
             .join(full.select(F.col("_id").alias("id"), F.col("_vec").alias("_a")), "id")
             .join(full.select(F.col("_id").alias("neighbor_id"), F.col("_vec").alias("_c")), "neighbor_id"))
    sq = F.aggregate(F.zip_with("_a", "_c", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)
    scored = pairs.select("id", "neighbor_id", F.sqrt(sq).alias("score"))
    return _rank(scored, k, "euclidean")
