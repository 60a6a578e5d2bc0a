"""Image jobs against brute-force NumPy versions and their DuckDB statements."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from minery.operators.vectors import block_neighbors, slices
from minery.plans import images as im
from minery.sources.images import check_images, l2_normalize, rescale, split_images
from tests.oracle import assert_same


def _valid(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    path = os.path.join(data_dir, "digit_images.parquet")
    rows = duckdb.sql(f"SELECT image_id, pixels FROM read_parquet('{path}') "
                      f"WHERE {im.VALID_IMAGE_SQL} ORDER BY image_id").fetchall()
    ids = np.array([r[0] for r in rows], dtype=np.int64)
    x = np.array([r[1] for r in rows], dtype=np.float64) / 255.0
    return ids, x


def _z(x: np.ndarray) -> np.ndarray:
    c = x - x.mean(axis=1, keepdims=True)
    n = np.linalg.norm(c, axis=1, keepdims=True)
    return np.divide(c, n, out=np.zeros_like(c), where=n > 0)


def _brute_kmeans(x: np.ndarray, centres: np.ndarray, rounds: int = 300, tol: float = 1e-9):
    for r in range(1, rounds + 1):
        lab = np.round(_z(x) @ _z(centres).T, 9).argmax(axis=1)
        new = centres.copy()
        for c in range(len(centres)):
            if (lab == c).any():
                new[c] = x[lab == c].mean(axis=0)
        moved = np.abs(new - centres).max()
        assigned, centres = centres, new
        if moved <= tol:
            break
    return lab, centres, r


def _brute_silhouette(x: np.ndarray, lab: np.ndarray) -> float:
    d = 1.0 - _z(x) @ _z(x).T
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = (d[i, own].sum() - d[i, i]) / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab.tolist()) if c != lab[i])
        top = max(a, b)
        s[i] = 0.0 if top == 0 else (b - a) / top
    return float(s.mean())


def test_read_image_vectors_matches_sql(spark, sf001):
    assert_same(im.read_image_vectors(spark, sf001), sf001, im.READ_IMAGE_VECTORS_SQL)


def test_rescale_and_normalize_match_sql(spark, sf001):
    assert_same(im.rescale_pixels(spark, sf001), sf001, im.RESCALE_PIXELS_SQL)
    assert_same(im.l2_normalize_images(spark, sf001), sf001, im.L2_NORMALIZE_IMAGES_SQL)


def test_quarantine_keeps_bad_rows_apart(spark, tmp_path):
    good = [7] * 784
    rows = [(1, good), (2, good[:-1]), (3, good + [0]), (4, good[:-1] + [256]), (5, [-1] + good[1:]),
            (6, good[:-1] + [None]), (7, None), (8, [0] * 784)]
    images = spark.createDataFrame(rows, "image_id bigint, pixels array<int>")
    valid, bad = split_images(images)
    assert sorted(r[0] for r in valid.collect()) == [1, 8]
    assert sorted((r["image_id"], r["width"]) for r in bad.collect()) == [
        (2, 783), (3, 785), (4, 784), (5, 784), (6, 784), (7, 0)]
    flags = {r["image_id"]: r["is_valid"] for r in check_images(images).collect()}
    assert [k for k, v in sorted(flags.items()) if v] == [1, 8]
    normed = {r["image_id"]: r["vec"] for r in l2_normalize(rescale(valid)).collect()}
    assert normed[8] == [0.0] * 784
    assert sum(v * v for v in normed[1]) == pytest.approx(1.0)


def test_assignment_matches_numpy(spark, sf001):
    ids, x = _valid(sf001)
    expected = np.round(_z(x) @ _z(x[:8]).T, 9).argmax(axis=1)
    got = {r["image_id"]: r["cluster"] for r in im.image_cluster_assignment(spark, sf001).collect()}
    assert [got[i] for i in ids] == expected.tolist()


def test_fixed_start_sse_and_silhouette_match_numpy(spark, sf001):
    ids, x = _valid(sf001)
    lab, centres, rounds = _brute_kmeans(x, x[:8].copy())
    got = {r["image_id"]: (r["cluster"], r["rounds"]) for r in im.image_kmeans_fixed_start(spark, sf001).collect()}
    assert [got[i][0] for i in ids] == lab.tolist()
    assert {v[1] for v in got.values()} == {rounds}
    sse = {r["cluster"]: r["sse"] for r in im.image_cluster_sse(spark, sf001).collect()}
    total = sum(((x[lab == c] - centres[c]) ** 2).sum() for c in range(8))
    assert sse[-1] == pytest.approx(total, rel=1e-9)
    sil = im.image_cluster_silhouette(spark, sf001).first()
    assert sil["silhouette"] == pytest.approx(_brute_silhouette(x, lab), abs=1e-9)


def test_centroid_update_is_plain_mean(spark, sf001):
    ids, x = _valid(sf001)
    lab = np.round(_z(x) @ _z(x[:8]).T, 9).argmax(axis=1)
    rows = {r["cluster"]: r for r in im.image_centroid_update(spark, sf001).collect()}
    for c in range(8):
        want = x[lab == c].mean(axis=0) if (lab == c).any() else x[c]
        assert rows[c]["size"] == int((lab == c).sum())
        assert np.allclose(rows[c]["centroid"], want, atol=1e-12)


def test_elbow_curve_rows(spark, sf0001):
    rows = im.image_elbow_curve(spark, sf0001, ks=(2, 3, 4)).collect()
    assert [r["k"] for r in rows] == [2, 3, 4]
    assert all(-1 <= r["silhouette"] <= 1 and r["sse"] >= 0 for r in rows)


def test_best_of_labels_every_image(spark, sf001):
    ids, _ = _valid(sf001)
    rows = im.image_clustering_best_of(spark, sf001, restarts=3).collect()
    assert sorted(r["image_id"] for r in rows) == ids.tolist()
    for col in ("cluster_by_silhouette", "cluster_by_sse"):
        assert {r[col] for r in rows} <= set(range(1, 9))


def _brute_neighbors(ids, x, k, metric):
    if metric == "correlation":
        z = _z(x)
        key = -np.round(z @ z.T, 9)
    else:
        key = np.round(np.sqrt(np.maximum(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1), 0)), 9)
    np.fill_diagonal(key, np.inf)
    out = {}
    for i in range(len(ids)):
        order = np.lexsort((ids, key[i]))[:k]
        out[ids[i]] = ids[order].tolist()
    return out


@pytest.mark.parametrize("job,metric", [(im.image_nearest_neighbors, "euclidean"),
                                        (im.image_correlation_neighbors, "correlation")])
def test_neighbors_match_brute_force(spark, sf001, job, metric):
    ids, x = _valid(sf001)
    want = _brute_neighbors(ids, x, 5, metric)
    got: dict[int, list] = {}
    for r in job(spark, sf001).orderBy("image_id", "rank").collect():
        got.setdefault(r["image_id"], []).append(r["neighbor_id"])
    assert got == want


@pytest.mark.parametrize("metric", ["correlation", "euclidean"])
@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_neighbors_of_byte_vectors_with_copies_and_constants(spark, metric, block_rows):
    """Made-up images, among them many copies of one and several of a single grey."""
    x = np.random.default_rng(5).integers(0, 256, (300, 20)).astype(np.uint8)
    x[50:80], x[100:110] = x[3], np.arange(10)[:, None]
    ids = np.arange(300) * 7 % 300
    points = spark.createDataFrame([(int(i), bytearray(v.tobytes())) for i, v in zip(ids, x)], "id bigint, vec binary")
    got: dict[int, list] = {}
    for r in block_neighbors(points, "id", "vec", 5, metric, block_rows).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append(r["neighbor_id"])
    assert got == _brute_neighbors(ids, x / 255.0, 5, metric)


def test_approximate_neighbors_recall(spark, sf001):
    ids, x = _valid(sf001)
    want = _brute_neighbors(ids, x, 5, "euclidean")
    rows = im.image_approx_neighbors(spark, sf001).collect()
    hits = sum(1 for r in rows if r["neighbor_id"] in want[r["image_id"]])
    assert hits >= 0.9 * 5 * len(ids)
    pos = {int(i): n for n, i in enumerate(ids)}
    for r in rows:
        assert r["neighbor_id"] != r["image_id"]
        true = np.linalg.norm(x[pos[r["image_id"]]] - x[pos[r["neighbor_id"]]])
        assert r["distance"] == pytest.approx(true, abs=1e-9)


def test_cluster_profiles_match_numpy(spark, sf001):
    ids, x = _valid(sf001)
    lab, centres, _ = _brute_kmeans(x, x[:8].copy())
    rows = {r["cluster"]: r for r in im.image_cluster_profiles(spark, sf001).collect()}
    assert sorted(rows) == list(range(8))
    for c, r in rows.items():
        own = np.flatnonzero(lab == c)
        corr = _z(x[own]) @ _z(centres[c:c + 1])[0]
        best = np.lexsort((ids[own], -np.round(corr, 9)))[:5]
        assert r["size"] == len(own) and np.allclose(r["mean_image"], centres[c], atol=1e-9)
        assert r["top_images"] == ids[own][best].tolist() and np.allclose(r["top_corr"], corr[best], atol=1e-9)


def test_clusterings_by_metric(spark, sf001, tmp_path):
    ids, x = _valid(sf001)
    rows = {r["metric"]: r for r in im.image_clustering_by_metric(spark, sf001, output=str(tmp_path / "out")).collect()}
    placed = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(placed) == 3 * len(ids)
    sse = {r["cluster"]: r["sse"] for r in im.image_cluster_sse(spark, sf001).collect()}[-1]
    assert rows["correlation"]["sse"] == pytest.approx(sse, rel=1e-9)
    for metric, r in rows.items():
        found = {p["image_id"]: p["cluster"] for p in placed if p["metric"] == metric}
        lab = np.array([found[i] for i in ids])
        means = {c: x[lab == c].mean(axis=0) for c in set(lab.tolist())}
        assert r["clusters"] == len(means)
        assert r["sse"] == pytest.approx(sum(((x[lab == c] - m) ** 2).sum() for c, m in means.items()), rel=1e-6)
        assert r["silhouette"] == pytest.approx(_brute_silhouette(x, lab), abs=1e-9)
        if metric == "euclidean":
            apart = {c: ((x - m) ** 2).sum(axis=1) for c, m in means.items()}
            assert all(apart[c][i] <= min(d[i] for d in apart.values()) + 1e-9 for i, c in enumerate(lab.tolist()))


def test_batches_are_worked_on_in_small_pieces():
    batches = [pd.DataFrame({"n": range(at, at + rows)}) for at, rows in ((0, 2500), (2500, 0), (2500, 7))]
    pieces = list(slices(iter(batches), 1000))
    assert max(map(len, pieces)) == 1000 and pd.concat(pieces)["n"].tolist() == list(range(2507))
