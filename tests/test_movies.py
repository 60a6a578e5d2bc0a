"""User neighbours and rating predictions against the sparse join and against plain NumPy."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from minery.plans import movies
from minery.sources.tables import read_table


def _lists(df, score: str) -> dict:
    return {(r["user_id"], r["rank"]): (r["neighbor_id"], round(r[score], 9) + 0.0) for r in df.collect()}


@pytest.fixture(scope="module")
def ratings(spark, sf0001):
    """Averaged ratings as a dense user x movie array (0: unrated), with the ids of both sides."""
    table = read_table(spark, sf0001, "movie_ratings").toPandas()
    mean = table.dropna(subset=["rating"]).groupby(["user_id", "movie_id"])["rating"].mean().unstack()
    return mean, table["movie_id"].nunique()


def _nearest(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns by falling score, ties by position, without the row itself."""
    scores = np.round(scores, 9)
    np.fill_diagonal(scores, -np.inf)
    return np.argsort(-scores, axis=1, kind="stable")[:, :min(n, len(scores) - 1)]


def _predicted(mean: pd.DataFrame, scores: np.ndarray, n: int, requests: pd.DataFrame) -> dict:
    near, place = _nearest(scores.copy(), n), {u: i for i, u in enumerate(mean.index)}
    out = {}
    for request, user, movie in requests.itertuples(index=False):
        value = 3.0
        if user in place and movie in mean.columns:
            row = place[user]
            rated = mean[movie].to_numpy()[near[row]]
            weight = scores[row, near[row]][~np.isnan(rated)]
            if abs(weight.sum()) > 0:
                value = round(float((weight * rated[~np.isnan(rated)]).sum() / weight.sum()), 9)
        out[request] = int(min(max(np.round(value), 0), 5))
    return out


@pytest.mark.parametrize("n", [5, 454])
def test_ratings_from_similar_users_match_plain_arrays(spark, sf0001, ratings, n):
    mean, _ = ratings
    spread = mean.max(axis=1) - mean.min(axis=1)
    values = mean.sub(mean.mean(axis=1), axis=0).div(spread.where(spread > 0), axis=0).fillna(0).to_numpy()
    norm = np.linalg.norm(values, axis=1, keepdims=True)
    unit = np.divide(values, norm, out=np.zeros_like(values), where=norm > 0)
    requests = read_table(spark, sf0001, "rating_requests").select("request_id", "user_id", "movie_id").toPandas()
    expected = _predicted(mean, np.round(unit @ unit.T, 9), n, requests)
    got = movies.movie_rating_prediction_cf(spark, sf0001, n)
    assert {r["request_id"]: r["prediction"] for r in got.collect()} == expected


def test_correlated_users_match_plain_arrays(spark, sf0001, ratings):
    mean, n_movies = ratings
    full = np.zeros((len(mean), n_movies))
    full[:, :mean.shape[1]] = mean.fillna(0)
    scores = np.nan_to_num(np.corrcoef(full))
    near = _nearest(scores.copy(), 20)
    ids = mean.index.to_numpy()
    expected = {(ids[u], r + 1): (ids[v], round(scores[u, v], 9) + 0.0) for u in range(len(ids)) for r, v in enumerate(near[u])}
    got = _lists(movies.user_pearson_neighbors(spark, sf0001, 20), "corr")
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-8 for k in got)


def test_holdout_uses_a_quarter_of_all_pairs(spark, sf0001, ratings):
    mean, _ = ratings
    row = movies.recommender_holdout_rmse(spark, sf0001).first()
    assert row["pairs"] == round(0.25 * int(mean.notna().sum().sum()))
    assert 0 < row["rmse"] < 2.5 and row["rmse_constant"] > 0


def test_recommendations_match_plain_arrays(spark, sf0001, ratings):
    mean, _ = ratings
    near = movies.user_cosine_neighbors(spark, sf0001, 12).toPandas()
    expected = {}
    for user, part in near.groupby("user_id"):
        rated = mean.loc[part["neighbor_id"]].to_numpy()
        weight = np.where(np.isnan(rated), 0, part["similarity"].to_numpy()[:, None])
        raters, den = (~np.isnan(rated)).sum(axis=0), weight.sum(axis=0)
        fits = (raters >= 3) & (np.round(den, 9) != 0) & mean.loc[user].isna().to_numpy()
        score = np.clip((weight * np.nan_to_num(rated)).sum(axis=0)[fits] / den[fits], 0, 5)
        ids = mean.columns.to_numpy()[fits]
        for rank, at in enumerate(np.lexsort((ids, -raters[fits], -np.round(score, 9)))[:10], 1):
            expected[user, rank] = (ids[at], round(score[at], 6), raters[fits][at])
    got = movies.movie_recommendations(spark, sf0001, min_raters=3, n_neighbors=12).collect()
    assert {(r["user_id"], r["rank"]): (r["movie_id"], round(r["score"], 6), r["raters"]) for r in got} == expected
    assert expected
