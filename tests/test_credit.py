"""Credit jobs: laws of folds, splits, scaling and oversampling; naive Bayes by hand."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from minery.operators import features as ft
from minery.plans import credit


def test_feature_vectors_fit_on_training_rows(spark, sf001):
    rows = credit.credit_feature_vectors(spark, sf001).collect()
    widths = {len(r["features"]) for r in rows}
    assert len(widths) == 1
    train = np.array([r["features"] for r in rows if r["split"] == "train"])
    # Indicator blocks hold one 1 per column for training rows with a value.
    assert set(np.unique(train[:, 4:])) <= {0.0, 1.0}


def test_standardize_laws(spark, sf001):
    rows = credit.credit_standardize(spark, sf001).collect()
    x = np.array([r["features"] for r in rows if r["split"] == "train"])
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    sd = x.std(axis=0)
    assert np.all(np.isclose(sd, 1, atol=1e-9) | np.isclose(sd, 0, atol=1e-12))


def test_scaler_example(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [3.0, 5.0])], "id long, features array<double>")
    scaler = ft.fit_scaler(df, "features", 2)
    got = [r[0] for r in df.orderBy("id").select(scaler.apply(df["features"])).collect()]
    assert got == [[-1.0, 0.0], [1.0, 0.0]]


def test_one_hot_ignores_case_space_and_unseen(spark):
    rows = [(1, "train", " Own"), (2, "train", "own "), (3, "train", "RENT"), (4, "test", "free"),
            (5, "test", None), (6, "train", None)]
    df = spark.createDataFrame(rows, "id long, split string, c string")
    model = ft.fit_one_hot(df.where("split = 'train'"), ["c"])
    assert model.levels == {"c": ("own", "rent")}
    got = {(r["id"], r["level"]): r["value"] for r in ft.one_hot_long(df, model, "id").collect()}
    assert got[(1, "own")] == got[(2, "own")] == 1.0 and got[(3, "rent")] == 1.0
    assert got[(4, "own")] == got[(4, "rent")] == got[(5, "own")] == 0.0


@pytest.mark.parametrize("job,by", [(credit.credit_kfold, None), (credit.credit_stratified_folds, "label")])
def test_fold_laws(spark, sf001, job, by):
    a = job(spark, sf001).collect()
    ids = [r["applicant_id"] for r in a]
    assert len(ids) == len(set(ids)) == 437
    groups = Counter((r[by] if by else 0, r["fold"]) for r in a)
    for g in {k[0] for k in groups}:
        sizes = [groups.get((g, f), 0) for f in range(10)]
        assert max(sizes) - min(sizes) <= 1
    again = {r["applicant_id"]: r["fold"] for r in job(spark, sf001).collect()}
    assert again == {r["applicant_id"]: r["fold"] for r in a}
    in_order = sorted(ids)
    assert [again[i] for i in in_order] != [n % 10 for n in range(len(in_order))]


def test_holdout_size(spark, sf001):
    parts = Counter(r["part"] for r in credit.credit_holdout_split(spark, sf001).collect())
    assert abs(parts["test"] - round(0.25 * 437)) <= 1 and sum(parts.values()) == 437


def test_smote_laws(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(v) for v in rng.normal(size=3)], 0) for i in range(30)]
    rows += [(100 + i, [float(v) for v in rng.normal(loc=4, size=3)], 1) for i in range(8)]
    df = spark.createDataFrame(rows, "applicant_id long, features array<double>, label int")
    out = ft.smote(df, seed=5).collect()
    labels = Counter(r["label"] for r in out)
    assert labels[0] == labels[1] == 30
    minority = {r[0]: np.array(r[1]) for r in rows if r[2] == 1}
    pts = np.array(list(minority.values()))
    synth = [r for r in out if r["synthetic"]]
    assert len({r["applicant_id"] for r in out}) == len(out) and min(r["applicant_id"] for r in synth) > 107
    for r in synth:
        p = np.array(r["features"])
        on_segment = False
        for a in pts:
            for b in pts:
                d = b - a
                if np.allclose(a, b):
                    continue
                u = float(np.dot(p - a, d) / np.dot(d, d))
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(a + u * d, p, atol=1e-9):
                    on_segment = True
        assert on_segment
    originals = {r["applicant_id"]: r["features"] for r in out if not r["synthetic"]}
    assert originals == {r[0]: r[1] for r in rows}


def test_gaussian_nb_matches_numpy(spark, sf001):
    encoded, _ = credit.encode(credit._valid(spark, sf001))
    rows = encoded.collect()
    x = np.array([r["features"] for r in rows if r["split"] == "train"])
    y = np.array([r["label"] for r in rows if r["split"] == "train"])
    xt = np.array([r["features"] for r in rows if r["split"] == "test"])
    ids = [r["applicant_id"] for r in rows if r["split"] == "test"]
    eps = 1e-9 * x.var(axis=0).max()
    scores = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        ll = -0.5 * (np.log(2 * math.pi * var) + (xt - mu) ** 2 / var).sum(axis=1)
        scores.append(math.log(len(xc) / len(x)) + ll)
    want = dict(zip(ids, (scores[1] > scores[0]).astype(int)))
    got = {r["applicant_id"]: r["prediction"] for r in credit.credit_gaussian_nb(spark, sf001).collect()}
    assert got == want


def test_importance_has_a_row_per_feature(spark, sf0001):
    rows = credit.credit_feature_importance(spark, sf0001, trees=5).orderBy("position").collect()
    width = len(credit.credit_feature_vectors(spark, sf0001).first()["features"])
    assert [r["position"] for r in rows] == list(range(width))
    assert [(r["column"], r["level"]) for r in rows[:4]] == [("f1", None), ("f2", None), ("f5", None), ("f6", None)]
    assert sum(r["importance"] for r in rows) == pytest.approx(1)


def test_curves_count_applicants_and_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(m, round(float(rng.random()), 1), int(rng.random() < 0.4)) for m in ("a", "b") for _ in range(60)] + [("c", 0.3, 0)]
    found = credit.roc_curves(spark.createDataFrame(rows, "model string, probability double, label int")).collect()
    assert len(found) == 3 * 101
    for r in found:
        ones, zeros = ([p for m, p, y in rows if m == r.model and y == label] for label in (1, 0))
        assert (r.tp, r.fp) == tuple(sum(p >= r.threshold_pct / 100 for p in part) for part in (ones, zeros))
        pairs = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert r.auc == pytest.approx(pairs / (len(ones) * len(zeros)) if ones else 0)


def test_every_classifier_beats_guessing_on_held_out_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(i, x := rng.normal(size=3).round(2).tolist(), int(x[0] - x[1] + 0.5 * rng.normal() > 0.8)) for i in range(240)]
    train = spark.createDataFrame(rows, "applicant_id long, features array<double>, label int")
    found = credit.held_out_predictions(train, k=3, rounds=10, n_trees=10).collect()
    assert len(found) == 5 * len(rows)
    for model in credit.MODELS:
        mine = [(r.label, r.prediction) for r in found if r.model == model]
        hits, said, real = (sum(f(a, b) for a, b in mine) for f in (lambda a, b: a * b, lambda a, b: b, lambda a, b: a))
        assert 2 * hits / (said + real) > 0.7 > 2 * real / (len(mine) + real), model
