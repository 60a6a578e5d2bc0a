"""Supports estimated from summaries stay within the stated error."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from minery.operators import sampling
from minery.plans import baskets


def test_estimated_supports_are_within_the_error(spark, sf001):
    eps, floor = 0.05, 0.1
    lines = baskets._lines(spark, sf001)
    n = lines.select("order_id").distinct().count()
    exact = {r["product_id"]: r["support"] for r in baskets.product_support(spark, sf001).collect()}
    assert sampling.summary_size(lines.count(), eps * n) < len(exact)  # or nothing would be forgotten
    found = {r["product_id"]: r["support"] for r in baskets.approx_product_support(spark, sf001, floor, eps).collect()}
    assert all(abs(found[p] - exact[p]) <= eps for p in found)
    assert {p for p, s in exact.items() if s >= floor + eps} <= found.keys() and found


def test_estimated_itemsets_are_within_the_error(spark, sf001):
    eps, floor = 0.002, 0.004
    exact = {tuple(r["items"]): r["support"] for r in baskets.frequent_product_itemsets(spark, sf001).collect() if r["size"] > 1}
    found = {tuple(r["items"]): r["support"] for r in baskets.approx_frequent_itemsets(spark, sf001, floor, eps=eps).collect()}
    assert all(-1e-9 <= exact[i] - found[i] <= eps for i in found)
    assert {i for i, s in exact.items() if s >= floor + eps} <= found.keys() and found


@pytest.mark.parametrize("parts", [1, 6])
def test_summaries_forget_only_rare_values(spark, monkeypatch, parts):
    monkeypatch.setattr(sampling, "BATCH_ROWS", 500)
    values = np.random.default_rng(3).zipf(1.3, 20000).clip(max=1 << 40).tolist()
    exact, max_error = Counter(values), 200
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(parts)
    found = {r.v: r.n for r in sampling.frequent_counts(rows, ["v"], len(values), max_error, "n").collect()}
    assert all(0 <= exact[v] - found.get(v, 0) <= max_error for v in exact)
    assert len(found) < len(exact) and any(found[v] < exact[v] for v in found)
