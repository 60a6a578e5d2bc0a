"""Frequent sets of up to five items against counting every combination."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from minery.operators import baskets as bk
from minery.operators import bitmaps
from minery.plans import baskets
from minery.session import cut_lineage


def frequent_by_counting(orders: dict[int, set[int]], n: int, floor: float, max_length: int) -> dict:
    counts: dict = {}
    for items in orders.values():
        for size in range(1, max_length + 1):
            for found in combinations(sorted(items), size):
                counts[found] = counts.get(found, 0) + 1
    return {found: count for found, count in counts.items() if count / n >= floor}


@pytest.fixture(scope="module")
def orders() -> dict[int, set[int]]:
    """Made-up orders around a few recurring groups; the first order holds every product."""
    rng = random.Random(11)
    groups = [(1, 2, 3, 4, 5, 6), (3, 4, 7, 8, 9), (10, 11, 12), (2, 9)]
    made = {o: {p for p in rng.choice(groups) if rng.random() < 0.85} | set(rng.sample(range(1, 25), 2)) for o in range(1, 300)}
    return {0: set(range(1, 25)), **made}


@pytest.fixture(scope="module")
def lines(spark, orders):
    rows = [(o, p) for o, items in orders.items() for p in items]
    return spark.createDataFrame(rows, "basket long, item long")


@pytest.mark.parametrize(("chunk", "portion"), [(30_000, 500_000), (40, 25)])
def test_sets_of_up_to_five_items_match_counting(spark, monkeypatch, orders, lines, chunk, portion):
    monkeypatch.setattr(bitmaps, "CHUNK_BASKETS", chunk)
    monkeypatch.setattr(bitmaps, "CANDIDATES_AT_ONCE", portion)
    found = bk.frequent_itemsets(lines, len(orders), 0.05, max_length=5).collect()
    expected = frequent_by_counting(orders, len(orders), 0.05, 5)
    assert {tuple(r["items"]): r["orders"] for r in found} == expected and len(found) == len(expected)
    assert {len(s) for s in expected} == {1, 2, 3, 4, 5}


def test_sets_too_many_to_send_are_joined(spark, monkeypatch, orders, lines):
    monkeypatch.setattr(bk, "SENT_SETS", 0)
    found = bk.frequent_itemsets(lines, len(orders), 0.05).collect()
    assert {tuple(r["items"]): r["orders"] for r in found} == frequent_by_counting(orders, len(orders), 0.05, 3)


def test_combinations_are_counted_where_they_are_listed(spark, monkeypatch, orders, lines):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().toString())
        return cut_lineage(df)

    monkeypatch.setattr(bk, "cut_lineage", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bk.frequent_itemsets(lines, len(orders), 0.05)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    triples = plans[-1]
    assert "SortMergeJoin" not in triples and "BroadcastHashJoin" in triples


def test_largest_sets_hold_no_other(spark, orders, lines):
    sets = frequent_by_counting(orders, len(orders), 0.05, 5)
    expected = {s for s in sets if len(s) > 1 and not any(set(s) < set(other) for other in sets)}
    got = bk.largest_sets(bk.frequent_itemsets(lines, len(orders), 0.05, max_length=5)).collect()
    assert {tuple(r["items"]) for r in got} == expected and len(got) == len(expected)
    for r in got:
        chance = 1.0
        for item in r["items"]:
            chance *= sets[item,] / len(orders)
        assert r["lift"] == pytest.approx(r["support"] / chance)


def test_no_orders_give_no_sets(spark):
    assert bk.frequent_itemsets(spark.createDataFrame([], "basket long, item long"), 1, 0.1, max_length=5).count() == 0


def test_bundles_carry_names_in_item_order(spark, sf0001):
    names = {r["product_id"]: r["product_name"] for r in spark.read.parquet(f"{sf0001}/products.parquet").collect()}
    found = baskets.product_bundles(spark, sf0001, 0.01).collect()
    assert found and all(r["names"] == [names.get(p) for p in r["items"]] for r in found)
    assert all(r["items"] == sorted(set(r["items"])) and r["size"] == len(r["items"]) for r in found)
