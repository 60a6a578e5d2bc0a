"""SimHash fingerprints, BK-tree search and components against plain versions."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from minery.llm import simhash
from minery.llm.components import connected_components


def plain_components(n: int, links: list[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_fingerprint(text: str | None) -> int:
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(low))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition(rows):
    for row in rows[:40] + rows[-13:-5]:
        assert simhash.fingerprint_of(row[1].encode() if row[1] else None, 4) == plain_fingerprint(row[1])


def test_two_bands_always_stay_equal():
    masks = simhash.band_masks(4)
    rng = np.random.default_rng(0)
    for _ in range(300):
        flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not flips & m for m in masks)


@pytest.mark.parametrize("visits", [64, 1 << 21])
def test_tree_search_finds_every_link(monkeypatch, visits):
    monkeypatch.setattr(simhash, "VISITS", visits)
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(600)], np.uint64)
    prints = np.unique(seeds[rng.integers(0, 20, 600)] ^ flips)
    rng.shuffle(prints)
    shard = np.sort(rng.integers(0, 3, len(prints)))
    found = simhash.BkForest(shard, prints).components(prints, 4)
    near = (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4) & (shard[:, None] == shard[None, :])
    assert found.tolist() == plain_components(len(prints), np.argwhere(near).tolist())


def test_components_of_a_hub_a_path_and_a_pair(spark):
    hub = [(900, i) for i in range(300, 360)]
    path = [(i, i + 1) for i in range(1, 40)]
    rows = hub + path + [(70, 71), (71, 70), (5, 5), (None, 3), (80, 80)]
    found = dict(connected_components(spark.createDataFrame(rows, "a long, b long")).collect())
    want = {900: 300} | {i: 300 for i in range(300, 360)} | {i: 1 for i in range(1, 41)} | {70: 70, 71: 70}
    assert found == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("shard_rows", [1 << 17, 8])
def test_groups_match_brute_force(docs, rows, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    got = simhash.near_duplicate_groups(docs).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 4]
    label = plain_components(len(rows), near)
    want = []
    for i, r in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None]
        want.append((r[0], prints[i], min(ids, default=None)))
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in got), key=order) == sorted(want, key=order)


def test_one_row_of_each_group_stays(docs, no_docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == set(groups.values())
    assert simhash.drop_near_duplicates(no_docs).count() == 0
