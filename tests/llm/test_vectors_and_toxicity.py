"""Vector codes against a plain Lloyd loop, and toxicity on held-out made-up texts."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from minery.llm import toxicity, vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codes by nested loops over Python integers."""
    cut = lambda v: [tuple(math.floor(x * 256) for x in v[i * len(v) // parts:(i + 1) * len(v) // parts]) for i in range(parts)]
    rows = sorted((key, cut(v)) for key, v in rows)
    books = [[v[p] for _, v in rows[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((apart(part, entry), n) for n, entry in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            owned = {}
            for _, v in rows:
                owned.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for n, members in owned.items():
                books[p][n] = tuple(sum(c) // len(members) for c in zip(*members))
    found = {key: [nearest(p, v[p]) for p in range(parts)] for key, v in rows}
    return {key: ("".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best)) for key, best in found.items()}, books


@pytest.mark.parametrize("rounds", [1, 3])
def test_codes_equal_a_plain_loop(spark, rounds):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(8)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(60)]
    odd = [(300, None), (301, [None] * 8), (302, [math.nan] * 8), (303, [math.inf] + [0.0] * 7), (304, []), (305, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "id long, v array<double>, code string").repartition(4)
    whole = table.where(vector_codes.is_whole(F.col("v")))
    books = vector_codes.fit(whole, "id", "v", parts=4, entries=6, rounds=rounds)
    want, want_books = plain_codes(rows, 4, 6, rounds)
    assert books.entries.tolist() == [[list(e) for e in book] for book in want_books]
    assert {r.id: (r.code, r.error) for r in vector_codes.encode(whole, "v", books).collect()} == want


def test_few_uneven_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.1, 0.2, 0.3]), (2, [1e30, -1e30, 0.0])], "id long, v array<double>")
    books = vector_codes.fit(table, "id", "v", parts=2, entries=64)
    assert [r.error for r in vector_codes.encode(table, "v", books).collect()] == [0, 0]
    assert vector_codes.fit(table.where("false"), "id", "v") is None


def made_up_texts(n, insults, seed):
    """Invented words; every second text holds some invented insults."""
    rng, sounds = random.Random(seed), "ta re mo li su na ke do vi pa".split()
    word = lambda: "".join(rng.choices(sounds, k=rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 300))]
        for _ in range(2 + len(words) // 50 if i % 2 else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), i % 2, "x"))
    return rows


def test_unseen_misspellings_are_toxic(spark):
    schema = "doc_id long, text string, toxic int, toxicity string"
    train = spark.createDataFrame(made_up_texts(600, ["grobzunk", "flixwurm", "brackhund"], 1), schema).repartition(3)
    model = toxicity.fit(train, train)
    tried = made_up_texts(200, ["grobzzunk", "Flixwurms", "brackkhund"], 2)
    odd = [(900, None, None, None), (901, "", None, None), (902, "ta " * 300000, None, None), (903, "?", None, None)]
    found = {r.doc_id: r.toxicity for r in toxicity.score_texts(spark.createDataFrame(tried + odd, schema), model).collect()}
    hits = [(found[i] >= 0.5) == bool(label) for i, _, label, _ in tried]
    assert sum(hits) >= 0.95 * len(hits)
    assert all(0 <= found[i] < 0.5 for i in (900, 901, 902, 903)) and found[900] == found[901]


def test_one_class_or_no_labels(spark):
    table = spark.createDataFrame([(1, "a b c", 0), (2, "d", 0)], "doc_id long, text string, toxic int")
    assert toxicity.fit(table, table).score("anything") == pytest.approx(0)
    assert toxicity.fit(table, table.where("false")).score("anything") == 0.5


def test_long_texts_count_like_their_parts(monkeypatch):
    text = " ".join(made_up_texts(3, ["zz"], 5)[1][1].split()[:40])
    whole = toxicity.ngram_counts(text)
    monkeypatch.setattr(toxicity, "BLOCK", 7)
    assert (toxicity.ngram_counts(text) == whole).all()
