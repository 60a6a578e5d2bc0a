"""Url verdicts, secrets, source mixes and shards on made-up rows."""

from __future__ import annotations

import random
import re
import string
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from minery.llm import mixing, secret_scan, sharding, url_filters

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "bad.com/"), ("allow", "ok.bad.com/x")]


def test_verdicts_spread_over_aliases(spark):
    link = '<html><head><LINK href="{}" rel=canonical></head>'
    pages = [  # invented urls
        (1, "https://a.example.org/es/1?x=1", ""), (2, "http://A.org", None), (3, "http://b.org/q", ""), (4, "http://www.bad.com/p#top", ""),
        (5, "http://ok.bad.com/x/1", link.format("http://bad.com/p")), (6, "http://new.net/n", link.format("//bad.com/p")),
        (7, "http://other.net/", '<meta http-equiv="refresh" content="0; url=http://new.net/n?utm_source=f">'), (8, None, None), (9, "nothing", "x"),
        (10, "http://other.net/sub/page", link.format("/")), (11, "http://free.net/", ""), (12, "http://org.net/a", link.format("b")), (12, "http://org.net/a", "")]
    got = url_filters.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(pages)
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("a.org", "", None, "allow"), 3: ("b.org", "/q", "org/", "allow"),
        4: ("www.bad.com", "/p", "bad.com/", "block"), 5: ("ok.bad.com", "/x/1", "ok.bad.com/x", "allow"),
        6: ("new.net", "/n", None, "block"), 7: ("other.net", "/", None, "block"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("other.net", "/sub/page", None, "block"), 11: ("free.net", "/", None, "allow"), 12: ("org.net", "/a", None, "allow")}


def test_declared_targets_however_they_are_written(spark):
    # Invented pages.
    cases = [('<meta content="0;url=http://b.net/x?a=1&amp;b=2" http-equiv="refresh">', ["http://b.net/x?a=1&b=2"]),
             ("<META content='5; URL=\"/to\"' http-equiv=Refresh />", ["http://a.net/to"]),
             ("<meta content=0;url=//b.net/y http-equiv=refresh>", ["http://b.net/y"]),
             ('<meta http-equiv="refresh" content="30"><meta http-equiv="refresh" content="0; url=next">', ["http://a.net/d/next"]),
             ('<link href="http:&#x2F;&#47;b.net/?q=it&#39;s&#38;amp;" rel="canonical">', ["http://b.net/?q=it's&amp;"]),
             ('<meta name="description" content="url=http://b.net/"><meta http-equiv="refresh" content="30">', []), (None, [])]
    df = spark.createDataFrame([(html,) for html, _ in cases], "html string")
    found = df.select(url_filters.declared_targets(F.lit("http://a.net/d/page"), F.col("html"))).collect()
    assert [r[0] or [] for r in found] == [targets for _, targets in cases]


def test_a_block_reaches_redirects_with_content_first(spark):
    pages = [(1, "http://new.net/", '<meta content="0; url=http://mid.net/?a=1&amp;b=2" http-equiv="refresh">'),
             (2, "http://mid.net/?a=1&b=2", '<link rel="canonical" href="http://bad.com/p">'), (3, "http://mid.net/?a=1", "")]  # invented urls
    got = url_filters.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "allow"}


def test_secrets_known_and_random(spark):
    # All keys and passwords here are random and belong to nothing.
    rng = random.Random(1)
    key = lambda n, letters: "".join(rng.choices(letters, k=n))
    mixed = string.ascii_letters + string.digits
    plain = " ".join("".join(rng.choices(["the", "tion", "er", "ing", "and"], k=rng.randint(2, 6))) for _ in range(400))
    texts = [f"x Password = '{key(24, mixed)}' {plain}" for _ in range(60)]
    alone = key(40, mixed)
    texts += [f"é\U0001F600 {alone} end", "token: short token=abc secret:  \"abcdefgh", "AKIA" + "A" * 11, "AKIA" + "B" * 12,
              f"{'0af' * 11} {'0af' * 10}", None, "", "theandtioneringtheandtionering"]
    got = [r.spans for r in secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    for text, spans in zip(texts[:60], got):
        value = re.search("'(.*?)'", text)
        assert [(s.start, s.kind_no, s.end) for s in spans] == [(2, 0, value.end() - 1)]
    spell = [[(s.kind_no, texts[60 + i][s.start:s.end]) for s in spans] for i, spans in enumerate(got[60:])]
    assert spell == [[(3, alone)], [(0, 'secret:  "abcdefgh')], [], [(1, "AKIA" + "B" * 12)], [(2, "0af" * 11), (3, "0af" * 10)], [], [], []]


@pytest.fixture(scope="module")
def sized(docs):
    return docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), mixing.draw_of("doc_id").alias("draw"))


def test_mix_meets_its_targets(sized, rows):
    got = mixing.copies(sized, mixing.plan_mix(sized, (3, 1, 2), 1.5)).collect()
    again = mixing.copies(sized, mixing.plan_mix(sized, (3, 1, 2), 1.5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        taken[r.source] += r.copies * r["size"]
        size[r.source] += r["size"]
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    largest = defaultdict(int)
    for r in got:
        largest[r.source] = max(largest[r.source], r["size"])
    for s in target:
        assert target[s] <= 2 * size[s] and abs(taken[s] - target[s]) <= max(0.03 * target[s], largest[s] / 2)


def test_mixed_documents_keep_their_columns(docs, no_docs):
    mixed = mixing.mix_documents(docs, (3, 1, 2), 1.5)
    assert mixed.columns == docs.columns
    assert set(Counter(r.doc_id for r in mixed.where("doc_id < 200").collect()).values()) <= {1, 2}
    assert mixing.mix_documents(no_docs, (3, 1, 2), 1.5).count() == 0


def test_a_new_shard_only_takes():
    keys = np.random.default_rng(0).integers(-(1 << 62), 1 << 62, 20000)
    before, after = sharding.jump_hash(keys, 40), sharding.jump_hash(keys, 41)
    assert set(after[before != after]) == {40}
    counts = np.bincount(before, minlength=40)
    assert counts.min() > 350 and counts.max() < 650


@pytest.mark.parametrize("bucket_bytes", [1 << 26, 2000])
def test_shards_hold_every_row_once(docs, rows, bucket_bytes):
    read = lambda: sharding.shuffle_into_shards(docs, 4, bucket_bytes=bucket_bytes).collect()
    got = read()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r["size"] == len((r.text or "").encode()) + 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    place = lambda rows: sorted((r.shard, r.slot, str(r.doc_id)) for r in rows)
    assert place(read()) == place(got)


def test_equal_rows_fill_no_bucket_alone(spark):
    # A third of the rows are one row repeated, another part has no id and one text.
    rows = [(7, "again " * 10) if i % 3 == 0 else (None, "no id " * 10) if i % 3 == 1 and i < 900 else (i, f"text {i} " * 6) for i in range(3000)]
    repeated = spark.createDataFrame(rows, "doc_id long, text string")
    dealt = [sharding.scatter(repeated.repartition(n), 4, bucket_bytes=4000).groupBy("shard", "_bucket", "doc_id", "text")
             .agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect() for n in (3, 5)]
    sizes = Counter()
    for r in dealt[0]:
        sizes[r.shard, r._bucket] += r.bytes
    assert max(sizes.values()) < 2 * 4000 and sum(r.n for r in dealt[0]) == len(rows)
    assert {tuple(r) for r in dealt[0]} == {tuple(r) for r in dealt[1]}  # wherever rows came from


def test_no_rows_make_no_shards(no_docs):
    assert sharding.shuffle_into_shards(no_docs, 4).count() == 0


def test_long_pages_and_tokens_take_linear_time(spark):
    """A page of tags that never close and an inline image, both made up, of a million characters each."""
    start = time.monotonic()
    page = spark.createDataFrame([("<meta <link rel=canonical " * 40000 + '<link rel=canonical href="http://b.net/x">',)], "html string")
    assert page.select(url_filters.declared_targets(F.lit("http://a.net/"), F.col("html"))).first()[0] == ["http://b.net/x"]
    rng = random.Random(7)
    token = "".join(rng.choices(string.ascii_letters + string.digits, k=1_000_000))
    found = secret_scan.find_secrets(spark.createDataFrame([(1, f"src {token} end")], "doc_id long, text string")).first()
    assert all(4 <= s.start < s.end <= 4 + len(token) for s in found.spans)
    assert time.monotonic() - start < 200
