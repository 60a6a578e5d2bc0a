"""Lines, languages, tokens, quality measures and signatures on made-up documents."""

from __future__ import annotations

import base64
import math
import os
import pickle
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from minery.llm import byte_bpe, language_id, line_dedup, quality_rules, spot_signatures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shared_lines_go_and_others_keep_their_order(docs, rows, no_docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    seen = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    want = Counter()
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 10]
        want[r[0], "\n".join(kept) if r[1] is not None else None, len(lines), len(lines) - len(kept)] += 1
    assert any(k[3] for k in want)
    got = line_dedup.drop_shared_lines(docs, min_documents=10)
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == want
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_held_out_languages_are_recognised(docs, no_docs):
    held = F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False))
    model = language_id.fit(docs.where(~held))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    for odd in (200, 201, 202, 203):
        assert (found[odd].lang_pred, found[odd].score, found[odd].ambiguous) == ("und", 0.0, True)
    tried = [r for i, r in found.items() if i is not None and i % 4 == 1 and i < 120]
    assert sum(r.lang == r.lang_pred for r in tried) >= 0.97 * len(tried)
    nothing = language_id.fit(no_docs)
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("n", [2, 3, 5, 30])
def test_codewords_differ_in_several_bits(n):
    code = language_id.codewords(n)
    apart = min((code[i] != code[j]).sum() for i in range(n) for j in range(i))
    assert apart >= max(1, code.shape[1] // 4)


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_match_another_encoder_and_decode_back(docs, codec):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, codec), codec).collect():
        text = row.text or ""
        assert row.ids == other.encode_ordinary(text) and row.intact
        assert bytes(row.decoded) == text.encode() and row.decoded_text == text
        for token, start, end in zip(row.ids, row.starts, row.ends):
            assert other.decode_single_token_bytes(token) in text[start:end].encode()


def test_forgotten_pieces_change_no_ids(codec, rows, monkeypatch):
    want = [codec.encode(r[1] or "").tolist() for r in rows]
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 20)
    fresh = pickle.loads(pickle.dumps(codec))
    assert [fresh.encode(r[1] or "").tolist() for r in rows] == want


def test_a_character_split_between_runs_comes_once(codec):
    ids = codec.encode("a\U0001F600\U0001F9FFb")
    assert len(ids) > 4
    assert "".join(codec.decode_stream([i] for i in ids.tolist())) == "a\U0001F600\U0001F9FFb"


def test_measures_match_plain_counts(docs, rows):
    got = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.2), (1, 10, 0.2), (7, 400, 0.02), (30, 5000, 0.01)]
    df = spark.createDataFrame(cases, "k long, n long, p double")
    for r in df.withColumn("tail", quality_rules.binomial_tail(F.col("k"), F.col("n"), F.col("p"))).collect():
        exact = sum(math.comb(r.n, i) * r.p ** i * (1 - r.p) ** (r.n - i) for i in range(r.k + 1))
        assert r.tail == pytest.approx(exact, rel=1e-9)


def test_certified_rules_drop_junk_and_keep_good_documents(spark):
    # Made-up texts: junk carries a symbol after every word.
    def text(i: int, junk: bool) -> str:
        return " ".join(f"w{i * 7 + j}" + ("###" if junk else "") for j in range(60))
    docs = spark.createDataFrame([(i, text(i, i % 8 == 0), "en") for i in range(4000)] + [(9000, None, None)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 8 != 0)) for i in range(4000)] + [(1, None), (9, 1)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert not any(kept[i] for i in range(0, 4000, 8)) and not kept[9000]
    assert sum(not kept[i] for i in range(4000) if i % 8) <= 0.05 * 3500
    unlabelled = quality_rules.judge_quality(docs, labels.where("false")).collect()
    assert all(r.kept for r in unlabelled if r.doc_id != 9000)


def test_a_few_hundred_labels_certify_a_language(spark):
    # Made-up measures: junk is full of symbols; "rare" has too few labels for any promise.
    row = lambda i, lang, good: (i, lang, good, 100, 500, 0 if good else 90, 5 + i % 10, i % 7)
    sizes = {"en": 3000, "fr": 320, "es": 280, "rare": 40}
    measured = spark.createDataFrame([row(k * 10000 + i, lang, i % 8 != 0) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)],
                                     "doc_id long, stratum string, good boolean, n_words long, word_chars long, n_symbols long, "
                                     "n_capitals long, n_repeat_words long")
    cutoffs = quality_rules.certified_cutoffs(measured, quality_rules.RULES)
    judged = quality_rules.apply_rules(measured, cutoffs, quality_rules.RULES).collect()
    rejected = Counter((r.stratum, r.good) for r in judged if r.broken)
    assert rejected == {(lang, False): sizes[lang] // 8 for lang in ("en", "fr", "es")}


def test_signatures_follow_the_text(docs, no_docs):
    anchors = spot_signatures.common_words()
    signed = spot_signatures.with_signatures(docs, "text", "signs", anchors).collect()
    by_text = {}
    for r in signed:
        assert by_text.setdefault(r.text, r.signs) == r.signs and r.signs == sorted(set(r.signs))
        assert bool(r.signs) == bool(re.search(r"[^\W_]", r.text or ""))
    assert spot_signatures.with_signatures(no_docs, "text", "signs", anchors).count() == 0


def test_chains_skip_common_words(spark):
    one = spark.createDataFrame([("the cat of house runs far",), ("The cat, house runs far!",), ("the dog house runs far",)], "text string")
    a, b, c = (set(r.signs) for r in spot_signatures.with_signatures(one, "text", "signs", ["the", "of"]).collect())
    assert len(a) == 2 and len(b) == 1 and b < a and not c & a


def test_likeness_is_jaccard_or_pruned(spark):
    sets = [([], []), ([1], []), ([1, 2, 3], [2, 3, 4]), ([1], list(range(1, 100))), ([5, 6], [5, 6])]
    df = spark.createDataFrame(sets, "a array<long>, b array<long>")
    assert [r[0] for r in df.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 0.5, 0.0, 1.0]


@pytest.mark.parametrize("ranges", [1, 7])
def test_next_row_goes_round(docs, rows, ranges):
    got = spot_signatures.with_next_row(docs, {"text": "after"}, n_ranges=ranges).collect()
    assert len(got) == len(rows)
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    after = {a[0]: b[1] for a, b in zip(order, order[1:] + order[:1]) if a[0] != 210}
    assert {r.doc_id: r.after for r in got if r.doc_id != 210} == after
    assert np.isin([r.after for r in got if r.doc_id == 210], [order[0][1], order[-1][1]]).all()
