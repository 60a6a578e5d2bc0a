"""Jobs over the ``documents`` and ``pages`` tables, one per corpus operator.

Each job takes the session and the folder of tables, applies its operator to
every row with production settings, and returns small columns (ids, counts,
hashes) that stand for the full output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minery.llm import (byte_bpe, language_id, line_dedup, mixing, quality_rules, secret_scan, sharding, simhash,
                        spot_signatures, toxicity, url_filters, vector_codes)
from minery.llm.tables import materialize
from minery.sources.tables import read_table

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/"))
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
N_SHARDS = 40


def vocabulary_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules, with blocks carried over to its aliases."""
    return url_filters.judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    kind = lambda no: F.size(F.filter("spans", lambda s: s["kind_no"] == no)).cast("long")
    known = secret_scan.spell(F.filter("spans", lambda s: s["kind_no"] < 3))
    return found.select("doc_id", kind(0).alias("n_assign"), kind(1).alias("n_access"), kind(2).alias("n_hex"),
                        F.sha2(known, 256).alias("base_sha256"), secret_scan.spell(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop every document by quality rules that hardly ever reject a good one."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality_rules.judge_quality(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")


def signature_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited copy and to the next document.

    The edited copy keeps the first half and takes its other half from the start of
    the next document.
    """
    docs, anchors = read_table(spark, data_dir, "documents").select("doc_id", "text"), spot_signatures.common_words()
    whole = docs.withColumn("text", F.coalesce("text", F.lit("")))
    signed = spot_signatures.with_next_row(spot_signatures.with_signatures(whole, "text", "own", anchors),
                                           {"text": "next_text", "own": "next"})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    both = spot_signatures.with_signatures(signed.withColumn("edited_text", edited), "edited_text", "edited", anchors)
    return both.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        spot_signatures.fingerprint(F.col("own")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        spot_signatures.likeness(F.col("own"), F.col("next")).alias("near_next"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    docs = read_table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                                    mixing.draw_of("doc_id").alias("draw")), "sized")
    plans = mixing.plan_mix(sized, MIX_WEIGHTS, MIX_SHARE)
    return mixing.copies(sized, plans).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the remaining text's hash after dropping lines found in ten or more documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document after shuffling the corpus into 40 shards."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    shards = sharding.shuffle_into_shards(marked, N_SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and hashes of every document's ids and of the bytes they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    codec = byte_bpe.ByteBpe.from_file(vocabulary_file())
    return byte_bpe.digest_round_trip(docs, codec).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_split")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its chain of near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    found = simhash.near_duplicate_groups(docs, shingle_words=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def vector_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every finite vector in ``embeddings``, its error, and the error of all vectors with its label."""
    rows = read_table(spark, data_dir, "embeddings").where(vector_codes.is_whole(F.col("embedding")))
    books = vector_codes.fit(rows, "vec_id", "embedding")
    if books is None:
        empty = F.lit(0).cast("long")
        return rows.select("vec_id", F.lit("").alias("code"), empty.alias("error"), empty.alias("label_error"),
                           F.lit("").alias("codebooks_sha256"))
    numbers = hashlib.sha256(",".join(str(n) for n in books.entries.reshape(-1).tolist()).encode()).hexdigest()
    coded = materialize(vector_codes.encode(rows, "embedding", books).select("vec_id", "label", "code", "error"), "codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(numbers).alias("codebooks_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the documents are held out from training."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
