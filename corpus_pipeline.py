"""From raw documents to token ids: the corpus operators run one after another.

Every stage works on all documents that the one before it kept, and its result is
written and read again before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minery.llm import byte_bpe, jobs, language_id, line_dedup, mixing, simhash
from minery.llm.tables import materialize
from minery.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or between two languages; labelled documents train the model."""
    found = language_id.identify(docs.withColumnRenamed("lang", "_lang"), language_id.fit(docs), min_score=0.02)
    return found.where("NOT ambiguous").withColumnRenamed("_lang", "lang").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share."""
    return line_dedup.drop_shared_lines(docs, min_documents=10, min_chars=1).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has its share of the words."""
    return mixing.mix_documents(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; ``intact`` says that decoding them gives the text back."""
    coded = byte_bpe.encode_texts(docs, byte_bpe.ByteBpe.from_file(jobs.vocabulary_file()), offsets=False)
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), "intact")


STAGES = [
    ("language identification", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
