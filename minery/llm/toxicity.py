"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is a bag of character n-grams, each taken inside one word with its edges.
Every n-gram has a small vector; a text is the weighted average of its n-grams'
vectors, and a linear softmax turns that average into a probability. Vectors and
softmax learn together, so a misspelt or inflected insult that no training text
holds still scores by the n-grams it shares with known ones.

Three details keep clean texts clean: n-grams found in many texts weigh less, a
word repeated in direct succession counts once, and ``PADDING`` empty n-grams join
every average, so that a handful of words cannot reach an extreme score.

At most ``max_texts`` labelled texts per class, chosen by a hash of their key,
train the model; each becomes at most ``BUCKETS`` counts before it leaves its task.
Scoring reads every text whole and needs only one weight per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from minery.llm.tables import append_columns

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
SIZES = (3, 4, 5)  # characters per n-gram, word edges included
COMMON = 0.03  # an n-gram found in this share of texts weighs half
RARE = 3  # n-grams of fewer training texts are not learnt
PADDING = 300
WIDTH = 8
SCALE = 100.0
BLOCK = 1 << 18  # words handled at a time


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram occurs in the words of ``text``."""
    words = text.lower().split()
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(words), BLOCK):
        block = words[at:at + BLOCK]
        before = [words[at - 1] if at else "", *block[:-1]]
        kept = " ".join(word for word, last in zip(block, before) if word != last)
        if kept:
            counts += np.bincount(_buckets(f" {kept} "), minlength=BUCKETS)
    return counts


def _buckets(text: str) -> np.ndarray:
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.concatenate([[0], np.cumsum(chars == 32)])
    found, code = [np.zeros(0, np.uint32)], np.zeros(len(chars), np.uint32)
    for size in range(1, min(max(SIZES), len(chars)) + 1):
        n = len(chars) - size + 1
        code = code[:n] * np.uint32(16777619) + chars[size - 1:] + np.uint32(1)
        if size in SIZES:
            inside = edges[size - 1:size - 1 + n] == edges[1:n + 1]  # no word edge but at the ends
            found.append(((code[inside] + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    """One weight per n-gram bucket, already multiplied through the softmax, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; null counts as empty."""
        counts = ngram_counts(text or "")
        margin = self.bias + SCALE * float(counts @ self.weights) / (counts.sum() + PADDING)
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def sample_labels(labels: DataFrame, key: str, label: str, max_texts: int) -> DataFrame:
    """At most ``max_texts`` keys with label 1 and as many with label 0, by a hash of the key."""
    draw = F.xxhash64(F.col(key).cast("string"), F.lit("toxicity"))
    rows = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"), draw.alias("_draw"))
    pick = lambda value: rows.where(F.col("_label") == value).distinct().orderBy("_draw", "_key").limit(max_texts)
    return pick(0).unionByName(pick(1))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_texts: int = 2000,
        steps: int = 200, batch: int = 128, toxic_weight: float = 0.35, seed: int = 1) -> ToxicityModel:
    """Train on the texts of a bounded sample of ``labels`` that are 0 or 1 (others are left out).

    Only the sampled keys, a few thousand at most, meet the texts. Of rows of
    ``docs`` with one key, one counts.
    Without a text of either class, the model gives every text the same score:
    0 without toxic texts, else 1; 0.5 without any text.
    """

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for at in range(part.num_rows):
                draw, value, words = (part.column(c)[at].as_py() for c in range(3))
                counts = ngram_counts(words or "")
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([draw]), pa.array([value], pa.int32()), pa.array([seen.astype(np.uint16).tobytes()]),
                     pa.array([counts[seen].astype(np.float32).tobytes()])], names=["draw", "label", "buckets", "counts"])

    sample = sample_labels(labels, key, label, max_texts)
    learnt = docs.select(key, text).join(F.broadcast(sample), F.col(key) == F.col("_key"))
    found = (learnt.select("_draw", "_label", text).mapInArrow(bags, "draw long, label int, buckets binary, counts binary")
             .groupBy("draw", "label").agg(F.min(F.struct("buckets", "counts")).alias("bag"))
             .select("draw", "label", "bag.*").toArrow().sort_by([("draw", "ascending"), ("label", "ascending")]))
    known = found.column("label").to_numpy().astype(int)
    if len(set(known)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 0.0 if not len(known) else (1000.0 if known[0] else -1000.0))
    texts = [(np.frombuffer(b, np.uint16), np.frombuffer(c, np.float32))
             for b, c in zip(found.column("buckets").to_pylist(), found.column("counts").to_pylist())]
    return _train(texts, known, steps, batch, toxic_weight, seed)


def _train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int, batch: int,
           toxic_weight: float, seed: int) -> ToxicityModel:
    """Gradient steps with momentum on n-gram vectors, softmax and bias at once."""
    holders = np.zeros(BUCKETS)
    for buckets, _ in texts:
        holders[buckets] += 1
    weigh = np.where(holders < RARE, 0, COMMON / (COMMON + holders / len(texts))).astype(np.float32)
    n_toxic = labels.sum()
    row_weight = np.where(labels == 1, toxic_weight / n_toxic, (1 - toxic_weight) / (len(labels) - n_toxic)) * len(labels)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    moving = [np.zeros_like(p) for p in (vectors, softmax, bias)]
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(steps):
        picked = order[step * batch:(step + 1) * batch]
        bags = np.zeros((len(picked), BUCKETS), np.float32)
        for row, at in enumerate(picked):
            buckets, counts = texts[at]
            bags[row, buckets] = SCALE * weigh[buckets] * counts / (counts.sum() + PADDING)
        averages = bags @ vectors
        logits = averages @ softmax + bias
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        chances[np.arange(len(picked)), labels[picked]] -= 1
        errors = (chances * row_weight[picked][:, None] / len(picked)).astype(np.float32)
        gradients = (bags.T @ (errors @ softmax.T), averages.T @ errors, errors.sum(axis=0))
        for parameter, gradient, move in zip((vectors, softmax, bias), gradients, moving):
            move *= 0.9
            move += gradient
            parameter -= (1 - step / steps) * move
    toxic = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel((vectors @ toxic * weigh).astype(np.float64), float(bias[1] - bias[0]))


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, 0 to 1, to every row; a null text scores like an empty one.

    Every column of ``docs`` stays but one named ``toxicity``, which is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([shared.value.score(value.as_py()) for value in batch.column(0)], pa.float64())]

    return append_columns(docs, [text], StructType([StructField("toxicity", DoubleType())]), compute)
