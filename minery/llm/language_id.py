"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
hashed byte trigrams tells the languages with a 1 from those with a 0. A text
gets the language whose codeword lies nearest to the classifiers' margins; bits
that separate the languages better weigh more. One weak bit cannot decide alone,
and a text about as near to two codewords is flagged as ambiguous.

Training is one pass that counts trigrams per language over all labelled texts.
Only the counts, at most languages x ``BUCKETS`` numbers, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from minery.llm.tables import append_columns, text_bytes

BUCKETS = 1 << 14
BLOCK = 1 << 20  # bytes of text handled at a time
UNKNOWN = "und"


def trigram_counts(text: bytes) -> np.ndarray:
    """How often each hashed byte trigram occurs in ``text``, A-Z lower-cased."""
    counts = np.zeros(BUCKETS, np.int64)
    padded = b" " + text.lower() + b" "
    for at in range(0, len(padded) - 2, BLOCK):
        counts += np.bincount(_buckets(padded[at:at + BLOCK + 2]), minlength=BUCKETS)
    return counts


def _buckets(raw: bytes) -> np.ndarray:
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def count_by_language(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """Trigram counts ``lang``, ``bucket``, ``n`` over all rows with a text and a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for value, name in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
                by_lang.setdefault(name, []).append(value)
            for name, texts in by_lang.items():
                totals[name] = totals.get(name, 0) + trigram_counts(b"  ".join(texts))
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                              pa.array(counts[seen])], names=["lang", "bucket", "n"])

    rows = labelled.select(F.col(text), F.col(lang)).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    return (rows.mapInArrow(run, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A +1/-1 codeword of ``n`` rows: every possible split for up to 5 languages,
    else the best separated of 64 random codes with 10 bits per doubling."""
    if n <= 5:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return 1 - 2 * ((splits[None, :] >> np.arange(n)[:, None]) & 1)
    rng = np.random.default_rng(seed)
    best, best_distance = None, -1
    for _ in range(64):
        code = rng.choice([-1, 1], (n, 10 * int(np.ceil(np.log2(n)))))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        distance = ((code.shape[1] - code @ code.T) // 2 + np.eye(n, dtype=int) * code.shape[1]).min()
        if distance > best_distance:
            best, best_distance = code, distance
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, trigram weights per bit, and each bit's weight and scale."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weight: np.ndarray
    scale: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """The nearest language and how clearly it is nearest, 0 (a tie) to 1."""
        if not self.languages:
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        if len(text) < BUCKETS:
            found = self.weights[_buckets(b" " + text.lower() + b" ")].mean(axis=0)
        else:
            counts = trigram_counts(text)
            found = counts @ self.weights / counts.sum()
        loss = np.log1p(np.exp(np.clip(-2 * self.code * (found / self.scale), -50, 50))) @ self.bit_weight
        first, second = np.argsort(loss, kind="stable")[:2]
        return self.languages[first], float(1 - loss[first] / loss[second]) if loss[second] else 0.0


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Train on every row of ``labelled`` whose text and language are not null."""
    found = count_by_language(labelled, text, lang).toArrow()
    names = found.column("lang").to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    counts = np.zeros((len(languages), BUCKETS))
    counts[[place[n] for n in names], found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = code == 1, code == -1
    log_odds = (np.log(share.T @ ones / np.maximum(ones.sum(axis=0), 1))
                - np.log(share.T @ zeros / np.maximum(zeros.sum(axis=0), 1))) if len(languages) > 1 else np.zeros((BUCKETS, 0))
    expected = np.abs(share @ log_odds)
    scale = np.maximum(expected.mean(axis=0), 1e-9) if len(languages) > 1 else np.ones(0)
    return LanguageModel(languages, code, log_odds.astype(np.float32), scale / max(scale.sum(), 1e-9), scale)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.1) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (score under ``min_score``).

    A text that is null or has no letter gets ``und``, score 0 and is ambiguous.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                        StructField("ambiguous", BooleanType())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        has_letter = batch.column(1).to_pylist()
        found = [model.predict(value) if letter else (UNKNOWN, 0.0)
                 for value, letter in zip(text_bytes(batch.column(0)), has_letter)]
        scores = np.array([s for _, s in found], float)
        return [pa.array([name for name, _ in found], pa.string()), pa.array(scores), pa.array(scores < min_score)]

    letter = "_has_letter"
    checked = docs.withColumn(letter, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return append_columns(checked, [text, letter], added, compute).drop(letter)
