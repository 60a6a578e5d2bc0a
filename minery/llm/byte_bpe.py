"""Byte-level BPE: texts to token ids with character offsets, and back.

The vocabulary is a rank file (one base64 token and its rank per line). Every
byte stands for one printable character inside the ``tokenizers`` model, so any
text can be encoded and nothing is unknown. The split pattern cuts a text into
pieces; each distinct piece goes through the model once and is remembered, since
running text repeats most of its pieces.
"""

from __future__ import annotations

import base64
import codecs
import json
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from minery.llm.tables import append_columns

# The published split pattern of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1 << 18  # pieces of one generation that a task keeps the ids of
LONGEST_KEPT = 64  # characters; longer pieces hardly come again


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value.

    Printable Latin-1 characters stand for themselves; the others are numbered
    on from U+0100.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def merge_rules(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The two parts that merge into each token of several bytes, in rank order."""
    rules = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            best = min(pairs)
            if best >= rank:
                break
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            rules.append((parts[0], parts[1]))
    return rules


class ByteBpe:
    """One vocabulary, ready to encode and decode; travels to tasks as plain text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        chars = byte_characters()
        spell = lambda token: "".join(chars[b] for b in token)
        model = Tokenizer(models.BPE(vocab={spell(t): r for t, r in ranks.items()},
                                     merges=[(spell(a), spell(b)) for a, b in merge_rules(ranks)],
                                     ignore_merges=True))
        model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._start(model.to_str(), pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a rank file on the driver; tasks get its content with the job."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def __getstate__(self) -> tuple[str, str]:
        return self._spec, self._pattern

    def __setstate__(self, state: tuple[str, str]) -> None:
        self._start(*state)

    def _start(self, spec: str, pattern: str) -> None:
        self._spec, self._pattern = spec, pattern
        self._model: Tokenizer | None = None

    def _ready(self) -> None:
        """Build the model and the byte tables on first use in a process."""
        if self._model is not None:
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = json.loads(self._spec)["model"]["vocab"]
        self._bytes = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, rank in vocabulary.items():
            self._bytes[rank] = bytes(byte_of[c] for c in token)
        self._lengths = np.array([len(b) for b in self._bytes], np.int64)
        self._split = regex.compile(self._pattern)
        self._pieces: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._model = Tokenizer.from_str(self._spec)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``, as unsigned 32-bit integers."""
        self._ready()
        pieces = self._split.findall(text)
        if len(self._pieces) > REMEMBERED:
            # Pieces still in use come over from the older generation one by one; the others go with it.
            self._pieces, self._older = {}, self._pieces
        known, older = self._pieces, self._older
        fresh = set(pieces).difference(known)
        if older:
            again = [piece for piece in fresh if piece in older]
            known.update(zip(again, map(older.__getitem__, again)))
            fresh.difference_update(again)
        fresh = list(fresh)
        long_ones = []
        if fresh:
            coded = self._model.encode(fresh, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
            ends = np.cumsum(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(fresh))) * 4
            start = 0
            for piece, end in zip(fresh, ends.tolist()):
                known[piece] = ids[start:end]
                start = end
                if len(piece) > LONGEST_KEPT:
                    long_ones.append(piece)
        joined = b"".join(map(known.__getitem__, pieces))
        for piece in long_ones:
            del known[piece]
        return np.frombuffer(joined, "<u4")

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token the first character it touches and the end after its last.

        A token may hold only some bytes of a character; then it and its neighbours
        all span that character.
        """
        self._ready()
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80, dtype=np.int32) - 1
        ends = np.cumsum(self._lengths[ids])
        starts = ends - self._lengths[ids]
        return character[starts], character[ends - 1] + 1

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of the tokens in turn; a part of a text may end within a character."""
        self._ready()
        return b"".join(map(self._bytes.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids))

    def decode_stream(self, parts: Iterable[Iterable[int]]) -> Iterable[str]:
        """Text for each run of ids; a character split between runs comes with its last byte."""
        pending = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for part in parts:
            yield pending.decode(self.decode(part))
        if rest := pending.decode(b"", final=True):
            yield rest


def encode_texts(docs: DataFrame, codec: ByteBpe, text: str = "text", offsets: bool = True) -> DataFrame:
    """Add ``ids``, ``intact`` and, with ``offsets``, the character offsets ``starts`` and ``ends`` of the tokens.

    ``intact`` says that decoding the ids at once gave the text back.

    Null and empty texts have empty arrays.
    """
    names = ("ids", "starts", "ends") if offsets else ("ids",)
    added = StructType([StructField("intact", BooleanType()), *[StructField(n, ArrayType(IntegerType(), False)) for n in names]])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows, intact = [], []
        for value in batch.column(0):
            value = value.as_py() or ""
            ids = codec.encode(value)
            intact.append(codec.decode(ids) == value.encode())
            rows.append((ids, *codec.offsets(value, ids)) if offsets else (ids,))
        return [pa.array(intact), *[pa.array([r[i] for r in rows], pa.list_(pa.int32())) for i in range(len(names))]]

    return append_columns(docs, [text], added, compute)


def decode_ids(encoded: DataFrame, codec: ByteBpe, ids: str = "ids") -> DataFrame:
    """Add ``decoded`` (the exact bytes) and ``decoded_text`` (broken characters replaced).

    Null ids give null.
    """
    added = StructType([StructField("decoded", BinaryType()), StructField("decoded_text", StringType())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        raw = [codec.decode(row.values.to_numpy()) if row.is_valid else None for row in batch.column(0)]
        return [pa.array(raw, pa.binary()),
                pa.array([None if r is None else r.decode("utf-8", "replace") for r in raw], pa.string())]

    return append_columns(encoded, [ids], added, compute)


def digest_round_trip(docs: DataFrame, codec: ByteBpe, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``n_split`` without returning the ids.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the bytes that decoding them gives, and ``n_split`` counts
    characters that several tokens share. A null text counts as empty.
    """
    from hashlib import sha256

    added = StructType.fromDDL("n_tokens long, ids_sha256 string, decoded_sha256 string, n_split long")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for value in batch.column(0):
            value = value.as_py() or ""
            ids = codec.encode(value)
            starts, ends = codec.offsets(value, ids)
            shared = np.unique(starts[1:][starts[1:] < ends[:-1]])
            rows.append((len(ids), sha256(ids.tobytes()).hexdigest(), sha256(codec.decode(ids)).hexdigest(), len(shared)))
        return [pa.array([r[i] for r in rows], kind) for i, kind in
                enumerate((pa.int64(), pa.string(), pa.string(), pa.int64()))]

    return append_columns(docs, [text], added, compute)
