"""Vector compression: every vector becomes one codebook index per part.

Vectors are scaled to integers and cut into equal parts. Each part position has a
codebook, refined by Lloyd rounds (assign every part to its nearest entry, then
move each entry to the mean of its parts). All arithmetic is on integers, so the
codebooks do not depend on how Spark splits the rows.

Members live with their entry: parts are partitioned by (position, entry, salt).
A round checks the residents where they are, and only parts whose nearest entry
changed travel in the next shuffle. The salt splits an entry that owns a large
share of all parts over several partitions; of each partition only one sum per
entry leaves. Codebooks hold positions x entries x width numbers, whatever the
number of vectors. Codes come from a last pass over the vectors in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from minery.llm.tables import append_columns, materialize

SCALE = 256
LIMIT = 1 << 26  # scaled components beyond this are set to it, so that squared distances fit 64 bits
RESIDENTS = 1 << 20  # parts that one (position, entry, salt) holds at most, if salts spread them evenly
MIN_SALTS = 8


def is_whole(vector: Column) -> Column:
    """True for a vector with components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def cut(column: pa.Array, dimension: int, parts: int) -> np.ndarray:
    """Rows x parts x width integers; zeros fill up the last part where the length doesn't divide evenly."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimension)
    scaled = np.clip(np.floor(flat.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)
    width = -(-dimension // parts)
    return np.pad(scaled, ((0, 0), (0, width * parts - dimension))).reshape(len(column), parts, width)


@dataclass
class Codebooks:
    """Entries as parts x entries x width integers, for vectors of one ``dimension``."""

    entries: np.ndarray
    dimension: int

    def nearest(self, position: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each member's nearest entry at ``position`` (the lower index if tied) and its squared distance."""
        distance = sum((members[:, None, i] - self.entries[None, position, :, i]) ** 2 for i in range(members.shape[1]))
        best = distance.argmin(axis=1)
        return best, distance[np.arange(len(members)), best]


def fit(rows: DataFrame, key: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks that start as the parts of the ``entries`` smallest keys, after ``rounds`` Lloyd rounds.

    ``rows`` holds whole vectors; those whose length differs from the first one's
    are left out. Fewer rows than ``entries`` give smaller codebooks, no row none.
    """
    first = rows.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(1).first()
    if first is None:
        return None
    dimension = len(first[1])
    fitting = rows.where(F.size(vector) == dimension).select(key, vector)
    seeds = fitting.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).collect()
    books = Codebooks(cut(pa.array([s[1] for s in seeds]), dimension, parts).transpose(1, 0, 2).copy(), dimension)
    salts = max(MIN_SALTS, -(-fitting.count() // RESIDENTS))
    members = _settle(_parts(fitting.select(vector), books, salts), "members")
    for turn in range(rounds):
        books = _move_entries(members, books)
        if turn + 1 < rounds:
            checked = materialize(_check_residents(members, books), "checked")
            movers = checked.where("entry <> resident")
            members = checked.where("entry = resident").unionByName(_settle(movers, "movers")).drop("resident")
    return books


def _settle(members: DataFrame, name: str) -> DataFrame:
    """Bring ``members`` to the partition of their entry and write them there."""
    return materialize(members.repartition("position", "entry", "salt"), name)


def _components(books: Codebooks) -> list[str]:
    return [f"c{i}" for i in range(books.entries.shape[2])]


def _parts(vectors: DataFrame, books: Codebooks, salts: int) -> DataFrame:
    """One row per vector and position, with its nearest entry. Salts follow row numbers: equal vectors spread too."""
    n_parts, names = len(books.entries), _components(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            cuts = cut(batch.column(0), books.dimension, n_parts)
            salt = (np.arange(seen, seen + len(cuts)) % salts).astype(np.int32)
            seen += len(cuts)
            for position in range(n_parts):
                members = cuts[:, position]
                entry, _ = books.nearest(position, members)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts), position, np.int32)), pa.array(entry.astype(np.int32)), pa.array(salt),
                     *(pa.array(c.astype(np.int32)) for c in members.T)], names=["position", "entry", "salt", *names])

    return vectors.mapInArrow(run, ", ".join(f"{c} int" for c in ["position", "entry", "salt", *names]))


def _check_residents(members: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``resident``, the entry that a member lives with, and set ``entry`` to the one now nearest."""
    names = _components(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column(0).to_numpy()
            values = np.stack([batch.column(i + 3).to_numpy().astype(np.int64) for i in range(len(names))], axis=1)
            entry = np.zeros(len(position), np.int32)
            for at in np.unique(position):
                here = position == at
                entry[here], _ = books.nearest(at, values[here])
            columns = batch.columns
            yield pa.RecordBatch.from_arrays([columns[0], pa.array(entry), *columns[2:], columns[1]],
                                             names=["position", "entry", "salt", *names, "resident"])

    ordered = members.select("position", "entry", "salt", *names)
    return ordered.mapInArrow(run, ", ".join(f"{c} int" for c in ["position", "entry", "salt", *names, "resident"]))


def _move_entries(members: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry at the rounded-down mean of its members; an entry without members stays."""
    names, moved = _components(books), books.entries.copy()
    sums = members.groupBy("position", "entry").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in names))
    for position, entry, n, *totals in sums.collect():
        moved[position, entry] = [total // n for total in totals]
    return Codebooks(moved, books.dimension)


def encode(rows: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    """Add ``code`` (two or more hex digits per part) and ``error`` (squared distance to the coded vector).

    Rows keep all other columns; a vector of another length than the codebooks'
    has no code, so its row is left out. Columns named ``code`` or ``error`` are replaced.
    """
    digits = max(2, len(f"{books.entries.shape[1] - 1:x}"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not batch.num_rows:
            return [pa.array([], pa.string()), pa.array([], pa.int64())]
        cuts = cut(batch.column(0), books.dimension, len(books.entries))
        found = [books.nearest(position, cuts[:, position]) for position in range(cuts.shape[1])]
        codes = ["".join(f"{entry:0{digits}x}" for entry in row) for row in np.stack([e for e, _ in found], axis=1).tolist()]
        return [pa.array(codes, pa.string()), pa.array(sum(d for _, d in found), pa.int64())]

    added = StructType([StructField("code", StringType()), StructField("error", LongType())])
    return append_columns(rows.where(F.size(vector) == books.dimension), [vector], added, compute)
