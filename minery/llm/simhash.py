"""Near-duplicate texts by SimHash fingerprints, found with BK-trees.

A fingerprint has a bit for every hash position that is set in more than half
of the text's word shingles. Texts whose fingerprints differ in at most
``radius`` bits are linked, and linked texts form components.

Comparing everything with everything is avoided twice. Fingerprints are dealt
into shards by every pair of ``radius + 2`` bit bands: ``radius`` differing bits
leave at least two bands untouched, so each link lies in some shard. The task
that gets a shard builds its BK-tree and searches it there; children hang below
their parent by Hamming distance, and a search follows only edges within the
radius of its own distance. Subtrees that already belong to the searcher's component
are passed over, so a large family of near copies costs little more than a pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from minery.llm.components import connected_components
from minery.llm.tables import append_columns, materialize, text_bytes

HASH_SEED = 42
HASH_BLOCK = 1 << 16  # shingle hashes counted at a time
SHARD_ROWS = 1 << 17  # largest number of fingerprints in one tree
VISITS = 1 << 21  # tree nodes that one round of searches may visit


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one UTF-8 text; 0 without words.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle of ``shingle_words`` words counts as often as it occurs.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    spans = list(zip(starts[:last + 1].tolist(), ends[-(last + 1):].tolist()))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), HASH_BLOCK):
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans[at:at + HASH_BLOCK]], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > len(spans)).tolist()))


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 4,
                     name: str = "fingerprint") -> DataFrame:
    """Add ``name``: the SimHash of column ``text`` as a signed 64-bit integer."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        prints = np.array([fingerprint_of(t, shingle_words) for t in text_bytes(batch.column(0))], np.uint64)
        return [pa.array(prints.view(np.int64))]

    return append_columns(docs, [text], StructType([StructField(name, LongType())]), compute)


def band_masks(radius: int) -> list[int]:
    """Masks of all pairs of ``radius + 2`` bands that together cover 64 bits."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    bands = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(bands, 2)]


class BkForest:
    """BK-trees over distinct fingerprints, one tree per shard, held in flat arrays.

    Nodes are numbered level by level, so a node's children lie side by side,
    ordered by their distance to it.
    """

    def __init__(self, shard: np.ndarray, prints: np.ndarray) -> None:
        rest = np.argsort(shard, kind="stable")
        group = shard[rest].astype(np.int64)
        order, keys, levels, count = [], [], [0], 0
        parent_of = np.full(len(prints), -1, np.int64)
        while len(rest):
            first = np.concatenate(([True], group[1:] != group[:-1]))
            nodes = rest[first]
            order.append(nodes)
            keys.append(group[first])
            own = count + np.cumsum(first) - 1
            count += len(nodes)
            levels.append(count)
            below = ~first
            parents, rest = own[below], rest[below]
            distance = np.bitwise_count(prints[rest] ^ prints[nodes[parents - levels[-2]]]).astype(np.int64)
            parent_of[rest] = parents
            group = parents * 65 + distance
            by_edge = np.argsort(group, kind="stable")
            rest, group = rest[by_edge], group[by_edge]
        self.row = np.concatenate(order)
        self.print = prints[self.row]
        self.parent = parent_of[self.row]
        self.levels = levels
        self.edge = np.concatenate([np.full(levels[1], -1, np.int64), *keys[1:]])
        shards = keys[0]
        self.root_of_row = np.searchsorted(shards, shard)

    def _uniform(self, label: np.ndarray) -> np.ndarray:
        """Per node the label that its whole subtree shares, or -1."""
        low, high = label[self.row].copy(), label[self.row].copy()
        for lo, hi in zip(self.levels[-2:0:-1], self.levels[:1:-1]):
            np.minimum.at(low, self.parent[lo:hi], low[lo:hi])
            np.maximum.at(high, self.parent[lo:hi], high[lo:hi])
        return np.where(low == high, low, -1)

    def search(self, rows: np.ndarray, prints: np.ndarray, radius: int, label: np.ndarray,
               uniform: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Pairs (searching row, found row) within ``radius``, and the nodes visited."""
        query, node = rows, self.root_of_row[rows]
        found_a, found_b, visited = [], [], 0
        while len(query):
            open_ = uniform[node] != label[query]
            query, node = query[open_], node[open_]
            visited += len(query)
            distance = np.bitwise_count(prints[query] ^ self.print[node]).astype(np.int64)
            hit = distance <= radius
            found_a.append(query[hit])
            found_b.append(self.row[node[hit]])
            low = np.searchsorted(self.edge, node * 65 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.edge, node * 65 + np.minimum(distance + radius, 64), "right")
            width = high - low
            query = np.repeat(query, width)
            node = np.repeat(low - np.concatenate(([0], np.cumsum(width)[:-1])), width) + np.arange(len(query))
        return np.concatenate(found_a or [rows[:0]]), np.concatenate(found_b or [rows[:0]]), visited

    def components(self, prints: np.ndarray, radius: int) -> np.ndarray:
        """Per row the smallest row reachable by links within ``radius`` in its shard."""
        label = np.arange(len(prints))
        uniform = self._uniform(label)
        rows = np.argsort(self.root_of_row, kind="stable")
        trees = self.root_of_row[rows]
        cost = np.cumsum(np.bincount(trees)[trees])  # a search visits its own tree at most
        done = spent = 0
        tree, budget = -1, VISITS
        while done < len(rows):
            if trees[done] != tree:
                tree, budget = trees[done], VISITS
            before = cost[done - 1] if done else 0
            end = max(done + 1, int(np.searchsorted(cost, before + budget, "right")))
            if budget > VISITS:  # what was learnt about this tree doesn't hold for the next
                end = min(end, int(np.searchsorted(trees, tree, "right")))
            a, b, visited = self.search(rows[done:end], prints, radius, label, uniform)
            join_labels(label, a, b)
            done, spent = end, spent + visited
            if spent > 4 * len(rows):
                uniform, spent = self._uniform(label), 0
            if visited < VISITS // 4:
                budget *= 2
            elif visited > VISITS // 2:
                budget = max(VISITS, budget // 2)
        return label


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge, in place, the components of each pair; a label is its component's smallest row."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up


def _link_shards(radius: int):
    """For sorted rows (shard columns, fingerprint): each linked fingerprint with its component's first."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        parts = [table.column(c).to_numpy().astype(np.int64) for c in ("mask", "band", "part")]
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        fresh = np.zeros(len(prints), np.int64)
        for p in parts:
            fresh[1:] |= p[1:] != p[:-1]
        label = BkForest(np.cumsum(fresh), prints).components(prints, radius)
        linked = np.flatnonzero(label != np.arange(len(label)))
        signed = prints.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[label[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < SHARD_ROWS:
                continue
            table = pa.Table.from_batches(held)
            keys = [table.column(c).to_numpy() for c in ("mask", "band", "part")]
            same = np.ones(table.num_rows, bool)
            for k in keys:
                same &= k == k[-1]
            cut = int(np.argmax(same))  # the last shard may go on in the next batch
            if cut:
                yield solve(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    return run


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values within ``radius`` bits.

    Each shard returns a forest, at most one row per fingerprint, whatever the
    number of pairs. A shard above ``SHARD_ROWS`` fingerprints is cut into parts
    and every two parts meet in a task of their own, so no link is lost.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in band_masks(radius)])
    dealt = (prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits"))
             .select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("band"), "fingerprint"))
    crowded = (dealt.groupBy("mask", "band").count().where(F.col("count") > SHARD_ROWS)
               .select("mask", "band", F.ceil(2 * F.col("count") / SHARD_ROWS).cast("int").alias("parts")))
    # At most one row per SHARD_ROWS dealt fingerprints, so always small enough to broadcast.
    sized = dealt.join(F.broadcast(crowded), ["mask", "band"], "left")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda p: F.least(p, own) * F.col("parts") + F.greatest(p, own))
    lone = own * F.col("parts") + own
    meetings = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.array_remove(others, lone))
    shards = sized.select("mask", "band", F.explode(meetings).alias("part"), "fingerprint")
    return (shards.repartition("mask", "band", "part").sortWithinPartitions("mask", "band", "part", "fingerprint")
            .mapInArrow(_link_shards(radius), "a long, b long"))


def group_fingerprints(printed: DataFrame, id_col: str = "doc_id", radius: int = 4) -> DataFrame:
    """One row per distinct ``fingerprint`` of ``printed``, with its component.

    Returns ``fingerprint``, ``component_id`` (the smallest id reachable; null if
    no member has an id) and ``keeper`` (the fingerprint of the row with that id).
    """
    members = materialize(printed.groupBy("fingerprint").agg(F.min(F.col(id_col)).alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(members.select("fingerprint"), radius))
    placed = materialize(
        members.join(roots, members.fingerprint == roots.node, "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")), "placed")
    keepers = placed.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("keeper"))
    return materialize(placed.select("fingerprint", "root").join(keepers, "root")
                       .select("fingerprint", "component_id", F.col("keeper.fingerprint").alias("keeper")), "groups")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 4,
                          radius: int = 4) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    Null texts and texts without words have fingerprint 0 and are linked like any
    other. Repeated rows stay repeated. Ids may be null; they never name a component
    that has another id.
    """
    printed = materialize(with_fingerprint(docs.select(id_col, text), text, shingle_words).select(id_col, "fingerprint"),
                          "printed")
    groups = group_fingerprints(printed, id_col, radius).select("fingerprint", "component_id")
    return printed.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 4,
                         radius: int = 4) -> DataFrame:
    """Keep one row of each component: the one with the smallest id, all columns unchanged.

    Among rows that share that id and fingerprint, the text's hash decides.
    """
    mark = "_simhash"
    printed = materialize(with_fingerprint(docs, text, shingle_words, mark), "printed")
    light = printed.select(id_col, F.col(mark).alias("fingerprint"))
    keepers = (group_fingerprints(light, id_col, radius).where(F.col("fingerprint") == F.col("keeper"))
               .select(F.col("keeper").alias("_keeper"), F.col("component_id").alias("_first")))
    kept = printed.join(keepers, (F.col(mark) == F.col("_keeper")) & F.col(id_col).eqNullSafe(F.col("_first")), "left_semi")
    twins = Window.partitionBy(mark, id_col).orderBy(F.xxhash64(text))
    return kept.withColumn("_twin", F.row_number().over(twins)).where("_twin = 1").select(*docs.columns)
