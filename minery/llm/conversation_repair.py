"""Repair of chat transcripts at the least cost.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant. Every turn is kept (K, free), given the
other role (R, 2) or deleted (D, 3), and an empty turn may be inserted anywhere
(I, 2). Blank and repeated turns have to go; a turn that breaks off mid-sentence
costs 1 more if it stays. Among the cheapest repairs the one whose letters come
first in ASCII order wins.

What a repair costs depends only on the sequence of roles and faults, and most
conversations share theirs. So each turn becomes one character, and frequent pairs
of characters become new characters, round after round (Re-Pair). Every character
stands for a ``Block``: the cheapest way from each state of the conversation to each
other, as a min-plus matrix with the letters of its edits. A rule's block comes from
its two halves, once for all conversations, and a conversation only joins the blocks
of the few characters left. Letters are ropes that point to their halves.

Turns sort by number (nulls first), then role, then text. They are ranked over range
partitions, so a conversation with a large share of all turns spreads over many
tasks, and only runs of characters are gathered by conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from minery.llm.tables import SPACES, materialize

ROLES = "sua"  # first letters of system, user and assistant; any other role is "?"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# State of a conversation: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
INSERTED = {0: {0: 0, 2: 1, 3: 2}, 1: {1: 0, 2: 1, 3: 2}, 2: {2: 0, 3: 1}, 3: {3: 0, 2: 1}}  # turns to insert between states
COMPLETE = {0: 0, 1: 2, 2: 1, 3: 0}  # turns to insert before the conversation may end
FIRST_SYMBOL, FIRST_RULE = 0x41, 0xE000  # turns are A to P, rules are private-use characters
RUN_TURNS = 4096


@dataclass(frozen=True)
class Block:
    """What a run of turns means for a repair.

    ``ways`` maps (state before, state after) to (cost, order, letters): ``order``
    sorts the letters of all ways, so joining blocks never has to compare them.
    Letters of one run end with the last turn's own edit and hold one such edit per
    turn. None is then a proper prefix of another, and order by halves is exact.
    """

    ways: dict[tuple[int, int], tuple[int, int, object]]
    first: str = ""
    last: str = ""
    illegal: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0


START = Block({(0, 0): (0, 0, "")})


def turn_block(role: str, fault: int) -> Block:
    """The ways through one turn, insertions before it included."""
    options = [("D", 3, {state: state for state in INSERTED})]
    if fault not in (BLANK, DUPLICATE):
        extra = int(fault == TRUNCATED)
        options += [("K", extra, NEXT.get(role, {})), ("R", 2 + extra, NEXT["u"]), ("R", 2 + extra, NEXT["a"])]
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before, reached in INSERTED.items():
        for state, n in reached.items():
            for letter, cost, moves in options:
                if state in moves:
                    way, ends = (2 * n + cost, "I" * n + letter), (before, moves[state])
                    best[ends] = min(best.get(ends, way), way)
    order = {letters: n for n, letters in enumerate(sorted({letters for _, letters in best.values()}))}
    return Block({ends: (cost, order[letters], letters) for ends, (cost, letters) in best.items()},
                 role, role, 0, int(fault == BLANK), int(fault == DUPLICATE), int(fault == TRUNCATED))


def join(left: Block, right: Block) -> Block:
    """The block of two runs, one after the other."""
    best: dict[tuple[int, int], tuple] = {}
    for (before, middle), (cost, order, letters) in left.ways.items():
        for (start, after), (more, next_order, next_letters) in right.ways.items():
            if start == middle:
                key = (cost + more, order, next_order)
                if (before, after) not in best or key < best[before, after][0]:
                    best[before, after] = (key, (letters, next_letters))
    order = {pair: n for n, pair in enumerate(sorted({key[1:] for key, _ in best.values()}))}
    seam = left.last + right.first
    return Block({ends: (key[0], order[key[1:]], letters) for ends, (key, letters) in best.items()},
                 left.first or right.first, right.last or left.last,
                 left.illegal + right.illegal + (len(seam) == 2 and seam not in ("su", "ua", "au")),
                 left.blank + right.blank, left.duplicate + right.duplicate, left.truncated + right.truncated)


def spell(letters: object) -> str:
    """The text of a rope: a string, or a pair of ropes."""
    found, open_ropes = [], [letters]
    while open_ropes:
        rope = open_ropes.pop()
        if isinstance(rope, str):
            found.append(rope)
        else:
            open_ropes += [rope[1], rope[0]]
    return "".join(found)


def finish(block: Block) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a whole conversation."""
    cost, _, missing, letters = min(((cost + 2 * COMPLETE[after], order, COMPLETE[after], letters)
                                     for (_, after), (cost, order, letters) in block.ways.items()), key=lambda way: way[:3])
    return cost, spell(letters) + "I" * missing


def _look_at(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The named columns as ``conv``, ``turn``, ``role``, ``text`` and ``mark``, by which equal texts sort; null texts are empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    return turns.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), body.alias("text"), F.md5(body).alias("mark"))


def _symbol(role: Column, fault: Column) -> Column:
    at = F.instr(F.lit(ROLES), F.left(role, F.lit(1)))  # 1 to 3; 0 for others
    return F.chr(F.lit(FIRST_SYMBOL) + 4 * F.when(role == "", 0).otherwise(at) + fault)


def symbol_block(symbol: str) -> Block:
    """The block of a turn's character."""
    role, fault = divmod(ord(symbol) - FIRST_SYMBOL, 4)
    return turn_block(("?" + ROLES)[role], fault)


def _runs(seen: DataFrame) -> DataFrame:
    """Runs of up to ``RUN_TURNS`` turns: ``conv``, ``place`` (their order), ``symbols``, and the turn numbers they span."""
    trimmed = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(trimmed == "", BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    small = seen.select("conv", "turn", "role", "mark", fault.alias("fault"))
    # A min over structs counts null as the smallest turn, as the sort order does.
    repeats = (small.groupBy("conv", "role", "mark").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("turn")).alias("first"))
               .where("n > 1").select(F.col("conv").alias("_conv"), F.col("role").alias("_role"), F.col("mark").alias("_mark"), "first"))
    same = F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("mark") == F.col("_mark"))
    later = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    fault = F.when((F.col("fault") != BLANK) & later, DUPLICATE).otherwise(F.col("fault"))
    keys = ["conv", "turn", "role", "mark"]
    placed = (small.join(repeats, same, "left").select(*keys, _symbol(F.col("role"), fault).alias("symbol"))
              .repartitionByRange(*keys).sortWithinPartitions(*keys))
    conv_type = placed.schema["conv"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, last = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            runs = []
            for conv, turn, role, mark, symbol in zip(*(column.to_pylist() for column in batch.columns)):
                if not runs or runs[-1][0] != conv or len(runs[-1][2]) == RUN_TURNS:
                    runs.append([conv, place, [], None, None, 0])
                    place += 1
                # Equal rows of one turn lie side by side: all but the first repeat it.
                if (conv, turn, role, mark) == last:
                    role_part, fault_part = divmod(ord(symbol) - FIRST_SYMBOL, 4)
                    symbol = symbol if fault_part == BLANK else chr(FIRST_SYMBOL + 4 * role_part + DUPLICATE)
                last = (conv, turn, role, mark)
                now = runs[-1]
                now[2].append(symbol)
                if turn is not None and turn != now[4]:
                    now[3], now[4], now[5] = turn if now[3] is None else now[3], turn, now[5] + 1
            columns = list(zip(*runs)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.int64()),
                 pa.array(["".join(s) for s in columns[2]], pa.string()), *(pa.array(c, pa.int64()) for c in columns[3:])],
                names=["conv", "place", "symbols", "low", "high", "n_turns"])

    schema = StructType([StructField("conv", conv_type), StructField("place", LongType()), StructField("symbols", StringType()),
                         *(StructField(c, LongType()) for c in ("low", "high", "n_turns"))])
    return placed.mapInArrow(run, schema)


def learn_rules(runs: DataFrame, rounds: int = 6, per_round: int = 16) -> list[str]:
    """Frequent pairs of characters, each named by the next private-use character.

    Every round counts the neighbours in all runs, as shortened so far, and turns up
    to ``per_round`` of the most frequent pairs into rules, none of which share a
    character. Equal runs are counted once, with their number.
    """
    shapes = materialize(runs.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")), "shapes")
    rules: list[str] = []
    for _ in range(rounds):
        letters = F.split(shorten(F.col("symbols"), rules), "")
        pairs = F.zip_with(F.slice(letters, 1, F.size(letters) - 1), F.slice(letters, 2, F.size(letters)), lambda a, b: F.concat(a, b))
        counted = (shapes.where(F.length("symbols") > 1).select("n", F.explode(pairs).alias("pair")).where(F.length("pair") == 2)
                   .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1"))
        used: set[str] = set()
        for pair, _ in counted.orderBy(F.desc("n"), "pair").limit(4 * per_round).collect():
            if not used & set(pair) and len(used) < 2 * per_round:
                used |= set(pair)
                rules.append(pair)
        if not used:
            break
    return rules


def shorten(symbols: Column, rules: list[str]) -> Column:
    """Replace pairs by their rules' characters, in the order in which they were learnt."""
    for n, pair in enumerate(rules):
        symbols = F.replace(symbols, F.lit(pair), F.lit(chr(FIRST_RULE + n)))
    return symbols


def rule_blocks(rules: list[str]) -> dict[str, Block]:
    """The block of every character, rules built from their halves."""
    blocks = {chr(FIRST_SYMBOL + n): symbol_block(chr(FIRST_SYMBOL + n)) for n in range(4 * (len(ROLES) + 1))}
    for n, (left, right) in enumerate(rules):
        blocks[chr(FIRST_RULE + n)] = join(blocks[left], blocks[right])
    return blocks


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the letters and cost of its cheapest repair.

    Returns ``conversation``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours out of order), ``cost`` and
    ``audit``. Turns without a conversation form one of their own. Null roles count
    as foreign ones, null texts as blank. Other columns play no part.
    """
    runs = materialize(_runs(_look_at(turns, conversation, turn, role, text)), "runs")
    rules = learn_rules(runs)
    blocks = rule_blocks(rules)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now = None, None

        def close() -> tuple:
            conv, block, low, high, n_turns = now
            cost, audit = finish(block)
            return (conv, high - low + 1 - n_turns if n_turns else 0, block.blank, block.duplicate, block.truncated,
                    block.illegal, cost, audit)

        def pack(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 8
            types = [kind, *[pa.int64()] * len(counts), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv", *counts, "audit"])

        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, symbols, low, high, n_turns in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or now[0] != conv:
                    done += [close()] if now else []
                    now = [conv, START, None, None, 0]
                for symbol in symbols:
                    now[1] = join(now[1], blocks[symbol])
                if n_turns:
                    now[4] += n_turns - (now[3] == low)
                    now[2], now[3] = low if now[2] is None else now[2], high
            yield pack(done)
        if now:
            yield pack([close()])

    whole = (runs.select("conv", shorten(F.col("symbols"), rules).alias("symbols"), "low", "high", "n_turns", "place")
             .repartition("conv").sortWithinPartitions("conv", "place").drop("place"))
    schema = StructType([whole.schema["conv"], *(StructField(c, LongType()) for c in counts), StructField("audit", StringType())])
    return whole.mapInArrow(run, schema).withColumnRenamed("conv", conversation)


def repair_turns(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The turns of every conversation after the edits of ``plans``.

    Returns ``conversation``, ``slot`` (from 0), ``edit``, ``role`` and ``text``; inserted
    turns have an empty text. A conversation's turns come together, in order.
    """
    seen = _look_at(turns, conversation, turn, role, text)
    audits = plans.select(F.col(conversation).alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit("").alias("mark"), F.lit(0).alias("kind"))
    rows = (audits.unionByName(seen.withColumn("kind", F.lit(1))).repartition("conv")
            .sortWithinPartitions("conv", "kind", "turn", "role", "mark").select("conv", "kind", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, slot, opening = None, "", 0, 0, 0
        for batch in batches:
            out: list[tuple] = []

            def put(edit: str, kept: str | None, body: str) -> None:
                nonlocal slot, opening
                if not slot and kept and kept[0] == "s":
                    opening = 1
                out.append((conv, slot, edit, kept or ("user", "assistant")[(slot - opening) % 2], body))
                slot += 1

            for row_conv, kind, row_role, body in zip(*(column.to_pylist() for column in batch.columns)):
                if not kind:
                    conv, edits, at, slot, opening = row_conv, body, 0, 0, 0
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        put(edit, row_role if edit == "K" else None, body)
                while at < len(edits) and edits[at] == "I":
                    put("I", None, "")
                    at += 1
            columns = list(zip(*out)) or [[]] * 5
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["conv", "slot", "edit", "role", "text"])

    schema = StructType([rows.schema["conv"], StructField("slot", LongType()),
                         *(StructField(c, StringType()) for c in ("edit", "role", "text"))])
    return rows.mapInArrow(run, schema).withColumnRenamed("conv", conversation)


def hash_transcripts(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 (``sha256``) of each conversation's ``role:text`` lines, for the result of ``repair_turns``.

    Reads the turns as they come, so a transcript never has to fit into memory.
    """
    rows = turns.select(F.col(conversation).alias("conv"), F.concat("role", F.lit(":"), "text").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now, digest = None, None, None
        pack = lambda done: pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=["conv", "sha256"])
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, line in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conv != now:
                    done += [(now, digest.hexdigest())] if digest else []
                    now, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield pack(done)
        if digest:
            yield pack([(now, digest.hexdigest())])

    schema = StructType([rows.schema["conv"], StructField("sha256", StringType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("conv", conversation)
