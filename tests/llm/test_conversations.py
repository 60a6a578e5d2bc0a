"""Conversation repair against all possible edits, on transcripts made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from minery.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, symbols int"


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = (text or "").strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def every_repair(rows, faults):
    """(cost, letters, repaired lines) of all edits with at most two insertions in each place."""
    options = []
    for (_, role, text), fault in zip(rows, faults):
        gone, extra = fault in ("blank", "duplicate"), fault == "truncated"
        stay = [] if gone else [(extra, "K", [(role, text)]), *((2 + extra, "R", [(r, text)]) for r in ("user", "assistant"))]
        options += [inserted(), [(3, "D", []), *stay]]
    for picks in itertools.product(*options, inserted()):
        lines = [line for _, _, part in picks for line in part]
        if re.fullmatch("(s?(ua)+)?", "".join((role or "?")[0] for role, _ in lines)):
            yield sum(c for c, _, _ in picks), "".join(e for _, e, _ in picks), lines


def inserted():
    return [(2 * len(roles), "I" * len(roles), [(r, "") for r in roles])
            for roles in ((), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user"))]


def made_up():
    rng, rows = random.Random(3), {}
    for conv in range(30):
        turns = sorted(rng.sample(range(9), rng.randint(1, 3)))
        rows[conv] = [(t, rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]),
                       rng.choice(["Yes.", "No!", "and then", "", " \n", f"Turn {t}?"])) for t in turns]
    rows[100] = [(None, "user", "Hi."), (0, "user", "Hi."), (0, "user", "Hi.")]
    rows[101] = [(5, None, None), (5, "", "x")]
    return rows


def test_repairs_are_the_cheapest_of_all(spark):
    rows = made_up()
    table = spark.createDataFrame([(c, *r, "x", 1) for c, turns in rows.items() for r in turns], SCHEMA).repartition(5)
    plans = repair.materialize(repair.plan_repairs(table), "plans")
    hashes = {r.conv_id: r.sha256 for r in repair.hash_transcripts(repair.repair_turns(table, plans)).collect()}
    found = {r.conv_id: r for r in plans.collect()}
    assert set(found) == set(rows)
    for conv, turns in rows.items():
        turns = [(t, role or "", text or "") for t, role, text in turns]
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
        faults = faults_of(turns)
        cost, letters, lines = min(every_repair(turns, faults), key=lambda way: way[:2])
        got, initials = found[conv], [(r[1] or "?")[0] for r in turns]
        numbers = {t for t, _, _ in turns if t is not None}
        assert (got.cost, got.audit) == (cost, letters), turns
        assert (got.blank, got.duplicate, got.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        whole = "\n".join(f"{role}:{text}" for role, text in lines)
        assert hashes.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(whole.encode()).hexdigest()


def test_long_and_empty_conversations(spark, monkeypatch):
    rows = [(1, t, "user" if t % 2 else "assistant", f"Turn {t}.", "x", 1) for t in range(9001)]
    plan, = repair.plan_repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    # The assistant opens: one inserted user turn mends everything.
    assert (plan.cost, plan.illegal, plan.gaps, plan.audit) == (2, 0, 0, "I" + "K" * 9001)
    nothing = spark.createDataFrame([], SCHEMA)
    plans = repair.plan_repairs(nothing)
    assert plans.count() == 0 and repair.repair_turns(nothing, plans).count() == 0


def test_rules_change_nothing_but_the_length(spark):
    rng = random.Random(4)
    runs = ["".join(rng.choice("EIJF") for _ in range(rng.randint(1, 40))) for _ in range(50)]
    table = spark.createDataFrame([(r,) for r in runs], "symbols string")
    rules = repair.learn_rules(table)
    blocks = repair.rule_blocks(rules)

    def total(symbols):
        block = repair.START
        for symbol in symbols:
            block = repair.join(block, blocks[symbol])
        return repair.finish(block), block.illegal, block.blank, block.duplicate, block.truncated

    short = [r[0] for r in table.select(repair.shorten(table.symbols, rules)).collect()]
    assert rules and sum(map(len, short)) < 0.5 * sum(map(len, runs))
    assert [total(s) for s in short] == [total(s) for s in runs]
