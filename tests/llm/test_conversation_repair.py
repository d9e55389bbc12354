"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from rinkflow.llm.conversation_repair import BLANK, DUPLICATE, FINE, TRUNCATED, cheapest_edits, repair, symbol_of

SCHEMA = "conv_id long, turn long, role string, text string, symbols int, name string, fault string"
ORDER = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str, int]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Tries edits in order of cost, then of letters, until the speakers take turns."""
    most = 2 * len(turns) + 2
    waiting = [(0, "", 0, "", [])]
    while True:
        cost, letters, at, initials, out = heapq.heappop(waiting)
        if at == len(turns) and ORDER.fullmatch(initials):
            return cost, letters, out
        ways = [("I", 3, at, r, (r, "")) for r in ("user", "assistant")] if len(out) < most else []
        if at < len(turns):
            role, text, fault = turns[at]
            ways.append(("D", 4, at + 1, None, None))
            if fault in (FINE, TRUNCATED):
                extra = 3 * (fault == TRUNCATED)
                ways.append(("K", extra, at + 1, role, (role, text)))
                ways += [("R", 3 + extra, at + 1, r, (r, text)) for r in ("user", "assistant")]
        for letter, price, to, role, turn in ways:
            after = initials + (role[:1] or "?" if role is not None else "")
            if re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(waiting, (cost + price, letters + letter, to, after, out + ([turn] if turn else [])))


def expected(rows: list[tuple]) -> tuple:
    """Result columns of one conversation whose turns are in order."""
    seen, turns, counts = set(), [], [0] * 4
    for _, _, role, text, *_ in rows:
        role, text = role or "", text or ""
        body = text.strip(" \t\n\x0b\f\r")
        fault = BLANK if not body else DUPLICATE if (role, text) in seen else FINE if body[-1] in ".!?" else TRUNCATED
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role, text, fault))
    numbers = {r[1] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [t[0][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters, out = cheapest(turns)
    text = "\n".join(f"{r}:{t}" for r, t in out)
    return (gaps, *counts[1:], illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest())


def made_up(conversations: int, seed: int) -> list[tuple]:
    chance, rows = random.Random(seed), []
    for conv in range(conversations):
        turn = chance.choice([0, 0, 3])
        for _ in range(chance.randint(1, 7)):
            turn += chance.choice([1, 1, 1, 3])
            role = chance.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = chance.choice(["Yes.", "No!", "Why? \n", "so", "é…", " \t", "", None, f"{turn}.", f"{turn}", "a:b."])
            rows.append((conv, turn, role, text, 0, "x", None))
    return rows


def results(df) -> dict:
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r[1:] for r in found}


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = made_up(400, 5)
    by_conversation: dict = {}
    for r in rows:
        by_conversation.setdefault(r[0], []).append(r)
    found = results(repair(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)))
    assert found == {c: expected(r) for c, r in by_conversation.items()}


def test_null_numbers_come_first_and_repeated_rows_are_duplicates(spark):
    rows = [(1, 5, "assistant", "B."), (1, None, "user", "A."), (1, 5, "assistant", "B."), (None, 1, "user", "C."), (None, 2, "assistant", "D.")]
    found = results(repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {1: (0, 0, 1, 0, 1, 4, "KKD", sha("user:A.\nassistant:B.")), None: (0, 0, 0, 0, 0, 0, "KK", sha("user:C.\nassistant:D."))}


def test_named_conversations_stay_whole_when_partitions_are_merged(spark):
    merging = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    rows = made_up(600, 9)
    for key, value in merging.items():
        spark.conf.set(key, value)
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        found = results(repair(turns, turns.select("conv_id")))
    finally:
        for key in merging:
            spark.conf.unset(key)
    assert len(found) == 600


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(4, "x"), (4, "y")], "conv_id long, role string")
    assert repair(turns).count() == 0
    assert results(repair(turns, ids)) == {4: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_a_long_conversation_spans_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        turns = spark.range(5_001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, repeat(' word', 50), '.') text")
        found = results(repair(turns))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:{i}{' word' * 50}." for i in range(5_001)) + "\nassistant:"
    assert found == {7: (0, 0, 0, 0, 0, 3, "K" * 5_001 + "I", hashlib.sha256(text.encode()).hexdigest())}


@pytest.mark.parametrize("length", [0, 1, 3, 4, 5, 8, 9])
def test_blocks_of_any_length(length):
    chance = random.Random(length)
    roles = {"system": 1, "user": 2, "assistant": 3, "tool": 0}
    for _ in range(60):
        turns = [(chance.choice(list(roles)), "x", chance.choice([FINE, FINE, TRUNCATED, BLANK])) for _ in range(length)]
        assert cheapest_edits(bytes(symbol_of(roles[r], f) for r, _, f in turns)) == cheapest(turns)[:2]
