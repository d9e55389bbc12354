"""Finds faulty turns of conversations and repairs the order of speakers at the least cost.

A repaired conversation is empty, or a user and an assistant take turns,
perhaps after one system message. Turns may be kept, given to the other speaker,
deleted or inserted. What a repair costs from a turn on depends only on the
speaker before it, so four costs describe the rest of a conversation. Less their
least, only a few such vectors exist. A table holds, for each vector and each
block of BLOCK turns, the vector before the block and what it adds. A
conversation is looked up block by block from its end. Then each block is
expanded backward into its single turns, and the edits are read off from the
front: of equally cheap ones, the least letter at each step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.session import configure

#: Turns looked up at once.
BLOCK = 4
#: Costs of an edit; a truncated turn that stays adds TRUNCATED.
DELETE, INSERT, REROLE, TRUNCATED_STAYS = 4, 3, 3, 3
#: What stands before a turn: nothing, or a message of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Speaker that a turn may be given to, or that may be inserted, after each of them.
EXPECTED = [USER, USER, ASSISTANT, USER]
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Faults of a turn, in the order in which they count.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Symbols: no turn, a turn that must go, and for each role and none of them, a turn that is whole or truncated.
NOTHING, DOOMED, SYMBOLS = 0, 1, 10
SPACES = " \t\n\x0b\f\r"
#: Most expanded blocks that a task remembers.
REMEMBERED = 100_000
_state: dict = {"expanded": {}}

AUDIT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
RESULT_SCHEMA = AUDIT_SCHEMA + ", repaired_sha256 string"


def symbol_of(role: int, fault: int) -> int:
    """The symbol of a turn; ``role`` is 0 for roles that can't stay."""
    return DOOMED if fault in (BLANK, DUPLICATE) else 2 + 2 * role + (fault == TRUNCATED)


def follows(before: int, role: int) -> bool:
    """Whether a message of ``role`` may stand after ``before``."""
    return role == EXPECTED[before] or (before == START and role == SYSTEM)


def edits(symbol: int, before: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn: letter, cost, and what stands before the next one."""
    found = [("D", DELETE, before)]
    if symbol != DOOMED:
        role, truncated = divmod(symbol - 2, 2)
        if role and follows(before, role):
            found.append(("K", TRUNCATED_STAYS * truncated, role))
        found.append(("R", REROLE + TRUNCATED_STAYS * truncated, EXPECTED[before]))
    return found


def costs_before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Least costs from a turn on, for each of what may stand before it."""
    if symbol == NOTHING:
        return after
    costs = [min(cost + after[state] for _, cost, state in edits(symbol, before)) for before in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[EXPECTED[before]]) for before, c in enumerate(costs)]
    return tuple(costs)


#: Costs after the last turn: a repair may end at the start or after an assistant.
END = (0, 2 * INSERT, INSERT, 0)


def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All cost vectors less their least value, and by vector and block the vector before the block and the cost it adds."""
    if "tables" in _state:
        return _state["tables"]
    vectors, number = [END], {END: 0}
    steps, added = [], []
    for vector in vectors:  # grows while it is read
        before = [costs_before(vector, s) for s in range(SYMBOLS)]
        low = [min(b) for b in before]
        for b, least in zip(before, low, strict=True):
            key = tuple(c - least for c in b)
            if key not in number:
                number[key] = len(vectors)
                vectors.append(key)
        steps.append([number[tuple(c - least for c in b)] for b, least in zip(before, low, strict=True)])
        added.append(low)
    step, add = np.array(steps), np.array(added)
    to, cost = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(BLOCK):  # a block's first turn is its highest digit
        to, cost = (a.transpose(0, 2, 1).reshape(len(vectors), -1) for a in (step[to], cost[:, :, None] + add[to]))
    _state["tables"] = vectors, to, cost
    return _state["tables"]


def expand(before: int, block: int, end: int) -> tuple[str, int]:
    """Edits of a block, from what stands before it and the vector after it, and what then stands before the next."""
    turns = [block // SYMBOLS**i % SYMBOLS for i in reversed(range(BLOCK))]
    costs = [tables()[0][end]]
    for symbol in reversed(turns):
        costs.append(costs_before(costs[-1], symbol))
    letters = []
    for here, after, symbol in zip(costs[:0:-1], costs[-2::-1], turns, strict=True):
        while symbol != NOTHING:
            ways = [(letter, cost + after[state], state, True) for letter, cost, state in edits(symbol, before)]
            ways.append(("I", INSERT + here[EXPECTED[before]], EXPECTED[before], False))
            letter, _, state, done = min(w for w in ways if w[1] == here[before])
            letters.append(letter)
            before = state
            if done:
                break
    return "".join(letters), before


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation's symbols; ties go to the least letters."""
    _, to, cost = tables()
    turns = np.frombuffer(bytes(-len(symbols) % BLOCK) + symbols, np.uint8).reshape(-1, BLOCK)
    blocks = (turns @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
    total, vector, ends = 0, 0, []
    for block in reversed(blocks):
        ends.append(vector)
        total += int(cost[vector, block])
        vector = int(to[vector, block])
    total += tables()[0][vector][START]
    before, letters, known = START, [], _state["expanded"]
    for key in zip(blocks, reversed(ends), strict=True):
        key = before, *key
        if key not in known:
            if len(known) >= REMEMBERED:
                known.clear()
            known[key] = expand(*key)
        found, before = known[key]
        letters.append(found)
    return total, "".join(letters) + "I" * (END[before] // INSERT)


class _Turns:
    """What one conversation's turns, met in order, amount to."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.symbols = conv_id, bytearray()
        self.faults, self.illegal, self.role = [0] * 4, 0, None
        self.first = self.last = None
        self.distinct = 0

    def add(self, turn: int | None, role: int, fault: int) -> None:
        self.symbols.append(symbol_of(role, fault))
        self.faults[fault] += 1
        if self.role is not None:
            self.illegal += (self.role, role) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
        self.role = role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, *cheapest_edits(bytes(self.symbols)))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.record_batch([pa.array(c, pa.int64() if t == "long" else pa.string()) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted turns; a turn without a fault code only names its conversation."""
    now = None
    for batch in batches:
        done = []
        for conv_id, turn, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault")), strict=True):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    done.append(now.row())
                now = _Turns(conv_id)
            if fault is not None:
                now.add(turn, INITIALS.get(role, 0), fault)
        yield _batch(done, AUDIT_SCHEMA)
    if now is not None:
        yield _batch([now.row()], AUDIT_SCHEMA)


class _Repair:
    """Applies a conversation's edits to its turns as they pass, keeping only the hash of the outcome."""

    def __init__(self, audit: tuple):
        self.audit, self.letters = audit, iter(audit[-1])
        self.before, self.hash = START, hashlib.sha256()

    def write(self, role: str, text: str) -> None:
        self.hash.update(("\n" * (self.before != START) + f"{role}:{text}").encode())

    def insert(self) -> None:
        role = EXPECTED[self.before]
        self.write(ROLES[role], "")
        self.before = role

    def add(self, role: str, text: str) -> None:
        for letter in self.letters:
            if letter == "I":
                self.insert()
                continue
            if letter != "D":
                after = INITIALS[role[0]] if letter == "K" else EXPECTED[self.before]
                self.write(role if letter == "K" else ROLES[after], text)
                self.before = after
            return

    def row(self) -> tuple:
        for _ in self.letters:
            self.insert()
        return (*self.audit, self.hash.hexdigest())


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit, which comes before its turns, with the hash of the repaired text."""
    names = [f.split()[0] for f in AUDIT_SCHEMA.split(", ")]
    now = None
    for batch in batches:
        done = []
        audits = zip(*(batch[n].to_pylist() for n in names), strict=True)
        for audit, role, text in zip(audits, batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if audit[-1] is None:
                now.add(role, text)
                continue
            if now is not None:
                done.append(now.row())
            now = _Repair(audit)
        yield _batch(done, RESULT_SCHEMA)
    yield from [_batch([now.row()], RESULT_SCHEMA)] if now is not None else []


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation, its cheapest repair and the hash of the repaired text.

    ``turns`` has conv_id, turn, role and text; a NULL role or text counts as ''.
    Turns are taken by turn number (NULLs first), those of one number by role,
    then by the hash of role and text. A turn's first fault counts: blank,
    duplicate (of an earlier role and text of the conversation) or truncated
    (its last character isn't one of .!?). Blank turns and duplicates, repeated
    rows among them, must be deleted.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours that may not follow each other), cost, audit (D delete, I
    insert, K keep, R give to the other speaker) and repaired_sha256 (of
    ``role:text`` lines). ``conversations`` may name further conv_ids, which get
    zeros and the hash of an empty text if they have no turns. NULL conv_ids are
    one conversation. An empty table gives no rows; other columns are not read.

    The text of a conversation is hashed in order, so one task reads it, row by
    row. It keeps a byte for each turn, never the texts.
    """
    configure(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # The length keeps role and text apart.
    name = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(name).alias("name"))

    ending = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    short = rows.select("conv_id", "turn", "role", "name", ending.alias("ending"))
    if conversations is not None:
        short = short.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    again = F.row_number().over(Window.partitionBy("conv_id", "name").orderBy("turn")) > 1
    fault = F.when(F.col("ending") == "", BLANK).when(again, DUPLICATE).when(~F.col("ending").isin(*".!?"), TRUNCATED).otherwise(FINE)
    coded = short.repartition("conv_id").select("*", F.substring("role", 1, 1).alias("initial"), F.when(F.col("name").isNotNull(), fault).alias("fault"))
    # A conversation's rows are in one task since then; only their order changes.
    audits = coded.sortWithinPartitions("conv_id", "turn", "role", "name").select("conv_id", "turn", "initial", "fault").mapInArrow(_audit, AUDIT_SCHEMA)

    # Audits have no name, so each of them comes before its conversation's turns.
    both = rows.unionByName(audits, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("name").isNotNull(), "turn", "role", "name").mapInArrow(_apply, RESULT_SCHEMA)
