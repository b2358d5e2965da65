"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation is well formed when it is empty, or an optional system turn is followed by pairs of a user and an assistant
turn.  Turns can be kept, given the other role, deleted or inserted, each at a cost; the cheapest edits are found by the
Four-Russians method.  A turn is one of a few symbols, and what the turns behind a place cost is a vector with one entry for
each state of the grammar.  Less its smallest entry, such a vector is one of a few dozen.  So a table holds, for every block of
symbols and every vector behind it, the vector before it, and a conversation costs one lookup a block, from its end to its
start.  The blocks are then expanded backward, from the vector behind them, to read off the edits.

Only one byte a turn is gathered for a conversation, as much as its list of edits takes.  Texts stream through the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import written

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5  # cost of each edit, and of leaving a turn that is cut off
BLOCK = 3
# Symbols: the role (system, user, assistant, other) and, times four, the fault.
ROLES = "sua"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SYMBOLS = 16
# Grammar states: nothing yet, after a system, a user and an assistant turn.  The role that each state takes, and the next state.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ENDS = (START, ASSISTANT)
_CHUNK_BITS = 12  # turns whose symbols are first gathered together, as a power of two
_NAMES = {"u": "user", "a": "assistant"}


def _edits(state: int, symbol: int) -> list[tuple[str, int, int]]:
    """``(edit, cost, next state)`` of what can be done with a turn in a state, in the order of the edits' letters."""
    fault, role = symbol // 4, (ROLES + "?")[symbol % 4]
    out = [("D", DELETE, state)]
    if fault in (BLANK, DUPLICATE):
        return out
    cut_off = CUT_OFF if fault == TRUNCATED else 0
    if role in MOVES[state]:
        out.append(("K", KEEP + cut_off, MOVES[state][role]))
    out += [("R", REROLE + cut_off, after) for to, after in MOVES[state].items() if to in _NAMES and to != role]
    return out


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The cost from each state, when a turn may be inserted first, any number of times."""
    out = list(costs)
    for _ in MOVES:
        for state, moves in enumerate(MOVES):
            out[state] = min([out[state], *(INSERT + out[after] for to, after in moves.items() if to in _NAMES)])
    return tuple(out)


def _before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """The cost from each state before a turn, from that behind it."""
    return _with_inserts([min(cost + costs[after] for _, cost, after in _edits(state, symbol)) for state in range(len(MOVES))])


class BlockTable:
    """For every normalised cost vector and every block of ``BLOCK`` symbols: the vector before the block, and what to add."""

    def __init__(self) -> None:
        far = 4 * INSERT
        self.vectors = [_with_inserts([0 if state in ENDS else far for state in range(len(MOVES))])]
        number = {self.vectors[0]: 0}
        steps = []
        for vector in self.vectors:  # grows until every vector that can occur is in it
            for symbol in range(SYMBOLS):
                costs = _before(vector, symbol)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                steps.append((number[normal], least))
        self.step, self.step_cost = np.array(steps).reshape(-1, SYMBOLS, 2).transpose(2, 0, 1)
        self.vector = np.arange(len(self.vectors))[:, None]
        self.cost = np.zeros_like(self.vector)
        for _ in range(BLOCK):  # put one more symbol before all blocks so far
            vector = self.step[self.vector]
            cost = self.cost[:, :, None] + self.step_cost[self.vector]
            # A block's number reads its symbols from the last to the first, the first being the lowest digit.
            self.vector, self.cost = (t.reshape(len(self.vectors), -1) for t in (vector, cost))
        self.expanded: dict[tuple[int, int, int], tuple[str, str, int]] = {}

    def expand(self, block: bytes, behind: int, state: int) -> tuple[str, str, int]:
        """The cheapest edits of some symbols, those least in ASCII order among equals.

        Takes the vector behind the symbols and the state before them.  Returns the edits, the role that each of them leaves
        (``-`` for deleted turns) and the state behind.
        """
        vectors = [behind]
        for symbol in reversed(block):
            vectors.append(int(self.step[vectors[-1], symbol]))
        edits, roles = "", ""
        for symbol, after in zip(block, reversed(vectors[:-1]), strict=True):
            costs = self.vectors[after]
            while True:
                found = [(edit, cost + costs[to], to, "-" if edit == "D" else "") for edit, cost, to in _edits(state, symbol)]
                before = _before(costs, symbol)
                found += [("I", INSERT + before[to], to, "") for role, to in MOVES[state].items() if role in _NAMES]
                least = min(cost for _, cost, _, _ in found)
                edit, _, to, gone = min(f for f in found if f[1] == least)
                edits += edit
                roles += gone or "-sua"[to]
                state = to
                if edit != "I":
                    break
        return edits, roles, state

    def repair(self, symbols: bytes) -> tuple[int, str, str]:
        """The cost of the cheapest repair of a conversation, its edits, and the role that each edit leaves."""
        rest = len(symbols) % BLOCK
        digits = np.frombuffer(symbols, np.uint8)[rest:].reshape(-1, BLOCK).astype(np.int64)
        blocks = (digits @ (SYMBOLS ** np.arange(BLOCK))).tolist()
        behind, vector, total = [], 0, 0
        for block in reversed(blocks):
            behind.append(vector)
            total += int(self.cost[vector, block])
            vector = int(self.vector[vector, block])
        edits, roles, state = self.expand(symbols[:rest], vector, START)
        first = vector
        for symbol in reversed(symbols[:rest]):
            total += int(self.step_cost[first, symbol])
            first = int(self.step[first, symbol])
        total += self.vectors[first][START]
        parts, left = [edits], [roles]
        for place, block in enumerate(blocks):
            key = block, behind[-1 - place], state
            if key not in self.expanded:
                start = rest + BLOCK * place
                self.expanded[key] = self.expand(symbols[start:start + BLOCK], *key[1:])
            edits, roles, state = self.expanded[key]
            parts.append(edits)
            left.append(roles)
        while state not in ENDS:
            state = next(to for role, to in MOVES[state].items() if role in _NAMES)
            parts.append("I")
            left.append("-sua"[state])
        return total, "".join(parts), "".join(left)


@cache
def block_table() -> BlockTable:
    return BlockTable()


REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"


def _report(symbols: bytes) -> tuple:
    """The number of turns with each fault and of neighbours out of order, then the repair."""
    codes = np.frombuffer(symbols, np.uint8)
    role, faults = codes % 4, np.bincount(codes // 4, minlength=4)
    ordered = np.zeros((4, 4), bool)
    ordered[[0, 1, 2], [1, 2, 1]] = True  # system then user, user then assistant, assistant then user
    return *faults[1:].tolist(), int((~ordered[role[:-1], role[1:]]).sum()), *block_table().repair(symbols)


def _reports(column: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(_report, column)), columns=[c.split()[0] for c in REPORT.split(", ")])


def _symbol(role: Column, text: Column, repeated: Column) -> Column:
    """A turn as two hexadecimal digits: its role and its first fault."""
    last = F.substring(F.rtrim(text, F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last == "", BLANK).when(repeated, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    place = F.instr(F.lit(ROLES), F.substring(role, 1, 1))
    code = F.when((role == "") | (place == 0), len(ROLES)).otherwise(place - 1)
    return F.lpad(F.hex(fault * 4 + code), 2, "0")


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns, written in order, with a ``place`` that increases; a long conversation spreads over several partitions."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return written(ranged.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _symbols(turns: DataFrame) -> DataFrame:
    """``(conversation, symbols)``: one byte a turn, gathered in two steps."""
    digest = F.md5(F.col("text").cast("binary"))
    first = turns.groupBy("conv_id", "role", digest).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    seen = turns.join(first, "place", "left")
    codes = seen.select("conv_id", "place", _symbol(F.col("role"), F.col("text"), F.col("first").isNull()).alias("symbols"))

    def joined() -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbols"))), lambda x: x["symbols"]), "")

    chunks = codes.groupBy("conv_id", F.shiftright("place", _CHUNK_BITS).alias("chunk")).agg(joined().alias("symbols"))
    whole = chunks.withColumnRenamed("chunk", "place").groupBy("conv_id").agg(joined().alias("symbols"))
    return whole.select(F.col("conv_id").alias("conversation"), F.unhex("symbols").alias("symbols"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation of ``turns(conv_id, turn, role, text)``, and its turns after the cheapest repair.

    Turns are taken by ``turn``, null first, then by role and text.  A turn's first fault counts: blank; duplicate, if role
    and text occurred earlier; truncated, if it doesn't end in ``.``, ``!`` or ``?``.  Blank and duplicate turns always go.
    A null or empty role is none of the known ones, a null text is blank, and rows with a null ``conv_id`` are one
    conversation.  Other columns are left out.

    Returns two tables.  The first has a row per conversation: ``conv_id``, missing turn numbers (``gaps``), the number of
    ``blank``, ``duplicate`` and ``truncated`` turns and of neighbours whose roles are out of order (``illegal``), the ``cost``
    of the repair, its edits (``audit``: K for a turn that is kept, R for a new role, D for deleted, I for inserted), and the
    initial of the role that each edit leaves (``roles``).  Among equally cheap repairs, it is the one whose edits come first
    in ASCII order.  The second has the repaired turns: ``conv_id``, ``place`` from 0, ``role`` and ``text``, empty in inserted
    turns.  Turns of one conversation follow each other in order.
    """
    turns = _ordered(turns)
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    found = _symbols(turns).select("conversation", F.pandas_udf(_reports, REPORT)("symbols").alias("found"))
    both = numbers.join(found, F.col("conv_id").eqNullSafe(F.col("conversation")))
    reports = written(both.select("conv_id", "gaps", "found.*"), "repair-reports")
    # The list of edits comes first, then the turns that it applies to.
    edits = reports.select("conv_id", F.lit(-1).cast("long").alias("place"), F.col("roles").alias("role"), F.col("audit").alias("text"))
    dealt = edits.unionByName(turns.select("conv_id", "place", "role", "text")).repartition("conv_id")
    kind = turns.schema["conv_id"].dataType.simpleString()
    repaired = dealt.sortWithinPartitions("conv_id", "place").mapInArrow(
        _edited, f"conv_id {kind}, place long, role string, text string")
    return reports, repaired


class _Editor:
    """Carries out the edits of one conversation after the other."""

    def __init__(self) -> None:
        self.edits, self.roles, self.at, self.left = "", "", 0, 0

    def take(self, conversation: object, place: int, role: str, text: str) -> Iterator[tuple]:
        """The turns that a row leaves: its own, if kept, and those inserted behind it."""
        if place < 0:
            self.edits, self.roles, self.at, self.left = text, role, 0, 0
        else:
            edit = self.edits[self.at]
            if edit != "D":
                yield self._next(conversation, role if edit == "K" else _NAMES[self.roles[self.at]], text)
            self.at += 1
        while self.edits[self.at:self.at + 1] == "I":
            yield self._next(conversation, _NAMES[self.roles[self.at]], "")
            self.at += 1

    def _next(self, conversation: object, role: str, text: str) -> tuple:
        self.left += 1
        return conversation, self.left - 1, role, text


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    editor = _Editor()
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
        turns = [turn for row in rows for turn in editor.take(*row)]
        kinds = batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()
        columns = zip(*turns, strict=True) if turns else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "place", "role", "text"])
