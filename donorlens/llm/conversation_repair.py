"""Repairing the turn structure of damaged conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant. A turn can be kept, given the role that fits,
or deleted, and turns can be inserted. The cheapest edits follow from four numbers per
place: what the rest costs after nothing, a system, a user or an assistant turn. Only a
few dozen patterns of these numbers exist once their minimum is taken off, so the step
over any four turns is worked out once, in a table. A conversation is then processed from
its end by one lookup per four turns; the edits are read off from its start, by
expanding each four turns again with the costs known behind them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from hashlib import sha256
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLOCK = 4
_WHITE = "\t\n\x0b\x0c\r "
# States are what the repaired conversation ends with so far: nothing, system, user, assistant.
_FITTING = (2, 2, 3, 2)
_ROLES = (None, "system", "user", "assistant")
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_INITIALS = "sua?"
# A turn's symbol: its role's place in _INITIALS, 4 more if truncated; the last symbol must be deleted.
_MUST_GO = 8
SYMBOLS = 9
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in _FITTING:
        costs = [min(own, INSERT + costs[_FITTING[state]]) for state, own in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 99, 99, 0])


def _choices(behind: tuple[int, ...], symbol: int, state: int) -> dict[str, tuple[int, int]]:
    """What can be done with a turn: edit -> cost of it and of all that follows, next state."""
    edits = {"D": (DELETE + behind[state], state)}
    if symbol != _MUST_GO:
        own = TRUNCATED * (symbol >= 4)
        kept = _KEPT.get((state, _INITIALS[symbol % 4]))
        if kept is not None:
            edits["K"] = own + behind[kept], kept
        edits["R"] = own + RELABEL + behind[_FITTING[state]], _FITTING[state]
    return edits


def _before(behind: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    return _with_inserts([min(_choices(behind, symbol, state).values())[0] for state in range(4)])


@cache
def _tables() -> tuple[list[tuple[int, ...]], list[tuple[np.ndarray, np.ndarray]]]:
    """The cost patterns, and per number of turns up to BLOCK: next pattern and added cost by pattern and symbols."""
    patterns, steps = [tuple(c - min(END) for c in END)], []
    for pattern in patterns:
        row = []
        for symbol in range(SYMBOLS):
            costs = _before(pattern, symbol)
            relative = tuple(c - min(costs) for c in costs)
            if relative not in patterns:
                patterns.append(relative)
            row.append((patterns.index(relative), min(costs)))
        steps.append(row)
    step = np.array(steps)
    one, tables = (step[:, :, 0], step[:, :, 1]), [(step[:, :, 0], step[:, :, 1])]
    for _ in range(BLOCK - 1):
        to, cost = tables[-1]
        # The first turn of the longer block is the one met last, and its highest digit.
        tables.append((one[0][to].transpose(0, 2, 1).reshape(len(to), -1), (cost[:, :, None] + one[1][to]).transpose(0, 2, 1).reshape(len(to), -1)))
    return patterns, tables


@cache
def _expand(pattern: int, symbols: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits for the turns of one block, least in ASCII among the cheapest, and the state behind them."""
    patterns, tables = _tables()
    behind = [pattern]
    for symbol in reversed(symbols):
        behind.append(int(tables[0][0][behind[-1], symbol]))
    edits = ""
    for symbol, after in zip(symbols, reversed(behind[:-1]), strict=True):
        here = _before(patterns[after], symbol)
        while True:
            choices = _choices(patterns[after], symbol, state) | {"I": (INSERT + here[_FITTING[state]], _FITTING[state])}
            edit = min(e for e, (cost, _) in choices.items() if cost == here[state])
            edits, state = edits + edit, choices[edit][1]
            if edit != "I":
                break
    return edits, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Relabel) that repair the turns."""
    tables = _tables()[1]
    first = len(symbols) % BLOCK
    blocks = [symbols[:first]] * (first > 0) + [symbols[i:i + BLOCK] for i in range(first, len(symbols), BLOCK)]
    pattern, cost, behind = 0, min(END), []
    for block in reversed(blocks):
        behind.append(pattern)
        to, added = tables[len(block) - 1]
        code = 0
        for symbol in block:
            code = code * SYMBOLS + symbol
        cost, pattern = cost + int(added[pattern, code]), int(to[pattern, code])
    cost += _tables()[0][pattern][0]
    edits, state = [], 0
    for block, after in zip(blocks, reversed(behind), strict=True):
        part, state = _expand(after, tuple(block), state)
        edits.append(part)
    missing = {0: 0, 1: 2, 2: 1, 3: 0}[state]
    return cost, "".join(edits) + "I" * missing


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and edits per conversation, from its turns in order; holds one byte per turn, like the audit itself."""
    for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
        symbols, faults = bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0}
        first = last = before = None
        distinct = illegal = 0
        for _, turn, initial, fault in turns:
            if turn is not None:
                distinct += turn != last
                first, last = turn if first is None else first, turn
            if before is not None:
                illegal += before + initial not in ("su", "ua", "au")
            before = initial
            if fault:
                faults[fault] += 1
            role = _INITIALS.index(initial) if initial in ("s", "u", "a") else 3
            symbols.append(_MUST_GO if fault in ("blank", "duplicate") else role + 4 * (fault == "truncated"))
        cost, edits = cheapest_edits(bytes(symbols))
        report = dict(gaps=0 if first is None else last - first + 1 - distinct, **faults, illegal=illegal, cost=cost)
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "report": report, "audit": edits}], pa.schema([
            ("conv_id", pa.int64()), ("report", pa.struct([(name, pa.int64()) for name in report])), ("audit", pa.string())]))


def repaired_turns(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns (role, text) after the edits."""
    turns, state = iter(turns), 0
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "K":
            state = _KEPT[state, role[0]]
            yield role, text
        elif edit != "D":
            state = _FITTING[state]
            yield _ROLES[state], text


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the digest of the repaired conversation; the first row of each holds its audit, turns stream past."""
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        _, audit, report, _, _ = next(rows)
        digest = sha256()
        for i, (role, text) in enumerate(repaired_turns(audit, ((role, text) for *_, role, text in rows))):
            digest.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "report": report, "audit": audit, "repaired_sha256": digest.hexdigest()}], pa.schema([
            ("conv_id", pa.int64()), ("report", pa.struct([(name, pa.int64()) for name in report])), ("audit", pa.string()),
            ("repaired_sha256", pa.string())]))


def _own_fault(text: Column) -> Column:
    shown = F.rtrim(text, F.lit(_WHITE))
    return F.when(shown == "", "blank").when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")


def repair_conversations(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of each conversation.

    `turns` has conv_id (long), turn, role and text; `expected` has the conv_id of every conversation
    that must be in the result. Returns conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated (turns by their first fault), illegal (neighbours whose roles may
    not follow each other), cost, audit (the initials of the edits) and repaired_sha256.

    Null roles and texts count as one space. Turns without a number come first; those that share one are
    ordered by role and text digest. A conversation without turns has zeros, no edits and the digest of
    an empty text. Other columns are ignored. One conversation is read by one task, in order and without
    being held in memory, since its digest depends on all turns before each other.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    turns = turns.withColumn("digest", F.sha2("text", 256))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    # The faults are found where the texts are; only their names are shuffled and sorted.
    light = turns.select("conv_id", "turn", "role", "digest", _own_fault(F.col("text")).alias("fault")).repartition("conv_id")
    light = light.withColumn("fault", F.when((F.col("fault") != "blank") & repeated, "duplicate").otherwise(F.col("fault")))
    found = (light.sortWithinPartitions("conv_id", *order).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
             .mapInArrow(_audit, f"conv_id long, report struct<{_REPORT.replace(' long', ':long')}>, audit string"))
    heads = found.select("conv_id", F.lit(0).alias("part"), "audit", "report", *[F.lit(None).cast(t).alias(c) for c, t in turns.dtypes[1:]])
    texts = turns.select("conv_id", F.lit(1).alias("part"), F.lit(None).cast("string").alias("audit"),
                         F.lit(None).cast(found.schema["report"].dataType).alias("report"), *turns.columns[1:])
    whole = (heads.unionAll(texts).repartition("conv_id").sortWithinPartitions("conv_id", "part", *order)
             .select("conv_id", "audit", "report", "role", "text")
             .mapInArrow(_digest, f"conv_id long, report struct<{_REPORT.replace(' long', ':long')}>, audit string, repaired_sha256 string"))
    names = [part.split()[0] for part in _REPORT.split(", ")]
    result = whole.select(F.col("conv_id").alias("found_id"), "report.*", "audit", "repaired_sha256")
    return (expected.select("conv_id").distinct().join(result, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
            .select("conv_id", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
