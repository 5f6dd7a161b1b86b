"""Find faults in conversations and repair each with the cheapest edits.

A good conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn. Its
rows are read by a machine of four states: nothing said yet, and a system, user or assistant turn said last. Edits
are found by Hirschberg's divide and conquer: costs run forward from the first row and backward from the last one
as four numbers each and meet in the middle; the best crossing splits the conversation in two smaller tasks. So a
conversation takes a few bytes a row, however long it is, and texts are only streamed past the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import work_folder, write_and_reload

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHANGE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States by the initial of the role said last; the first one has none.
STATES = "-sua"
#: The state that an inserted or re-labelled turn leads to.
NEXT = {"-": "u", "s": "u", "u": "a", "a": "u"}
FOLLOWS = {("-", "s"), ("-", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
#: Stands after the last row; a conversation may end there once nothing or an assistant's turn came last.
END = "$"


def _moves(row: str) -> dict[tuple[str, str], tuple[int, str]]:
    """The cheapest edits (of equally cheap ones the least) from state to state over one row, with the turns
    inserted before it. Rows are ``s``, ``u``, ``a``, or ``x`` for another role, in upper case when they are
    truncated, and ``d`` where they must be deleted."""
    found: dict[tuple[str, str], tuple[int, str]] = {}
    for start in STATES:
        state = start
        for inserts in range(3):
            cost, edits = inserts * INSERT, "I" * inserts
            if row == END:
                options = [("-", 0, "")] if state in "-a" else []
            else:
                options = [(state, DELETE, "D")]
                if row != "d":
                    fault = TRUNCATED * row.isupper()
                    options.append((NEXT[state], CHANGE + fault, "R"))
                    if (state, row.lower()) in FOLLOWS:
                        options.append((row.lower(), fault, "K"))
            for to, more, letter in options:
                move = (cost + more, edits + letter)
                found[start, to] = min(found.get((start, to), move), move)
            state = NEXT[state]
    return found


MOVES = {row: _moves(row) for row in "suaxSUAXd" + END}


def _forward(rows: str, start: str) -> dict[str, tuple[int, int]]:
    """The least cost from ``start`` to each state over all rows, and the rank of its edits among the states'.

    Edits up to one row never begin with others up to it, so ranks and the last edits decide any comparison.
    """
    reached = {start: (0, 0)}
    for row in rows:
        best: dict[str, tuple[int, int, str]] = {}
        for (state, to), (cost, edits) in MOVES[row].items():
            if state in reached:
                way = (reached[state][0] + cost, reached[state][1], edits)
                best[to] = min(best.get(to, way), way)
        order = sorted((rank, edits) for _, rank, edits in best.values())
        reached = {to: (cost, order.index((rank, edits))) for to, (cost, rank, edits) in best.items()}
    return reached


def _backward(rows: str, end: str) -> dict[str, int]:
    """The least cost from each state to ``end`` over all rows."""
    left = {end: 0}
    for row in reversed(rows):
        best: dict[str, int] = {}
        for (state, to), (cost, _) in MOVES[row].items():
            if to in left:
                best[state] = min(best.get(state, cost + left[to]), cost + left[to])
        left = best
    return left


def _edits(rows: str, start: str, end: str) -> str:
    if len(rows) == 1:
        return MOVES[rows][start, end][1]
    middle = len(rows) // 2
    before, after = _forward(rows[:middle], start), _backward(rows[middle:], end)
    _, _, crossing = min((cost + after[state], rank, state) for state, (cost, rank) in before.items() if state in after)
    return _edits(rows[:middle], start, crossing) + _edits(rows[middle:], crossing, end)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits: Keep, Re-label, Delete and Insert. Of equally cheap ones
    the least in ASCII order is taken. ``rows`` has one letter for each row (see ``_moves``)."""
    edits = _edits(rows + END, "-", "-")
    return _forward(rows + END, "-")["-"][0], edits


def _in_order(rows: DataFrame) -> DataFrame:
    """NULL texts and roles as one space, and ``digest``, which orders rows of one turn and finds repeated ones."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("digest"))


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are sorted by their first column, cut between its values only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column(0).dictionary_encode(null_encoding="encode").indices.to_numpy()
        last = int(np.argmax(ids == ids[-1]))
        if held and (last or held[-1].column(0)[-1].as_py() != batch.column(0)[0].as_py()) or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_conversations(batches):
        ids, turns, role, state, digest = (c.chunk(0) for c in table.columns)
        conv = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
        first = np.diff(conv, prepend=-1) != 0
        starts = np.flatnonzero(first)
        known = turns.is_valid().to_numpy(zero_copy_only=False)
        turn = turns.fill_null(0).to_numpy()
        new_turn = known & (first | ~np.append(False, known[:-1]) | (np.diff(turn, prepend=0) != 0))
        low = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), starts)
        high = np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), starts)
        some = np.logical_or.reduceat(known, starts)
        gaps = np.where(some, high - low + 1 - np.add.reduceat(new_turn, starts, dtype=np.int64), 0)

        fault, digest = state.to_numpy().copy(), digest.to_numpy()
        order = np.lexsort((digest, conv))  # stable, so the first of equal rows comes first
        again = (np.diff(digest[order], prepend=0) == 0) & (np.diff(conv[order], prepend=-1) == 0)
        repeated = np.zeros(len(fault), bool)
        repeated[order] = again
        fault[repeated & (fault != 1)] = 2

        role = role.to_numpy()
        letters = np.frombuffer(b"xsua", np.uint8)[role]
        legal = np.isin(np.append(0, role[:-1]) * 4 + role, [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2])
        codes = np.where((fault == 1) | (fault == 2), ord("d"), np.where(fault == 3, letters - 32, letters)).astype(np.uint8).tobytes().decode()
        plans = [cheapest_edits(codes[a:b]) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(codes)], strict=True)]
        counts = [np.add.reduceat(flag, starts, dtype=np.int64) for flag in (fault == 1, fault == 2, fault == 3, ~first & ~legal)]
        columns = [ids.take(pa.array(starts)), *map(pa.array, [gaps, *counts]), pa.array([c for c, _ in plans], pa.int64()), pa.array([e for _, e in plans])]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", *REPORT, "audit"])


def inspect_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (``conv_id, turn, role, text``): its faults and cheapest repair.

    - ``gaps``: turn numbers missing between the first and the last one; NULL turns do not count.
    - ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no ``.``, ``!`` or ``?`` at the
      end): rows by their first fault. ``illegal``: neighbours whose roles may not follow each other.
    - ``cost`` and ``audit``: of the cheapest edits, one letter each (see ``cheapest_edits``).

    Rows are in order of ``turn``, NULL first, and rows of one turn in an order that only their role and text
    decide. NULL roles and texts are one space; a NULL ``conv_id`` is a conversation too. Other columns are not
    read.
    """
    said = _in_order(rows)
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    state = F.when(end == "", 1).when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    role = F.left("role", F.lit(1))
    seen = said.select("conv_id", F.col("turn").cast("long").alias("turn"), F.when(role == "s", 1).when(role == "u", 2).when(role == "a", 3).otherwise(0).alias("role"), state.alias("state"), "digest")
    ordered = seen.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_report, f"conv_id {kind}, {', '.join(f'{c} long' for c in REPORT)}, audit string")


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of repaired conversations. Each conversation comes as its edits, in a row without a role, and then
    its rows in order."""
    conv, edits, at, position, last = None, "", 0, 0, "-"
    out: tuple[list, list, list, list] = ([], [], [], [])

    def say(role: str, text: str) -> None:
        nonlocal position, last
        for column, value in zip(out, (conv, position, role, text), strict=True):
            column.append(value)
        position, last = position + 1, role[:1]

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            say("assistant" if last == "u" else "user", "")
            at += 1

    def flush(kind: pa.DataType) -> pa.RecordBatch:
        nonlocal out
        columns = [pa.array(v, t) for v, t in zip(out, [kind, pa.int64(), pa.string(), pa.string()], strict=True)]
        out = ([], [], [], [])
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "position", "role", "text"])

    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for next_conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if role is None:
                insert()
                conv, edits, at, position, last = next_conv, text, 0, 0, "-"
                continue
            insert()
            if edits[at] == "K":
                say(role, text)
            elif edits[at] == "R":
                say("assistant" if last == "u" else "user", text)
            at += 1
        yield flush(kind)
    if kind is not None:
        insert()
        yield flush(kind)


def repair_conversations(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the conversations of ``rows`` with the edits that ``reports`` (of
    ``inspect_conversations`` on the same rows) name. A partition holds whole conversations, one after another
    and in order. Inserted turns have empty texts; conversations that are deleted whole have no rows."""
    said = _in_order(rows).withColumn("turn", F.col("turn").cast("long"))
    edits = reports.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("long").alias("digest"))
    both = edits.unionByName(said).repartition("conv_id").sortWithinPartitions("conv_id", F.col("role").isNotNull(), "turn", "digest")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return both.select("conv_id", "role", "text").mapInArrow(_apply_edits, f"conv_id {kind}, position long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, kind = None, None, None
    for batch in batches:
        kind, done = batch.column(0).type, []
        for next_conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if position == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = next_conv, hashlib.sha256()
            digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: of each conversation's rows as ``role:text``, joined by line feeds.

    Takes the rows as ``repair_conversations`` returns them and streams them, so no text is held whole.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string")


def conversation_repairs(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of ``inspect_conversations`` and ``repaired_sha256`` for each conversation of ``rows``, and for
    those of ``conversations`` (``conv_id``) that have no rows any more: they have no faults and an empty text."""
    reports = write_and_reload(inspect_conversations(rows), f"{work_folder(rows.sparkSession, 'conversations')}/reports")
    found = reports.unionByName(conversation_digests(repair_conversations(rows, reports)), allowMissingColumns=True)
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    per_conversation = found.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in [*REPORT, "audit", "repaired_sha256"]])
    return per_conversation.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in REPORT],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
