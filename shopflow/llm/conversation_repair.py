"""Cheapest repair of damaged conversations, by weighted CYK parsing over spans of turns.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn, or
nothing at all.  The repair grammar is in Chomsky normal form: a symbol [p q] derives the turns that lead
from role p to role q, and its rules are [p q] -> [p r] [r q].  A span's cell holds, per symbol, the least
(cost, audit) of all repairs of its turns, inserted turns included, where the audit is the repair's
letters in order.  As both ends of a symbol are fixed, every way to split a span gives the same cell, so spans
are combined once each, from single turns up by length, within tasks and then across them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.words import arrow_schema, slices
from shopflow.session import job_folder
from shopflow.sources.sinks import save_table

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
# The roles that may follow each role; "" stands for the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
ROLES = "".join(NAMES) + "s"
BLANKS = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."

Cell = dict[tuple[str, str], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (start, middle), (cost, audit) in left.items():
        for end in NEXT:
            if found := right.get((middle, end)):
                new = (cost + found[0], audit + found[1])
                if (start, end) not in out or new < out[start, end]:
                    out[start, end] = new
    return out


def _inserted() -> Cell:
    """The cell of no turn at all: every way to get from one role to another by inserted turns."""
    cell: Cell = {(role, role): (0, "") for role in NEXT}
    step = cell | {(role, new): (COSTS[INSERT], INSERT) for role in NEXT for new in NEXT[role] if new in NAMES}
    while (wider := combine(cell, step)) != cell:
        cell = wider
    return cell


INSERTED = _inserted()


@lru_cache(maxsize=None)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn with what may be inserted around it; `initial` is `-` for other roles."""
    cell: Cell = {(role, role): (COSTS[DELETE], DELETE) for role in NEXT}
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        for role, following in NEXT.items():
            cell |= {(role, new): (COSTS[REROLE] + more, REROLE) for new in following if new in NAMES}
            if initial in following:
                cell[role, initial] = (COSTS[KEEP] + more, KEEP)
    return combine(combine(INSERTED, cell), INSERTED)


class Spans:
    """Cells of a growing row of turns: neighbours of one length are combined, so few are held at once."""

    def __init__(self) -> None:
        self.held: list[tuple[int, Cell]] = []

    def add(self, cell: Cell) -> None:
        length = 1
        while self.held and self.held[-1][0] == length:
            cell, length = combine(self.held.pop()[1], cell), 2 * length
        self.held.append((length, cell))

    def cell(self) -> Cell:
        """The cell of all turns."""
        whole = INSERTED
        for _, cell in self.held:
            whole = combine(whole, cell)
        return whole


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones that with the first audit in ASCII order."""
    return min(cell["", end] for end in ENDS if ("", end) in cell)


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns that a conversation's turns are ordered by, nulls first: turn, then a digest of role and text."""
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))))


def judged_turns(turns: DataFrame) -> DataFrame:
    """Per turn its place in the order, the initial of its role and its first fault; texts stay behind."""
    seen_earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    initial = F.substring("role", 1, 1)
    return (_ordered(turns).select(
        "conv_id", "turn", "digest", F.when(initial.isin(*ROLES), initial).otherwise("-").alias("initial"),
        F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1).alias("last"))
        .withColumn("again", seen_earlier)
        .select("conv_id", "turn", "digest", "initial",
                F.when(F.col("last") == "", BLANK).when(F.col("again"), DUPLICATE)
                .when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND).alias("fault")))


_CELL = "array<struct<start: string, end: string, cost: long, audit: string>>"
_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_SPAN = ("conv_id long, first_turn long, last_turn long, turns long, first string, last string, "
         + ", ".join(f"{name} long" for name in _COUNTS) + f", cell {_CELL}")


def _span_rows(turns: Iterable[dict]) -> Iterator[dict]:
    """One row per conversation among turns in order."""
    row, spans = None, Spans()
    for turn in turns:
        if row is None or turn["conv_id"] != row["conv_id"]:
            if row is not None:
                yield row | {"cell": _listed(spans.cell())}
            row = dict.fromkeys(_COUNTS, 0) | {
                "conv_id": turn["conv_id"], "first_turn": turn["turn"], "last_turn": None, "turns": 0,
                "first": turn["initial"], "last": None}
            spans = Spans()
        fault, number = turn["fault"], turn["turn"]
        row["blank"] += fault == BLANK
        row["duplicate"] += fault == DUPLICATE
        row["truncated"] += fault == TRUNCATED
        row["illegal"] += row["last"] is not None and turn["initial"] not in NEXT.get(row["last"], "")
        row["turns"] += number is not None and number != row["last_turn"]
        if row["first_turn"] is None:
            row["first_turn"] = number
        row["last"], row["last_turn"] = turn["initial"], number
        spans.add(turn_cell(turn["initial"], fault))
    if row is not None:
        yield row | {"cell": _listed(spans.cell())}


def _listed(cell: Cell) -> list[dict]:
    return [{"start": start, "end": end, "cost": cost, "audit": audit} for (start, end), (cost, audit) in cell.items()]


_REPAIR = "conv_id long, gaps long, " + ", ".join(f"{name} long" for name in _COUNTS) + ", cost long, audit string"


def _repair_rows(spans: Iterable[dict]) -> Iterator[dict]:
    """One row per conversation from its spans in order."""
    row, cell = None, INSERTED
    for span in spans:
        if row is None or span["conv_id"] != row["conv_id"]:
            if row is not None:
                yield _finished(row, cell)
            row, cell = span, INSERTED
        else:
            for name in _COUNTS:
                row[name] += span[name]
            row["illegal"] += span["first"] not in NEXT.get(row["last"], "")
            row["turns"] += span["turns"] - (span["turns"] > 0 and span["first_turn"] == row["last_turn"])
            row["last"] = span["last"]
            if row["first_turn"] is None:
                row["first_turn"] = span["first_turn"]
            row["last_turn"] = span["last_turn"]
        cell = combine(cell, {(c["start"], c["end"]): (c["cost"], c["audit"]) for c in span["cell"]})
    if row is not None:
        yield _finished(row, cell)


def _finished(row: dict, cell: Cell) -> dict:
    cost, audit = cheapest(cell)
    gaps = row["last_turn"] - row["first_turn"] + 1 - row["turns"] if row["turns"] else 0
    return {name: row[name] for name in ("conv_id", *_COUNTS)} | {"gaps": gaps, "cost": cost, "audit": audit}


def _streamed(table: DataFrame, step, columns: str) -> DataFrame:
    """Turn the rows of each partition, in order, into the rows that `step` makes of them."""
    schema = arrow_schema(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in step(row for part in slices(batches, 4096) for row in part.to_pylist()):
            held.append(row)
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema=schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema=schema)

    return table.mapInArrow(run, columns)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (`conv_id`, `turn`, `role`, `text`): its faults and cheapest repair.

    Turns are taken by `turn`, nulls first.  `gaps` counts the turn numbers missing between the least and the
    greatest.  `blank` turns have no visible character, `duplicate` ones repeat the role and text of an
    earlier one, and `truncated` ones don't end in `.`, `!` or `?`; a turn counts under the first that
    applies.  `illegal` counts neighbours whose roles may not follow each other.

    `cost` is that of the cheapest edits that make the conversation sound, and `audit` their letters in order: K
    keeps a turn (0), R makes it the user's or the assistant's (3), D deletes it (4; blank and duplicate turns
    must go) and I inserts an empty turn (3).  A truncated turn that stays costs 3 more.

    A null role or text counts as empty, rows with a null `conv_id` are one conversation, and turns with one number
    are ordered by a digest of their role and text.  Repeated rows are duplicate turns.  Other columns are
    ignored, and an empty table gives an empty result.  A conversation of any length is shared out over tasks:
    only its cells and audit meet in one.
    """
    folder = job_folder(turns.sparkSession, "conversation-repairs")
    order = ("conv_id", "turn", "digest")
    judged = save_table(judged_turns(turns), f"{folder}/turns")
    spans = _streamed(judged.repartitionByRange(*order).sortWithinPartitions(*order), _span_rows, _SPAN)
    # Spans of one conversation are in the order of their partitions.
    spans = spans.withColumn("place", F.spark_partition_id())
    return _streamed(spans.repartition("conv_id").sortWithinPartitions("conv_id", "place"), _repair_rows, _REPAIR)


_TURN = "conv_id long, position long, turn long, role string, text string, edit string"


def _repaired_rows(rows: Iterable[dict]) -> Iterator[dict]:
    """The turns that stay or are new; each conversation's audit comes before its turns."""
    conv_id, audit, at, position, last = None, "", 0, 0, ""

    def placed(row: dict | None, edit: str) -> dict:
        nonlocal position, last
        position += 1
        new = row["role"][:1] if edit == KEEP else NEXT[last][-1]
        last = new
        return {"conv_id": conv_id, "position": position, "turn": row and row["turn"], "edit": edit,
                "role": row["role"] if edit == KEEP else NAMES[new], "text": row["text"] if row else ""}

    def insertions() -> Iterator[dict]:
        nonlocal at
        while audit[at:at + 1] == INSERT:
            at += 1
            yield placed(None, INSERT)

    for row in rows:
        if row["audit"] is not None:
            conv_id, audit, at, position, last = row["conv_id"], row["audit"], 0, 0, ""
        else:
            edit, at = audit[at], at + 1
            if edit != DELETE:
                yield placed(row, edit)
        yield from insertions()


def repaired_conversations(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: `turns` with the edits of `conversation_repairs(turns)`.

    `position` counts a conversation's turns from 1, and `edit` is the letter of the edit that a turn comes
    from; inserted turns have no `turn` and an empty text.  Rows of a conversation stand together and in order within a
    partition.  One task writes a conversation's turns, and holds its audit but not its texts.
    """
    none = {"turn": "long", "digest": "binary", "role": "string", "text": "string"}
    audits = repairs.select("conv_id", *(F.lit(None).cast(t).alias(c) for c, t in none.items()), "audit")
    rows = audits.unionByName(_ordered(turns).withColumn("audit", F.lit(None).cast("string")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "digest")
    return _streamed(ordered, _repaired_rows, _TURN)
