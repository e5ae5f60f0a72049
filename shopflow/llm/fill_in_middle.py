"""Fill-in-the-middle training texts, cut with an indexable skip list.

A text is cut at two drawn units into prefix, middle and suffix, and the parts are put in an order that
lets a model learn to write the middle.  Units (code points by default, or words, lines and so on by
pattern) differ in length, so the place of a unit is found in a skip list: each node of an express lane
knows how many units and how many code points it jumps over.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import arrow_schema, slices

CODE_POINT = r"(?s:.)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Nodes of a lane under one node of the lane above, and units under one node of the lowest lane.
FAN = 32


class UnitList:
    """Where each unit of a text begins, in code points.

    Text that no match of `unit` covers belongs to the unit after it; what follows the last match is a
    unit of its own.
    """

    def __init__(self, text: str, unit: re.Pattern):
        self.text, self.unit = text, unit
        ends = [found.end() for found in islice(unit.finditer(text), FAN - 1, None, FAN)]
        lane = [(FAN, end - start) for start, end in zip([0, *ends], ends)]
        start = ends[-1] if ends else 0
        if start < len(text):
            lane.append((len(self._ends(start)), len(text) - start))
        self.lanes = [lane]
        while len(lane) > FAN:
            lane = [tuple(map(sum, zip(*lane[i:i + FAN], strict=True))) for i in range(0, len(lane), FAN)]
            self.lanes.append(lane)
        self.n_units = sum(units for units, _ in lane)

    def _ends(self, start: int) -> list[int]:
        """Ends of the units from `start` on, as far as one node of the lowest lane reaches."""
        ends = [found.end() for found in islice(self.unit.finditer(self.text, start), FAN)]
        return ends if len(ends) == FAN or ends[-1:] == [len(self.text)] else [*ends, len(self.text)]

    def start_of(self, rank: int) -> int:
        """Code points before the unit with `rank` units before it; the whole length after the last."""
        node = units = chars = 0
        for lane in reversed(self.lanes):
            node *= FAN
            while node < len(lane) and units + lane[node][0] <= rank:
                units, chars, node = units + lane[node][0], chars + lane[node][1], node + 1
        return self._ends(chars)[rank - units - 1] if rank > units else chars


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20,
                   unit: str = CODE_POINT) -> DataFrame:
    """Each text of `docs` (`doc_id`, `text`) in a form to learn filling in from.

    `form` is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle; `suffix_first_percent` of
    the cut texts) or `plain` (the text as it is), and `output` the text in that form.  `percent` of the
    texts are cut; empty ones and those that hold a mark themselves stay plain.  `n_units` counts the
    matches of `unit`, which must not match an empty string; `prefix_chars` and `middle_chars` are
    lengths in code points, null for plain texts.

    The draws depend on `seed` and `doc_id` only, so a rerun gives the same result and rows that repeat
    are cut alike.  A null text counts as empty, a null id as an id without characters.  A text of any
    length is cut whole.  Other columns are ignored, and an empty table gives an empty result.
    """
    columns = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"
    schema, pattern = arrow_schema(columns), re.compile(unit)

    def one(doc_id: int | None, text: str, draws: list[int]) -> dict:
        units = UnitList(text, pattern)
        row = {"doc_id": doc_id, "n_units": units.n_units, "form": "plain", "output": text}
        if not text or draws[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return row
        start, end = (units.start_of(r) for r in sorted(draw % (units.n_units + 1) for draw in draws[:2]))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        row |= {"form": "psm", "prefix_chars": start, "middle_chars": end - start,
                "output": f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"}
        if draws[3] % 100 < suffix_first_percent:
            row |= {"form": "spm", "output": f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"}
        return row

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            doc_ids, texts, *draws = (column.to_pylist() for column in part.columns)
            yield pa.RecordBatch.from_pylist(
                [one(doc_id, text or "", drawn) for doc_id, text, *drawn in zip(doc_ids, texts, *draws, strict=True)],
                schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       *_draws(F.col("doc_id"), seed)).mapInArrow(run, columns)


def restored_text(form: Column, output: Column) -> Column:
    """The text that `fill_in_middle` turned into `output`."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))
