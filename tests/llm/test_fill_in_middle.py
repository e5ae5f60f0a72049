"""Fill-in-the-middle texts: exact round trips, and cuts against counting units one by one."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shopflow.llm.fill_in_middle import CODE_POINT, UnitList, fill_in_middle, restored_text

SCHEMA = "doc_id long, text string, form string, draw_0 string"


@pytest.mark.parametrize("unit", [CODE_POINT, r"\S+\s*", r"[^\n]*\n", r"\d"])
def test_units_are_found_where_counting_finds_them(unit):
    pick = random.Random(7)
    for length in (0, 1, 31, 32, 33, 1024, 1025, 40_000):
        text = "".join(pick.choices("ab é🎉\n1", k=length))
        starts, end = [], 0
        for found in re.finditer(unit, text):
            starts.append(end)
            end = found.end()
        starts += [end] if end < length else []
        units = UnitList(text, re.compile(unit))
        assert units.n_units == len(starts)
        for rank in {0, len(starts), *pick.choices(range(len(starts) + 1), k=200)}:
            assert units.start_of(rank) == [*starts, length][rank]


def test_every_form_restores_to_the_text(spark):
    texts = [None, "", "x", " \n\t ", "holds <M> itself", "<<P", "ends in <S", "日本語 🎉\r\n\x00é" * 3000, *["a b c d e " * 9] * 300]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)] + [(None, "no id", "x", None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    out = fill_in_middle(docs).withColumn("restored", restored_text(F.col("form"), F.col("output"))).collect()
    assert sorted((r.doc_id or -1, r.restored) for r in out) == sorted((r[0] or -1, r[1] or "") for r in rows)
    forms = {r.doc_id: r.form for r in out}
    assert {forms[i] for i in (0, 1, 4)} == {"plain"} and set(forms.values()) == {"plain", "psm", "spm"}
    for r in out:
        draws = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        first, second = sorted(int(draws[i:i + 8], 16) % (len(r.restored) + 1) for i in (0, 8))
        assert r.form == "plain" and r.prefix_chars is None or (r.prefix_chars, r.middle_chars) == (first, second - first)
    assert fill_in_middle(docs.limit(0)).isEmpty()
