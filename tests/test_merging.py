"""Merging items whose names differ in spelling only. All items are made up for the tests."""

from __future__ import annotations

import random
import unicodedata

import pytest

from shopflow.operators.merging import merge_map, merged_items
from shopflow.plans import ledger
from shopflow.sources.sinks import read_latest_version

COLUMNS = "item_id long, item string, price decimal(18,4), stock long, stock_initial long"


@pytest.mark.parametrize("seed", range(3))
def test_spelling_never_changes_what_is_merged(spark, seed):
    pick = random.Random(seed)
    names = ["água mineral", "pão de queijo", "größe l", "ñandú", "tea", "te a"]

    def spelled(name):
        name = unicodedata.normalize(pick.choice(["NFC", "NFD"]), pick.choice([str.lower, str.title, str])(name))
        return pick.choice(["", " ", "\u3000"]) + name.replace(" ", pick.choice([" ", "  ", "\t\xa0"])) + pick.choice(["", "\n"])

    rows, groups = [], {}
    for item_id in pick.sample(range(1000), 60):
        name = pick.choice([*names, None, " "])
        rows.append((item_id, spelled(name) if name and name.strip() else name, None, pick.choice([None, 0, 3, 8]), 9))
        groups.setdefault(name if name and name.strip() else item_id, []).append(rows[-1])
    items = spark.createDataFrame(rows, COLUMNS)
    got = {r.item_id: tuple(r)[1:] for r in merged_items(items, merge_map(items)).collect()}
    want = {}
    for group in groups.values():
        first, *others = sorted(group, key=lambda r: r[0])
        stocks = [r[3] for r in group if r[3] is not None]
        want[first[0]] = (first[1], None, sum(stocks) if stocks else None, 9, len(group), sum(r[3] or 0 for r in others))
    assert got == want


def test_stranded_stock_returns_to_the_shop(spark, tables):
    folder = tables(items=[(1, "Água Mineral", 13.0, 0, 20)], shipments=[
        (1, 0, "agua$5$1"), (2, 1, " água  mineral$7$10"), (3, 2, unicodedata.normalize("NFD", "Água Mineral") + "$2$10")])
    run = f"{folder}/run"
    rows = ledger.run_merged_catalog(spark, folder, run)
    assert [tuple(r)[3:] for r in rows.orderBy("item_id").collect()] == [(9, 20, 3, 9), (5, 5, 1, 0)]
    merges = {r.item_id: r.merged_into for r in read_latest_version(spark, f"{run}/merges").collect()}
    assert merges == {1: 1, 2: 2, 3: 1, 4: 1}
