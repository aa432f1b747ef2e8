"""Catalogue items behind mistyped names against comparing all pairs. The names are made up for the tests."""

from __future__ import annotations

import random
import unicodedata

from tidysales.plans.name_matching import match_names

ITEMS = ["", "a", "ab", "Tea", "Ten", "Green Tea", "Green Teas", "Crème brûlée", "Rye bread 500 g", "Rye bread 750 g", "Olive oil, extra virgin", "Olives"]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_item_matches_all_pairs(spark):
    draw = random.Random(11)
    catalog = [(k, "AB"[k % 2], item) for k, item in enumerate(ITEMS * 2)]

    def mistyped(name: str) -> str:
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(name) + 1)
            name = draw.choice([name[:at] + name[at + 1 :], name[:at] + draw.choice("aeé t") + name[at:], name[:at] + "x" + name[at + 1 :], name.upper()])
        return name

    names = {(draw.choice("ABC"), mistyped(draw.choice(ITEMS))) for _ in range(1500)} | {(None, "Tea"), ("A", "Crème brûlée")}
    found = match_names(spark.createDataFrame(list(names), "category string, typed_name string"), spark.createDataFrame(catalog, "item_id long, category string, item string"))

    def expected(category: str | None, name: str) -> tuple:
        fold = lambda text: unicodedata.normalize("NFC", text).strip().lower()
        near = min((distance(fold(name), fold(item)), k) for k, c, item in catalog if c == category) if category in ("A", "B") else (9, 0)
        return (category, name, near[1], near[0]) if near[0] <= 2 else (category, name, None, None)

    assert set(map(tuple, found.collect())) == {expected(*name) for name in names}
    assert found.count() == len(names)
