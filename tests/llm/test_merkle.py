"""The dataset manifest against plain hashing of whole trees. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidysales.llm import merkle
from tidysales.workspace import fresh_path

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, `a.b` string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of the tree over ``nodes`` and each node's siblings on its way there."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at - at % 3
            path += [n for k, n in enumerate(nodes[first : first + 3], first) if k != at]
        places = [at // 3 for at in places]
        nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops, found = [], []
    for source in order:
        own = sorted(groups[source], key=lambda r: (r[0] is not None, r[0], leaf(r)))
        top, paths = climb([leaf(r) for r in own])
        tops.append(top)
        found.append((own, paths))
    root, upper = climb(tops)
    return [
        (row[0], leaf(row), top, root, digest(*path, *above))
        for (own, paths), top, above in zip(found, tops, upper)
        for row, path in zip(own, paths)
    ]


def table(sizes: dict) -> list[tuple]:
    return [(k * 7 % 1009, source, "en", k, f"text {k}\n" * (k % 3), "x") for source, size in sizes.items() for k in range(size)]


@pytest.mark.parametrize(
    "rows",
    [
        table({"big": 300, "ü": 82, "b": 81, None: 5, "": 3, "one": 1}),
        table({f"s{k}": 1 for k in range(90)}),
        table({"only": 1}),
        [(None, None, None, None, None, None), (3, "a", "en", 1, None, ""), (4, "a", "en", 1, "", "y"), (5, "a", "de", 0, "word " * 200_000, None)] + [(6, "a", "en", 2, "twice", "")] * 3,
    ],
)
def test_proofs_match_whole_trees(spark, rows):
    target = fresh_path(spark, "test")
    merkle.write_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), target)
    found = merkle.proofs(spark, target).select("id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("proof")), merkle.fold(F.col("leaf"), F.col("proof")))
    result = [tuple(r) for r in found.collect()]
    assert all(r[5] == r[3] for r in result)
    assert sorted((r[:5] for r in result), key=str) == sorted(expected(rows), key=str)


def test_a_changed_row_is_noticed(spark):
    rows = table({"a": 100, "b": 4})
    target = fresh_path(spark, "test")
    tampered = F.when(F.col("doc_id") == 21, "other").otherwise(F.col("text"))
    columns = [tampered if c == "text" else c for c in merkle.COLUMNS]
    merkle.write_manifest(spark.createDataFrame(rows, SCHEMA), target, keep={"found": merkle.row_digest(columns)})
    wrong = merkle.proofs(spark, target).filter(merkle.fold(F.col("found"), F.col("proof")) != F.col("root"))
    assert {r["id"] for r in wrong.collect()} == {21}


def test_an_empty_table_has_no_proofs(spark):
    target = fresh_path(spark, "test")
    merkle.write_manifest(spark.createDataFrame([], SCHEMA), target)
    assert merkle.proofs(spark, target).count() == 0
