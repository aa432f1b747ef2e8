"""The conversation trie against dictionaries of whole openings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidysales.llm import conversation_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return [
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, own in members.items()
    ]


def turns_of(spark, conversations: dict[int, list[tuple[str, str]]]):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = conversation_trie.turns_in_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).drop("size")
    begun = spark.createDataFrame([(c, 0, 0, 0, 0) for c in conversations], turns.schema)
    return turns.union(begun)


def drawn(seed: int, count: int, length: int, words: int) -> dict:
    draw = random.Random(seed)
    return {c * 3: [(draw.choice("ua"), "é" * draw.randint(0, words)) for _ in range(draw.randint(0, length))] for c in range(count)}


CHAINS = {c: [("u", "same")] * c for c in range(40)}
COPIES = {c: [("u", "hi"), ("a", "ho"), ("u", "end")] for c in range(200)} | {500: [("u", "hi")], 501: [("u", "hi"), ("a", "else")]}


@pytest.mark.parametrize("conversations", [drawn(1, 120, 6, 2), drawn(2, 60, 20, 1), CHAINS, COPIES, {7: []}, {7: [("u", "")]}, {}])
@pytest.mark.parametrize("batches", [1, 3])
def test_openings_match_plain_grouping(spark, conversations, batches):
    found = conversation_trie.openings(turns_of(spark, conversations).checkpoint(), batches)
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected(conversations), key=str)


def test_long_conversations_are_combined_from_runs(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "RUN", 4)
    conversations = drawn(3, 40, 30, 1)
    found = conversation_trie.openings(turns_of(spark, conversations).checkpoint())
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected(conversations), key=str)


def test_order_and_odd_rows(spark):
    rows = [(1, 2, "u", "c"), (1, None, "a", None), (1, 1, None, "b"), (1, 1, None, "b"), (None, 1, "u", "lost"), (2, 0, "u", "x" * 1_000_000)]
    turns = conversation_trie.turns_in_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("a.b", F.lit(1)))
    assert sorted(tuple(r) for r in turns.select("conv", "position", "size", "bytes").collect()) == [(1, 1, 4, 0), (1, 2, 4, 1), (1, 3, 4, 1), (1, 4, 4, 1), (2, 1, 1, 1_000_000)]
