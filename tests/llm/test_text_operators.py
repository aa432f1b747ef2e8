"""Every text operator against a plain version of itself, on small tables with odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import table_dir
from tidysales.llm import (
    components,
    decontamination,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_text,
    simhash,
    token_totals,
    url_filter,
    warc,
)
from tidysales.llm.tokens import tokenizer
from tidysales.workspace import fresh_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


ITEM = prose(900, 40)
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    prose(1, 200),
    prose(1, 200),
    prose(1, 199) + " changed",
    prose(2, 5000),
    prose(3, 60) + " " + prose(1, 80) + " " + prose(4, 30),
    "word " * 300,
    "x" * 200_000,
    "Élan vital ΣΑΣ İx <|endoftext|> it's 12 a\x1cb",
    "$$$ %%% " * 100,
    prose(5, 100) + " " + ITEM + " " + prose(6, 50),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a repeated row, a row without an id, and columns named like the operators' own."""
    rows = [(k, text) for k, text in enumerate(TEXTS)] + [(4, TEXTS[4]), (None, TEXTS[4]), (None, None)]
    own = ("kept", "windows", "print", "hash", "tokens", "length", "found", "spans", "_key")
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({c: F.lit("other") for c in own})
    return table.repartition(3)


def by_id(table):
    return {r.doc_id: r for r in table.collect() if r.doc_id is not None}


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_operators_take_empty_tables(spark, nothing):
    items = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    for out in (
        quality_rules.judge_texts(nothing),
        packing.pack(nothing, VOCABULARY),
        personal_data.find_personal_data(nothing),
        decontamination.find_leaks(nothing, items),
        decontamination.find_leaks(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)),
        simhash.near_duplicates(nothing),
        repeated_text.remove_repeated_text(nothing),
    ):
        assert out.count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=4))
@example([":\U0003d000", "a\u088f"])
def test_token_ids_equal_the_plain_tokenizer(texts):
    plain = Tokenizer.from_file(VOCABULARY)
    found = tokenizer(VOCABULARY).encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, found.starts, found.starts[1:]):
        assert found.ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(docs):
    plain = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack(docs, VOCABULARY).select("sequence_id", *packing.placement()[:5]).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for k, text in enumerate(TEXTS):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted({tuple(p)[2:] for p in pieces if p.doc_id == k})
        assert sum(length for _, length, *_ in own) == len(ids)
        assert all(length & (length - 1) == 0 and length <= 4096 for _, length, *_ in own)
        assert all(zlib.crc32(ids[start : start + length].tobytes()) == crc for start, length, crc, _ in own)


def test_sequences_are_stored_by_length(spark, docs):
    sequences, target = packing.pack(docs, VOCABULARY), fresh_path(spark, "sequences")
    stored = packing.write_buckets(sequences, target)
    assert stored.dtypes == sequences.dtypes
    assert Counter(map(tuple, stored.drop("sequence_id").collect())) == Counter(map(tuple, sequences.drop("sequence_id").collect()))
    assert {r.length for r in spark.read.parquet(f"{target}/length=4").selectExpr("octet_length(ids) / 4 AS length").collect()} == {4}


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_rules_agree_in_any_order(docs):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = by_id(quality_rules.judge_texts(docs, report=names))
    backwards = by_id(quality_rules.judge_texts(docs, rules=quality_rules.RULES[::-1]))
    for k, text in enumerate(TEXTS):
        assert tuple(found[k][n] for n in names) == plain_measures(text)
        assert found[k].kept == backwards[k].kept
    assert {k for k in found if found[k].kept} == {4, 5, 6, 7, 8, 13}


def test_rules_run_by_rejection_per_cost():
    seen = [quality_rules.Estimate("slow", 2.0, 0.5), quality_rules.Estimate("idle", 0.1, 0.0), quality_rules.Estimate("fast", 0.1, 0.3)]
    rules = [quality_rules.Rule(e.name, None) for e in seen]
    assert [r.name for r in quality_rules.in_order(rules, seen)] == ["fast", "slow", "idle"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("mail a.b+c@x-y.example.org, or @nobody a@b", [("email", 5, 26)]),
        ("at 10.0.0.255 not 10.0.0.256 or 1.2.3", [("ip", 3, 13)]),
        ("card 4111 1111 1111 1111 not 4111111111111112", [("card", 5, 24)]),
        ("call +49 (30) 123-4567 now, +1 2", [("phone", 5, 22)]),
        ("iban GB82 WEST 1234 5698 7654 32 not GB83 WEST 1234 5698 7654 32", [("iban", 5, 32)]),
        ("ssn 123-45-6789", [("ssn", 4, 15)]),
        ("part 123-45-6789", []),
        ("5" * 100_000 + "@" * 1000, []),
    ],
)
def test_personal_data_spans(text, expected):
    assert [s[:3] for s in personal_data.find_spans(text)] == expected


def test_masking_keeps_the_other_columns(docs):
    told = docs.withColumn("text", F.concat(F.lit("é a@b.example "), "text"))
    masked = by_id(personal_data.mask_personal_data(told))
    assert masked[3].text == "é <EMAIL> one" and masked[0].text is None and masked[3].spans == "other"


def test_edited_copies_are_aligned(spark, docs):
    words = ITEM.split()
    edited = " ".join(w if k % 7 else "other" for k, w in enumerate(words[:20] + ["added"] + words[22:]))
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(50, prose(7, 90) + " " + edited.upper() + "!")], "doc_id bigint, text string"))
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "a b"), (1, ITEM)], "item_id bigint, text string")
    found = decontamination.find_leaks(table, items).distinct().collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(13, 1), (50, 1)}
    assert {(r.first_word, r.last_word) for r in found if r.doc_id == 13} == {(100, 139)}
    assert {r.doc_id for r in decontamination.drop_leaks(table, items).collect()} == {None, *range(13)}


@pytest.mark.parametrize("every", [5, 6])
def test_an_edited_copy_is_found_where_no_text_holds_the_whole_item(spark, every):
    edited = " ".join(w if k % every else f"other{k}" for k, w in enumerate(ITEM.split(), 1))
    table = spark.createDataFrame([(1, prose(8, 50) + " " + edited + " " + prose(9, 50)), (2, prose(10, 90))], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, items).collect()] == [(1, 1)]
    assert [r.doc_id for r in decontamination.drop_leaks(table, items).collect()] == [2]


def test_near_duplicates_equal_brute_force(docs):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: plain(text) for k, text in enumerate(TEXTS)}
    found = by_id(simhash.near_duplicates(docs))
    assert {k: r.fingerprint & (1 << 64) - 1 for k, r in found.items()} == prints
    assert found[5].component_id == 4 and found[2].component_id == 0
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert 5 not in kept and kept.count(4) == 1


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    a, b, c = prose(20, 80), prose(21, 80), prose(22, 80)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (3, None), (None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (None, c), (3, None)])


@pytest.mark.parametrize("crowded", [1, 64])
def test_links_join_all_close_fingerprints(spark, crowded):
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for c in centres for _ in range(40)}
    signed = [v - (1 << 64) * (v >> 63) for v in values]
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "print bigint"), crowded)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    expected = {v: v for v in signed}
    for _ in range(10):
        for a in signed:
            for b in signed:
                if bin((a ^ b) & (1 << 64) - 1).count("1") <= 2:
                    expected[a] = expected[b] = min(expected[a], expected[b])
    pairs = {(expected[v], roots.get(v, v)) for v in signed}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_repeated_passages_go_from_later_documents(docs):
    first, split = {}, {k: (t or "").encode().split() for k, t in enumerate(TEXTS)}
    for k, words in split.items():
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j : j + 13]), k)
    found = by_id(repeated_text.remove_repeated_text(docs))
    for k, words in split.items():
        gone = {j + i for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < k for i in range(13)}
        assert found[k].text.encode() == b" ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[k].n_words, found[k].n_removed) == (len(words), len(gone))


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/\r\nX: y", None), (4, "c", ""), (5, "d", "WARC/1.1\r\n\r\nélan\r\n\r\n"), (6, "e", "only"), (None, "f", "same")]
    target = fresh_path(spark, "archives")
    archive = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("digest", F.lit(1)), target)
    found = {r.page_id: r for r in warc.read_archives(spark, target, archive).collect()}
    assert len(found) == len(pages)
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    for k, _, html in pages:
        if found[k].record_type == "response":
            assert bytes(found[k].payload) == (html or "").encode()
        assert found[k].payload_digest == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_urls_follow_rules_then_the_list(spark):
    pages = [(1, "http://X.example.org/es/1?q"), (2, "https://a.net:443/p/?b=2&utm_source=x&a=1#top"), (3, "http://a.net/other"), (4, None), (5, "no scheme"), (6, "http://shop.com/de/1"), (7, "http://n.org/")]
    listed = spark.createDataFrame([("http://A.net/p?a=1&b=2",), (None,), ("http://n.org/",)], "url string")
    table = spark.createDataFrame(pages, "page_id bigint, url string").withColumn("possible", F.lit(1))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, listed).collect()}
    assert found == {
        1: ("x.example.org", "/es/1", "example.org/es/", "block"),
        2: ("a.net:443", "/p/", None, "block"),
        3: ("a.net", "/other", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("shop.com", "/de/1", "com/de/", "block"),
        7: ("n.org", "/", "org/", "allow"),
    }
    assert url_filter.judge_urls(table, listed.limit(0)).count() == len(pages)


def test_quality_model_predicts_held_out_texts():
    good = [prose(k, 60) for k in range(300)]
    bad = [" ".join(w + "%%%" for w in prose(k, 60).split()) for k in range(300, 400)]
    texts, labels = good + bad, np.array([True] * 300 + [False] * 100)
    order = np.random.default_rng(1).permutation(400)
    texts = pa.array([texts[k] for k in order], pa.string())
    model = quality_model.train(texts[:300], labels[order][:300])
    assert ((model.score(texts[300:]) >= 0.5) == labels[order][300:]).mean() > 0.95
    assert np.isfinite(model.score(pa.array([None, "", "x" * 100_000]))).all()
    assert quality_model.train(pa.array([], pa.string()), np.array([], bool)).score(pa.array(["a"]))[0] >= 0


def test_token_totals_count_a_batch_once(spark):
    rows = spark.createDataFrame([("a", "en", "one two"), ("a", None, None), ("b", "en", "three")], "source string, lang string, text string")
    store = fresh_path(spark, "totals")
    commit = lambda changes, batch: token_totals.commit_batch(changes, store, batch, VOCABULARY, "v1")
    commit(token_totals.inserted(rows), "load")
    commit(token_totals.inserted(rows), "load")
    token_totals._store_sums(token_totals.inserted(rows), store, "load", VOCABULARY, "v1")  # an attempt that overlapped
    commit(token_totals.deleted(rows.filter("source = 'b'")), "delete")
    commit(rows.limit(0).withColumn("sign", F.lit(1)), "nothing")
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals.read_totals(spark, store).collect()}
    assert found == {("a", "en"): (1, 2), ("a", None): (1, 0)}


def test_pipeline_runs_over_odd_documents(spark):
    sequences = corpus_pipeline.run(spark, table_dir("odd"))
    assert sequences.count() > 0
    assert all("/length=" in file for file in sequences.inputFiles())
    docs = spark.read.parquet(table_dir("odd") + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, table_dir("odd")).columns == docs.columns
