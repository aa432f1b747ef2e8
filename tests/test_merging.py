"""Merging the feed, change counts and re-delivered files."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tidysales.plans import merging
from tidysales.sources import feed
from tidysales.sources.schemas import SHOP_TXNS
from tidysales.sources.tables import feed_lines_in, shop_txns_in


def _accepted(spark, folder):
    return feed.accepted_rows(feed.classify_lines(feed_lines_in(spark, folder)))


def _duck_with_feed(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW shop_txns AS SELECT * FROM read_parquet('{folder}/shop_txns.parquet')")
    con.register("feed_arrow", _accepted(spark, folder).toArrow())
    con.execute("CREATE VIEW feed_rows AS SELECT * FROM feed_arrow")
    return con


def test_upsert_matches_reference_sql(spark, dataset):
    merged = merging.upsert_feed(shop_txns_in(spark, dataset), _accepted(spark, dataset))
    expected = _duck_with_feed(spark, dataset).execute(merging.UPSERT_FEED_SQL).fetchall()
    assert_same_rows([tuple(r) for r in merged.collect()], expected, merged.columns)


def test_merging_the_same_feed_again_changes_nothing(spark, dataset):
    feed_rows = _accepted(spark, dataset)
    once = merging.upsert_feed(shop_txns_in(spark, dataset), feed_rows)
    twice = merging.upsert_feed(once, feed_rows)
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])


def test_change_counts_by_brute_force(spark, dataset):
    feed_rows = _accepted(spark, dataset)
    counts = merging.upsert_change_counts(shop_txns_in(spark, dataset), feed_rows).first()
    merged = {r["transaction_id"]: tuple(r) for r in merging.upsert_feed(shop_txns_in(spark, dataset), feed_rows).collect()}
    current = {r["transaction_id"]: tuple(r) for r in merging.dedupe_sales(shop_txns_in(spark, dataset)).collect()}
    feed_ids = {r["transaction_id"] for r in feed_rows.select("transaction_id").collect()}
    loaded = merging.RAW_COLUMNS.index("loaded_at")

    def strip(row):
        return row[:loaded] + row[loaded + 1 :]

    inserted = sum(1 for i in feed_ids if i not in current)
    updated = sum(1 for i in feed_ids if i in current and strip(merged[i]) != strip(current[i]))
    assert counts["feed_ids"] == len(feed_ids)
    assert counts["inserted"] == inserted
    assert counts["updated"] == updated
    assert counts["unchanged"] == len(feed_ids) - inserted - updated


def test_repeated_files_by_brute_force(spark, dataset):
    rows = pq.read_table(f"{dataset}/txn_feed_lines.parquet").to_pylist()
    content = defaultdict(set)
    received = {}
    for r in rows:
        content[r["file_name"]].add((r["line_no"], r["line"]))
        received[r["file_name"]] = r["received_at"]
    expected = []
    for name, lines in content.items():
        earlier = [
            other
            for other, other_lines in content.items()
            if other_lines == lines and (received[other], other) < (received[name], name)
        ]
        if earlier:
            first = min(earlier, key=lambda o: (received[o], o))
            expected.append((name, first, len(lines)))
    got = merging.repeated_feed_files(feed_lines_in(spark, dataset)).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_upsert_job_updates_in_place_and_reruns_clean(spark, dataset):
    from tidysales.workspace import fresh_path

    target = fresh_path(spark, "test_upsert")
    first = merging.run_upsert_feed_into_sales(spark, dataset, target)
    first_rows = [tuple(r) for r in first.collect()]
    again = merging.run_upsert_feed_into_sales(spark, dataset, target)
    assert_same_rows([tuple(r) for r in again.collect()], first_rows)
    expected = _duck_with_feed(spark, dataset).execute(merging.UPSERT_FEED_SQL).fetchall()
    assert_same_rows(first_rows, expected)
    quarantine = feed.read_quarantine(spark, f"{target}/feed")
    assert quarantine.count() == feed.rejected_lines(feed.classify_lines(feed_lines_in(spark, dataset))).count()


def test_versions_that_differ_in_the_place_of_a_null_are_two(spark):
    columns = merging.RAW_COLUMNS
    base = dict.fromkeys(columns) | {"transaction_id": "t"}
    rows = [base | {"customer_id": "x"}, base | {"category": "x"}, base | {"category": "x"}]
    raw = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], SHOP_TXNS)
    found = merging.duplicate_id_report(raw).first()
    assert (found["copies"], found["versions"]) == (3, 2)
