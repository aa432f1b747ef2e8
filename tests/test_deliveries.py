"""Monthly deliveries against a plain loop over the same rows."""

from __future__ import annotations

from collections import defaultdict

from tests.compare import assert_same_rows
from tidysales.plans import deliveries, merging
from tidysales.sources import feed
from tidysales.sources.tables import feed_lines_in, shop_txns_in
from tidysales.streaming.feed_merge import read_merged
from tidysales.workspace import fresh_path


def test_each_month_is_merged_and_counted(spark, dataset):
    stored, months = {}, defaultdict(list)
    for r in shop_txns_in(spark, dataset).select("transaction_id", "loaded_at").collect():
        stored[r.transaction_id] = max(r.loaded_at, stored.get(r.transaction_id, r.loaded_at))
    for r in feed.accepted_rows(feed.classify_lines(feed_lines_in(spark, dataset))).select("transaction_id", "loaded_at").collect():
        months[r.loaded_at.year, r.loaded_at.month].append(r)
    expected = []
    for month, rows in sorted(months.items()):
        latest = defaultdict(list)
        for r in rows:
            latest[r.transaction_id].append(r.loaded_at)
        new = [key for key in latest if key not in stored]
        newer = [key for key, times in latest.items() if key in stored and max(times) >= stored[key]]
        expected.append((*month, len(rows), len(new), len(newer), len(latest) - len(new) - len(newer)))
        stored.update({key: max(latest[key]) for key in [*new, *newer]})

    target = fresh_path(spark, "test_deliveries")
    for _ in range(2):  # a second run changes nothing
        assert_same_rows([tuple(r) for r in deliveries.run_merge_monthly_deliveries(spark, dataset, target).collect()], expected)
    at_once = merging.run_upsert_feed_into_sales(spark, dataset)
    assert_same_rows([tuple(r) for r in read_merged(spark, f"{target}/table").collect()], [tuple(r) for r in at_once.collect()])
