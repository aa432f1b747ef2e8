"""Version history against SQL and against the merged table; the refreshed mart against its parts."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tests.test_merging import _accepted, _duck_with_feed
from tidysales.plans import cleaning, history, merging, publishing, reports, standardizing
from tidysales.sources.tables import catalog_in, shop_txns_in
from tidysales.workspace import fresh_path


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_history_matches_sql_and_ends_in_the_merged_table(spark, dataset):
    found = history.run_sales_version_history(spark, dataset)
    expected = _duck_with_feed(spark, dataset).execute(history.SALES_VERSION_HISTORY_SQL)
    assert found.columns == [d[0] for d in expected.description]
    assert_same_rows(rows(found), expected.fetchall(), found.columns)
    merged = merging.upsert_feed(shop_txns_in(spark, dataset), _accepted(spark, dataset)).drop("loaded_at")
    assert_same_rows(rows(history.as_of(found, "9999-01-01 00:00:00").drop("loaded_at")), rows(merged))


def test_mart_holds_the_cleaned_merge_and_its_reports_after_a_rerun(spark, dataset):
    target = fresh_path(spark, "test_mart")
    publishing.run_refresh_sales_mart(spark, dataset, target)
    clean = publishing.run_refresh_sales_mart(spark, dataset, target)
    merged = merging.upsert_feed(shop_txns_in(spark, dataset), _accepted(spark, dataset))
    assert_same_rows(rows(clean), rows(cleaning.clean_sales(merged)), clean.columns)
    for name, report in reports.SUITE.items():
        assert_same_rows(rows(spark.read.parquet(f"{target}/reports/{name}")), rows(report(clean)))


def test_standard_labels_stay_as_they_are(spark, dataset):
    once = standardizing.run_standardize_labels(spark, dataset)
    assert_same_rows(rows(standardizing.standardize_labels(once, catalog_in(spark, dataset))), rows(once))
