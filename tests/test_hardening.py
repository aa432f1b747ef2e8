"""Lines, tables and batches that are long, empty, repeated or arrive in an unlucky order."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tests.conftest import table_dir
from tidysales.plans import audits, merging, publishing, reports
from tidysales.plans.cleaning import add_calendar_names
from tidysales.sources import feed
from tidysales.sources.schemas import CLEAN_SALES, FEED_LINES, SHOP_TXNS
from tidysales.streaming import clean
from tidysales.workspace import fresh_path

NOW = dt.datetime(2024, 3, 10, 12)


def line(item: str, number: str = "2.5") -> str:
    return f"TXN_1,CUST_1,Bakery,{item},{number},2,5.0,Cash,Store,2024-03-10,True"


@pytest.mark.parametrize(
    "text, status, item",
    [
        (line('"' + "x" * 1_000_000 + '"'), "accepted", "x" * 1_000_000),
        (line('"' + '""' * 10_000 + '"'), "accepted", '"' * 10_000),
        (line('"a, ""b"""'), "accepted", 'a, "b"'),
        ("," + line("a").split(",", 1)[1], "rejected", None),
        (line("a") + "\r", "accepted", "a"),
        ("\r", "skipped", None),
        ("\r\r", "rejected", None),
        (line("a") + "\r\r", "rejected", None),
        (line("a", "2\n"), "rejected", None),
        (line('"a'), "rejected", None),
    ],
)
def test_every_line_is_classified(spark, text, status, item):
    lines = spark.createDataFrame([("f.csv", 2, NOW, text)], FEED_LINES)
    row = feed.classify_lines(lines).first()
    assert row.status == status
    assert status != "accepted" or row["item"] == item


def test_deliveries_add_up_and_repeat_without_effect(spark):
    target = fresh_path(spark, "deliveries")

    def deliver(name, text):
        feed.write_ingested(feed.classify_lines(spark.createDataFrame([(name, 2, NOW, text)], FEED_LINES)), target, name)
        return sorted(r["item"] for r in feed.read_accepted(spark, target).collect()), feed.read_quarantine(spark, target).count()

    assert deliver("a", line("x")) == (["x"], 0)
    assert deliver("b", "bad") == (["x"], 1)
    # A corrected delivery clears its own quarantine, a broken one its own accepted rows.
    assert deliver("b", line("y")) == (["x", "y"], 0)
    assert deliver("b", line("y")) == (["x", "y"], 0)
    assert deliver("b", "bad") == (["x"], 1)
    assert [r["item"] for r in feed.read_accepted(spark, target, "a").collect()] == ["x"]
    assert feed.read_accepted(spark, target, "b").count() == 0


def test_merged_deliveries_stay(spark, tmp_path):
    def deliver(name, item, received_at):
        folder = str(tmp_path / name)
        rows = [(f"{name}.csv", 2, received_at, line(item).replace("TXN_1", f"TXN_{item}", 1))]
        spark.createDataFrame(rows, FEED_LINES).write.parquet(f"{folder}/txn_feed_lines.parquet")
        spark.createDataFrame([], SHOP_TXNS).write.parquet(f"{folder}/shop_txns.parquet")
        return folder

    target = fresh_path(spark, "merged_deliveries")
    first, second = deliver("first", "x", NOW), deliver("second", "y", NOW)
    merge = lambda folder, name: sorted(map(tuple, merging.run_upsert_feed_into_sales(spark, folder, target, name).collect()))
    merge(first, "first")
    both = merge(second, "second")
    assert [row[3] for row in both] == ["x", "y"]
    assert merge(first, "first") == both
    assert sorted(map(tuple, merging.read_merged(spark, target).collect())) == both


def test_two_folders_keep_their_results(spark):
    first = merging.run_dedupe_sales(spark, table_dir("sf0.001"))
    rows = first.count()
    merging.run_dedupe_sales(spark, table_dir("odd"))
    assert first.count() == rows


def test_suite_writes_whole_reports(spark):
    made = {r.report: r for r in publishing.run_sales_report_suite(spark, table_dir("sf0.001")).collect()}
    assert made.keys() == reports.SUITE.keys()
    stored = spark.read.parquet(made["customer_summary"].path)
    expected = reports.run_customer_summary(spark, table_dir("sf0.001"))
    assert stored.columns == expected.columns
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("rows", [0, 300])
def test_suite_reads_the_sales_few_times_for_the_same_reports(spark, rows):
    # Sales made up for the test: repeated ids, missing values in every column, a category without any revenue.
    made = {
        "transaction_id": "'T' || id % 250",
        "customer_id": "'C' || id % 9",
        "category": "'Food ' || id % 3",
        "item": "'Item ' || id % 20",
        "payment_method": "element_at(array('Cash', 'cash ', 'Card'), int(id % 3 + 1))",
        "location": "element_at(array('Store', 'Online'), int(id % 2 + 1))",
        "transaction_date": "date_add(date'2023-12-20', int(id % 40))",
        "quantity_combined": "id % 5 - 1",
        "imputed_total_spent": "if(id % 3 = 0, null, id * 0.5)",
    }
    columns = [f"cast(if(id % {11 + i} = 1, null, {value}) as {CLEAN_SALES[name].dataType.simpleString()}) as {name}" for i, (name, value) in enumerate(made.items())]
    path = fresh_path(spark, "test_suite")
    add_calendar_names(spark.range(rows).selectExpr(*columns)).write.parquet(path)
    clean = spark.read.parquet(path)
    suite = publishing.sales_report_suite(clean)
    assert [name for name, report in suite.items() if report.inputFiles()] == ["customer_summary"]
    for name, report in reports.SUITE.items():
        expected = report(clean)
        assert suite[name].dtypes == expected.dtypes
        assert_same_rows([tuple(r) for r in suite[name].collect()], [tuple(r) for r in expected.collect()], expected.columns)


def test_reconciling_nothing_counts_zero(spark):
    row = audits.revenue_reconciliation(spark.createDataFrame([], CLEAN_SALES)).first()
    assert (row.row_count, row.category_count, row.location_count) == (0, 0, 0)


@pytest.mark.parametrize("first", ["item is not null and quantity is not null", "item is null"])
def test_clean_stream_starts_with_any_batch(spark, first):
    sales = spark.read.schema(SHOP_TXNS).parquet(table_dir("sf0.001") + "/shop_txns.parquet")
    at = fresh_path(spark, "clean_stream")
    for part in (sales.where(first), sales.where(f"not coalesce({first}, false)")):
        part.write.mode("append").parquet(f"{at}/landing")
        clean.start_clean_stream(spark, f"{at}/landing", f"{at}/clean", f"{at}/progress").awaitTermination()
    from tidysales.plans.cleaning import clean_sales

    assert sorted(map(str, clean.read_clean_stream(spark, f"{at}/clean").collect())) == sorted(map(str, clean_sales(sales).collect()))
