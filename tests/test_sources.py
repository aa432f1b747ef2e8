"""Readers and writers: CSV and Parquet round trips through a fresh folder."""

from __future__ import annotations

import csv
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidysales.plans.merging import dedupe_sales
from tidysales.sources import read_sales_csv, read_table, scan_sales, write_and_reload, write_table
from tidysales.sources.schemas import RAW_COLUMNS
from tidysales.sources.tables import CSV_HEADER_NAMES, table_path


def _csv_text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "True" if v else "False"
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%d %H:%M:%S") if (v.hour or v.minute or v.second) else v.strftime("%Y-%m-%d")
    return repr(v) if isinstance(v, float) else str(v)


def test_csv_round_trip(spark, dataset):
    raw = scan_sales(spark, table_path(dataset, "shop_txns"))
    rows = raw.collect()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/export.csv", "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow(CSV_HEADER_NAMES)
        for r in rows:
            w.writerow([_csv_text(r[c]) for c in RAW_COLUMNS[:11]])
    back = read_sales_csv(spark, folder).drop("loaded_at")
    expected = [tuple(r[c] for c in RAW_COLUMNS[:11]) for r in rows]
    # Empty text and NULL are the same in a CSV file.
    expected = [tuple(None if v == "" else v for v in r) for r in expected]
    assert_same_rows([tuple(r) for r in back.collect()], expected)


def test_csv_rejects_a_bad_flag(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/bad.csv", "w", encoding="utf-8") as fh:
        # A made-up export line whose discount flag is not a known spelling.
        fh.write(",".join(CSV_HEADER_NAMES) + "\nT1,C1,Food,Pie,1.5,2,3.0,Cash,Store,2024-01-01,maybe\n")
    with pytest.raises(Exception):
        read_sales_csv(spark, folder).collect()


def test_parquet_round_trip(spark, dataset, tmp_path):
    raw = scan_sales(spark, table_path(dataset, "shop_txns"))
    back = write_and_reload(spark, raw, str(tmp_path / "copy"))
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in raw.collect()])


def test_a_failed_write_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_table(spark, path) is None
    write_table(spark.range(3), path)
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_table(broken, path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [0, 1, 2]
    # A table may be replaced by what is computed from it.
    write_table(read_table(spark, path).withColumn("id", F.col("id") + 10), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [10, 11, 12]


def test_dedupe_is_idempotent(spark, dataset):
    raw = scan_sales(spark, table_path(dataset, "shop_txns"))
    once = dedupe_sales(raw)
    twice = dedupe_sales(once)
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])
