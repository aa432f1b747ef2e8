"""Feed parsing against an independent line-by-line parser written in plain Python."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from tidysales.sources import feed
from tidysales.sources.schemas import FEED_HEADER
from tidysales.sources.tables import feed_lines_in

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?")


def split_csv(text):
    """Fields of a CSV line, or None when it is not well formed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = text.find(",", i)
            seg = text[i:] if j < 0 else text[i:j]
            if '"' in seg:
                return None
            fields.append(seg)
            if j < 0:
                return fields
            i = j + 1


def parse_date(s):
    m = DATE.fullmatch(s)
    if not m:
        return None
    parts = [int(g) if g is not None else 0 for g in m.groups()]
    try:
        return dt.datetime(*parts)
    except ValueError:
        return None


def classify(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "" or text == FEED_HEADER:
        return ("skipped", None, None)
    fields = split_csv(text)
    if fields is None or len(fields) != 11:
        return ("rejected", "field_count", None)
    if fields[0] == "":
        return ("rejected", "missing_id", None)
    if any(f != "" and not NUMBER.fullmatch(f) for f in fields[4:7]):
        return ("rejected", "bad_number", None)
    ts = parse_date(fields[9])
    if ts is None:
        return ("rejected", "bad_date", None)
    flag = fields[10].lower()
    if flag not in ("", "true", "false", "1", "0"):
        return ("rejected", "bad_flag", None)
    values = [f if f != "" else None for f in fields]
    for i in (4, 5, 6):
        values[i] = float(values[i]) if values[i] is not None else None
    values[9] = ts
    values[10] = None if flag == "" else flag in ("true", "1")
    return ("accepted", None, tuple(values))


def test_every_line_matches_plain_python(spark, dataset):
    lines = pq.read_table(f"{dataset}/txn_feed_lines.parquet").to_pylist()
    expected = {(r["file_name"], r["line_no"]): classify(r["line"]) for r in lines}
    parsed = feed.classify_lines(feed_lines_in(spark, dataset)).collect()
    assert len(parsed) == len(expected)
    cols = list(feed.FEED_FIELDS)
    for row in parsed:
        status, reason, values = expected[(row["file_name"], row["line_no"])]
        assert (row["status"], row["reason"]) == (status, reason), row["line"]
        if status == "accepted":
            assert tuple(row[c] for c in cols) == values, row["line"]
            assert row["loaded_at"] == row["received_at"]


def test_summary_accounts_for_every_line(spark, dataset):
    summary = feed.file_summary(feed.classify_lines(feed_lines_in(spark, dataset))).collect()
    for r in summary:
        assert r["skipped"] + r["accepted"] + r["rejected"] == r["lines"]
    total = sum(r["lines"] for r in summary)
    assert total == pq.read_metadata(f"{dataset}/txn_feed_lines.parquet").num_rows


# Made-up export lines covering each rejection reason and the accepted spellings.
MADE_UP_LINES = [
    (FEED_HEADER, "skipped", None),
    ("", "skipped", None),
    (FEED_HEADER + "\r", "skipped", None),
    ('T1,C1,Food,"Pie, ""big""",2.50,2,5.00,Cash,Store,2024-02-29,TRUE', "accepted", None),
    ("T2,C1,Food,Pie,,,,Cash,Store,2024-02-29 23:59:59,\r", "accepted", None),
    ("T3,C1,Food,Pie,2.5,2,5,Cash,Store,2024-02-29,maybe", "rejected", "bad_flag"),
    ("T4,C1,Food,Pie,n/a,2,5,Cash,Store,2024-02-29,1", "rejected", "bad_number"),
    ("T5,C1,Food,Pie,2.5,2,5,Cash,Store,2023-02-29,1", "rejected", "bad_date"),
    ("T6,C1,Food,Pie,2.5,2,5,Cash,Store,2024-13-01,1", "rejected", "bad_date"),
    ("T7,C1,Food,Pie,2.5,2,5,Cash,Store,2024-01-01 12:00:60,1", "rejected", "bad_date"),
    ("T8,C1,Food,Pie,2.5,2,5,Cash,Store,,1", "rejected", "bad_date"),
    (",C1,Food,Pie,2.5,2,5,Cash,Store,2024-01-01,1", "rejected", "missing_id"),
    ("T9,C1,Food,Pie,2.5,2,5,Cash", "rejected", "field_count"),
    ('T10,C1,Food,"Pie,2.5,2,5,Cash,Store,2024-01-01,1', "rejected", "field_count"),
    ("T11,C1,Food,Pie,2.5,2,5,Cash,Store,2024-01-01,1,extra", "rejected", "field_count"),
    ("T12,C1,Food,Pie,-2.5,3.0,-7.5,Cash,Store,2024-01-01,0", "accepted", None),
    ("T13,C1,Food,Pie,.5,3,1.5,Cash,Store,2024-01-01,0", "rejected", "bad_number"),
]


@pytest.mark.parametrize("line,status,reason", MADE_UP_LINES)
def test_made_up_lines(spark, line, status, reason):
    rows = spark.createDataFrame(
        [("f.csv", 1, dt.datetime(2024, 3, 1), line)], "file_name string, line_no bigint, received_at timestamp_ntz, line string"
    )
    got = feed.classify_lines(rows).first()
    assert (got["status"], got["reason"]) == (status, reason)
    assert classify(line)[:2] == (status, reason)


def test_quoted_field_is_unquoted(spark):
    line = 'T1,C1,Food,"Pie, ""big""",2.50,2,5.00, Cash ,Store,2024-02-29,TRUE'
    rows = spark.createDataFrame(
        [("f.csv", 1, dt.datetime(2024, 3, 1), line)], "file_name string, line_no bigint, received_at timestamp_ntz, line string"
    )
    got = feed.accepted_rows(feed.classify_lines(rows)).first()
    assert got["item"] == 'Pie, "big"'
    assert got["payment_method"] == " Cash "
    assert got["discount_applied"] is True
    assert got["transaction_date"] == dt.datetime(2024, 2, 29)
