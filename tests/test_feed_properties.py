"""Property test: any field values written as a correctly quoted export line parse back."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidysales.sources import feed

# Made-up field text: letters, accents, spaces, commas and double quotes.
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ éüñ,\"'&-")), min_size=1, max_size=30)
NUMBER = st.one_of(st.just(""), st.decimals(min_value=-1000, max_value=1000, places=2).map(str))
DATE = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
    lambda d: d.replace(microsecond=0)
)
FLAG = st.sampled_from(["", "true", "FALSE", "1", "0", "True"])


def quote(value: str) -> str:
    if any(ch in value for ch in ',"'):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, NUMBER, NUMBER, DATE, FLAG), min_size=1, max_size=20))
def test_quoted_lines_parse_back(spark, rows):
    lines = []
    for i, (item, location, price, qty, when, flag) in enumerate(rows):
        fields = [f"T{i}", "C1", "Food", item, price, qty, "", "Cash", location, when.strftime("%Y-%m-%d %H:%M:%S"), flag]
        lines.append(("f.csv", i + 1, dt.datetime(2030, 12, 31), ",".join(quote(f) for f in fields)))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, received_at timestamp_ntz, line string")
    got = {r["line_no"]: r for r in feed.classify_lines(df).collect()}
    for i, (item, location, price, qty, when, flag) in enumerate(rows):
        r = got[i + 1]
        assert r["status"] == "accepted", (r["reason"], r["line"])
        assert r["item"] == item and r["location"] == location
        assert r["price_per_unit"] == (float(price) if price else None)
        assert r["quantity"] == (float(qty) if qty else None)
        assert r["transaction_date"] == when
        assert r["discount_applied"] == ({"": None}.get(flag, flag.lower() in ("true", "1")))
