"""Customer behaviour queries: returning buyers against SQL, RFM against plain Python."""

from __future__ import annotations

from collections import defaultdict

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tidysales.plans import cleaning, customers
from tidysales.sources.tables import shop_txns_in


def test_new_vs_returning_matches_sql(spark, dataset):
    got = customers.run_new_vs_returning_customers(spark, dataset)
    expected = duck_for(dataset).execute(customers.NEW_VS_RETURNING_CUSTOMERS_SQL)
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows([tuple(r) for r in got.collect()], expected.fetchall())


def test_rfm_metrics_and_scores(spark, dataset):
    clean = cleaning.clean_sales(shop_txns_in(spark, dataset))
    rows = clean.select("customer_id", "transaction_id", "transaction_date", "imputed_total_spent").collect()
    last, freq, money = {}, defaultdict(int), defaultdict(float)
    for c, t, d, rev in rows:
        if c is None:
            continue
        if d is not None:
            last[c] = max(last.get(c, d), d)
        freq[c] += t is not None
        money[c] += rev or 0.0
    as_of = max(v for v in last.values())
    got = customers.customer_rfm(clean).collect()
    assert {r["customer_id"] for r in got} == set(freq)
    for r in got:
        c = r["customer_id"]
        assert r["frequency"] == freq[c]
        assert abs((r["monetary"] or 0.0) - money[c]) < 1e-6
        assert r["recency_days"] == (as_of - last[c]).days
        assert all(1 <= r[s] <= 5 for s in ("recency_score", "frequency_score", "monetary_score"))
    by_freq = sorted(got, key=lambda r: r["frequency"])
    assert all(a["frequency_score"] <= b["frequency_score"] for a, b in zip(by_freq, by_freq[1:]))
    by_recency = sorted(got, key=lambda r: r["recency_days"])
    assert all(a["recency_score"] >= b["recency_score"] for a, b in zip(by_recency, by_recency[1:]))
