"""The star schema against the clean table it is made from."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tidysales.plans import cleaning, customers, star_schema
from tidysales.sources.tables import shop_txns_in
from tidysales.workspace import fresh_path


def keys(published):
    """Per dimension, the values behind each key; a key stands for one value and the reverse."""
    found = {}
    for name, (columns, _) in star_schema.DIMENSIONS.items():
        pairs = {(r[0], tuple(r[1:])) for r in published.select(f"{name}_key", *columns).distinct().collect()}
        found[name] = dict(pairs)
        assert None not in found[name]
        assert len(pairs) == len(found[name]) == len(set(found[name].values()))
    return found


def test_facts_are_the_clean_rows_and_keys_stay(spark, dataset):
    clean, target = cleaning.clean_sales(shop_txns_in(spark, dataset)).checkpoint(), fresh_path(spark, "star")
    part = star_schema.publish_star_schema(clean.filter("transaction_date < '2024-01-01' and location <> 'Online'"), target)
    earlier = keys(part)
    published = star_schema.publish_star_schema(clean, target)
    later = keys(published)
    assert all(earlier[name].items() <= later[name].items() for name in earlier)
    told = [c for c in published.columns if not c.endswith("_key")]
    renamed = clean.withColumns({"quantity": F.col("quantity_combined"), "revenue": F.col("imputed_total_spent")})
    assert_same_rows([tuple(r) for r in published.select(*told).collect()], [tuple(r) for r in renamed.select(*told).collect()], told)


def test_buying_spells_match_reference_sql(spark, dataset):
    found = customers.buying_spells(shop_txns_in(spark, dataset))
    expected = duck_for(dataset).execute(customers.BUYING_SPELLS_SQL.replace("FROM sales", "FROM shop_txns"))
    assert found.columns == [d[0] for d in expected.description]
    assert_same_rows([tuple(r) for r in found.collect()], expected.fetchall(), found.columns)
