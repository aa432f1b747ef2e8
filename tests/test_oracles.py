"""Each query against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tidysales.plans import audits, baskets, cleaning, customers, merging, price_history, profiles, publishing, reports, sequences, standardizing

CASES = {
    "clean_sales": (cleaning.run_clean_sales, cleaning.CLEAN_SALES_OUTPUT_SQL),
    "preview_price_fill": (cleaning.run_preview_price_fill, cleaning.PREVIEW_PRICE_FILL_SQL),
    "preview_item_fill": (cleaning.run_preview_item_fill, cleaning.PREVIEW_ITEM_FILL_SQL),
    "quantity_means": (cleaning.run_quantity_means, cleaning.QUANTITY_MEANS_SQL),
    "impute_quantity_by_category": (
        cleaning.run_impute_quantity_by_category,
        cleaning.IMPUTE_QUANTITY_BY_CATEGORY_SQL,
    ),
    "imputation_audit": (cleaning.run_imputation_audit, cleaning.IMPUTATION_AUDIT_SQL),
    "imputation_tier_counts": (cleaning.run_imputation_tier_counts, cleaning.IMPUTATION_TIER_COUNTS_SQL),
    "dedupe_sales": (merging.run_dedupe_sales, merging.DEDUPE_SALES_SQL),
    "dedupe_then_clean": (merging.run_dedupe_then_clean, merging.DEDUPE_THEN_CLEAN_SQL),
    "customer_category_loyalty": (customers.run_customer_category_loyalty, customers.CUSTOMER_CATEGORY_LOYALTY_SQL),
    "customer_retention_curve": (customers.run_customer_retention_curve, customers.CUSTOMER_RETENTION_CURVE_SQL),
    "price_in_force_at_sale": (price_history.run_price_in_force_at_sale, price_history.PRICE_IN_FORCE_AT_SALE_SQL),
    "items_bought_together": (baskets.run_items_bought_together, baskets.ITEMS_BOUGHT_TOGETHER_SQL),
    "buying_sequences": (sequences.run_buying_sequences, sequences.BUYING_SEQUENCES_SQL),
    "standardize_labels": (standardizing.run_standardize_labels, standardizing.STANDARDIZE_LABELS_SQL),
    "duplicate_id_report": (merging.run_duplicate_id_report, merging.DUPLICATE_ID_REPORT_SQL),
}
CASES.update(
    {name: (getattr(reports, f"run_{name}"), sql) for name, sql in reports.REPORT_SQL.items()}
)
CASES.update(
    {name: (getattr(profiles, f"run_{name}"), sql) for name, sql in profiles.PROFILE_SQL.items()}
)
CASES.update(
    {
        name: (getattr(audits, f"run_{name}"), sql)
        for name, sql in audits.AUDIT_SQL.items()
        if name != "revenue_reconciliation"
    }
)
CASES["revenue_reconciliation"] = (
    publishing.run_revenue_reconciliation,
    audits.AUDIT_SQL["revenue_reconciliation"],
)


# Columns rounded to cents: a mean within 1e-9 of a half cent may round either way.
CENT_ROUNDED = {"customer_summary": {"avg_spent"}, "month_by_year": {"avg_spent"}}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, dataset, name):
    run, sql = CASES[name]
    result = run(spark, dataset)
    expected = duck_for(dataset).execute(sql)
    expected_cols = [d[0] for d in expected.description]
    assert result.columns == expected_cols
    assert_same_rows(
        [tuple(r) for r in result.collect()],
        expected.fetchall(),
        result.columns,
        loose={result.columns.index(c) for c in CENT_ROUNDED.get(name, ())},
    )
