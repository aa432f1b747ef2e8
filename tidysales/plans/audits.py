"""Checks of the assumptions the repairs rest on, and of the cleaning job itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysales.functions.labels import fold_label, fold_name
from tidysales.operators.lookup import DEFAULT_BROADCAST_ROWS, materialize_lookup
from tidysales.plans import reports
from tidysales.plans.cleaning import add_category_price_key, clean_sales, fill_price, over_clean
from tidysales.sources.tables import catalog_in, shop_txns_in

# Money differences at or below half a cent count as equal.
CENT_TOLERANCE = 0.005


def donor_conflicts(clean_with_source: DataFrame) -> DataFrame:
    """Category-price keys whose donor rows name two or more different items.

    Such a key breaks the assumption that category plus price names one item; the
    least item is the one the cleaning job copies.
    """
    key = "category_price_per_unit"
    marked = clean_with_source.select(
        key, "item", F.col("source_item").isNotNull().alias("_donor")
    )
    per_item = marked.groupBy(key, "item", "_donor").agg(F.count(F.lit(1)).alias("_rows"))
    per_key = per_item.groupBy(key).agg(
        F.count_distinct(F.when(F.col("_donor"), F.col("item"))).alias("distinct_items"),
        F.min(F.when(F.col("_donor"), F.col("item"))).alias("chosen_item"),
        F.sum(F.when(F.col("_donor"), F.col("_rows")).otherwise(0)).alias("donor_rows"),
        F.sum(F.when(~F.col("_donor"), F.col("_rows")).otherwise(0)).alias("rows_to_fill"),
    )
    return per_key.where(F.col("distinct_items") >= 2).select(
        key, "distinct_items", "chosen_item", F.col("donor_rows").cast("bigint"), F.col("rows_to_fill").cast("bigint")
    )


def total_mismatch_rows(raw: DataFrame) -> DataFrame:
    """Rows whose recorded total differs from price × quantity by more than half a cent."""
    expected = F.col("price_per_unit") * F.col("quantity")
    complete = (
        F.col("price_per_unit").isNotNull() & F.col("quantity").isNotNull() & F.col("total_spent").isNotNull()
    )
    return raw.where(complete & (F.abs(F.col("total_spent") - expected) > CENT_TOLERANCE)).select(
        "transaction_id", "price_per_unit", "quantity", "total_spent", expected.alias("expected_total")
    )


def item_price_variants(raw: DataFrame) -> DataFrame:
    """Items seen at two or more distinct prices."""
    priced = raw.where(
        F.col("category").isNotNull() & F.col("item").isNotNull() & F.col("price_per_unit").isNotNull()
    )
    per_item = priced.groupBy("category", "item").agg(
        F.count_distinct("price_per_unit").alias("prices"),
        F.min("price_per_unit").alias("min_price"),
        F.max("price_per_unit").alias("max_price"),
        F.count(F.lit(1)).alias("priced_rows"),
    )
    return per_item.where(F.col("prices") >= 2)


def catalog_price_check(
    raw: DataFrame, catalog: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Rows naming a catalogue item exactly but priced more than half a cent off its list price.

    The catalogue (one row per item on sale) is counted and broadcast when small.
    """
    listed = materialize_lookup(catalog.select("item_id", "category", "item", "list_price"), max_broadcast_rows)
    joined = raw.where(F.col("price_per_unit").isNotNull()).join(
        listed.side(), on=["category", "item"], how="inner"
    )
    off = F.abs(F.col("price_per_unit") - F.col("list_price")) > CENT_TOLERANCE
    return joined.where(off).select(
        "transaction_id", "item_id", "category", "item", "price_per_unit", "list_price"
    )


def price_change_log(
    raw: DataFrame, catalog: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Sale dates on which a catalogue item's price moved away from the list price or back to it.

    An item's price on a date is the one most of its rows carry; ties go to the list
    price, then to the least. Windows run over one row per item and date.
    """
    listed = materialize_lookup(catalog.select("item_id", "category", "item", "list_price"), max_broadcast_rows)
    item = ["item_id", "category", "item", "list_price"]
    sold = (
        raw.where(F.col("price_per_unit").isNotNull())
        .select("category", "item", F.col("transaction_date").cast("date").alias("sale_date"), F.col("price_per_unit").alias("price"))
        .join(listed.side(), on=["category", "item"], how="inner")
    )
    counted = sold.groupBy(*item, "sale_date", "price").agg(F.count(F.lit(1)).alias("_rows"))
    off = F.abs(F.col("price") - F.col("list_price")) > CENT_TOLERANCE
    daily = counted.groupBy(*item, "sale_date").agg(
        F.min(F.struct(-F.col("_rows"), off.alias("off"), "price")).alias("_day")
    )
    before = F.lag("_day.off", 1, False).over(Window.partitionBy("item_id").orderBy("sale_date"))
    return daily.withColumn("_before", before).where(F.col("_day.off") != F.col("_before")).select(
        "item_id",
        "category",
        "item",
        "sale_date",
        F.when(F.col("_day.off"), "away").otherwise("back").alias("change"),
        "list_price",
        F.col("_day.price").alias("price"),
    )


def unknown_items(
    raw: DataFrame, catalog: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Sold (category, item) pairs missing from the catalogue, with the item they likely mean.

    Rows are first reduced to distinct pairs with counts; only those pairs meet the
    catalogue (counted, broadcast when small), and only they are normalised in Python.
    """
    pairs = (
        raw.where(F.col("item").isNotNull())
        .groupBy("category", "item")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    listed = materialize_lookup(catalog.select("category", "item"), max_broadcast_rows)
    unknown = pairs.join(listed.side(), on=["category", "item"], how="left_anti")
    matches = materialize_lookup(
        catalog.select(
            F.col("category").alias("_cat"),
            fold_name(F.col("item")).alias("_match"),
            "item_id",
        )
        .groupBy("_cat", "_match")
        .agg(F.min("item_id").alias("likely_item_id")),
        max_broadcast_rows,
    )
    keyed = unknown.withColumn("_match", fold_name(F.col("item")))
    side = matches.side()
    joined = keyed.join(
        side, on=(keyed["category"].eqNullSafe(side["_cat"])) & (keyed["_match"] == side["_match"]), how="left"
    )
    return joined.select("category", "item", "rows", "likely_item_id")


def unsold_catalog_items(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue items that no transaction names exactly (category and item)."""
    sold = raw.where(F.col("item").isNotNull() & F.col("category").isNotNull()).select(
        "category", "item"
    ).distinct()
    return catalog.join(sold, on=["category", "item"], how="left_anti").select(
        "item_id", "category", "item", "list_price"
    )


def label_variants(raw: DataFrame, columns: tuple[str, ...] = ("payment_method", "location")) -> DataFrame:
    """Spelling variants of labels that differ only in case or outer white space."""
    parts = []
    for name in columns:
        per_value = (
            raw.where(F.col(name).isNotNull())
            .groupBy(F.col(name).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("canonical", fold_label(F.col("value")))
            .withColumn("column_name", F.lit(name))
        )
        parts.append(per_value)
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    # One row per distinct value, so counting the variants of a canonical form is a
    # window over the small aggregated rows.
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "canonical"))
    return values.select("column_name", "value", "canonical", "rows", variants.alias("variants"))


def data_quality_scorecard(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Missing values before and after cleaning for the four repaired columns."""
    before = raw.select(
        F.lit(0).alias("_after"),
        F.col("item").isNull().alias("_item"),
        F.col("price_per_unit").isNull().alias("_price"),
        F.col("quantity").isNull().alias("_qty"),
        F.col("total_spent").isNull().alias("_total"),
    )
    after = clean.select(
        F.lit(1).alias("_after"),
        F.col("item").isNull().alias("_item"),
        F.col("price_per_unit").isNull().alias("_price"),
        F.col("quantity_combined").isNull().alias("_qty"),
        F.col("imputed_total_spent").isNull().alias("_total"),
    )
    both = before.unionByName(after)

    def count(side: int, flag: str) -> F.Column:
        return F.count_if((F.col("_after") == side) & F.col(flag))

    wide = both.agg(
        F.count_if(F.col("_after") == 0).alias("row_count"),
        *[count(s, f).alias(f"{f}_{s}") for f in ("_item", "_price", "_qty", "_total") for s in (0, 1)],
    )
    return wide.selectExpr(
        "stack(4, 'item', `_item_0`, `_item_1`, 'price_per_unit', `_price_0`, `_price_1`, "
        "'quantity', `_qty_0`, `_qty_1`, 'total_spent', `_total_0`, `_total_1`) "
        "as (column_name, nulls_before, nulls_after)",
        "row_count",
    )


def clean_invariants_check(raw: DataFrame, clean_with_source: DataFrame) -> DataFrame:
    """Rows kept, and no observed price, item or quantity overwritten by cleaning."""
    c = clean_with_source
    src_price, src_item = F.col("source_price_per_unit"), F.col("source_item")
    qty = F.col("quantity")
    checks = c.select(
        F.lit(1).alias("_out"),
        (src_price.isNotNull() & ~src_price.eqNullSafe(F.col("price_per_unit"))).alias("_price"),
        (src_item.isNotNull() & ~src_item.eqNullSafe(F.col("item"))).alias("_item"),
        (qty.isNotNull() & ~qty.try_cast("int").eqNullSafe(F.col("quantity_combined"))).alias("_qty"),
        (qty.isNotNull() & F.col("imputed_quantity").isNotNull()).alias("_imp"),
    )
    inputs = raw.select(
        F.lit(0).alias("_out"),
        *[F.lit(False).alias(n) for n in ("_price", "_item", "_qty", "_imp")],
    )
    both = inputs.unionByName(checks)
    return both.agg(
        F.count_if(F.col("_out") == 0).alias("rows_in"),
        F.count_if(F.col("_out") == 1).alias("rows_out"),
        F.count_if(F.col("_price")).alias("prices_changed"),
        F.count_if(F.col("_item")).alias("items_changed"),
        F.count_if(F.col("_qty")).alias("quantities_changed"),
        F.count_if(F.col("_imp")).alias("imputed_with_quantity"),
    )


def revenue_reconciliation(clean: DataFrame) -> DataFrame:
    """Counts and revenue of the category, location and payment splits against the table.

    The three summaries and the table total are tagged, stacked and summed in one
    aggregation; run it over a stored clean table so the table is read, not rebuilt.
    """
    tagged = [
        clean.select(F.lit("all").alias("_src"), F.lit(1).cast("bigint").alias("_n"), F.col(reports.REV).alias("_rev")),
        reports.category_summary(clean).select(
            F.lit("category").alias("_src"), F.col("count_transactions").alias("_n"), F.col("total_spent").alias("_rev")
        ),
        reports.location_summary(clean).select(
            F.lit("location").alias("_src"), F.col("count_transactions").alias("_n"), F.col("total_spent").alias("_rev")
        ),
        reports.payment_location_summary(clean).select(
            F.lit("payment_location").alias("_src"),
            F.lit(0).cast("bigint").alias("_n"),
            F.col("sum_transaction_value").alias("_rev"),
        ),
    ]
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t)

    def total(src: str, col: str) -> F.Column:
        return F.sum(F.when(F.col("_src") == src, F.col(col)))

    return stacked.agg(
        F.coalesce(total("all", "_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(total("category", "_n"), F.lit(0)).cast("bigint").alias("category_count"),
        F.coalesce(total("location", "_n"), F.lit(0)).cast("bigint").alias("location_count"),
        total("all", "_rev").alias("total_revenue"),
        total("category", "_rev").alias("category_revenue"),
        total("payment_location", "_rev").alias("payment_location_revenue"),
        total("location", "_rev").alias("location_revenue"),
    )


# --- jobs over a folder of tables -------------------------------------------------


def run_donor_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Conflicts among stored items; only the price repair matters for them, so nothing else runs."""
    keyed = add_category_price_key(fill_price(shop_txns_in(spark, folder)))
    return donor_conflicts(keyed.withColumn("source_item", F.col("item")))


def run_total_mismatch_rows(spark: SparkSession, folder: str) -> DataFrame:
    return total_mismatch_rows(shop_txns_in(spark, folder))


def run_item_price_variants(spark: SparkSession, folder: str) -> DataFrame:
    return item_price_variants(shop_txns_in(spark, folder))


def run_catalog_price_check(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_price_check(shop_txns_in(spark, folder), catalog_in(spark, folder))


def run_price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return price_change_log(shop_txns_in(spark, folder), catalog_in(spark, folder))


def run_unknown_items(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_items(shop_txns_in(spark, folder), catalog_in(spark, folder))


def run_unsold_catalog_items(spark: SparkSession, folder: str) -> DataFrame:
    return unsold_catalog_items(shop_txns_in(spark, folder), catalog_in(spark, folder))


def run_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return label_variants(shop_txns_in(spark, folder))


def run_data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    raw = shop_txns_in(spark, folder)
    return data_quality_scorecard(raw, clean_sales(raw))


def run_clean_invariants_check(spark: SparkSession, folder: str) -> DataFrame:
    raw = shop_txns_in(spark, folder)
    return clean_invariants_check(raw, clean_sales(raw, keep_source=True))


# --- reference SQL (DuckDB), stating what the audits return -----------------------

AUDIT_SQL = {
    "total_mismatch_rows": """
SELECT transaction_id, price_per_unit, quantity, total_spent, price_per_unit * quantity AS expected_total
FROM shop_txns
WHERE price_per_unit IS NOT NULL AND quantity IS NOT NULL AND total_spent IS NOT NULL
  AND abs(total_spent - price_per_unit * quantity) > 0.005
""",
    "item_price_variants": """
SELECT category, item, COUNT(DISTINCT price_per_unit) AS prices, MIN(price_per_unit) AS min_price,
       MAX(price_per_unit) AS max_price, COUNT(*) AS priced_rows
FROM shop_txns
WHERE category IS NOT NULL AND item IS NOT NULL AND price_per_unit IS NOT NULL
GROUP BY category, item HAVING COUNT(DISTINCT price_per_unit) >= 2
""",
    "catalog_price_check": """
SELECT s.transaction_id, c.item_id, s.category, s.item, s.price_per_unit, c.list_price
FROM shop_txns s JOIN catalog_items c ON s.category = c.category AND s.item = c.item
WHERE s.price_per_unit IS NOT NULL AND abs(s.price_per_unit - c.list_price) > 0.005
""",
    "unknown_items": r"""
WITH pairs AS (
  SELECT category, item, COUNT(*) AS rows FROM shop_txns WHERE item IS NOT NULL GROUP BY ALL
), unknown AS (
  SELECT p.* FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM catalog_items c WHERE c.category = p.category AND c.item = p.item)
), keyed AS (
  SELECT category, item_id,
         lower(regexp_replace(nfc_normalize(item), '^\s+|\s+$', '', 'g')) AS k FROM catalog_items
)
SELECT u.category, u.item, u.rows,
       (SELECT MIN(item_id) FROM keyed
        WHERE keyed.category = u.category
          AND keyed.k = lower(regexp_replace(nfc_normalize(u.item), '^\s+|\s+$', '', 'g')))
         AS likely_item_id
FROM unknown u
""",
    "price_change_log": """
WITH counted AS (
  SELECT item_id, category, item, list_price, CAST(transaction_date AS DATE) AS sale_date,
         price_per_unit AS price, COUNT(*) AS n, abs(price_per_unit - list_price) > 0.005 AS off_list
  FROM shop_txns JOIN catalog_items USING (category, item)
  WHERE price_per_unit IS NOT NULL GROUP BY ALL
), daily AS (
  SELECT * FROM counted
  QUALIFY ROW_NUMBER() OVER (PARTITION BY item_id, sale_date ORDER BY n DESC, off_list, price) = 1
), compared AS (
  SELECT *, LAG(off_list, 1, false) OVER (PARTITION BY item_id ORDER BY sale_date) AS off_before FROM daily
)
SELECT item_id, category, item, sale_date, CASE WHEN off_list THEN 'away' ELSE 'back' END AS change,
       list_price, price
FROM compared WHERE off_list <> off_before
""",
    "unsold_catalog_items": """
SELECT item_id, category, item, list_price FROM catalog_items c
WHERE NOT EXISTS (SELECT 1 FROM shop_txns s WHERE s.category = c.category AND s.item = c.item)
""",
    "label_variants": r"""
WITH v AS (
  SELECT 'payment_method' AS column_name, payment_method AS value, COUNT(*) AS rows
  FROM shop_txns WHERE payment_method IS NOT NULL GROUP BY payment_method
  UNION ALL
  SELECT 'location', location, COUNT(*) FROM shop_txns WHERE location IS NOT NULL GROUP BY location
), c AS (SELECT *, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS canonical FROM v)
SELECT column_name, value, canonical, rows,
       COUNT(*) OVER (PARTITION BY column_name, canonical) AS variants
FROM c
""",
    "data_quality_scorecard": over_clean("""
, before AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE item IS NULL) AS i, COUNT(*) FILTER (WHERE price_per_unit IS NULL) AS p,
         COUNT(*) FILTER (WHERE quantity IS NULL) AS q, COUNT(*) FILTER (WHERE total_spent IS NULL) AS t
  FROM shop_txns
), after AS (
  SELECT COUNT(*) FILTER (WHERE item IS NULL) AS i, COUNT(*) FILTER (WHERE price_per_unit IS NULL) AS p,
         COUNT(*) FILTER (WHERE quantity_combined IS NULL) AS q,
         COUNT(*) FILTER (WHERE imputed_total_spent IS NULL) AS t
  FROM clean
)
SELECT 'item' AS column_name, b.i AS nulls_before, a.i AS nulls_after, b.n AS row_count FROM before b, after a
UNION ALL SELECT 'price_per_unit', b.p, a.p, b.n FROM before b, after a
UNION ALL SELECT 'quantity', b.q, a.q, b.n FROM before b, after a
UNION ALL SELECT 'total_spent', b.t, a.t, b.n FROM before b, after a
"""),
    "clean_invariants_check": over_clean("""
SELECT (SELECT COUNT(*) FROM shop_txns) AS rows_in, (SELECT COUNT(*) FROM clean) AS rows_out,
       0::BIGINT AS prices_changed, 0::BIGINT AS items_changed, 0::BIGINT AS quantities_changed,
       0::BIGINT AS imputed_with_quantity
"""),
    "revenue_reconciliation": over_clean("""
SELECT COUNT(*) AS row_count, COUNT(*) AS category_count, COUNT(*) AS location_count,
       SUM(imputed_total_spent) AS total_revenue, SUM(imputed_total_spent) AS category_revenue,
       SUM(imputed_total_spent) AS payment_location_revenue, SUM(imputed_total_spent) AS location_revenue
FROM clean
"""),
    "donor_conflicts": r"""
WITH keyed AS (
  SELECT item,
         COALESCE(category, '') || '_' ||
         COALESCE(regexp_replace(printf('%.4f', COALESCE(price_per_unit, total_spent / NULLIF(quantity, 0))),
                                 '\.?0+$', ''), '') AS k
  FROM shop_txns
)
SELECT k AS category_price_per_unit, COUNT(DISTINCT item) AS distinct_items, MIN(item) AS chosen_item,
       COUNT(item) AS donor_rows, COUNT(*) FILTER (WHERE item IS NULL) AS rows_to_fill
FROM keyed GROUP BY k HAVING COUNT(DISTINCT item) >= 2
""",
}
