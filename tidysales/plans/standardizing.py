"""One spelling per payment method, location and catalogue item, with a link to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.functions.labels import fold_label, fold_name, strip_outer_space
from tidysales.operators.lookup import DEFAULT_BROADCAST_ROWS, materialize_lookup
from tidysales.sources.schemas import RAW_COLUMNS
from tidysales.sources.sinks import write_and_reload
from tidysales.sources.tables import catalog_in, shop_txns_in
from tidysales.workspace import fresh_path

LABELS = ("payment_method", "location")


def common_spellings(raw: DataFrame, column: str) -> DataFrame:
    """Per stored value of ``column``: the commonest spelling among those that differ only in case and outer spaces."""
    stored = raw.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    values = stored.select(column, "_rows", strip_outer_space(F.col(column)).alias("_spelling"))
    spellings = values.groupBy("_spelling").agg(F.sum("_rows").alias("_rows"))
    best = spellings.groupBy(fold_label(F.col("_spelling")).alias("_folded")).agg(
        F.min(F.struct(-F.col("_rows"), F.col("_spelling").alias("spelling"))).alias("_best")
    )
    return (
        values.withColumn("_folded", fold_label(F.col(column)))
        .join(best, on="_folded", how="inner")
        .select(column, F.col("_best.spelling").alias(f"_common_{column}"))
    )


def catalog_links(raw: DataFrame, catalog: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per sold (category, item): id and name of the catalogue item it means; pairs without one are absent.

    An exact name comes before one equal after Unicode composition, trimming and
    lower-casing. Only distinct pairs are normalised.
    """
    pairs = raw.where(F.col("category").isNotNull() & F.col("item").isNotNull()).select("category", "item").distinct()
    listed = catalog.select("category", fold_name(F.col("item")).alias("_folded"), "item_id", F.col("item").alias("_name"))
    by_name = materialize_lookup(listed, max_broadcast_rows)
    matches = pairs.withColumn("_folded", fold_name(F.col("item"))).join(
        by_name.side(), on=["category", "_folded"], how="inner"
    )
    best = F.min(F.struct(F.col("_name") != F.col("item"), "item_id", "_name"))
    return matches.groupBy("category", "item").agg(best.alias("_match")).select(
        "category", "item", F.col("_match.item_id").alias("item_id"), F.col("_match._name").alias("_name")
    )


def standardize_labels(
    raw: DataFrame, catalog: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """The transactions with one spelling per label and the ``item_id`` of their catalogue item, if any.

    Every row stays. Labels are counted as distinct values first, so the passes over the
    rows are aggregations and lookups. Applying it again changes nothing.
    """
    links = materialize_lookup(catalog_links(raw, catalog, max_broadcast_rows), max_broadcast_rows)
    df = raw.select(*RAW_COLUMNS).join(links.side(), on=["category", "item"], how="left")
    df = df.withColumn("item", F.coalesce("_name", "item"))
    for column in LABELS:
        spellings = materialize_lookup(common_spellings(raw, column), max_broadcast_rows)
        df = df.join(spellings.side(), on=column, how="left").withColumn(column, F.col(f"_common_{column}"))
    return df.select(*RAW_COLUMNS, "item_id")


def run_standardize_labels(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the standardised transaction table."""
    target = target or fresh_path(spark, "standardized_sales")
    return write_and_reload(spark, standardize_labels(shop_txns_in(spark, folder), catalog_in(spark, folder)), target)


# --- reference SQL (DuckDB) --------------------------------------------------------


def _spelling_sql(column: str) -> str:
    stripped = rf"regexp_replace({column}, '^\s+|\s+$', '', 'g')"
    return f"""(
  SELECT folded, arg_min(spelling, (-n, spelling)) AS spelling FROM (
    SELECT {stripped} AS spelling, lower({stripped}) AS folded, COUNT(*) AS n
    FROM shop_txns WHERE {column} IS NOT NULL GROUP BY ALL)
  GROUP BY folded)"""


_FOLDED = r"lower(regexp_replace(nfc_normalize({}), '^\s+|\s+$', '', 'g'))"

STANDARDIZE_LABELS_SQL = rf"""
WITH pairs AS (SELECT DISTINCT category, item FROM shop_txns WHERE category IS NOT NULL AND item IS NOT NULL),
links AS (
  SELECT p.category, p.item,
         COALESCE((SELECT MIN(item_id) FROM catalog_items c WHERE c.category = p.category AND c.item = p.item),
                  (SELECT MIN(item_id) FROM catalog_items c WHERE c.category = p.category
                   AND {_FOLDED.format("c.item")} = {_FOLDED.format("p.item")})) AS item_id
  FROM pairs p
)
SELECT s.transaction_id, s.customer_id, s.category, COALESCE(c.item, s.item) AS item, s.price_per_unit,
       s.quantity, s.total_spent, p.spelling AS payment_method, l.spelling AS location,
       s.transaction_date, s.discount_applied, s.loaded_at, k.item_id
FROM shop_txns s
LEFT JOIN links k ON s.category = k.category AND s.item = k.item
LEFT JOIN catalog_items c ON c.item_id = k.item_id
LEFT JOIN {_spelling_sql("payment_method")} p ON lower(regexp_replace(s.payment_method, '^\s+|\s+$', '', 'g')) = p.folded
LEFT JOIN {_spelling_sql("location")} l ON lower(regexp_replace(s.location, '^\s+|\s+$', '', 'g')) = l.folded
"""
