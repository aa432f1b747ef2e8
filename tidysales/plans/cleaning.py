"""The cleaning job: repair missing prices, items, quantities and totals.

Repairs run in a fixed order, each a DataFrame -> DataFrame step that keeps every
row (repeats included):

1. price    – a NULL ``price_per_unit`` becomes ``total_spent / quantity``;
2. key      – ``category_price_per_unit`` = category, ``_``, the price as text;
3. item     – a NULL item takes the least item of rows with the same key;
4. quantity – ``imputed_quantity`` from tiered means (own payment method, then
   customer-category-item, then customer);
5. total    – ``imputed_total_spent`` = price × combined quantity on every row.

Then the sale date loses its time of day, the discount flag becomes ``Yes``/``No``
and day and month names are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.functions.calendar import month_name, sale_date, week_day_name
from tidysales.functions.keys import category_price_key
from tidysales.functions.numeric import safe_ratio, truncate_to_int
from tidysales.operators.lookup import DEFAULT_BROADCAST_ROWS
from tidysales.operators.repair import (
    conditional_means,
    fill_from_donor,
    fill_from_ratio,
    impute_from_means,
)
from tidysales.sources.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from tidysales.sources.sinks import write_and_reload
from tidysales.sources.tables import shop_txns_in
from tidysales.workspace import fresh_path

# Payment methods whose own mean is tried first when imputing a quantity.
PAYMENT_METHODS = ("Cash", "Credit Card", "Digital Wallet")

# Group keys of the quantity means, as the cleaning code groups them.
QUANTITY_GROUP = ("customer_id", "category", "item")


def fill_price(df: DataFrame) -> DataFrame:
    """A NULL price becomes total / quantity; NULL when quantity is 0 or either is NULL."""
    return fill_from_ratio(df, "price_per_unit", "total_spent", "quantity")


def add_category_price_key(df: DataFrame) -> DataFrame:
    """Add ``category_price_per_unit`` from category and the (filled) price."""
    return df.withColumn(
        "category_price_per_unit", category_price_key(F.col("category"), F.col("price_per_unit"))
    )


def fill_item(df: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """A NULL item takes the least item among rows with the same category-price key."""
    return fill_from_donor(df, "category_price_per_unit", "item", max_broadcast_rows)


def impute_quantity(
    df: DataFrame,
    group_keys: Sequence[str] = QUANTITY_GROUP,
    methods: Sequence[str] = PAYMENT_METHODS,
    tier_col: str | None = None,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``imputed_quantity`` to rows with a NULL quantity and known group keys.

    First non-NULL of: the group's mean for the row's own payment method (when it is
    one of ``methods``), the group's mean, the customer's mean; rounded half away
    from zero. Means use observed quantities only, repeats counting each time.
    """
    return impute_from_means(
        df,
        value="quantity",
        group_keys=group_keys,
        method_col="payment_method",
        methods=methods,
        fallback_key="customer_id",
        out_col="imputed_quantity",
        tier_col=tier_col,
        max_broadcast_rows=max_broadcast_rows,
    )


def combine_quantity(df: DataFrame) -> DataFrame:
    """``quantity_combined``: the imputed quantity, else the observed one truncated."""
    return df.withColumn(
        "quantity_combined", F.coalesce(F.col("imputed_quantity"), truncate_to_int(F.col("quantity")))
    )


def recompute_total(df: DataFrame) -> DataFrame:
    """``imputed_total_spent`` = price × combined quantity, on every row."""
    return df.withColumn(
        "imputed_total_spent", F.col("price_per_unit") * F.col("quantity_combined")
    )


def standardize_date(df: DataFrame) -> DataFrame:
    """Drop the time of day from ``transaction_date``."""
    return df.withColumn("transaction_date", sale_date(F.col("transaction_date")))


def recode_discount(df: DataFrame) -> DataFrame:
    """The discount flag as text: ``Yes``, ``No`` or NULL when unknown."""
    flag = F.col("discount_applied")
    return df.withColumn("discount_applied", F.when(flag, "Yes").when(~flag, "No"))


def add_week_day(df: DataFrame) -> DataFrame:
    """Add ``week_day``, the full English day name of the sale date (``Monday``)."""
    return df.withColumn("week_day", week_day_name(F.col("transaction_date")))


def add_month(df: DataFrame) -> DataFrame:
    """Add ``month``, the full English month name of the sale date (``January``)."""
    return df.withColumn("month", month_name(F.col("transaction_date")))


def add_calendar_names(df: DataFrame) -> DataFrame:
    """Add ``week_day`` and ``month``."""
    return add_month(add_week_day(df))


def repair_items(raw: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The first three repairs: price, key and item. Enough for queries about items and observed quantities."""
    return fill_item(add_category_price_key(fill_price(raw)), max_broadcast_rows)


def repair_values(
    raw: DataFrame, tier_col: str | None = None, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """All five repairs; the sale's time of day and the discount flag stay as stored."""
    df = impute_quantity(repair_items(raw, max_broadcast_rows), tier_col=tier_col, max_broadcast_rows=max_broadcast_rows)
    return recompute_total(combine_quantity(df))


def clean_sales(
    raw: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    keep_source: bool = False,
    tier_col: str | None = None,
) -> DataFrame:
    """The whole cleaning job over a raw transaction table; same rows, 18 columns.

    ``keep_source`` keeps the stored price and item as ``source_price_per_unit`` and
    ``source_item`` (used to audit the job); ``tier_col`` adds which imputation tier
    filled each quantity.
    """
    df = raw.select(*RAW_COLUMNS)
    if keep_source:
        df = df.withColumn("source_price_per_unit", F.col("price_per_unit")).withColumn(
            "source_item", F.col("item")
        )
    df = repair_values(df, tier_col, max_broadcast_rows)
    df = standardize_date(df)
    df = recode_discount(df)
    df = add_calendar_names(df)
    extra = ["source_price_per_unit", "source_item"] if keep_source else []
    if tier_col:
        extra.append(tier_col)
    return df.select(*CLEAN_COLUMNS, *extra)


def preview_price_fill(raw: DataFrame) -> DataFrame:
    """Rows without a price: the price that total / quantity would give them."""
    return raw.where(F.col("price_per_unit").isNull()).select(
        "price_per_unit",
        safe_ratio(F.col("total_spent"), F.col("quantity")).alias("price_per_unit_2"),
        "quantity",
        "total_spent",
    )


def preview_item_fill(raw: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows without an item: their key, the (NULL) item, and the item a donor gives."""
    keyed = add_category_price_key(fill_price(raw.select(*RAW_COLUMNS)))
    marked = keyed.withColumn("_missing", F.col("item").isNull())
    filled = fill_item(marked, max_broadcast_rows)
    return filled.where(F.col("_missing")).select(
        "category_price_per_unit",
        F.lit(None).cast("string").alias("a_item"),
        F.col("item").alias("filled_item"),
    )


def quantity_means(clean: DataFrame, methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Mean observed quantity per customer, category and item, overall and per method."""
    names = {m: "avg_" + m.lower().replace(" ", "_") for m in methods}
    means = conditional_means(clean, QUANTITY_GROUP, "quantity", "payment_method", names, "avg_quantity")
    ordered = ["avg_digital_wallet", "avg_credit_card", "avg_cash"]
    return means.select(*QUANTITY_GROUP, "avg_quantity", *[c for c in ordered if c in names.values()])


def impute_quantity_by_category(
    clean: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Impute missing quantities from customer-and-category means, ignoring the item."""
    rows = clean.select("transaction_id", "customer_id", "category", "payment_method", "quantity")
    imputed = impute_quantity(
        rows,
        group_keys=("customer_id", "category"),
        max_broadcast_rows=max_broadcast_rows,
    )
    return imputed.where(F.col("quantity").isNull()).select(
        "transaction_id", "customer_id", "category", "payment_method", "imputed_quantity"
    )


def imputation_audit(clean_with_tier: DataFrame, tier_col: str = "tier") -> DataFrame:
    """Rows with a missing quantity: which tier filled it and with what."""
    return clean_with_tier.where(F.col("quantity").isNull()).select(
        "transaction_id",
        "customer_id",
        "category",
        "item",
        "payment_method",
        F.col(tier_col).alias("tier"),
        "imputed_quantity",
    )


def imputation_tier_counts(clean_with_tier: DataFrame, tier_col: str = "tier") -> DataFrame:
    """How many missing quantities each tier filled (NULL: not filled)."""
    return (
        clean_with_tier.where(F.col("quantity").isNull())
        .groupBy(F.col(tier_col).alias("tier"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("tier")
    )


# --- jobs over a folder of tables -------------------------------------------------


def clean_from(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    """The clean table computed from ``shop_txns`` in ``folder`` (not stored)."""
    return clean_sales(shop_txns_in(spark, folder), **kwargs)


def run_clean_sales(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean ``shop_txns`` and write the clean table, replacing a previous run."""
    target = target or fresh_path(spark, "clean_sales")
    return write_and_reload(spark, clean_from(spark, folder), target)


def run_preview_price_fill(spark: SparkSession, folder: str) -> DataFrame:
    return preview_price_fill(shop_txns_in(spark, folder))


def run_preview_item_fill(spark: SparkSession, folder: str) -> DataFrame:
    return preview_item_fill(shop_txns_in(spark, folder))


def run_quantity_means(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_means(repair_items(shop_txns_in(spark, folder)))


def run_impute_quantity_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return impute_quantity_by_category(shop_txns_in(spark, folder))


def run_imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    return imputation_audit(clean_from(spark, folder, tier_col="tier"))


def run_imputation_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return imputation_tier_counts(clean_from(spark, folder, tier_col="tier"))


# --- reference SQL (DuckDB), stating what the queries return ----------------------

# The clean table, over a view named shop_txns.
CLEAN_SALES_SQL = r"""
WITH priced AS (
  SELECT transaction_id, customer_id, category, item,
         COALESCE(price_per_unit, total_spent / NULLIF(quantity, 0)) AS price_per_unit,
         quantity, total_spent, payment_method, location, transaction_date,
         discount_applied, loaded_at
  FROM shop_txns
), keyed AS (
  SELECT *,
         COALESCE(category, '') || '_' ||
         COALESCE(regexp_replace(printf('%.4f', price_per_unit), '\.?0+$', ''), '')
           AS category_price_per_unit
  FROM priced
), donors AS (
  SELECT category_price_per_unit, MIN(item) AS donor_item
  FROM keyed WHERE item IS NOT NULL
  GROUP BY category_price_per_unit
), filled AS (
  SELECT k.* REPLACE (COALESCE(k.item, d.donor_item) AS item)
  FROM keyed k LEFT JOIN donors d USING (category_price_per_unit)
), group_means AS (
  SELECT customer_id, category, item,
         AVG(quantity) AS m_all,
         AVG(CASE WHEN payment_method = 'Cash' THEN quantity END) AS m_cash,
         AVG(CASE WHEN payment_method = 'Credit Card' THEN quantity END) AS m_card,
         AVG(CASE WHEN payment_method = 'Digital Wallet' THEN quantity END) AS m_wallet
  FROM filled GROUP BY customer_id, category, item
), customer_means AS (
  SELECT customer_id, AVG(quantity) AS m_customer FROM filled GROUP BY customer_id
), imputed AS (
  SELECT f.*,
         CASE WHEN f.quantity IS NULL AND f.customer_id IS NOT NULL
                   AND f.category IS NOT NULL AND f.item IS NOT NULL
              THEN CAST(ROUND(COALESCE(
                     CASE f.payment_method WHEN 'Cash' THEN g.m_cash
                                           WHEN 'Credit Card' THEN g.m_card
                                           WHEN 'Digital Wallet' THEN g.m_wallet END,
                     g.m_all, c.m_customer), 0) AS INTEGER)
         END AS imputed_quantity,
         CASE WHEN f.quantity IS NULL AND f.customer_id IS NOT NULL
                   AND f.category IS NOT NULL AND f.item IS NOT NULL
              THEN CASE WHEN (CASE f.payment_method WHEN 'Cash' THEN g.m_cash
                                                    WHEN 'Credit Card' THEN g.m_card
                                                    WHEN 'Digital Wallet' THEN g.m_wallet END)
                             IS NOT NULL THEN 1
                        WHEN g.m_all IS NOT NULL THEN 2
                        WHEN c.m_customer IS NOT NULL THEN 3 END
         END AS tier
  FROM filled f
  LEFT JOIN group_means g
    ON f.customer_id = g.customer_id AND f.category = g.category AND f.item = g.item
  LEFT JOIN customer_means c ON f.customer_id = c.customer_id
), combined AS (
  SELECT *, COALESCE(imputed_quantity, CAST(TRUNC(quantity) AS INTEGER)) AS quantity_combined
  FROM imputed
)
SELECT transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
       payment_method, location, CAST(transaction_date AS DATE) AS transaction_date,
       CASE WHEN discount_applied THEN 'Yes' WHEN NOT discount_applied THEN 'No' END
         AS discount_applied,
       loaded_at, category_price_per_unit, imputed_quantity, quantity_combined,
       price_per_unit * quantity_combined AS imputed_total_spent,
       dayname(transaction_date) AS week_day, monthname(transaction_date) AS month,
       tier
FROM combined
"""


def over_clean(body: str) -> str:
    """Reference SQL over the clean table: ``body`` reads a relation named ``clean``."""
    return f"WITH clean AS ({CLEAN_SALES_SQL}) {body}"


CLEAN_SALES_OUTPUT_SQL = over_clean("SELECT * EXCLUDE (tier) FROM clean")

PREVIEW_PRICE_FILL_SQL = """
SELECT price_per_unit, total_spent / NULLIF(quantity, 0) AS price_per_unit_2, quantity, total_spent
FROM shop_txns WHERE price_per_unit IS NULL
"""

PREVIEW_ITEM_FILL_SQL = r"""
WITH keyed AS (
  SELECT item,
         COALESCE(category, '') || '_' ||
         COALESCE(regexp_replace(printf('%.4f', COALESCE(price_per_unit, total_spent / NULLIF(quantity, 0))),
                                 '\.?0+$', ''), '') AS k
  FROM shop_txns
), donors AS (SELECT k, MIN(item) AS d FROM keyed WHERE item IS NOT NULL GROUP BY k)
SELECT keyed.k AS category_price_per_unit, CAST(NULL AS VARCHAR) AS a_item, donors.d AS filled_item
FROM keyed LEFT JOIN donors USING (k)
WHERE keyed.item IS NULL
"""

QUANTITY_MEANS_SQL = over_clean("""
SELECT customer_id, category, item,
       AVG(quantity) AS avg_quantity,
       AVG(CASE WHEN payment_method = 'Digital Wallet' THEN quantity END) AS avg_digital_wallet,
       AVG(CASE WHEN payment_method = 'Credit Card' THEN quantity END) AS avg_credit_card,
       AVG(CASE WHEN payment_method = 'Cash' THEN quantity END) AS avg_cash
FROM clean GROUP BY customer_id, category, item
""")

IMPUTE_QUANTITY_BY_CATEGORY_SQL = over_clean("""
, cc AS (
  SELECT customer_id, category, AVG(quantity) AS m_all,
         AVG(CASE WHEN payment_method = 'Cash' THEN quantity END) AS m_cash,
         AVG(CASE WHEN payment_method = 'Credit Card' THEN quantity END) AS m_card,
         AVG(CASE WHEN payment_method = 'Digital Wallet' THEN quantity END) AS m_wallet
  FROM clean GROUP BY customer_id, category
), cu AS (SELECT customer_id, AVG(quantity) AS m_customer FROM clean GROUP BY customer_id)
SELECT r.transaction_id, r.customer_id, r.category, r.payment_method,
       CASE WHEN r.customer_id IS NOT NULL AND r.category IS NOT NULL THEN
         CAST(ROUND(COALESCE(CASE r.payment_method WHEN 'Cash' THEN cc.m_cash
                                                   WHEN 'Credit Card' THEN cc.m_card
                                                   WHEN 'Digital Wallet' THEN cc.m_wallet END,
                             cc.m_all, cu.m_customer), 0) AS INTEGER) END AS imputed_quantity
FROM clean r
LEFT JOIN cc ON r.customer_id = cc.customer_id AND r.category = cc.category
LEFT JOIN cu ON r.customer_id = cu.customer_id
WHERE r.quantity IS NULL
""")

IMPUTATION_AUDIT_SQL = over_clean("""
SELECT transaction_id, customer_id, category, item, payment_method, tier, imputed_quantity
FROM clean WHERE quantity IS NULL
""")

IMPUTATION_TIER_COUNTS_SQL = over_clean("""
SELECT tier, COUNT(*) AS rows FROM clean WHERE quantity IS NULL GROUP BY tier
""")
