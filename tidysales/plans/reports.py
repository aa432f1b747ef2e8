"""Reports over the clean table.

Every report takes the clean table. Revenue (``rev``) is ``imputed_total_spent`` and
units (``qty``) are ``quantity_combined``; every clean row counts, repeats included,
and NULL values form their own groups. Reports aggregate first (partial aggregation
before the shuffle) and rank only the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysales.functions.calendar import month_name, week_day_name
from tidysales.functions.labels import fold_label
from tidysales.functions.numeric import round_half_away, safe_ratio
from tidysales.operators.ranking import top_k_overall, top_k_within
from tidysales.plans.cleaning import CLEAN_SALES_SQL, clean_from, over_clean, repair_values
from tidysales.sources.tables import shop_txns_in

REV = "imputed_total_spent"
QTY = "quantity_combined"
ID = "transaction_id"


# What the reports sum up, and how.
MEASURES = (("count", ID), ("count", "payment_method"), ("count", REV), ("sum", REV), ("max", REV), ("min", REV), ("sum", QTY))


def _measure(sales: DataFrame, how: str, column: str) -> Column:
    """``column`` summed up over rows of the clean table, or over rows of :func:`sales_totals`."""
    total = f"{column}_{how}"
    if total not in sales.columns:
        return getattr(F, how)(column)
    return F.sum(total) if how == "count" else getattr(F, how)(total)


def sales_totals(clean: DataFrame, *by: str) -> DataFrame:
    """The sales summed up per ``by``. Reports that group by some of these columns take it in place of the clean table."""
    return clean.groupBy(*by).agg(*[_measure(clean, how, column).alias(f"{column}_{how}") for how, column in MEASURES])


def _transactions(sales: DataFrame, alias: str) -> Column:
    # Rows with a non-NULL transaction id; repeated ids count each time.
    return _measure(sales, "count", ID).alias(alias)


def _revenue(sales: DataFrame, alias: str) -> Column:
    return _measure(sales, "sum", REV).alias(alias)


def _mean_revenue(sales: DataFrame) -> Column:
    if f"{REV}_sum" not in sales.columns:
        return F.avg(REV)
    return safe_ratio(_measure(sales, "sum", REV), _measure(sales, "count", REV))


def _units(sales: DataFrame, alias: str) -> Column:
    return _measure(sales, "sum", QTY).cast("bigint").alias(alias)


def avg_spend_by_week_day(clean: DataFrame) -> DataFrame:
    """Mean revenue per day of the week, highest first."""
    return clean.groupBy("week_day").agg(_mean_revenue(clean).alias("avg_spent")).orderBy(
        F.col("avg_spent").desc_nulls_last()
    )


def avg_spend_by_month(clean: DataFrame) -> DataFrame:
    """Mean revenue per month name, all years pooled, highest first."""
    return clean.groupBy("month").agg(_mean_revenue(clean).alias("avg_spent")).orderBy(
        F.col("avg_spent").desc_nulls_last()
    )


def spend_overview(clean: DataFrame) -> DataFrame:
    """Mean, largest and smallest revenue over the whole table."""
    return clean.agg(
        _mean_revenue(clean).alias("avg_spent"), _measure(clean, "max", REV).alias("max_spent"), _measure(clean, "min", REV).alias("min_spent")
    )


def transactions_by_year(clean: DataFrame) -> DataFrame:
    """Transaction rows per calendar year, most first."""
    return (
        clean.groupBy(F.year("transaction_date").alias("year"))
        .agg(_transactions(clean, "transactions"))
        .orderBy(F.col("transactions").desc())
    )


def revenue_by_hour_of_day(repaired: DataFrame) -> DataFrame:
    """Transactions and revenue per hour of sale, over repaired rows that still have their time of day.

    Midnight exactly means that no time was recorded; these rows form the NULL hour.
    Times are read as stored, whatever the session's time zone.
    """
    sold = F.col("transaction_date")
    hour = F.when(sold != sold.cast("date").cast("timestamp_ntz"), F.hour(sold))
    return repaired.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("transactions"), _revenue(repaired, "revenue")).orderBy("hour")


def month_by_year(clean: DataFrame, month: str = "January") -> DataFrame:
    """One month across years: transactions and revenue per transaction (2 decimals)."""
    per_year = (
        clean.where(F.col("month") == F.lit(month))
        .groupBy(F.year("transaction_date").alias("year"))
        .agg(_transactions(clean, "transactions"), _revenue(clean, "_revenue"))
    )
    return per_year.select(
        "year",
        "transactions",
        round_half_away(safe_ratio(F.col("_revenue"), F.col("transactions")), 2).alias("avg_spent"),
    ).orderBy(F.col("transactions").desc())


def customer_summary(clean: DataFrame) -> DataFrame:
    """Per customer: mean revenue (2 decimals), transactions, first and last date."""
    return (
        clean.groupBy("customer_id")
        .agg(
            round_half_away(_mean_revenue(clean), 2).alias("avg_spent"),
            _transactions(clean, "num_of_transactions"),
            F.min("transaction_date").alias("from_date"),
            F.max("transaction_date").alias("to_date"),
        )
        .orderBy(F.col("avg_spent").desc_nulls_last())
    )


def category_summary(clean: DataFrame) -> DataFrame:
    """Per category: revenue, transactions, units and revenue per unit."""
    per_cat = clean.groupBy("category").agg(
        _revenue(clean, "total_spent"), _transactions(clean, "count_transactions"), _units(clean, "quantity")
    )
    return per_cat.withColumn(
        "avg_spent_per_item", safe_ratio(F.col("total_spent"), F.col("quantity").cast("double"))
    ).orderBy(F.col("total_spent").desc_nulls_last())


def top_items_per_category_by_count(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with most transactions in each category."""
    per_item = clean.groupBy("category", "item").agg(_transactions(clean, "transactions"))
    return top_k_within(per_item, ["category"], "transactions", "item", k).select(
        "category", "item", "transactions", F.col("rank").cast("int")
    )


def top_items_per_category_by_revenue(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue items in each category."""
    per_item = clean.groupBy("category", "item").agg(_revenue(clean, "total_spent"))
    return top_k_within(per_item, ["category"], "total_spent", "item", k).select(
        "category", "item", "total_spent", F.col("rank").cast("int")
    )


def top_items_by_quantity(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with most units sold."""
    per_item = clean.groupBy("item").agg(_units(clean, "quantity"))
    return top_k_overall(per_item, "quantity", "item", k).select(
        "item", "quantity", F.col("rank").cast("int")
    )


def top_items_by_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with most revenue."""
    per_item = clean.groupBy("item").agg(_revenue(clean, "revenue"))
    return top_k_overall(per_item, "revenue", "item", k).select(
        "item", "revenue", F.col("rank").cast("int")
    )


def payment_summary(clean: DataFrame) -> DataFrame:
    """Per payment method (exact text): uses and mean revenue."""
    return clean.groupBy("payment_method").agg(
        _measure(clean, "count", "payment_method").alias("count_payment_method"),
        _mean_revenue(clean).alias("avg_transaction_value"),
    )


def payment_location_summary(clean: DataFrame) -> DataFrame:
    """Per payment method and location: uses and revenue, highest revenue first."""
    return (
        clean.groupBy("payment_method", "location")
        .agg(
            _measure(clean, "count", "payment_method").alias("count_payment_method"),
            _revenue(clean, "sum_transaction_value"),
        )
        .orderBy(F.col("sum_transaction_value").desc_nulls_last())
    )


def location_summary(clean: DataFrame) -> DataFrame:
    """Per location: transactions, mean and total revenue."""
    return clean.groupBy("location").agg(
        _transactions(clean, "count_transactions"), _mean_revenue(clean).alias("avg_spent"), _revenue(clean, "total_spent")
    )


def top_items_per_location_by_quantity(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with most units sold at each location."""
    per_item = clean.groupBy("location", "item").agg(_units(clean, "sum_quantity"))
    return top_k_within(per_item, ["location"], "sum_quantity", "item", k).select(
        "item", "location", "sum_quantity", F.col("rank").cast("int")
    )


def top_items_per_location_by_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue items at each location."""
    per_item = clean.groupBy("location", "item").agg(_revenue(clean, "total_spent"))
    return top_k_within(per_item, ["location"], "total_spent", "item", k).select(
        "item", "location", "total_spent", F.col("rank").cast("int")
    )


# --- further summaries of the same clean table ------------------------------------


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Transactions, revenue and units per calendar year and month."""
    d = F.col("transaction_date")
    per_month = clean.groupBy(F.year(d).alias("year"), F.month(d).alias("month_num")).agg(
        _transactions(clean, "transactions"), _revenue(clean, "revenue"), _units(clean, "quantity")
    )
    name = month_name(F.make_date(F.col("year"), F.col("month_num"), F.lit(1)))
    return per_month.select(
        "year", "month_num", name.alias("month"), "transactions", "revenue", "quantity"
    ).orderBy("year", "month_num")


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Transactions, revenue and units per sale day; days without sales are absent."""
    per_day = clean.groupBy(F.col("transaction_date").alias("sale_date")).agg(
        _transactions(clean, "transactions"), _revenue(clean, "revenue"), _units(clean, "quantity")
    )
    return per_day.select(
        "sale_date", week_day_name(F.col("sale_date")).alias("week_day"), "transactions", "revenue", "quantity"
    ).orderBy("sale_date")


def customer_category_summary(clean: DataFrame) -> DataFrame:
    """Per customer and category: transactions, revenue and units."""
    return clean.groupBy("customer_id", "category").agg(
        _transactions(clean, "transactions"), _revenue(clean, "revenue"), _units(clean, "quantity")
    )


def top_customers_by_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most revenue."""
    per_customer = clean.groupBy("customer_id").agg(_revenue(clean, "revenue"), _transactions(clean, "transactions"))
    return top_k_overall(per_customer, "revenue", "customer_id", k).select(
        "customer_id", "revenue", "transactions", F.col("rank").cast("int")
    )


def category_year_summary(clean: DataFrame) -> DataFrame:
    """Per category and year: transactions, revenue and units."""
    return clean.groupBy("category", F.year("transaction_date").alias("year")).agg(
        _transactions(clean, "transactions"), _revenue(clean, "revenue"), _units(clean, "quantity")
    )


def discount_summary(clean: DataFrame) -> DataFrame:
    """Transactions and revenue with a discount, without, and where unknown."""
    return clean.groupBy("discount_applied").agg(
        _transactions(clean, "transactions"), _revenue(clean, "revenue"), _mean_revenue(clean).alias("avg_spent")
    )


def category_payment_mix(clean: DataFrame) -> DataFrame:
    """Per category and payment method: transactions and revenue."""
    return clean.groupBy("category", "payment_method").agg(
        _transactions(clean, "transactions"), _revenue(clean, "revenue")
    )


def payment_summary_normalized(clean: DataFrame) -> DataFrame:
    """Payment summary with methods folded: outer white space removed, lower case."""
    folded = clean.withColumn("payment_method", fold_label(F.col("payment_method")))
    return payment_summary(folded)


def arrival_delay_histogram(raw: DataFrame) -> DataFrame:
    """Rows per whole-day delay between sale date and load date, with their share."""
    delay = F.datediff(F.col("loaded_at").cast("date"), F.col("transaction_date").cast("date"))
    per_delay = raw.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("rows"))
    # The histogram has one row per distinct delay, so the total is a small sum.
    total = F.sum("rows").over(Window.partitionBy())
    return per_delay.select(
        F.col("delay_days").cast("int"), "rows", (F.col("rows") / total).alias("share")
    ).orderBy("delay_days")


# The sixteen reports of the reporting suite, by name.
SUITE = {
    "avg_spend_by_week_day": avg_spend_by_week_day,
    "avg_spend_by_month": avg_spend_by_month,
    "spend_overview": spend_overview,
    "transactions_by_year": transactions_by_year,
    "month_by_year": month_by_year,
    "customer_summary": customer_summary,
    "category_summary": category_summary,
    "top_items_per_category_by_count": top_items_per_category_by_count,
    "top_items_per_category_by_revenue": top_items_per_category_by_revenue,
    "top_items_by_quantity": top_items_by_quantity,
    "top_items_by_revenue": top_items_by_revenue,
    "payment_summary": payment_summary,
    "payment_location_summary": payment_location_summary,
    "location_summary": location_summary,
    "top_items_per_location_by_quantity": top_items_per_location_by_quantity,
    "top_items_per_location_by_revenue": top_items_per_location_by_revenue,
}

# Reports of the suite that can share one pass over the sales, by the columns that they group by.
# Customers have a pass of their own: together with other columns they make about as many groups as sales.
SHARED_PASSES = {
    ("transaction_date", "week_day", "month"): (
        "avg_spend_by_week_day", "avg_spend_by_month", "transactions_by_year", "month_by_year",
    ),
    ("category", "item", "location"): (
        "category_summary", "top_items_per_category_by_count", "top_items_per_category_by_revenue", "top_items_by_quantity",
        "top_items_by_revenue", "top_items_per_location_by_quantity", "top_items_per_location_by_revenue",
    ),
    ("payment_method", "location"): ("spend_overview", "payment_summary", "payment_location_summary", "location_summary"),
}


# --- jobs over a folder of tables -------------------------------------------------


def run_avg_spend_by_week_day(spark: SparkSession, folder: str) -> DataFrame:
    return avg_spend_by_week_day(clean_from(spark, folder))


def run_avg_spend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return avg_spend_by_month(clean_from(spark, folder))


def run_spend_overview(spark: SparkSession, folder: str) -> DataFrame:
    return spend_overview(clean_from(spark, folder))


def run_transactions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return transactions_by_year(shop_txns_in(spark, folder))  # cleaning changes no year


def run_revenue_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_hour_of_day(repair_values(shop_txns_in(spark, folder)))


def run_month_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return month_by_year(clean_from(spark, folder))


def run_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customer_summary(clean_from(spark, folder))


def run_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return category_summary(clean_from(spark, folder))


def run_top_items_per_category_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return top_items_per_category_by_count(clean_from(spark, folder))


def run_top_items_per_category_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return top_items_per_category_by_revenue(clean_from(spark, folder))


def run_top_items_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return top_items_by_quantity(clean_from(spark, folder))


def run_top_items_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return top_items_by_revenue(clean_from(spark, folder))


def run_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return payment_summary(clean_from(spark, folder))


def run_payment_location_summary(spark: SparkSession, folder: str) -> DataFrame:
    return payment_location_summary(clean_from(spark, folder))


def run_location_summary(spark: SparkSession, folder: str) -> DataFrame:
    return location_summary(clean_from(spark, folder))


def run_top_items_per_location_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return top_items_per_location_by_quantity(clean_from(spark, folder))


def run_top_items_per_location_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return top_items_per_location_by_revenue(clean_from(spark, folder))


def run_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue(clean_from(spark, folder))


def run_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue(clean_from(spark, folder))


def run_customer_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customer_category_summary(clean_from(spark, folder))


def run_top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_by_revenue(clean_from(spark, folder))


def run_category_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    return category_year_summary(clean_from(spark, folder))


def run_discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    return discount_summary(clean_from(spark, folder))


def run_category_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return category_payment_mix(clean_from(spark, folder))


def run_payment_summary_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return payment_summary_normalized(clean_from(spark, folder))


def run_arrival_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_delay_histogram(shop_txns_in(spark, folder))


# --- reference SQL (DuckDB), stating what the reports return ----------------------


def _top_within(group: str, metric_sql: str, metric: str, k: int, first: str) -> str:
    # Aggregate per (group, item), number within the group, keep ranks up to k.
    return over_clean(f"""
SELECT {first}, {metric}, CAST(rn AS INTEGER) AS rank FROM (
  SELECT {group}, item, {metric_sql} AS {metric},
         ROW_NUMBER() OVER (PARTITION BY {group}
                            ORDER BY {metric_sql} DESC NULLS LAST, item ASC NULLS FIRST) AS rn
  FROM clean GROUP BY {group}, item)
WHERE rn <= {k} ORDER BY {group}, rn
""")


def _top_overall(group: str, metric_sql: str, metric: str, k: int, with_transactions: bool = False) -> str:
    # Aggregate per group, number all groups, keep ranks up to k.
    extra_out = ", transactions" if with_transactions else ""
    extra_in = ", COUNT(transaction_id) AS transactions" if with_transactions else ""
    return over_clean(f"""
SELECT {group}, {metric}{extra_out}, CAST(rn AS INTEGER) AS rank FROM (
  SELECT {group}, {metric_sql} AS {metric}{extra_in},
         ROW_NUMBER() OVER (ORDER BY {metric_sql} DESC NULLS LAST, {group} ASC NULLS FIRST) AS rn
  FROM clean GROUP BY {group})
WHERE rn <= {k} ORDER BY rn
""")


UNITS_SQL = "CAST(SUM(quantity_combined) AS BIGINT)"

REPORT_SQL = {
    "revenue_by_hour_of_day": (
        f"WITH clean AS ({CLEAN_SALES_SQL.replace('CAST(transaction_date AS DATE) AS', 'transaction_date AS')})"
        " SELECT CASE WHEN CAST(transaction_date AS TIME) <> TIME '00:00:00'"
        " THEN CAST(hour(transaction_date) AS INTEGER) END AS hour,"
        " COUNT(*) AS transactions, SUM(imputed_total_spent) AS revenue FROM clean GROUP BY 1"
    ),
    "avg_spend_by_week_day": over_clean(
        "SELECT week_day, AVG(imputed_total_spent) AS avg_spent FROM clean GROUP BY week_day"
        " ORDER BY avg_spent DESC NULLS LAST"
    ),
    "avg_spend_by_month": over_clean(
        "SELECT month, AVG(imputed_total_spent) AS avg_spent FROM clean GROUP BY month"
        " ORDER BY avg_spent DESC NULLS LAST"
    ),
    "spend_overview": over_clean(
        "SELECT AVG(imputed_total_spent) AS avg_spent, MAX(imputed_total_spent) AS max_spent,"
        " MIN(imputed_total_spent) AS min_spent FROM clean"
    ),
    "transactions_by_year": over_clean(
        "SELECT CAST(year(transaction_date) AS INTEGER) AS year, COUNT(transaction_id) AS transactions"
        " FROM clean GROUP BY 1 ORDER BY transactions DESC"
    ),
    "month_by_year": over_clean(
        "SELECT CAST(year(transaction_date) AS INTEGER) AS year, COUNT(transaction_id) AS transactions,"
        " CAST(ROUND(CAST(SUM(imputed_total_spent) / NULLIF(COUNT(transaction_id), 0)"
        " AS DECIMAL(28, 10)), 2) AS DOUBLE) AS avg_spent"
        " FROM clean WHERE month = 'January' GROUP BY 1 ORDER BY transactions DESC"
    ),
    "customer_summary": over_clean(
        "SELECT customer_id,"
        " CAST(ROUND(CAST(AVG(imputed_total_spent) AS DECIMAL(28, 10)), 2) AS DOUBLE) AS avg_spent,"
        " COUNT(transaction_id) AS num_of_transactions,"
        " MIN(transaction_date) AS from_date, MAX(transaction_date) AS to_date"
        " FROM clean GROUP BY customer_id ORDER BY avg_spent DESC NULLS LAST"
    ),
    "category_summary": over_clean(
        f"SELECT category, SUM(imputed_total_spent) AS total_spent,"
        f" COUNT(transaction_id) AS count_transactions, {UNITS_SQL} AS quantity,"
        f" SUM(imputed_total_spent) / NULLIF(CAST(SUM(quantity_combined) AS DOUBLE), 0)"
        f" AS avg_spent_per_item FROM clean GROUP BY category ORDER BY total_spent DESC NULLS LAST"
    ),
    "top_items_per_category_by_count": _top_within(
        "category", "COUNT(transaction_id)", "transactions", 5, "category, item"
    ),
    "top_items_per_category_by_revenue": _top_within(
        "category", "SUM(imputed_total_spent)", "total_spent", 5, "category, item"
    ),
    "top_items_by_quantity": _top_overall("item", UNITS_SQL, "quantity", 10),
    "top_items_by_revenue": _top_overall("item", "SUM(imputed_total_spent)", "revenue", 10),
    "payment_summary": over_clean(
        "SELECT payment_method, COUNT(payment_method) AS count_payment_method,"
        " AVG(imputed_total_spent) AS avg_transaction_value FROM clean GROUP BY payment_method"
    ),
    "payment_location_summary": over_clean(
        "SELECT payment_method, location, COUNT(payment_method) AS count_payment_method,"
        " SUM(imputed_total_spent) AS sum_transaction_value FROM clean"
        " GROUP BY payment_method, location ORDER BY sum_transaction_value DESC NULLS LAST"
    ),
    "location_summary": over_clean(
        "SELECT location, COUNT(transaction_id) AS count_transactions,"
        " AVG(imputed_total_spent) AS avg_spent, SUM(imputed_total_spent) AS total_spent"
        " FROM clean GROUP BY location"
    ),
    "top_items_per_location_by_quantity": _top_within(
        "location", UNITS_SQL, "sum_quantity", 10, "item, location"
    ),
    "top_items_per_location_by_revenue": _top_within(
        "location", "SUM(imputed_total_spent)", "total_spent", 10, "item, location"
    ),
    "monthly_revenue": over_clean(
        f"SELECT CAST(year(transaction_date) AS INTEGER) AS year,"
        f" CAST(month(transaction_date) AS INTEGER) AS month_num,"
        f" monthname(MIN(transaction_date)) AS month, COUNT(transaction_id) AS transactions,"
        f" SUM(imputed_total_spent) AS revenue, {UNITS_SQL} AS quantity"
        f" FROM clean GROUP BY 1, 2 ORDER BY 1, 2"
    ),
    "daily_revenue": over_clean(
        f"SELECT transaction_date AS sale_date, dayname(transaction_date) AS week_day,"
        f" COUNT(transaction_id) AS transactions, SUM(imputed_total_spent) AS revenue,"
        f" {UNITS_SQL} AS quantity FROM clean GROUP BY transaction_date ORDER BY 1"
    ),
    "customer_category_summary": over_clean(
        f"SELECT customer_id, category, COUNT(transaction_id) AS transactions,"
        f" SUM(imputed_total_spent) AS revenue, {UNITS_SQL} AS quantity"
        f" FROM clean GROUP BY customer_id, category"
    ),
    "top_customers_by_revenue": _top_overall(
        "customer_id", "SUM(imputed_total_spent)", "revenue", 10, with_transactions=True
    ),
    "category_year_summary": over_clean(
        f"SELECT category, CAST(year(transaction_date) AS INTEGER) AS year,"
        f" COUNT(transaction_id) AS transactions, SUM(imputed_total_spent) AS revenue,"
        f" {UNITS_SQL} AS quantity FROM clean GROUP BY 1, 2"
    ),
    "discount_summary": over_clean(
        "SELECT discount_applied, COUNT(transaction_id) AS transactions,"
        " SUM(imputed_total_spent) AS revenue, AVG(imputed_total_spent) AS avg_spent"
        " FROM clean GROUP BY discount_applied"
    ),
    "category_payment_mix": over_clean(
        "SELECT category, payment_method, COUNT(transaction_id) AS transactions,"
        " SUM(imputed_total_spent) AS revenue FROM clean GROUP BY category, payment_method"
    ),
    "payment_summary_normalized": over_clean(
        r"SELECT lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS payment_method,"
        " COUNT(payment_method) AS count_payment_method,"
        " AVG(imputed_total_spent) AS avg_transaction_value FROM clean GROUP BY 1"
    ),
    "arrival_delay_histogram": (
        "SELECT CAST(datediff('day', CAST(transaction_date AS DATE), CAST(loaded_at AS DATE)) AS INTEGER)"
        " AS delay_days, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share"
        " FROM shop_txns GROUP BY 1 ORDER BY 1"
    ),
}
