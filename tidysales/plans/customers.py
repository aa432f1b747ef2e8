"""Customer behaviour over the clean table: recency-frequency-monetary scores and
first-time against returning buyers per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysales.functions.calendar import sale_date
from tidysales.functions.numeric import safe_ratio
from tidysales.plans.cleaning import clean_from, over_clean
from tidysales.plans.reports import REV
from tidysales.sources.tables import shop_txns_in

# Relative accuracy of the quantile summaries behind the scores.
SCORE_ACCURACY = 10_000
SCORE_LEVELS = 5
# A customer who bought nothing for so long is taken to have left.
LAPSED_AFTER_DAYS = 180
# A longer break between two purchases starts a new spell of buying.
MAX_GAP_DAYS = 14


def customer_activity(clean: DataFrame) -> DataFrame:
    """Per known customer: last purchase date, transactions and revenue."""
    return clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count(F.col("transaction_id")).alias("frequency"),
        F.sum(F.col(REV)).alias("monetary"),
    )


def _score(value: Column, cuts: list[float], higher_is_better: bool) -> Column:
    """1 to SCORE_LEVELS by where ``value`` falls among the cut points."""
    level = F.lit(1)
    for c in cuts:
        level = level + F.when(value > F.lit(c), 1).otherwise(0)
    return (F.lit(SCORE_LEVELS + 1) - level if not higher_is_better else level).cast("int")


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency (days before the table's last sale), frequency and monetary value per
    customer, each scored 1 (low) to 5 (high) by approximate quintiles over customers.

    The per-customer table is checkpointed; one aggregation over it yields the last
    sale date and twelve cut points, the only values brought to the driver.
    """
    activity = customer_activity(clean).checkpoint(eager=True)
    probs = [i / SCORE_LEVELS for i in range(1, SCORE_LEVELS)]
    summary = activity.agg(
        F.max("last_purchase").alias("as_of"),
        F.percentile_approx(F.unix_date(F.col("last_purchase")), probs, SCORE_ACCURACY).alias("r"),
        F.percentile_approx("frequency", probs, SCORE_ACCURACY).alias("f"),
        F.percentile_approx(F.coalesce(F.col("monetary"), F.lit(0.0)), probs, SCORE_ACCURACY).alias("m"),
    ).first()
    if summary is None or summary["as_of"] is None:
        as_of, r_cuts, f_cuts, m_cuts = None, [], [], []
    else:
        as_of, r_cuts, f_cuts, m_cuts = summary["as_of"], summary["r"], summary["f"], summary["m"]
    recency = F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase"))
    return activity.select(
        "customer_id",
        "last_purchase",
        recency.alias("recency_days"),
        "frequency",
        "monetary",
        _score(F.unix_date(F.col("last_purchase")), list(r_cuts), True).alias("recency_score"),
        _score(F.col("frequency").cast("double"), list(f_cuts), True).alias("frequency_score"),
        _score(F.coalesce(F.col("monetary"), F.lit(0.0)), list(m_cuts), True).alias("monetary_score"),
    )


def customer_category_loyalty(clean: DataFrame) -> DataFrame:
    """Per customer: the category they spend most in, its share of their revenue, and how many categories they buy from.

    Rows are summed per customer and category first. Sums compare in cents; ties go to
    the least category.
    """
    spent = clean.groupBy("customer_id", "category").agg(F.sum(F.coalesce(F.col(REV), F.lit(0.0))).alias("_rev"))
    known = F.col("category").isNotNull()
    rank = F.struct(-F.round("_rev", 2).cast("decimal(38,2)"), "category", "_rev")
    per_customer = spent.groupBy("customer_id").agg(
        F.min(F.when(known, rank)).alias("_top"),
        F.sum("_rev").alias("_all"),
        F.count_if(known).alias("categories"),
    )
    return per_customer.select(
        "customer_id",
        F.col("_top.category").alias("top_category"),
        safe_ratio(F.col("_top._rev"), F.col("_all")).alias("top_category_share"),
        "categories",
    )


CUSTOMER_CATEGORY_LOYALTY_SQL = over_clean("""
, spent AS (
  SELECT customer_id, category, SUM(COALESCE(imputed_total_spent, 0)) AS rev FROM clean GROUP BY ALL
), ranked AS (
  SELECT *, SUM(rev) OVER (PARTITION BY customer_id) AS total,
         COUNT(category) OVER (PARTITION BY customer_id) AS categories,
         ROW_NUMBER() OVER (PARTITION BY customer_id
                            ORDER BY category IS NULL, ROUND(rev, 2) DESC, category) AS place
  FROM spent
)
SELECT customer_id, category AS top_category,
       CASE WHEN category IS NOT NULL THEN rev / NULLIF(total, 0) END AS top_category_share, categories
FROM ranked WHERE place = 1
""")


def new_vs_returning_customers(clean: DataFrame) -> DataFrame:
    """Per calendar year and month: buying customers, how many bought for the first
    time that month, and how many had bought in an earlier month.

    Rows are reduced to distinct (customer, month) pairs first; each customer's first
    month is an aggregate of those pairs, joined back on the customer.
    """
    d = F.col("transaction_date")
    months = (
        clean.where(F.col("customer_id").isNotNull() & d.isNotNull())
        .select("customer_id", F.year(d).alias("year"), F.month(d).alias("month_num"))
        .distinct()
        .withColumn("_ym", F.col("year") * 100 + F.col("month_num"))
    )
    first = months.groupBy("customer_id").agg(F.min("_ym").alias("_first"))
    tagged = months.join(first, on="customer_id", how="inner")
    return (
        tagged.groupBy("year", "month_num")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("_ym") == F.col("_first")).alias("new_customers"),
            F.count_if(F.col("_ym") > F.col("_first")).alias("returning_customers"),
        )
        .orderBy("year", "month_num")
    )


NEW_VS_RETURNING_CUSTOMERS_SQL = over_clean("""
, months AS (
  SELECT DISTINCT customer_id, CAST(year(transaction_date) AS INTEGER) AS year,
         CAST(month(transaction_date) AS INTEGER) AS month_num
  FROM clean WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), firsts AS (SELECT customer_id, MIN(year * 100 + month_num) AS f FROM months GROUP BY customer_id)
SELECT year, month_num, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE year * 100 + month_num = f) AS new_customers,
       COUNT(*) FILTER (WHERE year * 100 + month_num > f) AS returning_customers
FROM months JOIN firsts USING (customer_id)
GROUP BY year, month_num ORDER BY year, month_num
""")


def customer_retention_curve(raw: DataFrame, lapsed_after: int = LAPSED_AFTER_DAYS) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers who still buy so many ``days`` after their first purchase.

    A customer has lapsed if their last sale is more than ``lapsed_after`` days before the
    table's last one; the others are only known to have stayed so far. The customers are
    counted per length of stay first, so what is ordered grows with the calendar only.
    """
    sold = sale_date(F.col("transaction_date"))
    stays = raw.dropna(subset=["customer_id"]).groupBy("customer_id").agg(F.min(sold).alias("first"), F.max(sold).alias("last")).checkpoint()
    latest = F.lit(stays.agg(F.max("last")).first()[0]).cast("date")
    lapsed = F.count_if(F.datediff(latest, "last") > lapsed_after).alias("lapsed")
    lengths = stays.groupBy(F.datediff("last", "first").alias("days")).agg(F.count("*").alias("customers"), lapsed)
    at_risk = lengths.withColumn("at_risk", F.sum("customers").over(Window.orderBy(F.desc("days"))))
    retained = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "lapsed", retained.alias("retained"))


def buying_spells(sales: DataFrame, max_gap: int = MAX_GAP_DAYS) -> DataFrame:
    """Each customer's spells of regular buying: sale dates at most ``max_gap`` days apart belong together.

    Sales are summed per customer and day first, so even the busiest customer has no more
    rows to put in order than there are days.
    """
    by_day = sales.dropna(subset=["customer_id"]).groupBy("customer_id", sale_date(F.col("transaction_date")).alias("day"))
    days = by_day.agg(F.count("*").alias("rows"), F.sum("total_spent").alias("spent"))
    own = Window.partitionBy("customer_id").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(own)) > max_gap, F.lit(True)).cast("int")
    spells = days.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(own)).groupBy("customer_id", "spell")
    return spells.agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("*").alias("purchase_days"),
        F.sum("rows").alias("transactions"),
        F.sum("spent").alias("recorded_revenue"),
    ).drop("spell")


def run_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm(clean_from(spark, folder))


def run_new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_customers(clean_from(spark, folder))


def run_customer_category_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    return customer_category_loyalty(clean_from(spark, folder))


def run_customer_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return customer_retention_curve(shop_txns_in(spark, folder))


CUSTOMER_RETENTION_CURVE_SQL = f"""
WITH stays AS (
  SELECT MIN(CAST(transaction_date AS DATE)) AS f, MAX(CAST(transaction_date AS DATE)) AS l
  FROM shop_txns WHERE customer_id IS NOT NULL GROUP BY customer_id),
lengths AS (
  SELECT CAST(l - f AS INTEGER) AS days, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE (SELECT MAX(l) FROM stays) - l > {LAPSED_AFTER_DAYS}) AS lapsed
  FROM stays GROUP BY 1),
risk AS (SELECT days, CAST(SUM(n) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, lapsed FROM lengths)
SELECT days, at_risk, lapsed, product(1 - lapsed / at_risk) OVER (ORDER BY days) AS retained FROM risk
"""

# Over a view or subquery named ``sales``.
BUYING_SPELLS_SQL = f"""
SELECT customer_id, MIN(day) AS first_date, MAX(day) AS last_date, COUNT(DISTINCT day) AS purchase_days,
       COUNT(*) AS transactions, SUM(total_spent) AS recorded_revenue
FROM (SELECT *, SUM(begins) OVER (PARTITION BY customer_id ORDER BY day RANGE UNBOUNDED PRECEDING) AS spell
      FROM (SELECT *, CASE WHEN day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) <= {MAX_GAP_DAYS} THEN 0 ELSE 1 END AS begins
            FROM (SELECT customer_id, total_spent, CAST(transaction_date AS DATE) AS day FROM sales WHERE customer_id IS NOT NULL)))
GROUP BY customer_id, spell
"""
