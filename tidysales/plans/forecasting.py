"""Forecasts from the clean table: revenue per category and month, and each customer's lifetime value.

Both forecasts choose their parameters on a past span whose outcome is known, and both
repeat themselves for the latest known span, learning from older rows only, so that a
reader can compare prediction and outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.plans.cleaning import clean_from
from tidysales.plans.reports import REV
from tidysales.sources.sinks import write_and_reload
from tidysales.workspace import fresh_path

HORIZON_MONTHS = 6
# How far a category's own seasons count against those of all categories.
OWN_SEASON = (0.0, 0.25, 0.5, 0.75, 1.0)

YEAR_DAYS = 365
# A customer's own revenue counts as much as the typical one's at this many transactions.
EVEN_TRANSACTIONS = (0, 1, 2, 4, 8, 16, 32, 64)
OWN_SPANS = ("last_year", "all_years")


# --- revenue per category and month -----------------------------------------------


def _expected(monthly: DataFrame, first: int, start: int) -> DataFrame:
    """Per category and month from ``start`` on: a year's revenue, and the month's share of a year.

    ``monthly`` has revenue by category and month number; only months before ``start``
    count. ``own`` is the share in the category itself, ``pooled`` that in all
    categories, both over whole years back from ``start``.
    """
    years = (start - first) // 12
    months = F.explode(F.sequence(F.lit(start), F.lit(start + HORIZON_MONTHS - 1))).alias("target")
    known = F.when(F.col("month") < start, F.col("revenue")).otherwise(0.0)
    whole = F.when(F.col("month") >= start - 12 * years, known).otherwise(0.0)
    recent = F.when(F.col("month") >= start - 12, known).otherwise(0.0)
    per_month = monthly.select("category", "month", "revenue", months).groupBy("category", "target").agg(
        (F.sum(recent) * 12 / max(1, min(12, start - first))).alias("year_revenue"),
        F.sum(F.when((F.col("target") - F.col("month")) % 12 == 0, whole).otherwise(0.0)).alias("same"),
        F.sum(whole).alias("whole"),
    )
    share = lambda same, whole, otherwise: F.when(whole > 0, same / whole).otherwise(otherwise)
    pooled = per_month.groupBy("target").agg(share(F.sum("same"), F.sum("whole"), F.lit(1 / 12)).alias("pooled"))
    return per_month.join(pooled, "target").withColumn("own", share(F.col("same"), F.col("whole"), F.col("pooled")))


def _predicted(own_season: float) -> Column:
    season = own_season * F.col("own") + (1 - own_season) * F.col("pooled")
    return F.greatest(F.col("year_revenue") * season, F.lit(0.0))


def _with_actual(expected: DataFrame, monthly: DataFrame) -> DataFrame:
    actual = monthly.select("category", F.col("month").alias("target"), F.col("revenue").alias("actual"))
    return expected.join(actual, ["category", "target"], "left").fillna(0.0, ["actual"])


def category_revenue_forecast(clean: DataFrame) -> DataFrame:
    """Monthly revenue per category: the latest six months, forecast from older rows, and the six after them.

    A month is expected to bring its usual share of a year's revenue. How far the
    category's own seasons count, rather than those of all categories, is what would have
    predicted the six months before best. The table is reduced to one row per category
    and month first.
    """
    day = F.col("transaction_date")
    summed = clean.groupBy("category", (F.year(day) * 12 + F.month(day) - 1).alias("month")).agg(
        F.sum(F.coalesce(F.col(REV), F.lit(0.0))).alias("revenue")
    ).checkpoint()
    first, last = summed.agg(F.min("month"), F.max("month")).first()
    first, last = first or 0, last or 0
    monthly = summed.where(F.col("category").isNotNull())
    halves = []
    for start in (last - HORIZON_MONTHS + 1, last + 1):
        past = _with_actual(_expected(monthly, first, start - HORIZON_MONTHS), monthly)
        errors = past.agg(*(F.avg(F.abs(_predicted(w) - F.col("actual"))) for w in OWN_SEASON)).first()
        best = min(zip((e or 0.0 for e in errors), OWN_SEASON))[1]
        halves.append(_expected(monthly, first, start).select("category", "target", _predicted(best).alias("predicted_revenue")))
    return _with_actual(halves[0].union(halves[1]), monthly).select(
        "category",
        F.floor(F.col("target") / 12).cast("int").alias("year"),
        (F.col("target") % 12 + 1).cast("int").alias("month_num"),
        F.when(F.col("target") <= last, F.col("actual")).alias("actual_revenue"),
        "predicted_revenue",
    )


# --- customer lifetime value ------------------------------------------------------


def _revenue_by_year(clean: DataFrame) -> tuple[DataFrame, int]:
    """Per customer, what was bought before each of the last years' ends, and how many days the table spans.

    ``transactions_k`` and ``revenue_k`` cover all rows older than k years before the last
    sale, ``year_k`` only the latest year of them.
    """
    day = F.col("transaction_date").cast("date")
    first, last = clean.agg(F.min(day), F.max(day)).first()
    years_ago = F.floor(F.datediff(F.lit(last).cast("date"), day) / YEAR_DAYS)
    revenue = F.coalesce(F.col(REV), F.lit(0.0))
    known = clean.where(F.col("customer_id").isNotNull())
    columns = []
    for k in range(3):
        columns += [
            F.count_if(years_ago >= k).alias(f"transactions_{k}"),
            F.sum(F.when(years_ago >= k, revenue).otherwise(0.0)).alias(f"revenue_{k}"),
            F.sum(F.when(years_ago == k, revenue).otherwise(0.0)).alias(f"year_{k}"),
        ]
    return known.groupBy("customer_id").agg(*columns), (last - first).days + 1 if last else 0


def _own_revenue(span: str, k: int, days: int) -> Column:
    """A customer's revenue per year, k years before the last sale."""
    if span == "last_year":
        return F.col(f"year_{k}")
    return F.col(f"revenue_{k}") * (YEAR_DAYS / max(YEAR_DAYS, days - k * YEAR_DAYS))


def _next_year(span: str, even: int, typical: float, k: int, days: int) -> Column:
    """Revenue expected in the year that began k years before the last sale; NULL without older rows."""
    weight = F.col(f"transactions_{k}")
    mixed = (weight * _own_revenue(span, k, days) + even * typical) / (weight + even)
    return F.when(weight > 0, F.greatest(mixed, F.lit(0.0)))


def customer_lifetime_value(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per customer: revenue to date and that expected next year; and the factors behind the predictions.

    Next year's revenue is a mean of the customer's own yearly revenue and a typical
    (median) customer's, in which the own one counts the more, the more transactions it
    rests on. How much more, and whether the own revenue is that of the last year or of
    all years, is what would have predicted the year before best. ``backtest_revenue`` is
    the same prediction made a year earlier. The factors have one row for each of the two.
    """
    by_year, days = _revenue_by_year(clean)
    customers = by_year.checkpoint()
    spark = clean.sparkSession
    names, factors = ("predicted_revenue", "backtest_revenue"), []
    medians = [F.percentile_approx(F.when(F.col(f"transactions_{k}") > 0, _own_revenue(span, k, days)), 0.5) for k in range(3) for span in OWN_SPANS]
    found = [value or 0.0 for value in customers.agg(*medians).first()]
    typical = {(k, span): found[k * len(OWN_SPANS) + i] for k in range(3) for i, span in enumerate(OWN_SPANS)}
    choices = [(span, even) for span in OWN_SPANS for even in EVEN_TRANSACTIONS]
    for k, name in enumerate(names):
        missed = [F.avg(F.abs(_next_year(span, even, typical[k + 1, span], k + 1, days) - F.col(f"year_{k}"))) for span, even in choices]
        errors = [e or 0.0 for e in customers.agg(*missed).first()]
        error, (span, even) = min(zip(errors, choices))
        factors.append((name, span, typical[k, span], even, error))
    predicted = [_next_year(span, even, middle, k, days).alias(name) for k, (name, span, middle, even, _) in enumerate(factors)]
    values = customers.select("customer_id", F.col("revenue_0").alias("revenue_to_date"), *predicted).select(
        "customer_id",
        "revenue_to_date",
        "predicted_revenue",
        (F.col("revenue_to_date") + F.col("predicted_revenue")).alias("lifetime_value"),
        "backtest_revenue",
    )
    schema = "prediction string, own_revenue_of string, typical_revenue double, even_transactions int, past_error double"
    return values, spark.createDataFrame(factors, schema)


# --- jobs over a folder of tables -------------------------------------------------


def run_category_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue_forecast(clean_from(spark, folder))


def run_customer_lifetime_value(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the customers' values, and the factors that they rest on, below ``target``; returns the values."""
    target = target or fresh_path(spark, "lifetime_value")
    values, factors = customer_lifetime_value(clean_from(spark, folder))
    write_and_reload(spark, factors, f"{target}/factors")
    return write_and_reload(spark, values, f"{target}/values")
