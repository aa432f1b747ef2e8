"""A learned alternative to tiered-mean quantity imputation.

Two candidate models are trained with Spark on clean rows whose quantity was
observed, leaving out held-out rows (transaction id ending in ``0``):

* gradient-boosted trees with absolute-error loss (aimed at the median, the best
  guess under absolute error) over category, payment method, location, discount,
  calendar names and price;
* the per-category mean quantity, rounded half away from zero.

A deterministic tenth of the training rows is set aside for validation; the trees
are kept only when they beat the category means there by a clear margin, and are
then refitted on all training rows. When the fields carry no signal about the
quantity, the category means win, which is the honest answer.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysales.functions.labels import fold_label
from tidysales.functions.numeric import round_half_away
from tidysales.operators.lookup import materialize_lookup
from tidysales.plans.cleaning import clean_from

CATEGORICAL = ["category", "payment_method", "location", "discount_applied", "week_day", "month"]
LOWEST, HIGHEST = 1, 10
# Boosting reads and caches whole partitions of the training rows again and again.
ROWS_PER_TASK = 500_000
# Relative validation gain the trees need over the category means to be chosen.
REQUIRED_GAIN = 0.02


def held_out(clean: DataFrame) -> Column:
    """Rows kept out of training: transaction id ending in ``0``."""
    return F.coalesce(F.col("transaction_id").endswith("0"), F.lit(False))


def _validation() -> Column:
    # A tenth of the training rows, chosen by a hash of the id.
    return F.pmod(F.xxhash64(F.col("transaction_id"), F.lit("validation")), F.lit(10)) == 0


def _features(df: DataFrame) -> DataFrame:
    out = df
    for c in CATEGORICAL:
        out = out.withColumn(f"_{c}", F.coalesce(fold_label(F.col(c)), F.lit("<missing>")))
    return out.withColumn("_price", F.coalesce(F.col("price_per_unit"), F.lit(-1.0)))


def _bounded(prediction: Column) -> Column:
    return F.least(F.greatest(round_half_away(prediction, 0), F.lit(LOWEST)), F.lit(HIGHEST)).cast("int")


def _fit_trees(train: DataFrame, max_iter: int, max_depth: int, seed: int) -> PipelineModel:
    indexers = [
        StringIndexer(inputCol=f"_{c}", outputCol=f"_{c}_ix", handleInvalid="keep") for c in CATEGORICAL
    ]
    rows = _features(train)
    indexers = [indexer.fit(rows) for indexer in indexers]
    # A tree needs a bin for every category, the one for unseen values included.
    bins = max(64, *(len(indexer.labels) + 1 for indexer in indexers))
    assembler = VectorAssembler(inputCols=[f"_{c}_ix" for c in CATEGORICAL] + ["_price"], outputCol="_features")
    gbt = GBTRegressor(
        featuresCol="_features",
        labelCol="quantity",
        predictionCol="_prediction",
        lossType="absolute",
        maxIter=max_iter,
        maxDepth=max_depth,
        maxBins=bins,
        seed=seed,
    )
    return Pipeline(stages=[*indexers, assembler, gbt]).fit(rows)


def _category_means(train: DataFrame) -> DataFrame:
    """Mean quantity per category (NULL is a category of its own), and overall."""
    per_cat = train.groupBy("category").agg(F.sum("quantity").alias("_s"), F.count("quantity").alias("_c"))
    overall = F.sum("_s").over(Window.partitionBy()) / F.sum("_c").over(Window.partitionBy())
    return per_cat.select(
        F.col("category").alias("_category"),
        (F.col("_s") / F.col("_c")).alias("_category_mean"),
        overall.alias("_overall_mean"),
    )


def _join_category(rows: DataFrame, per_category: DataFrame) -> DataFrame:
    """Attach per-category values, NULL matching NULL; one row per category."""
    side = materialize_lookup(per_category).side()
    return rows.join(side, on=rows["category"].eqNullSafe(side["_category"]), how="left")


@dataclass
class QuantityModel:
    """The chosen model: boosted trees, or per-category means when the trees do not help."""

    trees: PipelineModel | None
    category_means: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_quantity``, an int from 1 to 10."""
        if self.trees is not None:
            scored = self.trees.transform(_features(rows))
            return scored.withColumn("predicted_quantity", _bounded(F.col("_prediction"))).select(
                *rows.columns, "predicted_quantity"
            )
        # One row per category: a small aggregate, joined without a shuffle of the rows.
        # A category unseen in training takes the overall mean.
        overall = self.category_means.agg(F.max("_overall_mean")).first()[0]
        joined = _join_category(rows, self.category_means)
        estimate = F.coalesce(F.col("_category_mean"), F.lit(overall))
        return joined.withColumn("predicted_quantity", _bounded(estimate)).select(
            *rows.columns, "predicted_quantity"
        )


def _mae(model: QuantityModel, rows: DataFrame) -> float:
    scored = model.predict(rows)
    return scored.agg(F.avg(F.abs(F.col("predicted_quantity") - F.col("quantity")))).first()[0] or 0.0


def _training_rows(clean: DataFrame) -> DataFrame:
    """Stored rows to learn from, with the columns that the models use.

    Partitions of a file scan grow with the table; where one has more than
    ``ROWS_PER_TASK`` rows, the rows are dealt out anew.
    """
    known = clean.where(F.col("quantity").isNotNull() & ~held_out(clean))
    rows = known.select("transaction_id", *CATEGORICAL, "price_per_unit", "quantity").checkpoint(eager=True)
    sizes = rows.groupBy(F.spark_partition_id()).count()
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    if (largest or 0) <= ROWS_PER_TASK:
        return rows
    return rows.repartition(ceil(total / ROWS_PER_TASK)).checkpoint(eager=True)


def fit_quantity_model(clean: DataFrame, max_iter: int = 8, max_depth: int = 3, seed: int = 7) -> QuantityModel:
    """Train both candidates, choose on validation rows, and refit the winner on all training rows."""
    train_all = _training_rows(clean)
    fit_part = train_all.where(~_validation())
    check_part = train_all.where(_validation())
    trees = QuantityModel(_fit_trees(fit_part, max_iter, max_depth, seed), _category_means(fit_part))
    means = QuantityModel(None, _category_means(fit_part).checkpoint(eager=True))
    if _mae(trees, check_part) < (1 - REQUIRED_GAIN) * _mae(means, check_part):
        return QuantityModel(_fit_trees(train_all, max_iter, max_depth, seed), _category_means(train_all))
    return QuantityModel(None, _category_means(train_all).checkpoint(eager=True))


def learned_quantity_imputation(clean: DataFrame) -> DataFrame:
    """Predicted quantities for every clean row whose quantity is missing."""
    model = fit_quantity_model(clean)
    missing = clean.where(F.col("quantity").isNull())
    return model.predict(missing).select("transaction_id", "predicted_quantity")


def held_out_errors(clean: DataFrame, model: QuantityModel) -> DataFrame:
    """Mean absolute error on held-out rows: the model against per-category training means."""
    train = clean.where(F.col("quantity").isNotNull() & ~held_out(clean))
    baseline = train.groupBy(F.col("category").alias("_category")).agg(
        round_half_away(F.avg("quantity"), 0).alias("_baseline")
    )
    test = clean.where(F.col("quantity").isNotNull() & held_out(clean))
    scored = _join_category(model.predict(test), baseline)
    return scored.agg(
        F.avg(F.abs(F.col("predicted_quantity") - F.col("quantity"))).alias("model_mae"),
        F.avg(F.abs(F.col("_baseline") - F.col("quantity"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("held_out_rows"),
    )


def run_learned_quantity_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return learned_quantity_imputation(clean_from(spark, folder))
