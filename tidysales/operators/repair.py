"""Generic repairs of missing values.

* :func:`fill_from_ratio` – fill a column from an arithmetic relation of two others.
* :func:`fill_from_donor` – copy a value from rows sharing a key (least value wins).
* :func:`conditional_means` – group means, overall and per level of another column.
* :func:`impute_from_means` – tiered imputation: the row's own level mean, then the
  group mean, then a coarser fallback mean.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysales.functions.numeric import round_half_away, safe_ratio
from tidysales.operators.lookup import DEFAULT_BROADCAST_ROWS, Lookup, materialize_lookup


def fill_from_ratio(df: DataFrame, target: str, numerator: str, denominator: str) -> DataFrame:
    """Set a NULL ``target`` to numerator / denominator (NULL on a zero or NULL operand)."""
    filled = F.coalesce(F.col(target), safe_ratio(F.col(numerator), F.col(denominator)))
    return df.withColumn(target, filled)


def donor_values(df: DataFrame, key: str, value: str, donor_col: str) -> DataFrame:
    """Per ``key`` that has a row missing ``value``: the least non-NULL ``value``
    (code-point order) among its rows. Keys without a donor are left out.

    The distinct (key, value) pairs are taken first, with map-side combining, so the
    final ``min`` sees one row per pair rather than one per transaction; the pair
    with a NULL value marks the key as wanted. One scan, and a lookup whose size
    follows the rows to repair rather than the table.
    """
    pairs = df.select(key, value).distinct()
    per_key = pairs.groupBy(key).agg(
        F.min(value).alias(donor_col), F.max(F.col(value).isNull()).alias("_wanted")
    )
    return per_key.where(F.col("_wanted") & F.col(donor_col).isNotNull()).drop("_wanted")


def fill_from_donor(
    df: DataFrame,
    key: str,
    value: str,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fill a NULL ``value`` with the donor value of rows sharing ``key``.

    Rows without a donor keep their NULL. The row count never changes: donors hold
    exactly one row per key.
    """
    donor_col = f"_donor_{value}"
    donors = materialize_lookup(donor_values(df, key, value, donor_col), max_broadcast_rows)

    def attach(rows: DataFrame) -> DataFrame:
        joined = rows.join(donors.side(), on=key, how="left")
        return joined.withColumn(value, F.coalesce(F.col(value), F.col(donor_col))).select(*df.columns)

    if donors.small:
        return attach(df)
    # Too large to broadcast: only rows missing the value are shuffled to the donors.
    return attach(df.where(F.col(value).isNull())).unionByName(df.where(F.col(value).isNotNull()))


def conditional_means(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    by: str,
    levels: Mapping[str, str],
    overall: str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per distinct ``keys``: the mean of ``value`` overall and for each level.

    ``levels`` maps a value of column ``by`` to the name of its mean column. Means
    ignore NULLs and are NULL when the group has no value. ``extra`` aggregates are
    computed in the same pass.
    """
    level_means = [
        F.avg(F.when(F.col(by) == F.lit(level), F.col(value))).alias(name)
        for level, name in levels.items()
    ]
    return df.groupBy(*keys).agg(F.avg(value).alias(overall), *level_means, *extra)


def method_mean_names(methods: Sequence[str]) -> dict[str, str]:
    """Column names of the per-method means inside the group-mean lookup."""
    return {m: f"_mean_{i}" for i, m in enumerate(methods)}


def impute_from_means(
    df: DataFrame,
    value: str,
    group_keys: Sequence[str],
    method_col: str,
    methods: Sequence[str],
    fallback_key: str,
    out_col: str,
    tier_col: str | None = None,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``out_col``: an int estimate for rows whose ``value`` is NULL.

    Only rows with a NULL ``value`` and non-NULL ``group_keys`` are imputed. The
    estimate is the first non-NULL of

    1. the mean of ``value`` over rows sharing ``group_keys`` and the row's
       ``method_col``, when that is one of ``methods`` (compared exactly);
    2. the mean over rows sharing ``group_keys``;
    3. the mean over rows sharing ``fallback_key``;

    rounded half away from zero. ``tier_col``, when given, records which tier gave
    the value (NULL when none did).

    Both levels of means come from one scan (an aggregation over two grouping sets)
    and are materialised as size-checked lookups. A group is kept only when one of
    its rows needs a value and it has a mean to give, so the lookups grow with the
    rows to repair, not the table.
    """
    group_cols = list(group_keys)
    if set(group_cols) == {fallback_key}:
        raise ValueError("the fallback key must differ from the group keys")
    keys_known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in group_cols])
    needs = F.col(value).isNull() & keys_known
    all_cols = group_cols + ([fallback_key] if fallback_key not in group_cols else [])
    names = method_mean_names(methods)
    level_means = [
        F.avg(F.when(F.col(method_col) == F.lit(level), F.col(value))).alias(name) for level, name in names.items()
    ]
    # Both levels from one scan: grouping sets (group keys) and (fallback key).
    is_group = reduce(lambda a, b: a & b, [F.grouping(c) == 0 for c in group_cols])
    both = df.groupingSets([group_cols, [fallback_key]], *all_cols).agg(
        F.avg(value).alias("_mean"),
        *level_means,
        F.max(F.col(value).isNull()).alias("_missing"),
        F.max(needs).alias("_needed"),
        is_group.alias("_is_group"),
    )
    wanted_group = F.col("_is_group") & keys_known & F.col("_missing")
    wanted_fallback = ~F.col("_is_group") & F.col(fallback_key).isNotNull() & F.col("_needed")
    # Only groups some row needs are kept; the small result is written once and split.
    kept = both.where((wanted_group | wanted_fallback) & F.col("_mean").isNotNull()).checkpoint(eager=True)
    group_means = materialize_lookup(
        kept.where(F.col("_is_group")).select(*group_cols, F.col("_mean").alias("_mean_group"), *names.values()),
        max_broadcast_rows,
    )
    fallback_means = materialize_lookup(
        kept.where(~F.col("_is_group")).select(fallback_key, F.col("_mean").alias("_mean_fallback")),
        max_broadcast_rows,
    )
    return impute_with_lookups(
        df, value, group_keys, method_col, methods, fallback_key, out_col, tier_col, group_means, fallback_means
    )


def impute_with_lookups(
    df: DataFrame,
    value: str,
    group_keys: Sequence[str],
    method_col: str,
    methods: Sequence[str],
    fallback_key: str,
    out_col: str,
    tier_col: str | None,
    group_means: Lookup,
    fallback_means: Lookup,
) -> DataFrame:
    """Tiered imputation given the mean lookups (see :func:`impute_from_means`).

    ``group_means`` holds ``group_keys``, ``_mean_group`` and one ``_mean_<i>`` per
    method; ``fallback_means`` holds ``fallback_key`` and ``_mean_fallback``. When
    both fit in a broadcast the table is imputed in one pass; otherwise only the rows
    that need a value are shuffled to the means and the rest pass straight through.
    """
    level_names = method_mean_names(methods)
    keys_known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in group_keys])
    needs = F.col(value).isNull() & keys_known
    own_method: Column = F.lit(None).cast("double")
    for method, name in reversed(list(level_names.items())):
        own_method = F.when(F.col(method_col) == F.lit(method), F.col(name)).otherwise(own_method)
    estimate = F.coalesce(own_method, F.col("_mean_group"), F.col("_mean_fallback"))
    imputed = F.when(needs, round_half_away(estimate, 0).cast("int"))
    tier = F.when(needs & own_method.isNotNull(), 1).when(
        needs & F.col("_mean_group").isNotNull(), 2
    ).when(needs & F.col("_mean_fallback").isNotNull(), 3)

    out_cols = [*df.columns, imputed.alias(out_col)]
    if tier_col:
        out_cols.append(tier.alias(tier_col))

    def attach(rows: DataFrame) -> DataFrame:
        joined = rows.join(group_means.side(), on=list(group_keys), how="left")
        return joined.join(fallback_means.side(), on=fallback_key, how="left").select(*out_cols)

    if group_means.small and fallback_means.small:
        return attach(df)
    untouched = [*df.columns, F.lit(None).cast("int").alias(out_col)]
    if tier_col:
        untouched.append(F.lit(None).cast("int").alias(tier_col))
    return attach(df.where(needs)).unionByName(df.where(~needs).select(*untouched))
