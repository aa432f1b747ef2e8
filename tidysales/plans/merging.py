"""Deduplication of the transaction table and merging of the delivered feed into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.operators.dedupe import ascending_nulls_last, drop_duplicate_keys
from tidysales.operators.merge import (
    SOURCE_FILE,
    SOURCE_LINE,
    SOURCE_RANK,
    as_feed_candidates,
    as_table_candidates,
    merge_latest,
    merge_order,
)
from tidysales.plans.cleaning import CLEAN_SALES_SQL, clean_sales
from tidysales.sources import feed
from tidysales.sources.schemas import RAW_COLUMNS
from tidysales.sources.sinks import read_table, write_and_reload, write_table
from tidysales.sources.tables import feed_lines_in, shop_txns_in
from tidysales.workspace import fresh_path

KEY = "transaction_id"
VERSION = "loaded_at"


def dedupe_sales(raw: DataFrame) -> DataFrame:
    """One row per transaction id: the latest received version.

    Ties on ``loaded_at`` go to the first row in ascending order of the other
    columns (NULLs last), so exact copies collapse to one row.
    """
    rest = [c for c in RAW_COLUMNS if c not in (KEY, VERSION)]
    order = [F.col(VERSION).desc_nulls_last(), *ascending_nulls_last(rest)]
    return drop_duplicate_keys(raw.select(*RAW_COLUMNS), KEY, order)


def duplicate_id_report(raw: DataFrame) -> DataFrame:
    """Ids on two or more rows: rows, distinct versions, first and last load time.

    Rows are first collapsed to distinct versions with their multiplicity (combined
    map-side), then versions are counted per id. Only ids, load times and 96 bits of
    hashes of the other columns are shuffled, not the rows.
    """
    rest = [c for c in RAW_COLUMNS if c not in (KEY, VERSION)]
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    content = [part for c in rest for part in (F.col(c), F.col(c).isNull())]
    told = raw.select(KEY, VERSION, F.xxhash64(*content).alias("_long"), F.hash(*content).alias("_short"))
    versions = told.groupBy(*told.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy(KEY).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min(VERSION).alias("first_loaded_at"),
        F.max(VERSION).alias("last_loaded_at"),
    )
    return per_id.where((F.col("copies") >= 2) & F.col(KEY).isNotNull())


def upsert_feed(table: DataFrame, feed_rows: DataFrame, keep_source: bool = False) -> DataFrame:
    """Merge accepted feed rows into the table by id; the latest arrival wins.

    The winner's values are taken whole, NULLs included.
    """
    candidates = as_table_candidates(table, RAW_COLUMNS).unionByName(
        as_feed_candidates(feed_rows, RAW_COLUMNS)
    )
    merged = merge_latest(candidates, RAW_COLUMNS, KEY, VERSION)
    return merged if keep_source else merged.select(*RAW_COLUMNS)


def upsert_change_counts(table: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """What merging the feed would do: ids inserted, updated or left unchanged.

    Only ids present in the feed are examined: the table is semi-joined to the
    feed's ids before the per-id merge and deduplication.
    """
    feed_ids = feed_rows.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    touched = table.join(feed_ids, on=KEY, how="left_semi")
    merged = upsert_feed(touched, feed_rows)
    current = dedupe_sales(touched)
    compared = [c for c in RAW_COLUMNS if c not in (KEY, VERSION)]
    m = merged.select(KEY, *[F.col(c).alias(f"_m_{c}") for c in compared])
    cur = current.select(KEY, F.lit(True).alias("_present"), *[F.col(c).alias(f"_c_{c}") for c in compared])
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"_m_{c}").eqNullSafe(F.col(f"_c_{c}"))
    joined = feed_ids.join(m, on=KEY, how="left").join(cur, on=KEY, how="left")
    present = F.col("_present").isNotNull()
    return joined.agg(
        F.count(F.lit(1)).alias("feed_ids"),
        F.count_if(~present).alias("inserted"),
        F.count_if(present & ~same).alias("updated"),
        F.count_if(present & same).alias("unchanged"),
    )


def repeated_feed_files(lines: DataFrame) -> DataFrame:
    """Files whose content (set of line number and text pairs) repeats an earlier file.

    Each file gets an order-independent fingerprint (line count and two 64-bit hash
    sums), so candidates are found with one aggregation. Each candidate is then
    compared line by line with the earliest file of its fingerprint, so a hash
    collision can never report a false repeat.
    """
    pair_hash = F.xxhash64(F.col("line_no"), F.col("line"))
    pair_hash2 = F.hash(F.col("line"), F.col("line_no"))
    files = lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(pair_hash.cast("decimal(38,0)")).alias("_h1"),
        F.sum(pair_hash2.cast("decimal(38,0)")).alias("_h2"),
    )
    fingerprint = ["lines", "_h1", "_h2"]
    first = (
        files.groupBy(*fingerprint)
        .agg(F.min(F.struct("received_at", "file_name")).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select(*fingerprint, F.col("_first.file_name").alias("same_as"))
    )
    candidates = files.join(first, on=fingerprint, how="inner").where(
        F.col("file_name") != F.col("same_as")
    ).select("file_name", "same_as", "lines")
    # Line-by-line check against the earliest file: every line must match.
    cand_lines = lines.join(candidates.select("file_name", "same_as"), on="file_name", how="inner")
    orig_lines = lines.select(
        F.col("file_name").alias("same_as"), "line_no", F.col("line").alias("_orig_line")
    )
    matched = (
        cand_lines.join(orig_lines, on=["same_as", "line_no"], how="left")
        .groupBy("file_name")
        .agg(F.count_if(F.col("line").eqNullSafe(F.col("_orig_line"))).alias("_matched"))
    )
    return (
        candidates.join(matched, on="file_name", how="inner")
        .where(F.col("_matched") == F.col("lines"))
        .select("file_name", "same_as", "lines")
    )


# --- jobs over a folder of tables -------------------------------------------------


def run_dedupe_sales(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Deduplicate ``shop_txns`` and write the result."""
    target = target or fresh_path(spark, "dedupe_sales")
    return write_and_reload(spark, dedupe_sales(shop_txns_in(spark, folder)), target)


def run_dedupe_then_clean(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Deduplicate first, then clean; donors and means see one row per id."""
    target = target or fresh_path(spark, "dedupe_then_clean")
    deduped = write_and_reload(
        spark, dedupe_sales(shop_txns_in(spark, folder)), f"{target}_deduped"
    )
    return write_and_reload(spark, clean_sales(deduped), target)


def run_duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_id_report(shop_txns_in(spark, folder))


def _parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.classify_lines(feed_lines_in(spark, folder))


def run_ingest_feed_lines(spark: SparkSession, folder: str, target: str | None = None, delivery: str = "all") -> DataFrame:
    """Parse the feed and write accepted rows and the quarantine side by side.

    One parse and one write: the table at ``target`` is partitioned by delivery and
    status. A new ``delivery`` is added to what is there; the same one again replaces
    itself. Returns all accepted rows of the table.
    """
    target = target or fresh_path(spark, "feed")
    feed.write_ingested(_parsed_feed(spark, folder), target, delivery)
    return feed.read_accepted(spark, target)


def run_feed_rejects(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse the feed, write accepted rows and quarantine, and return the quarantine."""
    target = target or fresh_path(spark, "feed")
    feed.write_ingested(_parsed_feed(spark, folder), target)
    return feed.read_quarantine(spark, target)


def run_feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feed.file_summary(_parsed_feed(spark, folder))


def run_repeated_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_feed_files(feed_lines_in(spark, folder))


def run_upsert_feed_into_sales(spark: SparkSession, folder: str, target: str | None = None, delivery: str = "all") -> DataFrame:
    """Merge the accepted feed into the table at ``target`` by id and return the table.

    The first merge starts from ``shop_txns``, later ones from the table's current version,
    so deliveries add up. Merging one again changes nothing, whatever came in between:
    each row keeps the file and line that it came from, which decide ties. Rejected lines
    go to the quarantine beside the accepted rows and are never merged. The new version
    becomes current only when it is complete (:func:`read_merged`).
    """
    base = target or fresh_path(spark, "upserted_sales")
    feed.write_ingested(feed.classify_lines(feed_lines_in(spark, folder)), f"{base}/feed", delivery)
    arrived = as_feed_candidates(feed.read_accepted(spark, f"{base}/feed", delivery), RAW_COLUMNS)
    current = read_table(spark, f"{base}/table") or as_table_candidates(shop_txns_in(spark, folder), RAW_COLUMNS)
    write_table(merge_latest(current.unionByName(arrived), RAW_COLUMNS, KEY, VERSION), f"{base}/table")
    return read_merged(spark, base)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The current version of the table that feeds were merged into."""
    return read_table(spark, f"{target}/table").select(*RAW_COLUMNS)


def run_upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    # Several steps read the feed's rows, so they are parsed and stored once.
    feed_rows = feed.accepted_rows(_parsed_feed(spark, folder)).checkpoint()
    return upsert_change_counts(shop_txns_in(spark, folder), feed_rows)


__all__ = [
    "SOURCE_FILE",
    "SOURCE_LINE",
    "SOURCE_RANK",
    "dedupe_sales",
    "duplicate_id_report",
    "repeated_feed_files",
    "upsert_change_counts",
    "upsert_feed",
]


# --- reference SQL (DuckDB), stating what the dedupe queries return --------------

_REST_ORDER = ", ".join(
    f"{c} ASC NULLS LAST" for c in RAW_COLUMNS if c not in (KEY, VERSION)
)

DEDUPE_SALES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
                               ORDER BY loaded_at DESC NULLS LAST, {_REST_ORDER}) AS rn
  FROM shop_txns)
WHERE rn = 1
"""

DUPLICATE_ID_REPORT_SQL = """
WITH v AS (SELECT *, COUNT(*) AS n FROM shop_txns GROUP BY ALL)
SELECT transaction_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM v GROUP BY transaction_id HAVING SUM(n) >= 2
"""

DEDUPE_THEN_CLEAN_SQL = (
    f"WITH deduped AS ({DEDUPE_SALES_SQL}), clean AS ("
    + CLEAN_SALES_SQL.replace("FROM shop_txns", "FROM deduped")
    + ") SELECT * EXCLUDE (tier) FROM clean"
)

# The merge over views shop_txns and feed_rows (accepted feed rows with file_name, line_no).
UPSERT_FEED_SQL = f"""
WITH candidates AS (
  SELECT *, 0 AS src, CAST(NULL AS VARCHAR) AS src_file, CAST(NULL AS BIGINT) AS src_line FROM shop_txns
  UNION ALL
  SELECT * EXCLUDE (file_name, line_no), 1, file_name, line_no FROM feed_rows
)
SELECT * EXCLUDE (src, src_file, src_line, rn) FROM (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY transaction_id
           ORDER BY loaded_at DESC NULLS LAST, src DESC, src_file DESC NULLS LAST,
                    src_line DESC NULLS LAST, {_REST_ORDER}) AS rn
  FROM candidates)
WHERE rn = 1
"""
