"""Parse delivered CSV export lines into typed transaction rows.

Each physical line is classified as

* ``skipped``  – empty, or the header line;
* ``accepted`` – exactly 11 well-formed fields that pass validation;
* ``rejected`` – anything else, with the first failing check as its reason:
  ``field_count``, ``missing_id``, ``bad_number``, ``bad_date``, ``bad_flag``.

Parsing uses Spark's regular expressions and built-ins only, so lines never leave
the JVM; every line is handled independently, so the work spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidysales.sources.batches import read_if_exists
from tidysales.sources.schemas import FEED_HEADER, FEED_ROWS, RAW_COLUMNS

# One CSV field: double-quoted with inner quotes doubled, or plain without quotes.
# The possessive quantifiers (++ and *+) match without recursion, so no field is too long.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# A whole well-formed line: fields separated by commas.
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_NUMBER = r"^-?[0-9]++(\.[0-9]++)?\z"
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"
_FLAGS = ("true", "false", "1", "0")

# Field order of an export line: the transaction columns without loaded_at.
FEED_FIELDS = RAW_COLUMNS[:11]
_NUMERIC_FIELDS = ("price_per_unit", "quantity", "total_spent")


def _unquote(field: Column) -> Column:
    """Strip the outer quotes of a quoted field and undouble its inner quotes."""
    quoted = field.startswith('"')
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _date_part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, _DATE, group)


def _parse_timestamp(text: Column) -> Column:
    """A real calendar time in ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``, else NULL."""
    has_time = _date_part(text, 4) != ""
    hour = F.when(has_time, _date_part(text, 4)).otherwise("0").try_cast("int")
    minute = F.when(has_time, _date_part(text, 5)).otherwise("0").try_cast("int")
    second = F.when(has_time, _date_part(text, 6)).otherwise("0").try_cast("int")
    ts = F.try_make_timestamp_ntz(
        _date_part(text, 1).try_cast("int"),
        _date_part(text, 2).try_cast("int"),
        _date_part(text, 3).try_cast("int"),
        hour,
        minute,
        second.cast("decimal(8,6)"),
    )
    # make_timestamp reads second 60 as the next minute; a real time stops at 59.
    return F.when(text.rlike(_DATE) & (second < 60), ts)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status``, ``reason`` and the parsed transaction columns.

    Output columns: file_name, line_no, received_at, line, status, reason, then the
    11 typed fields and ``loaded_at`` (the file's ``received_at``).

    The work is staged so that each costly expression (the split, the unquoting,
    the date parse) is computed once per line and later steps read its result.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    stage1 = lines.select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        text.alias("_text"),
    )
    skipped = (F.col("_text") == "") | (F.col("_text") == F.lit(FEED_HEADER))
    # With a comma in front, every field of a well-formed line is a comma and its text.
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(f",({_FIELD})"), F.lit(1))
    shaped = F.col("_text").rlike(_WELL_FORMED)
    stage2 = stage1.select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        skipped.alias("_skipped"),
        F.when(~skipped & shaped, F.transform(raw_fields, _unquote)).alias("_fields"),
    ).withColumn("_fields", F.when(F.size("_fields") == len(FEED_FIELDS), F.col("_fields")))

    def f(name: str) -> Column:
        return F.get(F.col("_fields"), FEED_FIELDS.index(name))

    number_ok = None
    for name in _NUMERIC_FIELDS:
        ok = (f(name) == "") | f(name).rlike(_NUMBER)
        number_ok = ok if number_ok is None else number_ok & ok
    flag = F.lower(f("discount_applied"))
    stage3 = stage2.select("*", _parse_timestamp(f("transaction_date")).alias("_ts"))
    reason = (
        F.when(F.col("_skipped"), F.lit(None))
        .when(F.col("_fields").isNull(), "field_count")
        .when(f("transaction_id") == "", "missing_id")
        .when(~number_ok, "bad_number")
        .when(F.col("_ts").isNull(), "bad_date")
        .when(~((f("discount_applied") == "") | flag.isin(*_FLAGS)), "bad_flag")
    )
    status = F.when(F.col("_skipped"), "skipped").when(reason.isNull(), "accepted").otherwise("rejected")

    def text_or_null(name: str) -> Column:
        return F.when(f(name) != "", f(name))

    typed = [text_or_null(n).alias(n) for n in ("transaction_id", "customer_id", "category", "item")]
    typed += [f(n).try_cast("double").alias(n) for n in _NUMERIC_FIELDS]
    typed += [text_or_null(n).alias(n) for n in ("payment_method", "location")]
    typed += [
        F.col("_ts").alias("transaction_date"),
        F.when(flag.isin("true", "1"), True).when(flag.isin("false", "0"), False).alias("discount_applied"),
        F.col("received_at").alias("loaded_at"),
    ]
    stage4 = stage3.select("*", reason.alias("reason")).select("*", status.alias("status"))
    out = [F.col(c) for c in ("file_name", "line_no", "received_at", "line", "status", "reason")] + typed
    # The result leaves through a one-element generator. A filter on status or
    # reason cannot be pushed below a generator, so callers that keep only accepted
    # or rejected lines still parse each line once, instead of having the whole
    # parse inlined into their filter.
    return stage4.select(F.inline(F.array(F.struct(*out))))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed transaction rows plus file_name and line_no."""
    return classified.where(F.col("status") == "accepted").select(
        *RAW_COLUMNS, "file_name", "line_no"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: rejected lines exactly as stored, with the first failing check."""
    return classified.where(F.col("status") == "rejected").select(
        "file_name", "line_no", "line", "reason"
    )


def file_summary(classified: DataFrame) -> DataFrame:
    """Per delivered file: lines, and how many were skipped, accepted and rejected."""
    return classified.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )


def write_ingested(classified: DataFrame, target: str, delivery: str = "all") -> None:
    """Add accepted rows and rejected lines to ``target`` in one pass, partitioned by delivery and ``status``.

    Ingesting the same delivery again replaces all of its rows; other deliveries stay.

    Accepted rows keep their typed columns and rejected lines their text and reason;
    the other columns are left NULL. Skipped lines are not stored.
    """
    accepted = F.col("status") == "accepted"
    kept = classified.where(F.col("status") != "skipped").select(
        *[F.when(accepted, F.col(c)).alias(c) for c in RAW_COLUMNS],
        "file_name",
        "line_no",
        F.when(~accepted, F.col("line")).alias("line"),
        "reason",
        "status",
        F.lit(delivery).alias("delivery"),
    )
    # A row without a file stands in each part, so that a part that has no rows any more is replaced, too.
    marks = kept.sparkSession.range(1).select(F.explode(F.array(F.lit("accepted"), F.lit("rejected"))).alias("status"), F.lit(delivery).alias("delivery"))
    kept.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery", "status").parquet(target)


def read_accepted(spark, target: str, delivery: str | None = None) -> DataFrame:
    """Accepted rows written by :func:`write_ingested`, of one delivery or of all (empty when no line was accepted)."""
    return _read_ingested(spark, target, "accepted", FEED_ROWS, delivery)


QUARANTINE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)


def read_quarantine(spark, target: str) -> DataFrame:
    """Rejected lines written by :func:`write_ingested` (empty when none was rejected)."""
    return _read_ingested(spark, target, "rejected", QUARANTINE)


def _read_ingested(spark, target: str, status: str, schema: StructType, delivery: str | None = None) -> DataFrame:
    """Stored rows of one status."""
    stored = StructType([*schema.fields, StructField("delivery", StringType()), StructField("status", StringType())])
    rows = read_if_exists(spark, target, stored)
    if rows is None:
        return spark.createDataFrame([], schema)
    wanted = F.col("status") == status if delivery is None else (F.col("status") == status) & (F.col("delivery") == delivery)
    return rows.where(wanted & F.col("file_name").isNotNull()).select(schema.names)
