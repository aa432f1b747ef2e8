"""Write web pages as WARC archives that store each payload once, and read such archives.

Of pages with the same payload, one record holds it and the others are revisit records
that refer to it. Which is which is settled on headers alone, shuffled by payload digest;
payloads move only where a page may be a revisit, which a small Bloom filter tells.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.bloom import build_filter, with_possible
from tidysales.workspace import fresh_path

END = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: four digits for every five of its hexadecimal ones."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The rows of ``headers`` (page_id, url, digest, bytes) that revisit another, with its id in ``refers_to``."""
    shared = headers.filter(F.col("bytes") >= min_bytes)
    originals = shared.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("times"))
    return shared.join(originals.filter("times > 1"), ["digest", "bytes"]).filter("page_id < refers_to").drop("times")


def _record(archive: str, kind: str, written: str, fields: list[tuple[str, Column]], block: Column) -> Column:
    # The first two lines differ for every archive, so no payload can hold them.
    top = END.join([_opening(archive) + f"WARC-Type: {kind}", f"WARC-Date: {written}", ""])
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in fields]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block), F.lit(END + END))
    return F.concat(F.lit(top), *lines, size, block).alias("value")


def _opening(archive: str) -> str:
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{archive}>{END}"


def _page(name: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, target: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = 0) -> str:
    """Write one record per row of ``pages`` below ``target`` and return the archive's id, which reading needs.

    Of pages whose payloads are equal and at least ``min_bytes`` long, the one with the
    largest id holds the payload; smaller payloads are all stored. A null payload is
    empty. Rows without an id are stored in full, as are rows that repeat the largest id.
    Further columns are ignored, and an empty table gives an empty archive.
    """
    archive, written = str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(
        F.col(id_col).alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
    ).withColumns({"digest": payload_digest(F.col("payload")), "bytes": F.octet_length("payload")})
    revisits = resolve_revisits(source.drop("payload"), min_bytes).checkpoint()
    key = F.xxhash64("page_id", "digest")
    tested = with_possible(source, key, build_filter(revisits.select(key.alias("key")), "key"), "possible")
    exact = tested.filter("possible").join(revisits.select("page_id", "digest").distinct(), ["page_id", "digest"], "left_anti")
    stored = tested.filter(~F.col("possible")).select("page_id", "url", "digest", "payload").union(exact.select("page_id", "url", "digest", "payload"))

    same = [("WARC-Record-ID", _page("page_id")), ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))]
    full = [*same, ("Content-Type", F.lit("application/http; msgtype=response"))]
    referring = [*same, ("WARC-Profile", F.lit(REVISIT_PROFILE)), ("WARC-Refers-To", _page("refers_to"))]
    records = stored.select(_record(archive, "response", written, full, F.concat(F.lit(HTTP_HEADER), "payload")))
    records = records.union(revisits.select(_record(archive, "revisit", written, referring, F.lit(""))))
    records.write.option("lineSep", END + END).text(target)
    return archive


def read_archives(spark: SparkSession, target: str, archive: str, id_type: str = "bigint") -> DataFrame:
    """Every record: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload`` (null for revisits)."""
    lines = spark.read.option("lineSep", _opening(archive)).text(target).filter("value <> ''")
    header = F.substring_index("value", END + END, 1)
    field = lambda name, pattern=r"([^\r\n]*)": F.regexp_extract(header, rf"(?m)^{name}: {pattern}", 1)
    number = lambda name: F.expr(f"nullif({name}, '')").cast(id_type)
    start = F.octet_length(header) + len(END + END) + len(HTTP_HEADER) + 1
    size = field("Content-Length").cast("int") - len(HTTP_HEADER)
    kind = field("WARC-Type")
    payload = F.when(kind == "response", F.substring(F.col("value").cast("binary"), start, size))
    found = lines.select(
        field("WARC-Record-ID", "<urn:page:([^>]*)>").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        kind.alias("record_type"),
        field("WARC-Refers-To", "<urn:page:([^>]*)>").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]*)").alias("payload_digest"),
        payload.alias("payload"),
    )
    return found.withColumns({"page_id": number("page_id"), "refers_to": number("refers_to")})


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and give each record's payload size and digest.

    Sizes and digests of stored payloads are taken from the payloads as read; those of
    revisits come from the record with the same digest.
    """
    target = fresh_path(spark, "warc")
    archive = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    read = read_archives(spark, target, archive)
    stored = F.col("record_type") == "response"
    records = read.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(stored, payload_digest(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    ).checkpoint()
    sizes = records.filter(stored).groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = records.filter(~stored).drop("payload_bytes").join(sizes, "payload_digest")
    return records.filter(stored).union(revisits.select(records.columns))
