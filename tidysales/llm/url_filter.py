"""Allow or block pages by URL: prefix rules first, then a list of blocked URLs.

A blocked Bloom filter of the listed URLs clears most pages without a shuffle. Only
possible hits are joined with the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysales.llm.bloom import build_filter, with_possible

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that name where a visit came from, not what the page is.
TRACKING = "utm_[^=&]*|ref|fbclid|gclid|sessionid"


class UrlRule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page; null where there is no ``://``.

    Scheme, default port, user info, fragment, tracking parameters and a closing slash are
    dropped; the other parameters are sorted.
    """
    name = F.regexp_replace(F.regexp_replace(host(url), r"^[^@]*@", ""), r":(80|443)?$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(rf"^({TRACKING})(=|$)")))
    asked = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(F.instr(url, "://") > 0, F.concat(name, F.regexp_replace(path(url), r"/+$", ""), asked))


def matching_rule(host_: Column, path_: Column, rules: Sequence[UrlRule], value: str) -> Column:
    """The longest fitting rule's text (``value="rule"``) or verdict (``value="verdict"``); null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host_ == rule.host) | host_.endswith("." + rule.host)) & path_.startswith(rule.path)
        found = F.when(fits, F.lit(rule.host + rule.path if value == "rule" else rule.verdict)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``listed`` has the blocked URLs in a column ``url``, in any spelling and order. A page
    that no rule fits is blocked if its canonical URL is listed, else allowed. Null URLs
    and those without ``://`` have an empty host and path and are allowed. Repeated rows
    and null ids are judged like any other, further columns are ignored, and an empty
    table or list is fine.
    """
    blocked = listed.select(canonical(F.col("url")).alias("listed_url")).dropna().distinct()
    built = build_filter(blocked.select(F.xxhash64("listed_url").alias("key")), "key")
    parsed = pages.select(F.col(id_col).alias("page_id"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"), canonical(F.col(url_col)).alias("listed_url"))
    ruled = parsed.withColumns({kind: matching_rule(F.col("host"), F.col("path"), rules, kind) for kind in ("rule", "verdict")})
    tested = with_possible(ruled, F.when(F.col("rule").isNull(), F.xxhash64("listed_url")), built, "possible")
    cleared = tested.filter(~F.col("possible")).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    exact = tested.filter("possible").join(blocked.withColumn("found", F.lit(True)), "listed_url", "left")
    exact = exact.withColumn("verdict", F.when(F.col("found"), "block").otherwise("allow"))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return cleared.select(columns).union(exact.select(columns))
