"""Find personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Each kind has a pattern, a check of the matched text (such as Luhn for cards and mod-97
for bank accounts), a starting score and context words. A context word close by raises
the score; a span counts from ``THRESHOLD`` on. The strong kinds start above it, so
context only raises their confidence; weak ones need a word nearby to count at all.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.words import count_ascii, slices

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """The check digit of payment cards."""
    doubled = [int(d) for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """The check digits of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each ``@`` so that a long run without one costs nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        name = len(before) - len(before.rstrip(_EMAIL_NAME))
        found = _EMAIL_HOST.match(text, at + 1) if name else None
        if found:
            yield at - name, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


_EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    search = re.compile(pattern).finditer
    return lambda text: (m.span() for m in search(text))


class Kind(NamedTuple):
    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str


#: Context words are in English, French, Spanish and German.
KINDS = (
    Kind("email", _emails, lambda s: True, 0.7, "mail|contact|contacto|courriel|correo|kontakt"),
    # A match that starts inside a run of digits would fail where the whole run fails.
    Kind("ip", _matches(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"), lambda s: all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in s.split(".")), 0.6, "ip|address|host|server|login|adresse|servidor"),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9]){13,}"), lambda s: len(d := _digits(s)) <= 19 and luhn(d), 0.6, "card|visa|mastercard|credit|carte|tarjeta|karte"),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 10 <= len(_digits(s)) <= 15, 0.6, "phone|tel|call|mobile|fax|téléphone|teléfono|telefon"),
    Kind("iban", _matches(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), lambda s: 15 <= len(c := s.replace(" ", "")) <= 34 and mod_97(c), 0.6, "iban|account|bank|compte|cuenta|konto"),
    Kind("ssn", _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000", 0.3, "ssn|social security"),
)
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def find_spans(text: str, kinds: Sequence[Kind] = KINDS) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each span in one text, by start, then in the order of ``kinds``."""
    found = []
    for rank, kind in enumerate(kinds):
        for start, end in kind.propose(text):
            if kind.confirm(text[start:end]):
                near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
                told = re.search(rf"\b(?:{kind.context})", near, re.IGNORECASE)
                score = kind.score + CONTEXT_GAIN * bool(told)
                if score >= THRESHOLD:
                    found.append((start, rank, end, score))
    return [(kinds[rank].name, start, end, score) for start, rank, end, score in sorted(found)]


def _each(texts: pa.Array, kinds: Sequence[Kind]) -> Iterator[tuple[str | None, list]]:
    """Every text with its spans; only texts with a digit or an ``@`` are searched."""
    for low, high in slices(texts):
        part = texts[low:high]
        worth = count_ascii(pc.fill_null(part, ""), "0123456789@") > 0
        for text, some in zip(part.to_pylist(), worth):
            yield text, find_spans(text, kinds) if some else []


def spans(text: Column, kinds: Sequence[Kind] = KINDS) -> Column:
    """An array of (kind, start, end, score); positions count code points, ends are exclusive."""

    def search(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in own] for _, own in _each(texts, kinds)]
        return pa.array(found, pa.list_(_SPAN))

    return F.arrow_udf(search, "array<struct<kind:string,start:bigint,end:bigint,score:double>>")(text.cast("string"))


def masked(text: Column, kinds: Sequence[Kind] = KINDS) -> Column:
    """The text with each span replaced by its kind, such as ``<EMAIL>``; overlapping spans become one."""

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([text if not own else _masked(text, own) for text, own in _each(texts, kinds)], pa.string())

    return F.arrow_udf(mask, "string")(text.cast("string"))


def _masked(text: str, found: list[tuple[str, int, int, float]]) -> str:
    parts, done = [], 0
    for kind, start, end, _ in found:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``.

    A null or empty text has no spans. Repeated rows and null ids are searched like any
    other, further columns are ignored, and an empty table gives no rows.
    """
    return docs.select(F.col(id_col).alias("doc_id"), spans(F.col(text_col), kinds).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with personal data masked in the text, and ``length_col``, where there is one, counted anew."""
    out = docs.withColumn(text_col, masked(docs[text_col]))
    if length_col in docs.columns:
        out = out.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return out


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the four main kinds."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    main = ("email", "ip", "card", "phone")
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in main]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*main)).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
