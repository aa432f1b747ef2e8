"""Personal data of the four main kinds against plain patterns. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tidysales.llm.personal_data import run_personal_data


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda s: 14 <= len(_digits(s)) <= 19 and _luhn(_digits(s))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(_digits(s)) <= 15),
}


def expected(text: str | None) -> tuple:
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, holds)) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text or "") if holds(m[0])]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
    return (*(sum(f[3] == kind for f in found) for kind in PLAIN), hashlib.sha256(listed.encode()).hexdigest())


def test_main_kinds_match_plain_patterns(spark, tmp_path):
    draw = random.Random(3)
    parts = ["4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.7", "a.b@c-d.org", "é", " ", ".", "-", "@", "+", "0", "1", "25", "256", "x"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(3000)]
    texts += [None, "", "0" * 5000 + "1.1.1.1", "1." * 2000, "9" * 5000, "call 0.0.0." + "0" * 5000, "0" * 4999 + "256.1.1.1"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in run_personal_data(spark, str(tmp_path)).collect()}
    assert found == {k: expected(text) for k, text in enumerate(texts)}
