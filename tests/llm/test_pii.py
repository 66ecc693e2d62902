"""Personal data compared with plain regular expressions. All names and numbers are made up for the test."""

import hashlib
import re

from reviewlake.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "Write to ann.lee@mail.example.org, or b@x.y.", "a@b.com_x@y.org and a@b@c.d and @x.y a@b", "x" * 3000 + "@y." + "z" * 3000,
    "from 10.0.0.1, 1.2.3.4.5, 999.1.2.3 and 01.002.3.255. v1.2.3", "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 12 34",
    "call +1 (724) 555-7058 or +44 20 7946 0958. +1 2 3", "é😀 +1 (724) 555-7058 é a@b.cd 😀 4111111111111111", "1" * 5000 + "." + "2" * 3000,
    "", None, "no digits at all", "1.1.1.1" + " 9.9.9.9" * 300, "+" * 2000 + "1 ", "a@b.c " * 200,
]


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return spans


def test_formats(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    rows = {r["doc_id"]: r for r in pii.find_personal_data(docs).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        expected = plain(text)
        assert rows[k]["spans"] == ",".join(expected), text
        assert rows[k]["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [rows[k][f"n_{kind}"] for kind in PATTERNS] == [sum(s.startswith(kind) for s in expected) for kind in PATTERNS]


def test_context_finds_identifiers_of_another_form(spark):
    texts = [f"Some words. Contact me via user{k}@mail{k}.example.org today" for k in range(30)]
    texts += ["Please contact me via jo9(at)mail.example today", "The contact was 9th in line today", "in room 12 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(docs).collect()}
    assert spans[30] == f"email:{texts[30].index('jo9')}:{texts[30].index(' today')}"
    assert spans[31] == spans[32] == ""


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "to a@b.cd, +1 (724) 555-7058!", 1, 2), (2, None, 1, 2), (2, "clean", None, 2), (None, "4111 1111 1111 1111", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long, `odd.name` long")
    masked = pii.without_personal_data(docs)
    assert masked.columns == docs.columns
    expected = [(1, "to <EMAIL>, <PHONE>!", 1, 2), (2, None, 1, 2), (2, "clean", None, 2), (None, "<CARD>", 1, 2)]
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(expected, key=str)
    assert pii.find_personal_data(docs.limit(0)).count() == 0
