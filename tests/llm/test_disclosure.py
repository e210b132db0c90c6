"""Personal data and words that give it away. All names, numbers and addresses are made up for the test."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from flightlens.llm.disclosure import find_disclosures, find_personal_data, sanitise, span_list

TEXTS = [
    "a@b.com_x@y.org, ÄÖ z+1.%@host-1.example.co.uk. a@b @c.d a@@b.c",
    "1.2.3.4.5.6.7.8 999.1.1.1 255.0255.000.1 1.2.3 12.34.56.78.9",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 22 3782 822463 10005",
    "+1 (743) 555-3824 é +12 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 +49.30.1234567.",
    "+4111 1111 1111 1111 ü\n1.1.1.1@host.example",
    "漢字 🙂 me@example.com 🙂 1.1.1.1",
    "",
    None,
    "a.b" * 30000 + "@ " + "7" * 30000 + " ok@example.org",
]


def expected_spans(text):
    text = text or ""
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    spans = []
    for no, (kind, pattern) in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, m[0].split("."))) < 256)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((m.start(), no, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s[2] for s in sorted(spans))


def test_spans_match_regular_expressions(spark):
    texts = [t if t is None or len(t) < 1000 else t.replace("a.b" * 30000, "a.b" * 300) for t in TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "found int, text string")
    got = {r[0]: r[1] for r in find_personal_data(docs).select("doc.found", span_list(F.col("found"))).collect()}
    assert got == {i: expected_spans(t) for i, t in enumerate(texts)}
    assert find_personal_data(spark.createDataFrame([(TEXTS[-1],)], "text string")).first().found[0].value == "ok@example.org"


def test_words_that_give_an_address_away_are_hidden(spark):
    rows = [(i, f"please write to Zorblatt in room 4711 at zb@example.com or call {i}") for i in range(4)]
    rows += [(10 + i, f"please write in to room {i}111 at once or call {i % 10}") for i in range(40)]
    rows += [(90, "Zorblatt is named here alone"), (91, None), (92, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[0] == "please write to  in room 0000 at [EMAIL] or call 0"
    assert all(clean[i] == t for i, t in rows if i >= 10 and t is not None)
    spans = {r.doc_id: r.s for r in find_disclosures(docs).select("doc.doc_id", span_list(F.col("revealing")).alias("s")).collect()}
    assert spans[1] == "removed:16:24,generalised:33:37" and spans[90] == spans[91] == spans[92] == ""


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x a@b.de")] * 2 + [(None, "x a@b.de")], "doc_id int, text string")
    assert [r.text for r in sanitise(docs).collect()] == ["x [EMAIL]"] * 3
    assert sanitise(docs.limit(0)).count() == 0
