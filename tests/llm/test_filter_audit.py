"""The filter audit against the filters run one after the other in every order."""

import re
from collections import Counter
from itertools import permutations

from flightlens.llm.byte_scan import COUNTS, count_texts
from flightlens.llm.filter_audit import audit_filters

WORD = r"[^\x20\x09-\x0D]+"
# Made up for the test.
PROSE = " ".join(f"w{i}" for i in range(120))
DOCS = [
    (1, "en", PROSE),
    (2, "en", PROSE),
    (2, "en", PROSE),
    (3, "de", PROSE),
    (4, "en", "the " * 200),
    (5, "en", "ÀB CD ef\t#\n" * 40),
    (6, "de", PROSE.upper() + " 5% Ärger 漢字 🙂"),
    (7, None, None),
    (8, "", ""),
    (9, "en", "  \n"),
    (None, "en", PROSE),
    (10, "en", "a A a aa Aa aa " * 9000 + "end"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (3, 0, 1), (4, None, 1), (6, 1, 1), (7, 1, 0)]


def checks(text):
    words = re.findall(WORD, text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def test_counts_match_regular_expressions(spark):
    texts = [t for _, _, t in DOCS]
    rows = count_texts(spark.createDataFrame(list(enumerate(texts)), "n_words_of int, text string").repartition(2)).collect()
    got = {r[0]: tuple(r[1:]) for r in rows}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(WORD, text)
        assert got[i] == (
            len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)),
        ), (i, COUNTS)


def test_audit_matches_filters_run_in_every_order(spark):
    docs = spark.createDataFrame([(*d, 1) for d in DOCS], "doc_id long, lang string, text string, part int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    rows = []
    for doc_id, lang, text in DOCS:
        fails = checks(text or "")
        fails["E"] = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, _, t in DOCS)
        rows.append((doc_id, lang or "", fails))
    expected, shapley = {}, Counter()
    for part in {lang for _, lang, _ in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[1] == part]
            everything = left
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if r[2][letter]]
                left = [r for r in left if not r[2][letter]]
                shapley[part, letter] += len(gone)
                failing = [r for r in everything if r[2][letter]]
                expected[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(r[2].values()) == 1 for r in failing),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone),
                )
    got = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in audit_filters(docs, labels).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0
