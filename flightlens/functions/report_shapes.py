"""JSON shapes of the two report documents, checked with Spark's VARIANT type.

The pair report (folder ``problem1``) is an object keyed ``"1"``..``"k"``
(k at most 10), each value an object with string ``flight_1``, string
``flight_2`` and integer ``common_origin``. The summary report (folder
``problem2``) is a list of exactly five one-key objects ``q1``..``q5``, in that
order, holding strings.

Parsing keeps JSON types, so ``"common_origin": "x"`` is told apart from a
number, and escapes such as ``\\u00ed`` decode to the same text as a raw ``í``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_REPORT = "problem1"
SUMMARY_REPORT = "problem2"
REPORTS = (PAIR_REPORT, SUMMARY_REPORT)
MAX_PAIR_ENTRIES = 10
INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_document(content: Column) -> Column:
    """The document as a VARIANT, or NULL unless the text is exactly one JSON value.

    Spark's parser stops after the first complete value, so the text is parsed
    inside brackets: a second value or trailing text makes that fail or yield
    more than one element, and the one element is the document. Trailing text
    that itself closes the bracket is caught by parsing it inside braces too.
    """
    wrapped = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), content, F.lit("]"))), "$", "array<variant>")
    braced = F.try_parse_json(F.concat(F.lit('{"d":'), content, F.lit("}")))
    return F.when((F.size(wrapped) == 1) & braced.isNotNull(), F.get(wrapped, F.lit(0)))


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_integral(type_name: Column) -> Column:
    return type_name.isin(*INTEGRAL_TYPES) | type_name.rlike(r"^DECIMAL\([0-9]+,0\)$")


def as_object(doc: Column) -> Column:
    return F.try_variant_get(doc, "$", "map<string,variant>")


def as_list(doc: Column) -> Column:
    return F.try_variant_get(doc, "$", "array<variant>")


def top_level_entries(doc: Column) -> Column:
    """Keys of an object or elements of a list; NULL for scalars and unparsed text."""
    obj, arr = as_object(doc), as_list(doc)
    return F.coalesce(F.when(obj.isNotNull(), F.size(obj)), F.when(arr.isNotNull(), F.size(arr))).cast("int")


def pair_report_ok(doc: Column) -> Column:
    """True when the document has the pair report's shape."""
    m = as_object(doc)
    k = F.size(m)
    expected_keys = F.transform(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), lambda i: i.cast("string"))
    keys_ok = (k == 0) | (F.size(F.array_except(F.map_keys(m), expected_keys)) == 0)
    entry_ok = F.forall(
        F.map_values(m),
        lambda x: F.coalesce(
            F.startswith(F.schema_of_variant(x), F.lit("OBJECT<"))
            & (_type_of(x, "$.flight_1") == F.lit("STRING"))
            & (_type_of(x, "$.flight_2") == F.lit("STRING"))
            & _is_integral(_type_of(x, "$.common_origin"))
            & F.try_variant_get(x, "$.common_origin", "bigint").isNotNull(),
            F.lit(False),
        ),
    )
    return F.coalesce(m.isNotNull() & (k <= MAX_PAIR_ENTRIES) & keys_ok & entry_ok, F.lit(False))


def summary_report_ok(doc: Column) -> Column:
    """True when the document has the summary report's shape."""
    arr = as_list(doc)
    checks = []
    for i in range(5):
        entry = as_object(F.get(arr, F.lit(i)))
        checks.append(
            (F.size(entry) == 1)
            & (F.get(F.map_keys(entry), F.lit(0)) == F.lit(f"q{i + 1}"))
            & (F.schema_of_variant(F.get(F.map_values(entry), F.lit(0))) == F.lit("STRING"))
        )
    ok = arr.isNotNull() & (F.size(arr) == 5)
    for c in checks:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


def shape_ok(report: Column, doc: Column) -> Column:
    return (
        F.when(report == F.lit(PAIR_REPORT), pair_report_ok(doc))
        .when(report == F.lit(SUMMARY_REPORT), summary_report_ok(doc))
        .otherwise(F.lit(False))
    )
