"""Reading the text flags of flight extracts.

Extracts spell the Cancelled and Diverted flags in many ways: ``True``,
``false``, ``1.00``, ``0``, `` TRUE``, empty, ``N/A``. A flag is true when its
text, trimmed of white space and compared without case, is ``true`` or a number
equal to 1; false for ``false`` or a number equal to 0. Everything stays a JVM
expression, so the reading runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of flag text: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

def trim_space(c: Column | str) -> Column:
    """Text with white space removed from both ends (NULL stays NULL)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))

#: A decimal number as data files write it; Spark's cast alone also takes Java forms such as 1d and 0x1p0.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number(text: Column) -> Column:
    """The text as a double, or NULL unless it is a plain decimal number."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def _word_or_number(c: Column | str, word: str, value: float) -> Column:
    """Trimmed text equals ``word`` (any case) or reads as ``value``.

    The spellings ``true`` and ``false`` are settled without the numeric cast,
    which is the costly part for non-numeric text; only other text is parsed.
    """
    t = trim_space(c)
    low = F.lower(t)
    return F.coalesce(
        F.when(low.isin("true", "false"), low == F.lit(word)).otherwise(number(t) == F.lit(value)),
        F.lit(False),
    )


def flag_is_true(c: Column | str) -> Column:
    """Non-NULL boolean: the flag reads as true."""
    return _word_or_number(c, "true", 1.0)


def flag_is_false(c: Column | str) -> Column:
    """Non-NULL boolean: the flag reads as false."""
    return _word_or_number(c, "false", 0.0)


def flag_reading(c: Column | str) -> Column:
    """'true', 'false', 'null' (NULL or blank) or 'invalid'."""
    t = trim_space(c)
    return (
        F.when(flag_is_true(c), F.lit("true"))
        .when(flag_is_false(c), F.lit("false"))
        .when(t.isNull() | (t == F.lit("")), F.lit("null"))
        .otherwise(F.lit("invalid"))
    )

def flag_boolean(c: Column | str) -> Column:
    """The flag as a nullable boolean: true, false, or NULL when blank or unreadable."""
    return F.when(flag_is_true(c), F.lit(True)).when(flag_is_false(c), F.lit(False))
