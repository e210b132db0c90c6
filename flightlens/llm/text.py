"""Shared text conventions: ASCII white space, ASCII case, and row identity.

Words are runs of characters other than space and the controls tab to carriage
return. ``bytes.split()`` and ``bytes.lower()`` follow exactly these rules on
UTF-8, so Python tasks and Spark expressions agree on what a word is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only, whatever the language."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of ``text`` in order, as an array."""
    return F.array_remove(F.split(text, WHITE_RUN), "")


def whole_row(df: DataFrame, name: str = "doc") -> Column:
    """All columns of ``df`` in one struct, so that working columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name)
