"""Text formats of the report sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def python_float_text(c: Column | str) -> Column:
    """A double as the shortest round-trip decimal, laid out the way Python prints floats.

    Examples: ``301.0``, ``0.0001``, ``1e-05``, ``10000000.0``, ``1e+16``,
    ``nan``, ``inf``. Spark prints doubles through Java, which uses ``1.0E7``
    style outside [1e-3, 1e7); this rebuilds Python's layout from Java's digits
    and exponent, all as JVM expressions.
    """
    x = F.col(c) if isinstance(c, str) else c
    s = x.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.regexp_replace(s, "^-", "")
    mant = F.split_part(body, F.lit("E"), F.lit(1))
    exp = F.split_part(body, F.lit("E"), F.lit(2)).try_cast("int")
    stripped = F.regexp_replace(
        F.concat(F.split_part(mant, F.lit("."), F.lit(1)), F.split_part(mant, F.lit("."), F.lit(2))), "0+$", ""
    )
    digits = F.when(stripped == F.lit(""), F.lit("0")).otherwise(stripped)
    nd = F.length(digits)
    one = F.lit(1)
    fixed_pos = F.when(nd <= exp + one, F.concat(F.rpad(digits, exp + one, F.lit("0")), F.lit(".0"))).otherwise(
        F.concat(F.substr(digits, one, exp + one), F.lit("."), F.substr(digits, exp + F.lit(2), nd))
    )
    fixed_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - one), digits)
    sci = F.concat(
        F.substr(digits, one, one),
        F.when(nd > one, F.concat(F.lit("."), F.substr(digits, F.lit(2), nd))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string"))).otherwise(F.abs(exp).cast("string")),
    )
    rebuilt = (
        F.when((exp >= 0) & (exp < 16), fixed_pos).when((exp < 0) & (exp >= -4), fixed_neg).otherwise(sci)
    )
    rebuilt = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), rebuilt)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(~F.contains(s, F.lit("E")), s)
        .otherwise(rebuilt)
    )
