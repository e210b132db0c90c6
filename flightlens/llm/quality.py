"""Rule-based quality filter: one table of thresholds, compiled into one projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.text import whole_row, words

#: Frequent function words of the corpus languages (English, French, German, Spanish).
STOP_WORDS = (
    "the of and to in a is that for it on with as at by this are was be from or "
    "le la les de des du et un une que qui en est pour dans sur par au "
    "der die das und ist von zu mit den im ein eine nicht auf sich für "
    "el los las y del se por con su al lo como es"
).split()

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: A rule: name, the measure as SQL over the counts, lowest and highest passing value (None: open).
Rule = tuple[str, str, float | None, float | None]

#: What every text must meet, whatever the filter is tuned to.
BASE_RULES: tuple[Rule, ...] = (
    ("words", "n_words", 10, None),
    ("repeated words, percent", "100 * n_repeat_words / n_words", None, 20),
)

#: Lenient limits: ordinary prose of any topic passes, markup, shouting and word lists do not.
RATIO_RULES: tuple[Rule, ...] = (
    ("mean word length", "word_chars / n_words", 1.5, 25),
    ("symbols per word", "n_symbols / n_words", None, 0.15),
    ("stop words per word, one free", "(n_stop_words + 1) / n_words", 0.02, None),
    ("capitals per character", "n_capitals / word_chars", None, 0.5),
    ("repeated lines per line", "n_dup_lines / n_lines", None, 0.5),
)


def failed(rules: tuple[Rule, ...]) -> Column:
    """True if any rule is broken; a ratio over nothing breaks none."""
    tests = []
    for _, measure, low, high in rules:
        value = F.expr(measure.replace(" / ", " / nullif(") + ", 0)" if " / " in measure else measure)
        tests += [value < low] if low is not None else []
        tests += [value > high] if high is not None else []
    return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests])


def _repeated_windows() -> tuple[Column, Column]:
    """Positions of the windows that occur twice or more, from ``windows``, in two steps.

    Sorted (hash, position) pairs put equal windows side by side; those with an
    equal neighbour are the repeated ones. Texts without any repeated window,
    which are nearly all, skip the sort.
    """
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(none)
    same = lambda x, j: F.coalesce(F.get(F.col("ordered"), j)["h"] == x["h"], F.lit(False))
    repeated = F.sort_array(
        F.transform(
            F.filter("ordered", lambda x, j: same(x, j + 1) | F.when(j > 0, same(x, j - 1)).otherwise(False)),
            lambda x: x["i"],
        )
    )
    return ordered, repeated


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as struct ``doc`` plus the counts that the rules use, over each whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_stop_words``, ``n_capitals`` (A to Z), ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words`` (words
    inside a five-word window that occurs twice or more, the first included).

    Row-local built-in functions only: no shuffle and no user functions. A NULL
    or empty text has zero everywhere. Windows are compared by 64-bit hash.
    The counts come out of ``inline``, past which Spark moves no filter: a filter
    on them would otherwise repeat all of this work per condition.
    """
    body = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    ordered, repeated = _repeated_windows()
    return (
        docs.select(whole_row(docs))
        .withColumn("words", words(body))
        .withColumn("lines", F.filter(F.split(body, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]"))))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn(
            "windows",
            F.transform(
                F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))),
                lambda h, i: F.xxhash64(h, *[F.get(F.col("hashes"), i + k) for k in range(1, WINDOW)]),
            ),
        )
        .withColumn("ordered", ordered)
        .withColumn("repeated", repeated)
        .select("doc", F.inline_outer(F.array(F.struct(*_counts(body)))))
    )


def _counts(body: Column) -> list[Column]:
    covered = F.transform(
        "repeated", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("repeated"), k + 1) - i, F.lit(WINDOW)))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_capitals": F.regexp_count(body, F.lit("[A-Z]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(covered, F.lit(0), lambda a, b: a + b),
    }
    return [count.cast("long").alias(name) for name, count in counts.items()]


def judge_quality(
    docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RATIO_RULES, base: tuple[Rule, ...] = BASE_RULES
) -> DataFrame:
    """``measure_quality`` plus ``base_failed`` and ``kept`` (no rule of either table broken)."""
    return (
        measure_quality(docs, text)
        .withColumn("base_failed", failed(base))
        .withColumn("kept", ~F.col("base_failed") & ~failed(rules))
    )


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes all rules."""
    return judge_quality(docs, text).where("kept").select("doc.*")
