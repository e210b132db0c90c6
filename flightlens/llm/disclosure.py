"""Personal data in texts, and the words around it that give it away.

Addresses and numbers are found by pattern. Masking them is not enough if a word
beside them occurs hardly anywhere else: whoever knows the word knows whom the
text is about. How much a word tells is measured over the whole corpus, and words
that tell too much are generalised or removed as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.text import whole_row
from flightlens.session import checkpoint_root

#: Kinds of personal data and how they look. Look-behinds and possessive quantifiers (``++``) change no match; they
#: keep very long runs of such characters from being tried again from every place in them. Card numbers shorter than 14
#: digits would be dropped anyway.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text holds nothing of the kind.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

TERM = r"[\p{L}\p{N}]+"
#: Words up to this many characters from personal data are looked at.
NEAR = 60
#: A word gives an entity away if it tells this share of the information that naming the entity would.
DISCLOSURE = 0.9
#: Word and entity must stand together in this many documents; fewer show no connection.
MIN_DOCS = 3

SPANS = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: str, needed: str | None = None) -> Column:
    """All matches of ``pattern`` in order: ``start``, ``end`` (exclusive), both in code points, and ``value``.

    Texts without the character ``needed`` are not searched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches tells where they are; after the last match, one more piece follows.
    pieces = F.slice(
        F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))),
        F.lit(1),
        F.size(found),
    )

    def add(spans: Column, piece: Column) -> Column:
        start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)) + piece["gap"]
        span = F.struct(start.alias("start"), (start + F.length(piece["value"])).alias("end"), piece["value"].alias("value"))
        return F.concat(spans, F.array(span))

    none = F.array().cast(SPANS)
    searched = F.regexp_like(text, F.lit(pattern))
    return F.when(F.contains(text, F.lit(needed)) & searched if needed else searched, F.aggregate(pieces, none, add)).otherwise(none)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.regexp_like(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as struct ``doc``, its text as ``body`` and ``found``, its addresses and numbers.

    Each entry of ``found`` has ``start``, ``no`` (place of its kind in ``PATTERNS``), ``kind``, ``end`` and
    ``value``, ordered by start, then kind. Matches of one kind do not overlap; those that are no valid number of
    their kind are dropped. A NULL text is empty.
    """

    def kept(no: int, kind: str, pattern: str) -> Column:
        matches = F.filter(located(F.col("body"), pattern, NEEDED.get(kind)), lambda m: _valid(kind, m["value"]))
        named = lambda m: F.struct(m["start"], F.lit(no).alias("no"), F.lit(kind).alias("kind"), m["end"], m["value"])
        return F.transform(matches, named)

    kinds = [kept(no, *kind) for no, kind in enumerate(PATTERNS.items())]
    # Past inline, Spark repeats no search for a column that is used twice.
    row = F.struct("doc", "body", F.sort_array(F.concat(*kinds)).alias("found"))
    return docs.select(whole_row(docs), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body")).select(F.inline(F.array(row)))


def _general(words: Column) -> Column:
    """The general form of a word or text: numbers keep their length only."""
    return F.translate(words, "123456789", "0" * 9)


def _near_words(found: DataFrame) -> DataFrame:
    """Words near personal data: ``text_key``, ``entity``, ``start`` and ``end`` in the text, and ``word`` in lower case.

    An entity without any word near it has one row with NULL there.
    """
    span, i = F.col("span"), F.col("i")
    before = F.greatest(F.col("span.start") - NEAR, F.coalesce(F.get("found", i - 1)["end"], F.lit(0)))
    after = F.least(F.col("span.end") + NEAR, F.coalesce(F.get("found", i + 1)["start"], F.length("body")))
    stretch = lambda a, b, cut: F.struct(
        a.alias("at"), F.substring("body", a + 1, F.greatest(b - a, F.lit(0))).alias("part"), cut.alias("cut")
    )
    sides = F.array(
        stretch(F.least(before, F.col("span.start")), F.col("span.start"), F.when(before > 0, F.lit("start")).otherwise(F.lit(""))),
        stretch(F.col("span.end"), after, F.when(after < F.length("body"), F.lit("end")).otherwise(F.lit(""))),
    )
    # A word at the outer edge of a stretch may be the rest of a longer one.
    whole = lambda side, m: ((side["cut"] != "start") | (m["start"] > 0)) & ((side["cut"] != "end") | (m["end"] < F.length(side["part"])))
    near = F.flatten(
        F.transform(
            sides,
            lambda side: F.transform(
                F.filter(located(side["part"], TERM), lambda m: whole(side, m)),
                lambda m: F.struct(
                    (side["at"] + m["start"]).alias("start"), (side["at"] + m["end"]).alias("end"), F.lower(m["value"]).alias("word")
                ),
            ),
        )
    )
    value = F.when(F.col("span.kind").isin("card", "phone"), F.regexp_replace("span.value", "[^0-9]", "")).otherwise(F.lower("span.value"))
    return (
        found.where(F.size("found") > 0)
        .select("text_key", "body", "found", F.posexplode("found").alias("i", "span"))
        .select("text_key", F.concat_ws(":", "span.kind", value).alias("entity"), F.inline_outer(near))
    )


def revealing_words(near: DataFrame, docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(entity, word)`` where the word gives the entity away.

    Naming an entity that stands in a share p of all documents tells -log2(p)
    bits. If it stands near the word in a share q of the word's documents, the
    word tells log2(q / p) of these. Words and their general forms are judged alike.
    """
    n_docs = docs.count()
    mentions = near.groupBy("text_key", "entity").agg(F.collect_set("word").alias("words"))
    entities = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    both = F.array_union("words", F.transform("words", _general))
    pairs = mentions.select("entity", F.explode(both).alias("word")).groupBy("entity", "word").agg(F.count(F.lit(1)).alias("n_both"))
    terms = lambda body: F.split(body, r"[^\p{L}\p{N}]+")
    body = F.lower(F.col(f"`{text}`"))
    corpus = (
        docs.select(F.explode(F.array_union(terms(body), terms(_general(body)))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_word"))
    )
    p, q = F.col("n_entity") / F.lit(n_docs), F.col("n_both") / F.col("n_word")
    return (
        pairs.where(F.col("n_both") >= min_docs)
        .join(entities, "entity")
        .join(corpus, "word")
        .where(F.log2(q / p) >= -F.log2(p) * disclosure)
        .where(p < 1)
        .select("entity", "word")
    )


def find_disclosures(docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE, min_docs: int = MIN_DOCS) -> DataFrame:
    """``find_personal_data`` plus ``revealing``, the words near it that give it away.

    These have the same fields as ``found``. Their kind is ``generalised`` if the
    word's general form tells little enough, else ``removed``. Texts without
    personal data have none. Rows of equal text are judged alike.

    Only the surroundings of personal data are shuffled, and counts of words,
    which each task adds up first. An entity or word found everywhere is thus a
    few rows.
    """
    checkpoint_root(docs.sparkSession)
    key = F.struct(F.xxhash64("body").alias("a"), F.xxhash64(F.lit(1), F.col("body")).alias("b"), F.xxhash64("doc").alias("row"))
    found = find_personal_data(docs, text).withColumn("text_key", key)
    near = _near_words(found).checkpoint()
    telling = revealing_words(near, docs, text, disclosure, min_docs).checkpoint()
    general = telling.select("entity", F.col("word").alias("general"), F.lit(True).alias("general_tells"))
    words = (
        near.join(telling, ["entity", "word"])
        .withColumn("general", _general(F.col("word")))
        .join(general, ["entity", "general"], "left")
        .groupBy("text_key", "start", "end", "word")
        .agg(F.max(F.coalesce("general_tells", F.lit(False))).alias("removed"))
        .groupBy("text_key")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "start",
                        (F.lit(len(PATTERNS)) + F.col("removed").cast("int")).alias("no"),
                        F.when(F.col("removed"), F.lit("removed")).otherwise(F.lit("generalised")).alias("kind"),
                        "end",
                        F.col("word").alias("value"),
                    )
                )
            ).alias("revealing")
        )
    )
    none = F.array().cast("array<struct<start:int,no:int,kind:string,end:int,value:string>>")
    return found.join(words, "text_key", "left").select("doc", "body", "found", F.coalesce("revealing", none).alias("revealing"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets, and words that give it away blurred or left out.

    All other columns pass through. Where spans overlap, the first one hides the rest of both.
    """
    spans = F.sort_array(F.concat("found", "revealing"))
    shown = lambda s: F.when(s["kind"] == "generalised", _general(s["value"])).when(s["kind"] == "removed", F.lit("")).otherwise(
        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    )

    def add(done: Column, s: Column) -> Column:
        start = F.greatest(s["start"], done["at"])
        gap = F.substring("body", done["at"] + 1, start - done["at"])
        hidden = F.when(s["start"] >= done["at"], shown(s)).otherwise(F.lit(""))
        return F.struct(F.greatest(s["end"], done["at"]).alias("at"), F.concat(done["parts"], F.array(gap, hidden)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(spans, start, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring("body", done["at"] + 1, F.length("body"))))
    judged = find_disclosures(docs, text, disclosure, min_docs)
    return judged.select(*[clean.alias(c) if c == text else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
