"""Document operators against brute force, on small rows made up here with NULLs, ties, repeats and clashing names."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from flightlens.llm import lines, mixing, near_dedup, quality

SCHEMA = "doc_id long, text string, source string, doc string, words long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = ["the", "of", "run", "été", "Home", "a#b", "x", "|"]
    made = [None, "", " \t\n\n", "one", "the the the the the the the the", "Menu \n\nmenu\nMENU\x0b", " menu"]
    made += ["\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    base = [f"w{i}" for i in range(60)]
    for i in range(20):
        base = base[:]
        base[rng.randrange(60)] = f"new{i}"
        made.append(" ".join(base))
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_common_lines_match_brute_force(docs, texts):
    white = b" \t\n\x0b\x0c\r"
    split = [(t or "").encode().split(b"\n") for t in texts]
    found = collections.Counter(key for ls in split for key in {line.strip(white).lower() for line in ls})
    clashing = docs.withColumn("line_count", F.lit(1))
    got = {r["doc"]["doc_id"]: r for r in lines.drop_common_lines(clashing, min_docs=3).collect()}
    assert len(got) == len(texts)
    for i, ls in enumerate(split):
        kept = [line for line in ls if not line.strip(white) or found[line.strip(white).lower()] < 3]
        assert got[i]["doc"]["text"] == b"\n".join(kept).decode()
        assert (got[i]["line_count"], got[i]["lines_dropped"], got[i]["doc"]["doc"]) == (len(ls), len(ls) - len(kept), "clash")


def test_repeated_rows_and_empty_tables_keep_their_rows(spark, docs):
    twice = docs.unionByName(docs)
    assert lines.drop_common_lines(twice).count() == twice.count()
    empty = docs.limit(0)
    for result in (
        lines.drop_common_lines(empty),
        quality.judge_quality(empty),
        near_dedup.near_duplicates(empty),
        mixing.mix_sources(empty),
    ):
        assert result.count() == 0


def test_quality_counts_match_brute_force(docs, texts):
    got = {r["doc"]["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + d for k, g in enumerate(grams) if grams.count(g) > 1 for d in range(5)}
        with_word = [line for line in (text or "").split("\n") if line.encode().split()]
        assert got[i]["n_words"] == len(words)
        assert got[i]["word_chars"] == sum(len(w.decode()) for w in words)
        assert got[i]["n_repeat_words"] == len(covered)
        assert got[i]["n_dup_lines"] == len(with_word) - len(set(with_word))
        assert got[i]["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (got[i]["base_failed"] and got[i]["kept"])


@pytest.mark.parametrize("size", [1, 2, 5])
def test_near_duplicates_match_brute_force(docs, texts, size):
    def shingles(text):
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, size=size).collect()}
    assert {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))} == {
        i: (r["n_shingles"], r["component_id"]) for i, r in got.items()
    }
    assert near_dedup.keep_one_of_each(docs, size=size).count() == sum(r == i for i, r in enumerate(root))


def test_every_source_stays_within_a_block_of_its_share(spark):
    parts = [500, 137, 1, 200, 62, 100]
    order = spark.range(1).select(mixing.cycle_order(F.array(*map(F.lit, parts)))).first()[0]
    given = [0] * len(parts)
    for places, source in enumerate(order, 1):
        given[source] += 1
        assert all(abs(n - p / 1000 * places) < 1 for n, p in zip(given, parts))
    assert given == parts


def test_mixing_loses_no_row_and_raises_small_sources(spark):
    rows = [(i, "t", "big" if i % 10 else None, "clash", 0) for i in range(900)]
    placed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), smoothing=0.5, block_rows=5).collect()
    assert {r["doc"]["doc_id"] for r in placed} == set(range(900))
    small = sum(r["doc"]["source"] is None for r in placed)
    assert abs(small / len(placed) - 0.25) < 0.02  # 90 and 810 rows: square roots as 1 to 3
    by_place = collections.defaultdict(set)
    for r in placed:
        by_place[r["place"]].add((r["doc"]["source"], r["pass"], r["block"]))
    assert all(len(found) == 1 for found in by_place.values())


def test_mixing_keeps_stated_weights(spark):
    docs = spark.createDataFrame([(i, "t", "a" if i % 2 else None, "clash", 0) for i in range(800)], SCHEMA)
    targets = spark.createDataFrame([("a", 0.75), (None, 0.25)], "source string, weight double")
    placed = mixing.mix_sources(docs, block_rows=5, targets=targets).collect()
    assert {r["doc"]["doc_id"] for r in placed} == set(range(800))
    assert abs(sum(r["doc"]["source"] == "a" for r in placed) / len(placed) - 0.75) < 0.02
    with pytest.raises(Exception, match="no target weight above 0 for source NULL"):
        mixing.mix_sources(docs, targets=targets.where("source = 'a'")).collect()


def test_a_source_repeats_as_often_as_its_weight_needs(spark):
    docs = spark.createDataFrame([(i, "t", "ab"[i % 2], "clash", 0) for i in range(800)], SCHEMA)
    targets = spark.createDataFrame([("a", 0.95), ("b", 0.05)], "source string, weight double")
    placed = mixing.mix_sources(docs, targets=targets).collect()
    assert {r["doc"]["doc_id"] for r in placed} == set(range(800))
    assert abs(sum(r["doc"]["source"] == "a" for r in placed) / len(placed) - 0.95) < 0.01
    with pytest.raises(Exception, match="more than 4 passes"):
        mixing.mix_sources(docs, targets=targets, max_passes=4).collect()


def test_every_text_of_a_repeated_id_is_compared(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    docs = spark.createDataFrame([(1, a), (1, b), (2, a + " more"), (3, b + " more")], "doc_id long, text string")
    assert {r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == {1}


def test_hundreds_of_small_sources_keep_their_weights(spark):
    names = ["big"] * 8000 + [f"s{i % 400}" for i in range(8000)]
    rows = [(i, "t", name, "clash", 0) for i, name in enumerate(names)]
    placed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), smoothing=0.8, block_rows=5).collect()
    assert {r["doc"]["doc_id"] for r in placed} == set(range(16000))
    big = sum(r["doc"]["source"] == "big" for r in placed) / len(placed)
    assert abs(big - 8000**0.8 / (8000**0.8 + 400 * 20**0.8)) < 0.02
    by_place = collections.defaultdict(set)
    for r in placed:
        by_place[r["place"]].add(r["doc"]["source"])
    assert all(len(found) == 1 for found in by_place.values())
    given = collections.Counter()
    for place in sorted(by_place):
        given.update(by_place[place])
        small = [given[f"s{i}"] for i in range(400)]
        assert max(small) - min(small) <= 1


def test_digest_of_shingles_is_stable():
    sets = near_dedup.shingle_set(b"A b\x0bC", 2)
    assert (sets == near_dedup.shingle_set(b"a B\nc", 2)).all() and len(sets) == 2
    assert hashlib.md5(sets.tobytes()).hexdigest() == hashlib.md5(near_dedup.shingle_set(b"a b c", 2).tobytes()).hexdigest()
