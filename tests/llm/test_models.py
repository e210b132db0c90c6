"""Learned operators: exact counts by brute force, gradients and marginals by definition, held-out accuracy on stored tables."""

import collections
import itertools
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import attention, corpus_fit, embedding_dedup, language_model, toxicity
from flightlens.sources.tables import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("side_rows", [65_536, 5])
def test_similar_vectors_match_brute_force(spark, monkeypatch, side_rows):
    monkeypatch.setattr(embedding_dedup, "SIDE_ROWS", side_rows)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 12))
    vectors = [v.tolist() for v in np.concatenate([base, base[:20] + rng.normal(0, 0.2, (20, 12)), base[:5], 3 * base[:5]])]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, 2.0], [1.0, 2.1]]
    rows = list(enumerate(vectors + odd))
    got = {r["vec_id"]: r for r in embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(unit))
    for _ in root:
        root = np.array([root[own].min() for own in linked])
    for i in range(len(unit)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, root[i])
    n = len(unit)
    assert [got[n + k]["n_links"] for k in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1]


def test_marginals_are_those_of_all_labellings():
    rng = np.random.default_rng(3)
    evidence, moves = rng.normal(size=5), rng.normal(size=(2, 2))
    weight = {
        ys: math.exp(sum(e * y for e, y in zip(evidence, ys)) + sum(moves[a, b] for a, b in zip(ys, ys[1:])))
        for ys in itertools.product((0, 1), repeat=5)
    }
    expected = [sum(w for ys, w in weight.items() if ys[t]) / sum(weight.values()) for t in range(5)]
    both = toxicity.marginals(np.r_[evidence[:1], evidence], np.array([1, 0, 5]), moves)
    assert np.allclose(both[1:], expected)


def test_toxic_documents_are_found_when_held_out(spark, sf_medium):
    docs, labels = read_table(spark, sf_medium, "documents"), read_table(spark, sf_medium, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    tagger = toxicity.train_tagger(*toxicity.labelled_sample(docs, labels.where(~held_out)))
    scored = toxicity.score_toxicity(docs, tagger).join(labels, "doc_id").where(held_out).collect()
    right = sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    assert right >= 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "you idiot")], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd, tagger).collect())


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = attention.train_attention([rng.integers(0, 50, 40) for _ in range(4)], steps=1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    ids, targets = rng.integers(0, 50, (2, 3, attention.STRIP))
    opens, real = np.array([True, False, True]), np.ones((3, attention.STRIP))

    def likelihood() -> float:
        logits = model._forward(ids, opens)[-1]
        chosen = np.take_along_axis(logits, model.class_of[targets][:, :, None], axis=2)[:, :, 0]
        return float((chosen - np.log(np.exp(logits).sum(axis=2))).mean())

    slopes = model.gradients(ids, opens, targets, real)
    for name, at in (("query", (1, 2)), ("value", (0, 3)), ("out", (2, 5)), ("embed", (int(ids[0, 3]), 1)), ("age", (3,))):
        weight = model.weights[name]
        weight[at] += 1e-5
        up = likelihood()
        weight[at] -= 2e-5
        assert abs((up - likelihood()) / 2e-5 - slopes[name][at]) < 1e-6
        weight[at] += 1e-5


def test_fast_scores_are_those_of_the_trained_network(monkeypatch):
    rng = np.random.default_rng(6)
    model = attention.train_attention([rng.integers(0, 90, 70) for _ in range(6)], steps=30).prepared()
    ids, targets = rng.integers(0, 90, (2, 5, attention.STRIP))
    opens = np.array([True, False, False, True, False])
    logits = model._forward(ids, opens)[-1].astype(np.float64)
    chosen = np.take_along_axis(logits, model.class_of[targets][:, :, None], axis=2)[:, :, 0]
    expected = chosen - np.log(np.exp(logits).sum(axis=2)) + model.share[targets]
    assert np.abs(model.log_probabilities(ids, opens, targets) - expected).max() < 0.2  # its exponential is a stand-in
    monkeypatch.setattr(attention, "_raised", np.exp)
    assert np.allclose(model.log_probabilities(ids, opens, targets), expected, atol=1e-3)


def test_the_32_most_frequent_ids_have_classes_of_their_own():
    text = np.concatenate([np.full(100 - i, i) for i in range(60)])
    classes = attention.train_attention([text, np.arange(60, 400)], steps=1).class_of
    assert len(set(classes[:32])) == 32 and not set(classes[:32]) & set(classes[32:])
    assert classes.max() == 63


def test_text_scores_count_every_token_and_beat_the_unigram(spark, sf_medium):
    docs = read_table(spark, sf_medium, "documents").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "unseenword " * 3)], docs.schema))
    learnt = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, learnt, TOKENIZER, sample=300).collect()}
    rows = {r["doc_id"]: (r["text"] or "").encode().lower().split() + ["end"] for r in docs.collect()}
    held = {i for i in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = collections.Counter(t for i, tokens in rows.items() if i not in held for t in tokens)
    n, distinct = sum(counts.values()), len(counts)
    for i, tokens in rows.items():
        base = sum(math.log10((counts[t] + 1) / (n + distinct + 1)) for t in tokens)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), n)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)
    assert sum(got[i]["score"] for i in held) > sum(got[i]["base_score"] for i in held)


def test_attention_learns_from_texts_outside_the_sample(spark):
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("sun", "rain", "wind", "snow") for b in ("fall", "storm", "day", "less", "y")]
    docs = [(i, " ".join(rng.choice(words, int(rng.integers(0, 90))))) for i in range(40)]
    docs = spark.createDataFrame([*docs, (40, None)], "doc_id long, text string").repartition(5)
    stored = corpus_fit.encoded_texts(docs, TOKENIZER)
    texts = [np.r_[attention.START, np.frombuffer(r["ids"], "<u2").astype(int), attention.END] for r in stored.collect()]
    counts = np.bincount(np.concatenate([t[1:] for t in texts]), minlength=attention.IDS)
    assert len(texts) == 40 and (corpus_fit.corpus_profile(stored)[0] == counts).all()
    model = corpus_fit.fit_to_corpus(docs, TOKENIZER, sample=1)
    in_class = np.bincount(model.class_of, counts + 0.1, attention.CLASSES)[model.class_of]
    assert np.allclose(np.exp(model.share), (counts + 0.1) / in_class, rtol=1e-4)
    slopes, (ids, opens, targets, real) = corpus_fit.corpus_slopes(stored, model), attention.in_strips(texts)
    for name, expected in model.gradients(ids, opens, targets, real).items():
        assert np.allclose(slopes[name], expected, atol=1e-5)


def test_one_part_of_the_texts_is_work_for_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(corpus_fit, "FEWEST_IN_FILE", 1)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id").cast("string")).alias("text"))
    stored = corpus_fit.stored_parts(docs, TOKENIZER)
    files = stored.withColumn("file", F.input_file_name()).groupBy("part").agg(F.count_distinct("file").alias("n"), F.count(F.lit(1)).alias("texts")).collect()
    assert sum(r["texts"] for r in files) == 3000 and len(files) == corpus_fit.PARTS
    assert all(r["n"] >= spark.sparkContext.defaultParallelism - 3 for r in files)
