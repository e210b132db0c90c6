"""The corpus pipeline over a few documents made up here, in one go and after an interruption."""

import random

import pytest

import corpus_pipeline


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(2)
    words = ["the", "of", "and", *(f"word{i}" for i in range(400))]
    prose = lambda: " ".join(rng.choice(words[:3]) if i % 4 == 0 else rng.choice(words) for i in range(80))
    docs = [(i, prose(), "big" if i % 5 else "small") for i in range(60)]
    shared = "all rights reserved by nobody at all"
    docs = [(i, f"{text}\n{shared}" if i % 3 == 0 else text, source) for i, text, source in docs]
    docs += [(100, docs[7][1] + " again", "big"), (101, "too short", "big"), (102, None, None)]
    path = tmp_path / "data"
    spark.createDataFrame([(*d, "en", 0) for d in docs], "doc_id long, text string, source string, lang string, n_chars long").write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


def test_all_stages_take_effect_and_a_stopped_run_goes_on(spark, corpus, tmp_path, monkeypatch):
    work, started = str(tmp_path / "work"), []

    def failing(*_):
        raise InterruptedError

    stages = list(corpus_pipeline.STAGES)
    note = lambda name, stage: (name, lambda *args: started.append(name) or stage(*args))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*(note(*s) for s in stages[:3]), (stages[3][0], failing)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus, work)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [note(*s) for s in stages])
    pieces = corpus_pipeline.run(spark, corpus, work).collect()
    assert started == [name for name, _ in stages]
    assert {p["doc_id"] for p in pieces} == set(range(60))
    cleaned = spark.read.parquet(f"{work}/2-line-dedup").collect()
    assert not any("all rights reserved" in d["text"] for d in cleaned)
    assert all(d["n_chars"] == len(d["text"]) for d in cleaned)
