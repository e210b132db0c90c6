"""Archives, chat windows and packed sequences: exact round trips over texts made up here."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightlens.llm import chat, packing, subwords, warc
from flightlens.session import scratch_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", "it's I'LL", "a<|endoftext|>b", "ΣΟΦΟΣ İı ﬁ", "日本語 🙂ok", "\x00 x y", "word " * 9000]


def test_archives_return_every_payload(spark):
    pages = [(1, "http://a", "same"), (5, None, "same"), (3, "http://b\r\nX: y", "é\r\n\r\nWARC/1.1"), (4, "u", None), (6, "u", ""), (None, "u", "same")]
    raw, target = scratch_path(spark, "raw"), scratch_path(spark, "archives")
    warc.write_archives(warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")), raw)
    index = warc.normalise_archives(spark, raw, target)
    got = {r["record_id"]: r for r in warc.read_records(index, target).collect()}
    assert len(got) == len(pages)
    told = {k[10:-1]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in got.items()}
    assert told == {
        "1": ("revisit", "<urn:page:5>", 4),
        "5": ("response", None, 4),
        "3": ("response", None, 14),
        "4": ("revisit", "<urn:page:6>", 0),
        "6": ("response", None, 0),
        "": ("response", None, 4),
    }
    assert got["<urn:page:3>"]["payload"] == "é\r\n\r\nWARC/1.1".encode()
    assert got["<urn:page:3>"]["uri"] == "http://b%0D%0AX: y"


def test_turns_survive_any_control_strings():
    rng = random.Random(1)
    parts = ["<", "[", "\\", "/", "s>", "SYS>>", "INST]", "ROLE ", " ", "a", "\n", "</s>", "[INST] ", " [/INST]", "<<SYS>>"]
    for _ in range(20_000):
        turns = [(rng.choice(["user", "assistant", "system", "tool]", ""]), "".join(rng.choices(parts, k=rng.randint(0, 7)))) for _ in range(3)]
        assert chat.parse_turns("".join(chat.format_turn(*t)[0] for t in turns)) == turns


def test_each_assistant_text_is_learned_once(spark):
    rows = [(1, t, role, f"{role} {t} " + "word " * (t * 7 % 40)) for t, role in enumerate(["system"] + ["user", "assistant"] * 20)]
    rows += [(2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, TOKENIZER, budget=120, history=30, section_turns=16).collect()
    for conv in (1, 2):
        own = sorted((w for w in windows if w["conv_id"] == conv), key=lambda w: (w["section"], w["window"]))
        targets = [chat.unescape(w["text"][a:b]) for w in own for a, b in zip(w["loss_starts"], w["loss_ends"])]
        said = [r[3] for r in rows if r[0] == conv and r[2] == "assistant"]
        assert targets == said
        new = [t for w in own for t in chat.parse_turns(w["text"])[w["n_repeated"] :]]
        assert new == [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
    assert all(w["text"].startswith("<<SYS>>system 0") for w in windows if w["conv_id"] == 1)
    assert len(windows) > 5


def test_history_goes_by_place_and_crosses_sections(spark):
    said = [(conv, t * step, "system" if t == 16 else ("user", "assistant")[t % 2], f"turn {t}") for conv, step in ((1, 1), (2, 10_000), (None, 7)) for t in range(40)]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string").repartition(6)
    found = chat.format_conversations(turns, TOKENIZER, budget=100, history=30, section_turns=16).collect()
    texts = {}
    for w in sorted(found, key=lambda w: (w["section"], w["window"])):
        texts.setdefault(w["conv_id"], []).append((w["section"], w["n_repeated"], w["text"]))
    assert texts[1] == texts[2] == texts[None]
    assert {section for section, _, _ in texts[1]} == {0, 1, 2}
    assert [repeated > 0 for _, repeated, _ in texts[1]] == [False] + [True] * (len(texts[1]) - 1)
    told, new = [(r[2], r[3]) for r in said[:40]], 0
    for _, repeated, text in texts[1]:
        shown = chat.parse_turns(text)
        assert shown == told[new - repeated : new - repeated + len(shown)]
        new += len(shown) - repeated
    assert new == 40


def test_no_conversations_give_no_windows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(none, TOKENIZER).count() == 0


def test_pieces_hold_the_tokenizers_own_ids(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    placed = packing.pack_pieces(packing.token_pieces(docs, TOKENIZER, with_ids=True))
    rows = placed.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(ODD):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert b"".join(r["ids"] for r in own) == ids.tobytes()
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(r["ids"]) for r in own]
    whole = {r["sequence_id"]: r["ids"] for r in packing.token_sequences(placed).collect()}
    for r in rows:
        assert whole[r["sequence_id"]][4 * r["offset"] :][: 4 * r["length"]] == r["ids"]
    assert packing.pack_pieces(packing.token_pieces(docs.where(F.lit(False)), TOKENIZER)).count() == 0


def test_swaps_empty_bins_that_best_fit_leaves():
    lengths = np.random.default_rng(1).integers(1300, 1500, 900)
    start = len(packing._Bins(lengths, 4096).members)
    numbers, offsets = packing.pack_lengths(lengths, 4096)
    assert len(set(numbers)) < start
    for b in set(numbers.tolist()):
        own = np.flatnonzero(numbers == b)
        own = own[np.argsort(offsets[own])]
        assert (offsets[own] == np.cumsum(lengths[own]) - lengths[own]).all() and lengths[own].sum() <= 4096


def test_words_encode_like_whole_texts():
    encode = subwords.word_encoder(TOKENIZER)
    for text in ODD[1:]:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == encode.whole.encode(text, add_special_tokens=False).ids
