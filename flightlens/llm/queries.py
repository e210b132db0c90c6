"""The operators of this package applied to the stored tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (
    disclosure,
    embedding_dedup,
    filter_audit,
    language_model,
    lines,
    mixing,
    near_dedup,
    packing,
    prefix_trie,
    quality,
    toxicity,
    warc,
)
from flightlens.session import scratch_path
from flightlens.sources.tables import read_table


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives, makes these seekable, and lists what their records say."""
    raw, archives = scratch_path(spark, "warc-raw"), scratch_path(spark, "warc")
    warc.write_archives(warc.page_records(read_table(spark, data_dir, "pages")), raw)
    index = warc.normalise_archives(spark, raw, archives)
    page = lambda urn: F.regexp_extract(urn, r"<urn:page:(-?\d+)>", 1).cast("long")
    return warc.read_records(index, archives).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "uri",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), word_tokenizer())
    return packing.pack_pieces(pieces)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it shares with at least ten documents, and a digest of the rest."""
    return lines.drop_common_lines(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        F.col("line_count").alias("n_lines"),
        F.col("lines_dropped").alias("n_dropped"),
        F.sha2("doc.text", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_stop_words",
        "n_capitals",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    tagger = toxicity.train_tagger(*toxicity.labelled_sample(docs, labels.where(~held_out)))
    return toxicity.score_toxicity(docs, tagger).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.similar_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), size=2)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus; a seventh of the documents is held out from it."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_texts(docs, ~held_out, word_tokenizer())
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scored.columns[1:])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which all documents enter a mix that evens out their sources a little."""
    placed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return placed.select("doc.doc_id", "doc.source", "place", "pass", "block")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order in which they could run."""
    return filter_audit.audit_filters(*(read_table(spark, data_dir, name) for name in ("documents", "labels")))


def shared_conversation_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, each with up to three opening turns of the first one in its group of twenty."""
    own = prefix_trie.prefixes(read_table(spark, data_dir, "conversations"))
    base = F.col("conv_id") - F.col("conv_id") % 20
    return prefix_trie.prefix_trie(prefix_trie.rebuilt_prefixes(own, base, F.crc32(F.col("conv_id").cast("string")) % 4))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or words that give it away."""
    found = F.col("found")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return disclosure.find_disclosures(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        *[count(kind) for kind in disclosure.PATTERNS],
        F.sha2(disclosure.span_list(found), 256).alias("base_sha256"),
        disclosure.span_list(F.sort_array(F.concat(found, "revealing"))).alias("spans"),
    )
