"""Corpus jobs over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.llm import (bpe, html_text, licenses, mixing, near_text, near_vectors, quality,
                           secret_scan, source_audit, token_files, warc, word_model)
from learnlens.session import run_folder
from learnlens.sources.tables import load_table

END_ID = 2
# One in so many documents, by a hash of its id, is kept out of what the word model learns from.
HELD_OUT_PARTS, HELD_OUT_PART = 7, 2


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mix of the sources with smoothed weights."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "source"])
    return mixing.mix_sources(docs)


def page_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and read back, one row per record."""
    path = run_folder(spark, "page-archives")
    warc.write_archives(load_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return quality.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")


def document_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    decoded = bpe.decode_documents(bpe.encode_documents(docs, vocabulary_path()), vocabulary_path())
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and their positions."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    secrets = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")

    return secret_scan.scan_documents(docs).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_list(F.filter(secrets, lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        span_list(secrets).alias("spans"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    starts = F.col("name_starts")
    return licenses.scan_licences(docs).select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join("name_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("name_labels", "notice_labels")), ",").alias("labels"),
        "score")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place, size and checksum in the corpus's token files."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    path = run_folder(spark, "token-files")
    token_files.write_token_files(docs, path, vocabulary_path(), END_ID)
    rows = token_files.read_token_files(spark, path).select(
        "part", "number", "file_start", "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return token_files.corpus_positions(rows, run_folder(spark, "token-positions"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and whether it represents the class."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return near_text.near_duplicates(docs, run_folder(spark, "near-text"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's direct links and its class of near copies."""
    rows = load_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"])
    return near_vectors.near_vectors(rows, run_folder(spark, "near-vectors"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = load_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    return html_text.extract_pages(pages, run_folder(spark, "page-rules")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's words depart from its language's other sources, and by which terms."""
    docs = load_table(spark, tables_dir, "documents", ["lang", "source", "text"])
    return source_audit.audit_sources(docs, run_folder(spark, "source-audit"))


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a word model learned from most of them."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    part = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS
    training = F.coalesce(part != HELD_OUT_PART, F.lit(True))
    return word_model.score_texts(docs, training, run_folder(spark, "word-model")).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("word_score").alias("base_score"), "score")
