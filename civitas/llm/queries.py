"""Every corpus operator as a function of (spark, folder of input tables), over whole tables.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import (decontamination, exact_dedup, filter_audit, fuzzy_lines, license_scan,
                         main_text, merkle_manifest, near_dedup, quality_prior, repeated_passages,
                         source_mixing, token_packing, toxic_spans)
from civitas.session import stored

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Posterior quality of every document, and whether it passes."""
    docs = read(spark, root, "documents")
    model = quality_prior.fit_evidence(docs, read(spark, root, "labels"))
    return quality_prior.quality_posteriors(docs.select("doc_id", "text", "source", "lang"), model
                                            ).select("doc_id", "quality_score", (
        F.col("quality_score") >= 0.5).alias("kept"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings, as counts and hash."""
    return repeated_passages.remove_repeats(
        read(spark, root, "documents"), output=lambda data: F.sha2(data, 256)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, edited copies included."""
    return decontamination.find_leaks(read(spark, root, "documents"),
                                      read(spark, root, "benchmark"))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat an earlier line up to small edits, with the occurrence that stays; short
    lines and scripts without spaces take part too."""
    return fuzzy_lines.duplicate_lines(read(spark, root, "documents"), min_words=1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxic_spans.fit_toxicity(docs, read(spark, root, "labels").filter(~held_out))
    return toxic_spans.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of all sources: one row per drawn copy of a document."""
    words = F.coalesce(source_mixing.word_count(F.col("text")), F.lit(1)).alias("words")
    docs = read(spark, root, "documents").select("doc_id", "source", words)
    return source_mixing.mix_sources(docs, tokens=F.col("words")).select(
        "doc_id", "source", "pass", "place")


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document as read back from the packed token blocks."""
    blocks = stored(token_packing.token_blocks(read(spark, root, "documents"), tokenizer_path(),
                                               END_ID), "token-blocks")
    return token_packing.read_documents(blocks)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read(spark, root, "pages"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_dedup.near_duplicates(read(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document; the newest one, by id, stays."""
    return exact_dedup.exact_groups(read(spark, root, "documents"), keep="largest")


def licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and expressions of every document."""
    return license_scan.scan_licences(read(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per language, in every order and at every step."""
    return filter_audit.audit_filters(filter_audit.failure_cells(
        read(spark, root, "documents"), read(spark, root, "labels")))


def tamper_check(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which every third, by the CRC-32 of its
    id, has lost its capitals."""
    def leaf(text: Column) -> Column:
        return merkle_manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.when(changed, exact_dedup.ascii_lower(F.col("text"))).otherwise(F.col("text"))
    return merkle_manifest.manifest(read(spark, root, "documents"), leaf(F.col("text")), leaf(lowered))
