"""From raw documents to packed training tokens, stage by stage.

Each stage takes (spark, docs, folder of input tables) and returns the documents it keeps; ``run``
writes every result to the shared folder and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import (decontamination, near_dedup, quality_prior, source_mixing,
                         token_packing)
from civitas.llm.queries import END_ID, read, tokenizer_path
from civitas.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose posterior quality is below one half."""
    model = quality_prior.fit_evidence(docs, read(spark, root, "labels"))
    return quality_prior.quality_posteriors(docs, model).filter("quality_score >= 0.5").select(
        docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Id and text together tell rows apart, so ids may be null or shared by different texts; of
    repeated rows one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_dedup.near_duplicates(rows, id_col="_row").select("_row", "class_id").distinct()
    kept = rows.select("_row", "doc_id").distinct().join(groups, "_row").groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(stored(kept.select("_row"), "near-duplicates"), "_row").dropDuplicates(
        ["_row"]).select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edited copies included."""
    leaks = decontamination.leak_finder(docs, read(spark, root, "benchmark"))
    return docs.filter(F.size(leaks) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources so that the sources reach their target weights."""
    return source_mixing.mix_sources(docs).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token blocks of the mix."""
    return token_packing.token_blocks(docs, tokenizer_path(), END_ID)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mixing", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the documents table; returns the last stage's table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
