"""From raw documents to token ids: the stages a training corpus passes through.

Each stage takes the documents its predecessor kept and returns those that go on, with
the columns of ``documents``; the last one returns token ids. ``run`` writes every
stage as Parquet under the shared checkpoint folder, so a restart or a lost executor
costs one stage at most. A null text counts as empty: it has too few words for the
quality rules, and would hold no secrets and no tokens in the later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlens.llm import bpe, mixing, near_text, quality, secret_scan
from learnlens.llm.queries import vocabulary_path
from learnlens.operators.joins import broadcast_if_small
from learnlens.session import run_folder
from learnlens.sources.tables import load_table

# Common shingles, in percent of all shingles of two texts, from which they are near copies.
COPY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies, and one row of repeated rows.

    Rows without an id cannot be told apart from copies by id and all stay.
    """
    judged = near_text.near_duplicates(
        docs.select("doc_id", "text"), run_folder(spark, "pipeline-near"), percent=COPY_PERCENT)
    gone = judged.where("not kept").select("doc_id").distinct()
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    copy = F.row_number().over(Window.partitionBy("doc_id", nameless).orderBy("text"))
    return (docs.join(gone, "doc_id", "left_anti").withColumn("_copy", copy)
            .where("_copy = 1 or doc_id is null").select(*docs.columns))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced in their texts."""
    return secret_scan.redact_documents(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in the order in which the sources mix to their weights."""
    return (mixing.mix_sources(docs).repartitionByRange("mix_position")
            .sortWithinPartitions("mix_position").select(*docs.columns))


def with_position(docs: DataFrame) -> DataFrame:
    """Rows of a stored table with ``mix_position``, their number in the order they were written."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.select("*", part.alias("_part"), F.col("_metadata.row_index").alias("_row"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return (placed.join(broadcast_if_small(starts), "_part")
            .withColumn("mix_position", F.col("_start") + F.col("_row")).drop("_part", "_row", "_start"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with its place in the source mix.

    Readers do not keep the order of stored rows, so the place becomes a column here.
    """
    named = with_position(docs).select(F.struct("doc_id", "mix_position").alias("place"), "text")
    return bpe.encode_documents(named, vocabulary_path(), key="place").select(
        "place.doc_id", F.size("ids").cast("long").alias("n_tokens"), "place.mix_position", "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("secrets", remove_secrets),
    ("source mix", mix_by_source),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
