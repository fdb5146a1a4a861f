"""Prepares a raw text corpus for language-model training, stage by stage.

Each stage is a function of ``(spark, docs, tables)``: it works on what its predecessor
kept and returns the documents to go on with, in the columns of ``documents``. The last
stage returns the encoded texts. ``tables`` is the folder with the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import line_dedup, near_dedup, phrase_index, quality, segmentation
from rillet.llm.queries import QUALITY_THRESHOLD, vocabulary
from rillet.llm.tables import table
from rillet.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject documents that look like the ones labelled as poor."""
    model = quality.fit(table(spark, tables, "documents"), table(spark, tables, "labels"), "quality")
    return docs.where(quality.scorer(spark, model)("text") >= QUALITY_THRESHOLD)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out the lines that ten or more documents share."""
    rest = line_dedup.drop_common_lines(docs).select(docs.columns)
    return rest.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else rest


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_dedup.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    leaks = phrase_index.contamination(docs, table(spark, tables, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode every document in two sampled ways, for training with subword regularisation."""
    return segmentation.sample_segmentations(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_common_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again by the next."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
