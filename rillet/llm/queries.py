"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (collocations, exact_dedup, line_dedup, merkle, near_dedup, phrase_index, quality,
                        repeated_passages, segmentation, token_wavelet, toxicity, url_filter, wordpiece_lengths)
from rillet.llm.tables import table
from rillet.session import run_dir


def vocabulary(name: str) -> str:
    """A file of the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenise all documents into wavelet shards and list what the shards hold."""
    path = run_dir(spark, "tokens")
    token_wavelet.write_token_shards(table(spark, tables, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_wavelet.document_tokens(spark.read.parquet(path))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark items."""
    return phrase_index.contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark")).drop("version")


def duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of documents with equal text."""
    return exact_dedup.exact_duplicates(table(spark, tables, "documents"))


def texts_without_common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document once lines found in ten or more documents are gone."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


QUALITY_THRESHOLD = 0.3


def held_out(doc_id: str) -> Column:
    """A fifth of all documents, chosen by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of four fifths of them."""
    docs = table(spark, tables, "documents")
    labels = table(spark, tables, "labels").where(~held_out("doc_id"))
    score = quality.scorer(spark, quality.fit(docs, labels, "quality"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return near_dedup.near_duplicates(table(spark, tables, "documents"), shingle_size=3, percent=85)


def text_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How severe the toxic language of every document is, from 0 (none) to 2."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    model = toxicity.fit(docs, toxicity.marker_grades(docs, labels.where(~held_out("doc_id"))))
    return toxicity.severity(docs, model)


def wordpiece_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    return wordpiece_lengths.count_tokens(table(spark, tables, "documents"), vocabulary("piece_bpe_32k.model"))


def sampled_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, and a digest of the text that each spells."""
    pieces = vocabulary("piece_bpe_32k.model")
    encoded = segmentation.sample_segmentations(table(spark, tables, "documents"), pieces)
    return segmentation.decode(encoded, pieces).withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of fifty or more words that documents share with each other."""
    return repeated_passages.repeated_passages(table(spark, tables, "documents"))


def tamper_check(spark: SparkSession, tables: str) -> DataFrame:
    """Digest and proof of every document, and whether a copy that lost the line breaks of every
    second document still leads to the published root."""
    docs = table(spark, tables, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    copy = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle.record_digest(*docs.columns).alias("leaf"),
                         merkle.record_digest(*docs.columns[:-1], copy).alias("copy"))
    proven = merkle.manifest(leaves, "source", ["doc_id"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias("proof_sha256"),
        merkle.fold(F.col("copy"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


URL_RULES = [url_filter.Rule.parse("block", "net/"), url_filter.Rule.parse("allow", "example.net/en/"),
             url_filter.Rule.parse("block", "example.com/de/"), url_filter.Rule.parse("allow", "org/fr/")]


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to allow or block every page: by rule, or by trees that learnt from the ruled ones."""
    host, path = url_filter.host_and_path(F.col("url"))
    pages = table(spark, tables, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, ruled = url_filter.longest_rule(F.col("host"), F.col("path"), URL_RULES)
    pages = pages.withColumns({"rule": rule, "ruled": ruled})
    score = url_filter.trained_filter(pages.where("ruled is not null").select("url", (F.col("ruled") == "block").cast("int").alias("label")))
    learnt = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return score(pages).select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "block_score")


def common_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of two to five words in each language that occur together most tellingly."""
    return collocations.collocations(table(spark, tables, "documents"))
