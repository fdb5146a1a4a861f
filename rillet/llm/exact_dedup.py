"""Exact deduplication of texts that differ in white space only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import reliable_checkpoint

SPACES = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the document kept of its group of equal texts.

    Texts are equal when they are identical without ASCII white space; NULL counts as
    empty. Of equal texts the longest original (in characters) stays, then the smallest
    id. Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without white space). Repeated rows of one id are members of one group.

    Groups form on the 128-bit hash of the text. Texts themselves are compared inside the
    groups: each task first merges equal texts, so a text with any number of copies leaves
    a task once. Different texts under one hash, should they ever occur, form own groups.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, "")
    length = F.char_length(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.md5(text).alias("hash"), text.alias("words"))
    # Almost always empty: texts that share a hash with another text.
    distinct = texts.groupBy("hash", "words").agg(F.count("*").alias("n"))
    clashes = reliable_checkpoint(
        distinct.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash"))

    keys = docs.select(F.col(id_col).alias("id"), F.md5(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"),
                       length.alias("length"))
    # Under a clashing hash the second hash decides; it plays no part anywhere else.
    keys = reliable_checkpoint(
        keys.join(clashes.withColumn("clash", F.lit(True)), "hash", "left")
        .select("id", F.when(F.col("clash"), F.concat("hash", "text_sha256")).otherwise(F.col("hash")).alias("hash"),
                "text_sha256", "length"))
    best = keys.groupBy("hash").agg(F.count("*").alias("group_size"), F.max("length").alias("length"))
    longest = (keys.select("hash", "length", "id").join(best, ["hash", "length"])
               .groupBy("hash").agg(F.min("id").alias("keep_id"), F.first("group_size").alias("group_size")))
    return keys.join(longest, "hash").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
