"""Benchmark decontamination with a positional inverted index of the training texts.

The index lists where words stand: one posting per document and position, with the words
around it. A phrase is looked up from its rarest words: their posting lists, each shifted
by the word's place in the phrase, are intersected, and what remains is compared word by
word. Only the lists that some phrase needs are stored, so common words cost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import reliable_checkpoint

WINDOW = 10
#: Everything between words: ASCII characters other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column) -> Column:
    """Words in their own case. A text that starts or ends between words has an empty
    first or last element, which keeps positions contiguous."""
    return F.split(F.coalesce(text, F.lit("")), BETWEEN, -1)


def _term(word: Column) -> Column:
    """Index form of a word. Fast Unicode lower case merges a superset of the words that
    are equal with A-Z lower-cased; phrases are compared by the exact rule."""
    return F.lower(word)


def _exact(words: Column) -> Column:
    """Words joined by blanks with A-Z lower-cased."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def phrases(items: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each run of ``window`` consecutive words of each item: ``item_id``, ``start``,
    ``size`` and ``words``. A shorter item is one phrase; an item without words has none."""
    words = F.filter(_split(F.translate(F.col(text_col), UPPER, LOWER)), lambda w: w != "")
    split = items.select(F.col(id_col).alias("item_id"), words.alias("all")).where(F.size("all") > 0)
    last = F.greatest(F.size("all") - window, F.lit(0))
    return (split.select("item_id", "all", F.explode(F.sequence(F.lit(0), last)).alias("start"))
            .select("item_id", "start", F.slice("all", F.col("start") + 1, window).alias("words"))
            .withColumn("size", F.size("words")))


def rarest_terms(docs: DataFrame, wanted: DataFrame, lists: int = 2, text_col: str = "text") -> DataFrame:
    """For each distinct phrase its ``lists`` rarest places, by occurrences in all texts:
    ``phrase``, ``words``, ``size``, ``term``, ``offset``, ``rank`` and ``n_lists``."""
    distinct = wanted.select(F.array_join("words", " ").alias("phrase"), "words", "size").distinct()
    places = distinct.select("*", F.posexplode("words").alias("offset", "word")).withColumn("term", _term(F.col("word")))
    # Pinned, so that Spark knows how small it is and joins it where the words are read.
    terms = reliable_checkpoint(places.select("term").distinct())
    counts = (docs.select(F.explode_outer(_split(F.col(text_col))).alias("word")).select(_term(F.col("word")).alias("term"))
              .join(terms, "term").groupBy("term").agg(F.count("*").alias("occurrences")))
    order = Window.partitionBy("phrase").orderBy(F.coalesce("occurrences", F.lit(0)), "offset")
    return (places.join(counts, "term", "left").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= lists)
            .select("phrase", "words", "size", "term", "offset", "rank", F.least("size", F.lit(lists)).alias("n_lists")))


def postings(docs: DataFrame, terms: DataFrame, reach: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The posting lists of ``terms`` over all documents: ``doc_id``, ``version``, ``term`` and
    ``position``. Postings of a phrase's rarest word also hold ``around``, the words up to
    ``reach`` places to either side, with ``before`` of them on the left. The posting at
    position 0 exists for every document and carries ``n_words``, so one pass gives both."""
    # Splitting never gives an empty array; the outer form spares a filter that splits again.
    split = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"), _split(F.col(text_col)).alias("words"))
    each = split.select("doc_id", "version", "words", F.posexplode_outer("words").alias("position", "word"))
    blank = (F.element_at("words", 1) == "").cast("int") + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    known = reliable_checkpoint(terms.groupBy("term").agg((F.min("rank") == 1).alias("rarest")))
    begin = F.greatest(F.col("position") - reach, F.lit(0))
    found = (each.withColumn("term", _term(F.col("word"))).join(known, "term", "left")
             .where(F.col("rarest").isNotNull() | (F.col("position") == 0)))
    return found.select(
        "doc_id", "version", F.when(F.col("rarest").isNotNull(), F.col("term")).alias("term"), "position",
        F.when(F.col("rarest"), F.slice("words", begin + 1, F.col("position") - begin + reach + 1)).alias("around"),
        (F.col("position") - begin).alias("before"),
        F.when(F.col("position") == 0, F.size("words") - blank).alias("n_words"))


def exact_matches(index: DataFrame, rare: DataFrame) -> DataFrame:
    """Every occurrence of every phrase: ``phrase``, ``size``, ``doc_id``, ``version`` and
    ``start``. Shifted lists of the rarest words are intersected, then all words compared."""
    shifted = (index.where("term is not null").join(rare, "term")
               .withColumn("start", F.col("position") - F.col("offset"))
               .withColumn("from", F.col("before") - F.col("offset")).where("start >= 0"))
    same = F.when(F.col("rank") == 1, _exact(F.slice("around", F.col("from") + 1, F.col("size"))) == F.col("phrase"))
    return (shifted.groupBy("phrase", "doc_id", "version", "start", "size", "n_lists")
            .agg(F.count_distinct("offset").alias("lists"), F.bool_and(same).alias("same"))
            .where("lists = n_lists and same").select("phrase", "size", "doc_id", "version", "start"))


def near_matches(index: DataFrame, rare: DataFrame, slop: int) -> DataFrame:
    """Places where all words of a phrase stand close together in any order: within
    ``slop`` more words than the phrase has, around its rarest word. The index must have
    been built with a ``reach`` of at least the phrase's size plus ``slop``."""
    span = F.col("size") + slop
    begin = F.greatest(F.col("before") - span + 1, F.lit(0))
    around = F.transform("around", lambda w: F.translate(w, UPPER, LOWER))
    windows = (index.where("term is not null").join(rare.where("rank = 1"), "term")
               .withColumn("from", F.explode(F.sequence(begin, F.col("before"))))
               .withColumn("near", F.slice(around, F.col("from") + 1, span)))
    return (windows.where(F.size(F.array_except("words", "near")) == 0)
            .select("phrase", "doc_id", "version", (F.col("position") - F.col("before") + F.col("from")).alias("start")).distinct())


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document with its overlap with the test items.

    A document word is hit when it lies inside an occurrence of a phrase (see
    :func:`phrases`); words are runs of digits, letters and non-ASCII characters, compared
    with A-Z lower-cased. Columns: the id, ``n_words``, ``n_hit``, ``n_items`` (items with
    occurring phrases), ``items_sha256`` (of their ids, sorted as strings and joined by
    commas), ``contaminated`` and ``version``, a hash of the text that tells rows of one id
    apart. NULL texts have no words; items with a NULL id count for hits, not for items.
    """
    wanted = reliable_checkpoint(phrases(items, window, item_id_col, item_text_col))
    rare = reliable_checkpoint(rarest_terms(docs, wanted, text_col=text_col))
    index = reliable_checkpoint(postings(docs, rare, window - 1, id_col, text_col))
    found = reliable_checkpoint(exact_matches(index, rare))
    key = ["doc_id", "version"]
    hits = (found.select(*key, F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("position"))
            .distinct().groupBy(*key).agg(F.count("*").alias("n_hit")))
    named = wanted.select(F.array_join("words", " ").alias("phrase"), F.col("item_id").cast("string").alias("item")).distinct()
    per_item = (found.select("phrase", *key).distinct().join(named, "phrase").groupBy(*key)
                .agg(F.sort_array(F.collect_set("item")).alias("items")))
    overlap = hits.join(per_item, _same(hits, per_item), "left").select(hits["doc_id"], hits["version"], "n_hit", "items")
    every = index.where("n_words is not null").select(*key, "n_words")
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return every.join(overlap, _same(every, overlap), "left").select(
        every["doc_id"].alias(id_col), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), every["version"])


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["version"] == right["version"])
