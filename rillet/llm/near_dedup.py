"""Near-duplicate detection: MinHash with tensored banding and exact verification.

Two documents are linked when the Jaccard similarity of their word-shingle sets reaches a
threshold. Two small collections of hash tuples are computed per document, and each pair
of one tuple from either collection is the key of a table: 8 + 8 tuples of three minhashes
(48 in all) serve 64 tables of six, which would otherwise need 384. There are as many tuples
as a pair at the threshold needs to meet in at least one table with a probability of 0.999.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.components import components
from rillet.llm.wordhash import combine, mix, slices, words_of
from rillet.session import reliable_checkpoint

FOUND = 0.999  # probability that a pair at the threshold shares a table
MEMBERS_PER_TASK_GROUP = 500  # members compared with one copy of their group's pivot
SLICE_BYTES = 1 << 20


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, back to back with n + 1 offsets. A text
    of fewer than ``size`` words has its whole word sequence as its one shingle."""
    words = words_of(column, lower_ascii=True)
    n = len(words.first) - 1
    counts = np.diff(words.first)
    every = combine(words.hashes, size)
    row = np.repeat(np.arange(n), counts)
    whole = row[:len(every)] == row[size - 1:] if len(every) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    alone = np.array([combine(words.hashes[words.first[i]:words.first[i + 1]], int(counts[i]))[0] + np.uint64(counts[i])
                      for i in short], np.uint64)
    hashes = np.concatenate([every[whole], alone])
    rows = np.concatenate([row[:len(every)][whole], short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(n + 1))


def tuples_for(percent: int) -> tuple[int, int]:
    """How many tuples either collection needs, and of how many hashes. Low thresholds take
    shorter tuples, which agree more often, so that the tables stay few."""
    agree = min(max(percent, 1), 99) / 100
    for length in (3, 2, 1):
        tuples = math.ceil(math.log(1 - math.sqrt(FOUND)) / math.log(1 - agree ** length))
        if tuples <= 16:
            break
    return max(8, tuples), length


def _signatures(size: int, percent: int):
    tuples, length = tuples_for(percent)
    seeds = np.random.default_rng(7).integers(1, 1 << 63, 2 * tuples * length, dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=SLICE_BYTES):
                shingles, at = shingle_sets(piece.column("text"), size)
                counts = np.diff(at)
                full = np.flatnonzero(counts)
                keys = np.zeros((len(counts), 2 * tuples), np.uint64)
                ident = np.zeros((len(counts), 2), np.uint64)
                if len(full):
                    starts = at[:-1][full]
                    for i, seed in enumerate(seeds):
                        # The high half of the product orders shingles anew for each seed.
                        lowest = np.minimum.reduceat((shingles ^ (shingles >> np.uint64(29))) * seed, starts)
                        keys[full, i // length] = mix(keys[full, i // length] + lowest)
                    ident[full, 0] = np.add.reduceat(shingles, starts)
                    ident[full, 1] = np.add.reduceat(mix(shingles + seeds[0]), starts)
                keys = keys.view(np.int64)
                lists = lambda m: pa.FixedSizeListArray.from_arrays(pa.array(m.ravel()), tuples).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([
                    piece.column("id"), piece.column("version"), pa.array(counts), pa.array(ident[:, 0].view(np.int64)),
                    pa.array(ident[:, 1].view(np.int64)), lists(keys[:, :tuples]), lists(keys[:, tuples:]),
                ], ["id", "version", "n_shingles", "set_a", "set_b", "left", "right"])

    return run


def _verify(size: int, percent: int):
    """Compares members with the pivot rows that precede them in the sorted partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, pivots = None, []
        for batch in batches:
            for piece in slices(batch, limit=SLICE_BYTES):
                shingles, at = shingle_sets(piece.column("text"), size)
                linked = []
                columns = (piece.column(c).to_pylist() for c in ("pivot", "part", "member", "id"))
                for i, (pivot, part, member, _) in enumerate(zip(*columns)):
                    if (pivot, part) != group:
                        group, pivots = (pivot, part), []
                    mine = shingles[at[i]:at[i + 1]]
                    if not member:
                        pivots.append(mine.copy())
                    for other in pivots if member else ():
                        common = len(np.intersect1d(mine, other, assume_unique=True))
                        if 100 * common >= percent * (len(mine) + len(other) - common):
                            linked.append(i)
                            break
                yield pa.RecordBatch.from_arrays([piece.column(c).take(pa.array(linked, pa.int64())) for c in ("pivot", "id")],
                                                 ["pivot", "id"])

    return run


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, its own included) and ``kept`` (whether that is its own id).

    Documents are linked when ``100 * intersection >= percent * union`` of their sets of
    ``shingle_size``-word shingles (words between ASCII white space, A-Z lower-cased). Texts
    without words, NULL included, are linked with nothing. Ids are integers; rows that
    share an id count as one document, and a row without an id is kept on its own with a
    NULL component.

    Documents with the same set form one class, and only its smallest id goes on. Classes
    that share a table bucket are compared unless links through others join them already.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"),
                        F.col(text_col).alias("text"))
    signed = reliable_checkpoint(texts.mapInArrow(
        _signatures(shingle_size, percent),
        "id long, version long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"))
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = reliable_checkpoint(
        signed.where("n_shingles > 0 and id is not null").groupBy(*same_set)
        .agg(F.min(F.struct("id", "version")).alias("first"), F.first("left").alias("left"), F.first("right").alias("right"))
        .select("first.*", *same_set, "left", "right"))
    close = _links(texts, classes, shingle_size, percent)
    copies = (signed.where("n_shingles > 0").join(classes.select(*same_set, F.col("id").alias("first")), same_set)
              .where("id > first").select("id", "first"))
    found = components(close.union(copies))
    return (signed.join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")))


def _links(texts: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join all classes which similar pairs within the table buckets join.

    In every bucket all members are compared with the one that shares most with others, such as
    the original of many edited copies. Where that leaves several components in a bucket, its
    members are also compared with those that share one of their rarest shingles.
    """
    buckets = (classes.select("id", "right", F.posexplode("left").alias("i", "a"))
               .select("id", "i", "a", F.posexplode("right").alias("j", "b"))
               .select("id", F.xxhash64("i", "a", "j", "b").alias("key")))
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = reliable_checkpoint(buckets.join(shared, "key"))
    weights = met.groupBy("id").agg(F.sum("members").alias("weight"))
    members = reliable_checkpoint(met.join(weights, "id").select("key", "id", "weight"))
    compared = reliable_checkpoint(
        texts.join(classes.select("id", "version", F.col("n_shingles").alias("n")).join(weights, "id"), ["id", "version"])
        .select("id", "version", "n", "text"))
    pivots = members.groupBy("key").agg(F.max(F.struct("weight", "id")).alias("top")).select("key", F.col("top.id").alias("pivot"))
    close = _linked(compared, members.join(pivots, "key").where("id != pivot").select("id", "pivot").distinct(), size, percent)
    placed = members.join(components(close), "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    undecided = _mixed(placed, "key").select("id", "component").distinct()
    return close.union(_linked(compared, _may_be_similar(compared.join(undecided, "id"), size, percent), size, percent))


def _mixed(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key has several components; ``largest`` is the one with most rows."""
    mixed = (rows.groupBy(key, "component").agg(F.count("*").alias("rows")).groupBy(key)
             .agg(F.count("*").alias("components"), F.max(F.struct("rows", "component")).alias("most")).where("components > 1"))
    return rows.join(mixed.select(key, F.col("most.component").alias("largest")), key)


def _shingles(size: int):
    """A row for every distinct shingle of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=SLICE_BYTES):
                shingles, at = shingle_sets(piece.column("text"), size)
                row = pa.array(np.repeat(np.arange(piece.num_rows), np.diff(at)))
                names = ["id", "version", "n", "component"]
                yield pa.RecordBatch.from_arrays([*(piece.column(c).take(row) for c in names), pa.array(shingles.view(np.int64))],
                                                 [*names, "shingle"])

    return run


def _may_be_similar(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of texts of different components that can be similar enough.

    Shingles have one order, from the rarest to the most frequent. Two texts have no more in
    common than follows their first common shingle in either of them (``rest``, itself
    included). So they meet at a shingle that has enough of both texts behind it, and most of
    what edited copies have there is in no other text.
    """
    shingles = reliable_checkpoint(texts.mapInArrow(_shingles(size), "id long, version long, n long, component long, shingle long"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    backwards = Window.partitionBy("id", "version").orderBy(F.desc("texts"), F.desc("shingle"))
    # A text in several rows has its shingles several times, which share a rank.
    first = shingles.join(common, "shingle").withColumn("rest", F.dense_rank().over(backwards)).where(100 * F.col("rest") >= percent * F.col("n"))
    met = reliable_checkpoint(_mixed(reliable_checkpoint(first.select("shingle", "id", "component", "n", "rest")), "shingle"))
    others = met.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "rest")))
    rest = F.least("rest", "other_rest")
    # Either of two texts outside the largest component would find the other.
    once = (F.col("other_component") == F.col("largest")) | (F.col("id") < F.col("other_id"))
    return (met.where("component != largest").join(others, "shingle")
            .where((F.col("component") != F.col("other_component")) & once & (100 * rest >= percent * (F.col("n") + F.col("other_n") - rest)))
            .select("id", F.col("other_id").alias("pivot")).distinct())


def _linked(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough. Large groups are dealt out in
    parts, each with its own copy of the pivot's text."""
    pairs = reliable_checkpoint(pairs)
    parts = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK_GROUP).cast("int").alias("parts"))
    members = pairs.join(parts, "pivot").select(
        "id", "pivot", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(True).alias("member"))
    heads = parts.select(F.col("pivot").alias("id"), "pivot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                         F.lit(False).alias("member"))
    groups = (texts.join(members.union(heads), "id").select("pivot", "part", "member", "id", "text")
              .repartition("pivot", "part").sortWithinPartitions("pivot", "part", "member"))
    return reliable_checkpoint(groups.mapInArrow(_verify(size, percent), "pivot long, id long"))
