"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

One weight per word is shared by all grades; grades differ only in their thresholds:
P(grade > k) = sigmoid(w . x - threshold_k). The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.wordhash import ASCII_LOWER, mix, slices, span_hashes, text_bytes, words_of
from rillet.session import reliable_checkpoint

BUCKETS = 1 << 20
STEM_BYTES = 5
#: Words end at white space and ASCII punctuation.
SEPARATOR = np.ones(256, bool)
SEPARATOR[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every distinct word of every text and of every distinct word
    beginning, which inflected forms and compounds share; sorted by row."""
    words = words_of(column, lower_ascii=True, separator=SEPARATOR)
    rows = np.repeat(np.arange(len(column)), np.diff(words.first))
    long = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    raw = ASCII_LOWER[text_bytes(column)[0]]
    stems = mix(span_hashes(raw, words.starts[long], words.starts[long] + STEM_BYTES))
    hashes = np.concatenate([words.hashes, stems])
    pairs = np.unique(np.concatenate([rows, rows[long]]) * BUCKETS + (hashes & np.uint64(BUCKETS - 1)).astype(np.int64))
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class OrdinalModel:
    weights: np.ndarray  # per bucket
    thresholds: np.ndarray  # ascending, one fewer than grades

    def above(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        """P(grade > k) for every text and threshold."""
        return _sigmoid(np.bincount(rows, self.weights[buckets], n)[:, None] - self.thresholds)


def fit_ordinal(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, n_features: int, penalty: float = 3e-4,
                steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood of the grades, found by
    gradient steps scaled per parameter. Thresholds stay ordered: gaps are exponentials."""
    n, top = len(grades), int(grades.max()) if len(grades) else 0
    share = np.array([(grades > k).mean() for k in range(top)])
    first = -np.log(np.clip(share, 1e-4, 1 - 1e-4) / (1 - np.clip(share, 1e-4, 1 - 1e-4)))
    theta = np.concatenate([np.zeros(n_features), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, gaps = theta[:n_features], np.exp(theta[n_features + 1:])
        thresholds = theta[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[features], n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        # The likelihood of grade g is S(high) - S(low) with the thresholds around it.
        high, low = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        high[grades == top], low[grades == 0] = 1, 0
        mass = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / mass, low * (1 - low) / mass
        slope = (d_high - d_low) / n  # of the negative log-likelihood, by the score
        by_threshold = np.array([(d_low[grades == k + 1].sum() - d_high[grades == k].sum()) / n for k in range(top)])
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(features, slope[rows], n_features) + penalty * np.sign(weights) / 10
                                   + penalty * weights, by_gap[:1], by_gap[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta = theta - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    gaps = np.exp(theta[n_features + 1:])
    return theta[:n_features], theta[n_features] + np.concatenate([[0], np.cumsum(gaps)])


def fit(docs: DataFrame, grades: DataFrame, grade_col: str = "grade", max_labelled: int = 12_000, min_documents: int = 8,
        id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Learn from ``grades`` (id and a grade from 0 up) and the texts they belong to.

    At most ``max_labelled`` graded rows are used, those whose ids hash lowest; words found
    in fewer than ``min_documents`` of them have no weight. Rows without id or grade are
    skipped. With fewer than two grades present, every text gets the lowest.
    """
    sample = (grades.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("graded")).agg(F.max(grade_col).cast("int").alias("grade"))
              .orderBy(F.xxhash64("graded"), "graded").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("graded"), F.col(text_col).alias("text"))
    chosen = texts.join(reliable_checkpoint(sample), "graded").select("graded", "grade", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                rows, buckets = distinct_words(piece.column("text"))
                at = np.searchsorted(rows, np.arange(piece.num_rows + 1))
                packed = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([piece.column("graded"), piece.column("grade"), pa.array(packed, pa.binary())],
                                                 ["graded", "grade", "words"])

    found = chosen.mapInArrow(features, f"graded {dict(docs.dtypes)[id_col]}, grade int, words binary").collect()
    found.sort(key=lambda r: (r.graded, r.words))
    levels = np.array([r.grade for r in found], np.int64)
    if not len(levels) or levels.max() < 1:
        return OrdinalModel(np.zeros(BUCKETS), np.array([40.0]))
    words = [np.frombuffer(r.words, np.int32) for r in found]
    rows, buckets = np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate(words)
    used = np.flatnonzero(np.bincount(buckets, minlength=BUCKETS) >= min_documents)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    known = place[buckets] >= 0
    weights, thresholds = fit_ordinal(rows[known], place[buckets[known]], levels, len(used))
    every = np.zeros(BUCKETS)
    every[used] = weights
    return OrdinalModel(every, thresholds)


def marker_grades(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Severity grades for texts that are only labelled toxic or not: 0 for the others, and
    2 for toxic texts with more marker words than the average toxic text, else 1. Markers
    are words at least twenty times as frequent among toxic as among other labelled texts
    and found in two percent of the toxic ones."""
    # Texts are split after the join: as lists of words they take twice the space in its shuffle.
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    split = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("toxic"))
    words = reliable_checkpoint(texts.join(marked, id_col).select(id_col, "toxic", F.explode(split).alias("word"))
                                .groupBy(id_col, "toxic", "word").agg(F.count("*").alias("n")).where("word != ''")
                                .where(F.col("toxic").isNotNull()))
    totals = marked.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    sums = words.groupBy("word").agg(F.sum("toxic").alias("in_bad"), F.sum(1 - F.col("toxic")).alias("in_good"))
    markers = (sums.join(F.broadcast(totals)).where("in_bad >= 0.02 * bad and in_bad * good >= 20 * (in_good + 1) * bad").select("word"))
    counts = words.where("toxic = 1").join(markers, "word").groupBy(id_col).agg(F.sum("n").alias("markers"))
    mean = counts.agg(F.avg("markers").alias("mean"))
    severe = counts.join(F.broadcast(mean)).where("markers > mean").select(id_col, F.lit(1).alias("more"))
    return marked.join(severe, id_col, "left").select(id_col, (F.col("toxic") + F.coalesce("more", F.lit(0))).cast("int").alias("grade"))


def severity(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``severity`` (the expected grade) and ``grade`` (the highest grade that is
    reached with a probability of one half) of every row, NULL and empty texts included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                above = shared.value.above(*distinct_words(piece.column("text")), piece.num_rows)
                yield pa.RecordBatch.from_arrays([
                    piece.column("id"), pa.array(above.sum(1)), pa.array((above >= 0.5).sum(1).astype(np.int32))],
                    ["id", "severity", "grade"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, severity double, grade int").withColumnRenamed("id", id_col))
