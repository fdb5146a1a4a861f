"""Text quality scored by a vote of the most similar labelled documents.

Documents become latent-semantic vectors: relative frequencies of byte trigrams (which show
encoding debris, shouting, word lists and repetition in any language), projected on the
leading singular vectors of a labelled sample. Each document is compared with every
labelled vector, block by block, and its nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.wordhash import slices, text_bytes
from rillet.session import reliable_checkpoint

BUCKETS = 4096  # hashed trigrams
REPETITION_WEIGHT = 16
SLICE_BYTES = 2 << 20
BLOCK_ROWS = 256  # texts counted and compared at a time: a row of counts takes 32 KB


@dataclass
class NeighbourModel:
    """A projection from trigram frequencies and the labelled vectors (rows of length 1)."""

    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, frequencies: np.ndarray) -> np.ndarray:
        latent = (frequencies - self.mean) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, frequencies: np.ndarray) -> np.ndarray:
        """The labels' mean over the nearest vectors, weighted by similarity to a power that
        lets close neighbours outvote distant ones."""
        similarity = self.embed(frequencies) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(similarity, near, 1), 1e-3, 1) ** 8
        return np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1)


def trigram_frequencies(column: pa.Array) -> np.ndarray:
    """Square roots of the relative frequencies of hashed byte trigrams, one row per text,
    then one column for their concentration, which is high where words repeat over and
    over. Texts of fewer than three bytes have a zero row."""
    raw, offsets = text_bytes(column)
    n = len(offsets) - 1
    if len(raw) < 3:
        return np.zeros((n, BUCKETS + 1), np.float32)
    b = raw.astype(np.uint32)
    bucket = ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20))
    row = np.repeat(np.arange(n), np.diff(offsets))
    inside = row[:-2] == row[2:]
    counts = np.bincount(row[:-2][inside] * BUCKETS + bucket[inside], minlength=n * BUCKETS).reshape(n, BUCKETS)
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    # The chance that two trigrams of a text are equal; it does not depend on its length.
    repeated = (counts * (counts - 1)).sum(1, keepdims=True) / np.maximum(total * (total - 1), 1)
    return np.sqrt(np.hstack([counts / total, REPETITION_WEIGHT * repeated])).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, max_labelled: int = 4000, rank: int = 48,
        neighbours: int = 25, id_col: str = "doc_id", text_col: str = "text") -> NeighbourModel:
    """Build the model from ``labels`` (id and a 0/1 column) and the texts they belong to.

    At most ``max_labelled`` labelled rows are used, those whose ids hash lowest: this is
    the size of the broadcast model and the cost per document. Rows with a NULL id or
    label are skipped. Without any label every score is 0.5.
    """
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
    chosen = texts.join(reliable_checkpoint(sample), "labelled").select("labelled", "label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=SLICE_BYTES, rows=BLOCK_ROWS):
                packed = [row.tobytes() for row in trigram_frequencies(piece.column("text")).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([piece.column("labelled"), piece.column("label"), pa.array(packed, pa.binary())],
                                                 ["labelled", "label", "row"])

    rows = chosen.mapInArrow(features, f"labelled {dict(docs.dtypes)[id_col]}, label double, row binary").collect()
    if not rows:
        zero = np.zeros((BUCKETS + 1, 1), np.float32)
        return NeighbourModel(zero[:, 0], zero, zero[:1], np.array([0.5]), 1)
    rows.sort(key=lambda r: (r.labelled, r.row))
    x = np.stack([np.frombuffer(r.row, np.float16) for r in rows]).astype(np.float32)
    mean = x.mean(0)
    projection = _leading_vectors(x - mean, min(rank, len(x)))
    model = NeighbourModel(mean, projection, np.zeros(0), np.array([r.label for r in rows]), neighbours)
    model.vectors = model.embed(x)
    return model


def _leading_vectors(x: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal((x.shape[1], min(rank + 16, x.shape[1]))).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    return (basis @ np.linalg.svd(x @ basis, full_matrices=False)[2].T)[:, :rank]


def scorer(spark: SparkSession, model: NeighbourModel) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1, NULL and empty ones included."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], ["text"])
        parts = [shared.value.score(trigram_frequencies(x.column("text"))) for x in slices(batch, limit=SLICE_BYTES, rows=BLOCK_ROWS)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]), pa.float64())

    return score
