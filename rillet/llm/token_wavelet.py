"""Token ids stored as one wavelet matrix per shard.

A shard holds the tokens of a run of documents as bit planes: plane 0 has the highest bit
of every id in text order; each further plane follows after moving the ids whose bit was 0
to the front. With running counts of ones beside each plane, one compressed file answers
which id stands at a position, how often an id occurs before it, and where the n-th
occurrence of an id is, without unpacking the shard.

File format: Parquet, one row per shard, columns as in :data:`SHARD_SCHEMA`. Shards of one
part follow each other in document order and parts are numbered in document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.subwords import encoder
from rillet.llm.wordhash import slices

SHARD_SCHEMA = """part int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
                  zeros array<long>, planes array<binary>"""
BLOCK_BYTES = 64  # one running count for every 512 bits
SHARD_BYTES = 4 << 20  # text bytes gathered into one shard


class WaveletMatrix:
    """Rank, select and access over a sequence of non-negative ids."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes]):
        self.n, self.zeros = n, [int(z) for z in zeros]
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._counts: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        zeros, planes = [], []
        for bit in range(width - 1, -1, -1):
            ones = ((ids >> bit) & 1).astype(bool)
            planes.append(np.packbits(ones).tobytes())
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[ones]])
        return cls(len(ids), zeros, planes)

    def decode(self) -> np.ndarray:
        """All ids in text order."""
        ids = np.zeros(self.n, np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            above = np.empty(self.n, np.uint32)
            above[~ones] = ids[:self.zeros[level]]
            above[ones] = ids[self.zeros[level]:] | np.uint32(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before a position."""
        plane = self.planes[level]
        if level not in self._counts:
            per = np.add.reduceat(np.bitwise_count(plane).astype(np.int64), np.arange(0, len(plane), BLOCK_BYTES)) \
                if len(plane) else np.zeros(0, np.int64)
            self._counts[level] = np.concatenate([[0], np.cumsum(per)])
        block, byte = at // (8 * BLOCK_BYTES), at // 8
        count = int(self._counts[level][block])
        count += int(np.bitwise_count(plane[block * BLOCK_BYTES:byte]).sum())
        return count + (int(plane[byte]) >> (8 - at % 8)).bit_count() if at % 8 else count

    def access(self, at: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            before = self._ones(level, at)
            one = self._ones(level, at + 1) - before
            value = value * 2 + one
            at = zeros + before if one else at - before
        return value

    def _range(self, token: int, upto: int) -> tuple[int, int]:
        """Where the occurrences of an id before a position lie below the last plane."""
        lo, hi = 0, upto
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, lo), self._ones(level, hi)
            if token >> (len(self.zeros) - 1 - level) & 1:
                lo, hi = zeros + a, zeros + b
            else:
                lo, hi = lo - a, hi - b
        return lo, hi

    def rank(self, token: int, upto: int) -> int:
        """Occurrences of an id before a position."""
        if token >> len(self.zeros):
            return 0
        lo, hi = self._range(token, upto)
        return hi - lo

    def select(self, token: int, nth: int) -> int:
        """Position of the n-th occurrence (from 0) of an id."""
        if not 0 <= nth < self.rank(token, self.n):
            raise IndexError(nth)
        at = self._range(token, self.n)[0] + nth
        for level in range(len(self.zeros) - 1, -1, -1):
            one = token >> (len(self.zeros) - 1 - level) & 1
            want = at - self.zeros[level] if one else at
            lo, hi = 0, self.n  # the smallest prefix that holds want + 1 such bits
            while lo < hi:
                mid = (lo + hi) // 2
                ones = self._ones(level, mid + 1)
                if (ones if one else mid + 1 - ones) <= want:
                    lo = mid + 1
                else:
                    hi = mid
            at = lo
        return at


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every document and store the ids at ``path`` in ascending document order.

    A NULL text is empty; ``end_id``, if given, ends every document. Documents are spread
    over parts by ranges of their id, so the source or length of a document puts no extra
    load on one task, and a part holds only one shard in memory at a time.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_path)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch, limit=SHARD_BYTES):
                ids, at = tokenizer.encode(piece.column("text"))
                sizes = np.diff(at)
                if end_id is not None:
                    ids, sizes = np.insert(ids, at[1:], end_id), sizes + 1
                matrix = WaveletMatrix.build(ids, max(tokenizer.width, int(end_id or 0).bit_length()))
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "part_start": start, "n_tokens": len(ids),
                    "doc_ids": piece.column("doc_id").to_numpy(), "doc_tokens": sizes,
                    "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes],
                }], schema=_arrow_schema())
                start += len(ids)

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def _arrow_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                      ("doc_ids", longs), ("doc_tokens", longs), ("zeros", longs), ("planes", pa.list_(pa.binary()))])


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[dict, WaveletMatrix]]:
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i] for name in batch.schema.names}
        planes = [p.as_py() for p in row["planes"]]
        yield row, WaveletMatrix(row["n_tokens"].as_py(), row["zeros"].as_py(), planes)


def document_tokens(shards: DataFrame) -> DataFrame:
    """One row per stored document: its id, where it starts among the tokens of all
    documents, its number of tokens and the CRC-32 of its ids as little-endian 32-bit
    integers, all read from the shards."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, matrix in _matrices(batch):
                data = memoryview(matrix.decode().astype("<u4")).cast("B")
                sizes = row["doc_tokens"].values.to_numpy()
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), row["part"].as_py(), np.int32)), row["doc_ids"].values,
                    pa.array(ends - sizes + row["part_start"].as_py()), pa.array(sizes), pa.array(crc, pa.int64()),
                ], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    docs = shards.mapInArrow(read, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row per part: a running total over them is small however large the corpus is.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select("part", before.alias("before"))
    return docs.join(starts, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_occurrences(shards: DataFrame, token: int) -> DataFrame:
    """Every place of a token id: document and position in it, found by select alone."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, matrix in _matrices(batch):
                places = np.array([matrix.select(token, i) for i in range(matrix.rank(token, matrix.n))], np.int64)
                ends = np.cumsum(row["doc_tokens"].values.to_numpy())
                doc = np.searchsorted(ends, places, "right")
                starts = np.concatenate([[0], ends])[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"].values.to_numpy()[doc]), pa.array(places - starts)], ["doc_id", "position"])

    return shards.mapInArrow(find, "doc_id long, position long")
