"""Vectorised word splitting and hashing of Arrow text columns.

Several operators compare or count words by a 64-bit hash. The functions here find the
words of a whole Arrow batch and hash them with a handful of numpy passes over the raw
UTF-8 bytes, without creating a Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Bytes hashed at a time: bounds the working memory of a batch with very long texts.
CHUNK_BYTES = 1 << 22

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(BASE, 1)
_INV = _powers(INVERSE, 1)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POW, _INV
    if len(_POW) < n:
        size = max(n, 1 << 16)
        size = 1 << (size - 1).bit_length()
        _POW, _INV = _powers(BASE, size), _powers(INVERSE, size)
    return _POW, _INV


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back and the n + 1 offsets; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[off[0]:off[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, off - off[0]


@dataclass
class Words:
    """Words of a batch: text ``i`` owns words ``first[i]`` to ``first[i + 1] - 1``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
        part = raw[base:ends[upto - 1]]
        power, inverse = _tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=total[1:])
        lo, hi = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = (total[hi] - total[lo]) * inverse[lo]
        at = upto
    return mix(out)


def words_of(column: pa.Array, lower_ascii: bool = False, separator: np.ndarray = WHITESPACE) -> Words:
    """Split every text at the bytes marked in ``separator`` and hash its words."""
    raw, offsets = text_bytes(column)
    if lower_ascii:
        raw = ASCII_LOWER[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~separator[raw]
    change = inside[1:] != inside[:-1]
    # A text boundary separates words even where both neighbours are word bytes.
    joined = offsets[1:-1]
    joined = joined[inside[joined] & inside[joined + 1]] if len(joined) else joined
    joined = np.unique(joined)
    edges = np.flatnonzero(change)
    starts, ends = edges[0::2], edges[1::2]
    if len(joined):
        starts = np.sort(np.concatenate([starts, joined]))
        ends = np.sort(np.concatenate([ends, joined]))
    first = np.searchsorted(starts, offsets, "left")
    return Words(span_hashes(raw, starts, ends), starts, ends, first)


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values (order matters)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * BASE + hashes[i:i + n]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 8 << 20, rows: int = 1 << 20):
    """Cut a batch into runs of at most ``rows`` rows holding about ``limit`` bytes of text
    each, so that the working memory does not depend on how long or short the texts are."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), np.int64)
    total = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        upto = max(at + 1, min(at + rows, int(np.searchsorted(total, before + limit, "right"))))
        yield batch.slice(at, upto - at)
        at = upto


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i] .. starts[i] + lengths[i] - 1``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)
