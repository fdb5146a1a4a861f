"""Batch tokenisation with a public tokenizer file that encodes each distinct word once.

The vocabulary ``word_bpe_49k.json`` drops white space and never joins text across it, and
a run of letters never shares a token with the punctuation beside it. A text's ids are
therefore the ids of its units (letter runs, punctuation runs, everything else up to white
space) in order, and frequent units need to go through the tokenizer only once per worker.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from rillet.llm.wordhash import WHITESPACE, ragged, span_hashes, text_bytes

# Byte classes. Only punctuation that no special pattern or special token uses may be cut
# off a word; apostrophes, '<', '|' and '>' stay with their neighbours.
_SPACE, _LETTER, _MARK, _OTHER = 0, 1, 2, 3
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[WHITESPACE] = _SPACE
_CLASS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_CLASS[list(b'.,;:!?()"*%&$#')] = _MARK

CACHE_SLOTS = 1 << 22  # units remembered per Python worker, in about 100 MB
CACHED_IDS = 8  # longer units are encoded again in every batch


class UnitEncoder:
    """Encodes Arrow text columns; remembers the ids of short units in a fixed-size table."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.keys = np.zeros(CACHE_SLOTS, np.uint64)
        self.sizes = np.zeros(CACHE_SLOTS, np.uint8)
        self.ids = np.zeros((CACHE_SLOTS, CACHED_IDS), np.uint16 if self.width <= 16 else np.uint32)

    @property
    def width(self) -> int:
        """Bits that hold any id of the vocabulary."""
        return max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())

    def _units(self, raw: np.ndarray, offsets: np.ndarray):
        """Start and end of every unit, and for each text its first unit."""
        kind = _CLASS[raw]
        cut = np.zeros(len(raw) + 1, bool)
        cut[offsets] = True
        if len(raw):
            a, b = kind[:-1], kind[1:]
            cut[1:-1] |= (a == _SPACE) != (b == _SPACE)
            cut[1:-1] |= ((a == _LETTER) & (b == _MARK)) | ((a == _MARK) & (b == _LETTER))
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        used = kind[starts] != _SPACE if len(starts) else np.zeros(0, bool)
        starts, ends = starts[used], ends[used]
        return starts, ends, np.searchsorted(starts, offsets, "left")

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and the n + 1 offsets of the texts in them."""
        raw, offsets = text_bytes(column)
        if len(raw) and (b"<|" in raw.tobytes()):
            return self._encode_whole(column)
        starts, ends, first = self._units(raw, offsets)
        # A unit of ASCII letters alone means the same in either case.
        letters = np.zeros(len(raw) + 1, np.int64)
        np.cumsum(_CLASS[raw] == _LETTER, out=letters[1:])
        plain = letters[ends] - letters[starts] == ends - starts
        lowered = raw.copy()
        lowered[ragged(starts[plain], (ends - starts)[plain])] |= 0x20
        unique, where = np.unique(span_hashes(lowered, starts, ends), return_inverse=True)
        example = np.zeros(len(unique), np.int64)
        example[where] = np.arange(len(where))
        ids, at = self._lookup(unique, lowered, starts[example], ends[example], plain[example])
        sizes = np.diff(at)
        total = np.concatenate([[0], np.cumsum(sizes[where])])
        return ids[ragged(at[:-1][where], sizes[where])], total[first]

    def _lookup(self, unique, raw, starts, ends, plain) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every distinct unit, back to back with offsets."""
        slot = (unique & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        known = (self.keys[slot] == unique) & (self.sizes[slot] > 0)
        new = np.flatnonzero(~known)
        data = raw.tobytes()
        texts = [data[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        # Normalising and splitting leave a run of lower-case letters as it is.
        tokenize, encode = self.model.tokenize, self.tokenizer.encode
        found = [[t.id for t in tokenize(x)] if simple else encode(x, add_special_tokens=False).ids
                 for x, simple in zip(texts, plain[new].tolist())]
        sizes = self.sizes[slot].astype(np.int64)
        sizes[new] = np.fromiter(map(len, found), np.int64, len(found))
        at = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.empty(at[-1], self.ids.dtype)
        old = np.flatnonzero(known)
        kept = self.ids[slot[old]]
        ids[ragged(at[old], sizes[old])] = kept[np.arange(CACHED_IDS) < sizes[old][:, None]]
        flat = np.fromiter((i for x in found for i in x), self.ids.dtype, int(sizes[new].sum()))
        ids[ragged(at[new], sizes[new])] = flat
        short = new[(sizes[new] > 0) & (sizes[new] <= CACHED_IDS)]
        # Of several units that fall into one slot the last one stays, whole.
        short = short[len(short) - 1 - np.unique(slot[short][::-1], return_index=True)[1]]
        column = np.arange(CACHED_IDS) < sizes[short][:, None]
        rows = np.zeros((len(short), CACHED_IDS), self.ids.dtype)
        rows[column] = ids[ragged(at[short], sizes[short])]
        self.keys[slot[short]], self.sizes[slot[short]], self.ids[slot[short]] = unique[short], sizes[short], rows
        return ids, at

    def _encode_whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Texts that may spell a special token go through the tokenizer whole."""
        texts = [x or "" for x in column.to_pylist()]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        return np.fromiter((i for x in found for i in x), self.ids.dtype, int(at[-1])), at


_ENCODERS: dict[str, UnitEncoder] = {}


def encoder(path: str) -> UnitEncoder:
    """The encoder of a vocabulary file, kept for the life of the Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = UnitEncoder(path)
    return _ENCODERS[path]
