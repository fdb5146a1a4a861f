"""Token counts of greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie whose nodes carry a failure link and the number of pieces that
following the link completes. A word is then read once, character by character: where the
trie has no way on, the link leads to the state after the longest match, and its count is
added. The time is linear in the length of the word, whatever the vocabulary.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.wordhash import slices, text_bytes, words_of

CACHE_SLOTS = 1 << 22  # words whose count a Python worker remembers, in 40 MB
MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class LongestMatchAutomaton:
    """Counts the pieces that greedy longest match cuts a word into.

    ``initial`` pieces may start a word and ``inner`` ones continue it. A word that cannot
    be cut into pieces counts as one unknown token.
    """

    def __init__(self, initial: Iterable[str], inner: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]  # node 0 starts a word, node 1 continues it
        whole = [False, False]
        for root, pieces in enumerate((initial, inner)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in self.next[node]:
                        self.next[node][char] = len(self.next)
                        self.next.append({})
                        whole.append(False)
                    node = self.next[node][char]
                whole[node] = node > 1
        # link -1: no match; popped: pieces completed on the way along the link.
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                if whole[child]:
                    self.link[child], self.popped[child] = 1, 1
                else:
                    at, popped = self.link[node], self.popped[node]
                    while at >= 0 and char not in self.next[at]:
                        popped += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[child], self.popped[child] = self.next[at][char], popped
                queue.append(child)

    def count(self, word: str) -> int:
        if not word:
            return 0
        node, total = 0, 0
        following, link, popped = self.next, self.link, self.popped
        for char in word:
            while char not in following[node]:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = following[node][char]
        while node != 1:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return total


class WordCounter:
    """An automaton with the counts of recent words in a table of fixed size."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.automaton = LongestMatchAutomaton([p[1:] for p in pieces if p[0] == MARK and p.strip(MARK)],
                                               [p for p in pieces if p[0] != MARK])
        self.keys, self.counts = np.zeros(CACHE_SLOTS, np.uint64), np.zeros(CACHE_SLOTS, np.int32)

    def counts_of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of every text."""
        words = words_of(column)
        slot = (words.hashes & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        counts = np.where(self.keys[slot] == words.hashes, self.counts[slot], 0)
        missing = np.flatnonzero(counts == 0)
        unique, first, where = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
        data, count = text_bytes(column)[0].tobytes(), self.automaton.count
        spans = zip(words.starts[missing[first]].tolist(), words.ends[missing[first]].tolist())
        found = np.fromiter((count(data[a:b].decode()) for a, b in spans), np.int32, len(unique))
        counts[missing] = found[where]
        slot = (unique & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        last = len(slot) - 1 - np.unique(slot[::-1], return_index=True)[1]
        self.keys[slot[last]], self.counts[slot[last]] = unique[last], found[last]
        total = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(words.first), np.diff(total[words.first])


_COUNTERS: dict[str, WordCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words`` (between ASCII white space) and ``n_tokens`` of every row.

    The vocabulary comes from a SentencePiece file: its pieces with a leading word mark may
    start a word, the others continue one. NULL and empty texts have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _COUNTERS:
            _COUNTERS[model_path] = WordCounter(model_path)
        for batch in batches:
            for piece in slices(batch):
                words, tokens = _COUNTERS[model_path].counts_of(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(words), pa.array(tokens)],
                                                 ["id", "n_words", "n_tokens"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, n_words long, n_tokens long").withColumnRenamed("id", id_col))
