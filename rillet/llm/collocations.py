"""Collocations: phrases that occur far more often than their parts would suggest.

Frequent phrases are found level by level. A phrase of k words can only be frequent if its
first and its last k - 1 words are, so workers count only such places of a text. They know the
frequent words, which number the words of a phrase, and for each level a bit table of fixed size
that marks the hashes of its frequent phrases. Phrases themselves stay distributed: a mark that
two hashes share only lets a rare phrase be counted, and its count then drops it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.wordhash import ASCII_LOWER, combine, mix, ragged, slices, span_hashes, text_bytes, words_of
from rillet.operators.ordering import top_n_per_group
from rillet.session import reliable_checkpoint

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATOR = BREAK.copy()
SEPARATOR[[0x20, 0x09]] = True
TRIE_PHRASES = 2_000_000  # frequent words fetched at a time for the table that numbers them
SLICE_BYTES = 256 << 10  # text that a worker holds at a time
PHRASES_HELD = 1 << 18  # counted phrases that a worker gathers before it hands them on
HASH_BITS = 26  # the broadcast table that marks the hashes of frequent phrases has 2 ** 26 bits
UNKNOWN_LANGUAGE = "und"


@dataclass
class Text:
    """The words of a batch of texts. ``part`` tells the pieces between breaks apart, and
    ``key`` identifies a word of a language."""

    key: np.ndarray
    row: np.ndarray
    part: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    raw: np.ndarray


def read_text(piece: pa.RecordBatch) -> Text:
    words = words_of(piece.column("text"), lower_ascii=True, separator=SEPARATOR)
    raw, _ = text_bytes(piece.column("text"))
    names, offsets = text_bytes(piece.column("lang"))
    row = np.repeat(np.arange(piece.num_rows), np.diff(words.first))
    key = mix(words.hashes ^ mix(span_hashes(names, offsets[:-1], offsets[1:]))[row])
    breaks = np.cumsum(BREAK[raw], dtype=np.int32)
    return Text(key, row, (breaks[words.starts] if len(row) else np.zeros(0, np.int32)) + row, words.starts, words.ends, raw)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct word of some texts, with its language and how often it occurs."""
    for batch in batches:
        for piece in slices(batch, limit=SLICE_BYTES):
            text = read_text(piece)
            _, at, n = np.unique(text.key, return_index=True, return_counts=True)
            lengths = text.ends[at] - text.starts[at]
            spelled = ASCII_LOWER[text.raw[ragged(text.starts[at], lengths)]]
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(spelled)])
            yield pa.RecordBatch.from_arrays([piece.column("lang").take(pa.array(text.row[at])), words.cast(pa.string()), pa.array(n)],
                                             ["lang", "text", "n"])


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the key of every word: ``text`` holds one word a row."""
    for batch in batches:
        for piece in slices(batch, limit=SLICE_BYTES):
            yield piece.append_column("key", pa.array(read_text(piece).key.view(np.int64)))


def _widths(size: int, words: int) -> list[int]:
    """How many words each number of a phrase of ``size`` words holds, if there are ``words``."""
    most = 1
    while most < size and words ** (most + 1) < 1 << 63:
        most += 1
    return [min(most, size - at) for at in range(0, size, most)]


def _columns(size: int, words: int) -> list[str]:
    return [f"part{i}" for i in range(len(_widths(size, words)))]


def _added_up(columns: list[np.ndarray]) -> list[np.ndarray]:
    """The distinct rows of all columns but the last, which is added up for each of them."""
    order = np.lexsort(columns[:-1])
    *columns, n = (column[order] for column in columns)
    new = np.ones(len(order), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    first = np.flatnonzero(new)
    return [*(column[first] for column in columns), np.add.reduceat(n, first) if len(first) else n]


def _gathered(counts: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Counts of many slices, with those of the same phrase added up as far as memory allows."""
    held, rows = [], 0
    for some in counts:
        held.append(some)
        rows += len(some[-1])
        if rows >= PHRASES_HELD:
            held = [_added_up([np.concatenate(column) for column in zip(*held)])]
            rows = len(held[0][-1])
            if rows >= PHRASES_HELD // 2:
                yield held[0]
                held, rows = [], 0
    if rows:
        yield _added_up([np.concatenate(column) for column in zip(*held)])


def _count_phrases(frequent, marks, size: int):
    """Every distinct phrase of ``size`` frequent words whose shorter phrases are marked, as numbers
    made of the places of its words in ``frequent``, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        words = frequent.value
        for batch in batches:
            for piece in slices(batch, limit=SLICE_BYTES):
                text = read_text(piece)
                places = len(text.key) - size + 1
                if places <= 0:
                    continue
                place = np.minimum(np.searchsorted(words, text.key), len(words) - 1)
                known = words[place] == text.key
                fits = text.part[:places] == text.part[size - 1:]
                for i in range(size):
                    fits &= known[i:i + places]
                if marks:
                    shorter = _marked(marks.value, combine(text.key, size - 1))
                    fits &= shorter[:-1] & shorter[1:]
                at, columns = np.flatnonzero(fits), []
                for width in _widths(size, len(words)):
                    columns.append(reduce(lambda number, i: number * len(words) + place[at + i], range(width), np.zeros(len(at), np.int64)))
                    at = at + width
                yield _added_up([*columns, np.ones(len(at), np.int64)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _gathered(count(batches)):
            yield pa.RecordBatch.from_arrays([*map(pa.array, counts)], [*_columns(size, len(frequent.value)), "n"])

    return run


def _with_word_keys(frequent, size: int):
    """Turns the numbers of phrases back into the keys of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = frequent.value
        for batch in batches:
            keys, at = np.empty((batch.num_rows, size), np.int64), 0
            for column, width in zip(_columns(size, len(words)), _widths(size, len(words))):
                number, at = batch.column(column).to_numpy(), at + width
                for i in range(1, width + 1):
                    number, place = np.divmod(number, len(words))
                    keys[:, at - i] = words[place].view(np.int64)
            offsets = np.arange(0, keys.size + 1, size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())), batch.column("n")], ["keys", "n"])

    return run


def _slots(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``blocks`` of 64 marks belongs to a hash, and which mark in it."""
    slot = hashes >> np.uint64(59 - blocks.bit_length())
    return (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block, bit = _slots(hashes, len(table))
    return (table[block] >> bit & np.uint64(1)).astype(bool)


def _marks(level: DataFrame, size: int) -> np.ndarray:
    """A table of bits with a mark for the hash of every phrase of ``level``."""

    blocks = 1 << (HASH_BITS - 6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").flatten().to_numpy().view(np.uint64)
            block, bit = _slots(combine(keys, size)[::size], blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array((np.uint64(1) << bit).view(np.int64))], ["block", "bits"])

    found = level.select("keys").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(blocks, np.uint64)
    table[found.column("block").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _word_keys(words: DataFrame) -> np.ndarray:
    """The sorted keys of all words."""
    parts = -(-words.count() // TRIE_PHRASES)
    tables = (words.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).select("key").toArrow() for part in range(parts))
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(t.column("key").to_numpy().view(np.uint64) for t in tables)]))


def _frequent_phrases(texts: DataFrame, words: DataFrame, min_count: int, max_words: int) -> DataFrame | None:
    """The phrases of 2 to ``max_words`` words with at least ``min_count`` occurrences: ``keys`` of
    their words and ``n``."""
    context, keys = texts.sparkSession.sparkContext, _word_keys(words)
    frequent, marks, found = context.broadcast(keys), None, None
    for size in range(2, max_words + 1 if len(keys) else 0):
        columns = _columns(size, len(keys))
        level = reliable_checkpoint(
            texts.mapInArrow(_count_phrases(frequent, marks, size), ", ".join(f"{c} long" for c in [*columns, "n"]))
            .groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .mapInArrow(_with_word_keys(frequent, size), "keys array<long>, n long"))
        found = level if found is None else found.union(level)
        if size < max_words:
            table = _marks(level, size)
            if not table.any():
                break
            marks = context.broadcast(table)
    return found


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with their language and words in place of keys."""
    each = phrases.select("keys", "n", F.posexplode("keys").alias("at", "key")).join(words.select("key", "lang", "word"), "key")
    return (each.groupBy("keys", "n").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
            .select("lang", F.col("spelled.word").alias("words"), "n"))


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, absorb_percent: int = 100,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``, ``phrase``, ``a`` (its
    occurrences), ``l`` and ``r`` (those of its two parts), ``n`` (words of the language) and
    ``score``, which is 1000 times the ratio of a to the occurrences expected by chance.

    Words stand between blanks and tabs, with A-Z lower-cased; phrases do not cross line
    breaks or ``.,;:!?``. Phrases of 2 to ``max_words`` words with at least ``min_count``
    occurrences take part. The cut with the lowest score counts, of equal ones the first. A
    phrase is left out if a longer one around it has ``absorb_percent`` of its occurrences.
    A NULL language is ``und``, and a NULL text has no words.

    Words are compared by 64-bit hashes while they are counted. Each worker holds a number of
    eight bytes for every word with ``min_count`` occurrences.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counted = reliable_checkpoint(texts.mapInArrow(_count_words, "lang string, text string, n long")
                                  .groupBy("lang", "text").agg(F.sum("n").alias("n")))
    totals = reliable_checkpoint(counted.groupBy("lang").agg(F.sum("n").alias("total")))
    words = reliable_checkpoint(counted.where(F.col("n") >= min_count).mapInArrow(_with_keys, "lang string, text string, n long, key long")
                                .withColumnRenamed("text", "word"))
    every = words.select("lang", F.array("word").alias("words"), "n")
    phrases = _frequent_phrases(texts, words, min_count, max_words)
    if phrases is not None:
        every = every.union(_spelled(phrases, words))
    return _scored(reliable_checkpoint(every), totals, top, absorb_percent)


def _scored(phrases: DataFrame, totals: DataFrame, top: int, absorb_percent: int) -> DataFrame:
    """Scores, without absorbed phrases, best first."""
    spell = lambda words: F.array_join(words, " ")
    counts = phrases.select("lang", spell("words").alias("phrase"), "n")
    longer = phrases.where("size(words) > 1").select("lang", "words", spell("words").alias("phrase"), F.col("n").alias("a"))
    size = F.size("words")
    cuts = longer.join(totals, "lang").select("lang", "phrase", "a", F.col("total").alias("n"), F.explode(F.transform(
        F.sequence(F.lit(1), size - 1), lambda k: F.struct(
            k.alias("k"), spell(F.slice("words", F.lit(1), k)).alias("left"), spell(F.slice("words", k + 1, size)).alias("right")))).alias("cut"))
    parts = (cuts.select("lang", "phrase", "a", "n", "cut.*")
             .join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
             .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    # Decimals of 38 digits hold the products exactly.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    ratio = parts.withColumns({"over": F.lit(1000).cast("decimal(4,0)") * (wide("a") * wide("n")), "under": wide("l") * wide("r")})
    lowest = (ratio.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = longer.where("size(words) > 2").select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda k: F.transform(
            F.sequence(F.lit(1), size - k + 1), lambda at: spell(F.slice("words", at, k)))))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    left = (lowest.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < absorb_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    best = top_n_per_group(left, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
