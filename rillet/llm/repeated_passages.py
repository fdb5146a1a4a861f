"""Passages that several documents share word for word, found through sparse anchors.

Every window of ``min_words`` words is filed under one of the word runs in it, the one with
the lowest hash. Equal windows choose equal runs, so only windows whose run occurs in
several documents can be shared. Just those are compared, each by the hash of all its words;
a shared passage is the union of its shared windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.wordhash import combine, slices, words_of
from rillet.session import reliable_checkpoint

MIN_WORDS = 50


def _anchors(min_words: int):
    """One row for each chosen run: its hash, the id, the position of the first window filed
    under it and the hashes of these windows, which start one word apart."""
    run = min_words // 2 + 1  # words that the key stands for
    reach = min_words - run

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=4 << 20):
                words = words_of(piece.column("text"), lower_ascii=True)
                keys, windows = combine(words.hashes, run), combine(words.hashes, min_words)
                starts, spots, owners = ([np.zeros(0, np.int64)] for _ in range(3))
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    if b - a >= min_words:
                        start = np.arange(a, b - min_words + 1)
                        runs = np.lib.stride_tricks.sliding_window_view(keys[a:b - run + 1], reach + 1)
                        starts.append(start)
                        spots.append(start + runs.argmin(1))
                        owners.append(np.full(len(start), i))
                start, spot, owner = (np.concatenate(x) for x in (starts, spots, owners))
                # The chosen runs of one text follow each other in the order of its windows.
                new = np.flatnonzero(np.diff(spot, prepend=-1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[spot[new]].view(np.int64)), piece.column("id").take(pa.array(owner[new])),
                    pa.array((start[new] - words.first[owner[new]]).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.append(new, len(start)).astype(np.int32)), pa.array(windows[start].view(np.int64))),
                ], ["key", "id", "first", "windows"])

    return file


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in more than one document."""
    keys = rows.groupBy(key).agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return rows.join(keys.select(key), key, "left_semi")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each passage that a document shares with another one: its id, ``start``
    and ``end`` (word positions, the end excluded) and ``n_words``.

    Words stand between ASCII white space and are compared with A-Z lower-cased. A passage
    has at least ``min_words`` words; overlapping matches are merged. Ids are integers; rows
    without an id are left out, and rows that share one count as the same document.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    anchors = texts.mapInArrow(_anchors(min_words), "key long, id long, first int, windows array<long>")
    windows = reliable_checkpoint(_shared(anchors, "key")).select("id", "first", F.posexplode("windows").alias("i", "window"))
    # Windows of one anchor overlap, so that the first and the last shared one tell their union.
    spans = _shared(windows, "window").groupBy("id", "first").agg(
        (F.col("first") + F.min("i")).cast("long").alias("start"), (F.col("first") + F.max("i") + min_words).cast("long").alias("end"))
    order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (spans.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
               .withColumn("island", F.sum("new").over(order)))
    return (islands.groupBy("id", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select(F.col("id").alias(id_col), "start", "end", (F.col("end") - F.col("start")).alias("n_words")))
