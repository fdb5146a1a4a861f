"""Collocations against a plain count of all phrases, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm import collocations

SCHEMA = "doc_id long, lang string, text string, word string, n string"


def _plain(rows, min_count: int, top: int, absorb: int = 100) -> list[tuple]:
    languages: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            languages["und" if lang is None else lang].update(
                tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in languages.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        long = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}
        around: Counter = Counter()
        for phrase, a in long.items():
            for inner in {phrase[i:i + k] for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1)}:
                around[inner] = max(around[inner], a)
        ranked = []
        for phrase, a in long.items():
            if not around[phrase] or 100 * around[phrase] < absorb * a:
                score, k = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    some = lambda n: "".join(rng.choice(["a", "B", "é", "ab", "日本", "x\u00a0y"]) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ".", " \x0c"])
                             for _ in range(n))
    return [(None, some(300)), ("und", some(300)), ("en", some(900)), ("de", None), (None, ""), ("en", " .,\n"), ("en", "a a a a a a a a"),
            ("fr", "seul")] + [("en", "new york city hall")] * 30


@pytest.mark.parametrize("top, absorb", [(2000, 100), (5, 60)])
def test_phrases_equal_a_plain_count(spark, rows, top, absorb):
    docs = spark.createDataFrame([(i, *row, "x", "y") for i, row in enumerate(rows)], SCHEMA).repartition(3)
    got = collocations.collocations(docs, min_count=8, top=top, absorb_percent=absorb).collect()
    assert sorted(tuple(r) for r in got) == _plain(rows, 8, top, absorb) and got


def test_a_level_may_need_several_tries(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 4)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in collocations.collocations(docs, min_count=20).collect()) == _plain(rows, 20, 2000)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two three"), (None, None)], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_long_phrases_of_many_words(spark, monkeypatch):
    """Phrases take several numbers once there are too many words for one."""
    monkeypatch.setattr(collocations, "HASH_BITS", 8)  # most marks are shared
    rng = random.Random(3)
    some = [[f"w{rng.randrange(7000)}" for _ in range(6)] for _ in range(300)]
    rows = [("en", " ".join(f"w{i}" for i in range(7000)))] * 3 + [("en", " ".join(rng.choice(some))) for _ in range(2000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.collocations(docs, min_count=3, absorb_percent=200, top=50_000).collect()
    assert sorted(tuple(r) for r in got) == _plain(rows, 3, 50_000, 200) and len(collocations._columns(5, 7000)) == 2


def test_the_driver_holds_no_phrases(spark, monkeypatch):
    """What is fetched does not grow with the number of frequent phrases."""
    fetched = []
    frame = type(spark.range(1))
    to_arrow = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda df: fetched.append(to_arrow(df)) or fetched[-1])
    monkeypatch.setattr(collocations, "HASH_BITS", 10)
    rng = random.Random(4)
    rows = [("en", " ".join(f"w{rng.randrange(40)}" for _ in range(20_000)))]
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=2)
    assert got.count() == 2000 and max(table.num_rows for table in fetched) <= 40


@pytest.mark.parametrize("held", [1 << 18, 40, 1])
def test_a_phrase_of_many_texts_is_handed_on_once(monkeypatch, held):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 100)
    monkeypatch.setattr(collocations, "PHRASES_HELD", held)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 200, "text": ["one two three four five six seven"] * 200})
    words = SimpleNamespace(value=np.unique(collocations.read_text(batch).key))
    found = pa.Table.from_batches(collocations._count_phrases(words, None, 5)(iter([batch, batch])))
    assert sum(found.column("n").to_pylist()) == 3 * 400
    assert found.num_rows == 3 or held == 1
