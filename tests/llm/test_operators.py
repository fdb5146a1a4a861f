"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import (exact_dedup, line_dedup, near_dedup, phrase_index, quality, queries, repeated_passages,
                        segmentation, token_wavelet, toxicity, wordpiece_lengths)
from rillet.llm.wordhash import mix, words_of

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_words string, kept string"


def _text(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}é" if i % 7 else f"W{rng.randrange(vocabulary)}," for i in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base = [_text(rng, n) for n in (120, 200, 300, 4000)]
    found: list[str | None] = [None, "", " \n\t ", "one", "One", "one two", "Émile\x0bÉmile", *base, base[0], base[0].upper(), base[1].replace(" ", "  \n")]
    for _ in range(12):  # near copies of one text, and a passage shared by two others
        words = base[2].split()
        words[rng.randrange(300)] = "changed"
        found.append(" ".join(words))
    found += [_text(rng, 80) + " " + " ".join(base[3].split()[500:560]) + " " + _text(rng, 80) for _ in range(2)]
    found += [f"{_text(rng, 20)}\n Shared LINE \nshared line\n\n{i}" for i in range(11)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Has extra columns that are named like columns of results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_word_hashes_tell_words_apart(texts):
    words = words_of(pa.array(texts.values(), pa.string()), lower_ascii=True)
    plain = [_words(t) for t in texts.values()]
    assert np.diff(words.first).tolist() == [len(w) for w in plain]
    seen = {}
    assert all(seen.setdefault(w, h) == h for w, h in zip((w for x in plain for w in x), words.hashes.tolist()))
    assert len(set(seen.values())) == len(seen)


def test_exact_duplicates(docs, texts, empty):
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    want = {}
    for key, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (keep, len(ids), i == keep, hashlib.sha256(key.encode()).hexdigest()) for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_common_lines_go_everywhere(docs, texts, empty):
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs, min_documents=10).collect()}
    counts: dict[bytes, int] = {}
    for t in texts.values():
        for key in {x.strip().lower() for x in (t or "").encode().split(b"\n")}:
            counts[key] = counts.get(key, 0) + 1
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (k := x.encode().strip().lower()) or counts[k] < 10]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in got.values()) == 22 and got[0].n_words == "x"
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_near_duplicates_match_brute_force(docs, texts, empty):
    sets = {}
    for i, t in texts.items():
        w = _words(t)
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in texts}
    for _ in texts:  # long enough for any chain
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_copies_meet_through_an_original_in_their_middle(spark):
    rng = random.Random(11)
    original = _text(rng, 600).split()
    rows = []
    for i in range(60):  # each copy is like the original, but less like the other copies
        words = list(original)
        for k in rng.sample(range(0, 600, 3), 9 if i != 30 else 0):
            words[k] = f"edit{i}x{k}"
        rows.append((i, " ".join(words)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert [r.doc_id for r in found.where("kept").collect()] == [0]


def test_copies_just_below_the_threshold_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(5)
    original, few = _text(rng, 150).split(), ["the", "of", "and"]  # edits of few words, which copies share by chance
    texts = [original]
    for _ in range(300):
        words = list(original)
        for k in rng.sample(range(150), rng.randrange(5, 12)):
            words[k] = rng.choice([*few, f"edit{rng.random()}", ""])
        texts.append(" ".join(words).split())
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in texts]
    root = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 85 * len(a | b)]
    for _ in range(20):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    compared, linked = [], near_dedup._linked
    monkeypatch.setattr(near_dedup, "_linked", lambda texts, pairs, *rest: compared.append(pairs.count()) or linked(texts, pairs, *rest))
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))
    assert len(set(root)) > 100 and sum(compared) < 10 * len(texts)


def test_pairs_at_the_threshold_share_a_table():
    rows = [" ".join([f"both{i}x{k}" for k in range(80)] + [f"own{i}x{side}x{k}" for k in range(10)]) for i in range(4000) for side in (0, 1)]
    batch = pa.RecordBatch.from_pydict({"id": range(len(rows)), "version": range(len(rows)), "text": rows})
    met = []
    for part in near_dedup._signatures(1, 80)(iter([batch])):
        left, right = (np.array(part.column(c).to_pylist()) for c in ("left", "right"))
        met += [(left[i] == left[i + 1]).any() and (right[i] == right[i + 1]).any() for i in range(len(left) - 1) if part.column("id")[i].as_py() % 2 == 0]
    assert np.mean(met) > 0.998


def test_contamination_finds_exact_phrases(spark, docs, texts, empty):
    items = [(1, " ".join(texts[7].split()[30:45])), (2, "ONE"), (3, None), (None, "one two"), (2, "one"), (4, "a b c d e f g h i j k")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    runs = [(i, split(t)[k:k + 10]) for i, t in items for k in range(max(1, len(split(t)) - 9)) if split(t)]
    for row in phrase_index.contamination(docs, bench).collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for item, run in runs:
            for k in range(len(words) - len(run) + 1):
                if words[k:k + len(run)] == run:
                    hit |= set(range(k, k + len(run)))
                    found |= {str(item)} - {"None"}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (
            len(words), len(hit), len(found), digest, bool(hit))
    assert phrase_index.contamination(empty, bench).count() == 0
    assert not phrase_index.contamination(docs, bench.limit(0)).where("contaminated").count()


def test_near_matches_allow_gaps(spark):
    docs = spark.createDataFrame([(1, "red fox and then jumps high"), (2, "jumps red fox"), (3, "red a b c d e f fox jumps")], "doc_id long, text string")
    wanted = phrase_index.phrases(spark.createDataFrame([(1, "red fox jumps")], "item_id long, text string"))
    rare = phrase_index.rarest_terms(docs, wanted)
    index = phrase_index.postings(docs, rare, reach=6)
    near = phrase_index.near_matches(index, rare, slop=2)
    assert {r.doc_id for r in near.select("doc_id").collect()} == {1, 2}


def test_repeated_passages(docs, texts, empty):
    words = {i: _words(t) for i, t in texts.items()}
    where: dict[tuple, set[int]] = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            where.setdefault(tuple(w[k:k + 50]), set()).add(i)
    want = {(i, x) for i, w in words.items() for k in range(len(w) - 49) if len(where[tuple(w[k:k + 50])]) > 1 for x in range(k, k + 50)}
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, x) for r in rows for x in range(r.start, r.end)} == want and want
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_repeated_passages_that_end_in_a_common_notice(spark):
    rng = random.Random(3)
    notice, rows = _text(rng, 40), []
    for i in range(20):  # pairs of documents with 12 words of their own before the notice
        own = _text(rng, 12)
        rows += [(2 * i + k, f"{_text(rng, 30)} {own} {notice} {_text(rng, 30)}") for k in (0, 1)]
    rows += [(100 + i, f"{_text(rng, 30)} {notice} {_text(rng, 30)}") for i in range(100)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in found) == [(i, 30, 82) for i in range(40)]


def test_wavelet_matrix_answers_without_unpacking():
    ids = np.random.default_rng(3).integers(0, 60, 1500).astype(np.uint16)
    matrix = token_wavelet.WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all() and [matrix.access(i) for i in range(0, 1500, 37)] == ids[::37].tolist()
    assert all(matrix.rank(t, k) == (ids[:k] == t).sum() for t in (0, 5, 59, 64) for k in (0, 511, 512, 1500))
    assert [matrix.select(5, i) for i in range(matrix.rank(5, 1500))] == np.flatnonzero(ids == 5).tolist()


def test_stored_tokens_are_those_of_the_tokenizer(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    token_wavelet.write_token_shards(docs, str(tmp_path / "t"), WORDS, end_id=1)
    shards, tokenizer, start = spark.read.parquet(str(tmp_path / "t")), Tokenizer.from_file(WORDS), 0
    got = {r.doc_id: tuple(r[1:]) for r in token_wavelet.document_tokens(shards).collect()}
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_wavelet.token_occurrences(shards, 1).count() == len(texts)


def test_longest_match_lengths():
    rng, letters = random.Random(2), "abc"
    make = lambda n: {"".join(rng.choice(letters) for _ in range(rng.randint(1, 5))) for _ in range(n)}
    for _ in range(30):
        initial, inner = make(8), make(8)
        automaton = wordpiece_lengths.LongestMatchAutomaton(initial, inner)
        for word in make(60):
            at, count, pieces = 0, 0, initial
            while at < len(word) and (size := max((len(p) for p in pieces if word.startswith(p, at)), default=0)):
                at, count, pieces = at + size, count + 1, inner
            assert automaton.count(word) == (count if at == len(word) else 1)


def test_token_counts_of_odd_texts(docs, texts, empty):
    got = {r.doc_id: r for r in wordpiece_lengths.count_tokens(docs, PIECES).collect()}
    assert all(r.n_words == len(_words(texts[i])) <= r.n_tokens for i, r in got.items()) and len(got) == len(texts)
    assert wordpiece_lengths.count_tokens(empty, PIECES).count() == 0


def test_sampled_segmentations_are_distinct_and_decode(docs, texts, empty):
    sampled = segmentation.sample_segmentations(docs, PIECES, k=3)
    rows = segmentation.decode(sampled, PIECES).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows) and {r.doc_id for r in rows} == set(texts)
    again = {(r.doc_id, r["rank"]): r.ids for r in segmentation.sample_segmentations(docs.coalesce(1), PIECES, k=3).collect()}
    assert again == {(r.doc_id, r["rank"]): r.ids for r in rows}
    assert segmentation.sample_segmentations(empty, PIECES).count() == 0


def test_stored_documents_are_encoded_and_decoded(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.sampled_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)


def test_decoding_needs_no_sampler(docs, monkeypatch):
    """The tables of a sampler would take memory a second time on each worker."""
    made = []
    monkeypatch.setattr(segmentation.F, "arrow_udf", lambda kind: lambda spell: made.append(spell) or (lambda column: F.lit("")))
    ids = segmentation.sampler(PIECES, 0.5).sample(pa.array(["two words"]), np.zeros(1, np.uint64), 1)[0]["ids"]
    segmentation.decode(docs.withColumn("ids", F.array()), PIECES)
    monkeypatch.setattr(segmentation, "sampler", lambda *_: pytest.fail("builds a sampler"))
    assert made[0](pa.array([ids.tolist(), None], pa.list_(pa.int32()))).to_pylist() == ["two words", None]


def test_samples_follow_the_distribution():
    n = 20000
    first, second = segmentation.sampler(PIECES, 0.5).sample(pa.array(["ab"] * n), mix(np.arange(n, dtype=np.uint64)), 2)
    cut = lambda x: [tuple(p.tolist()) for p in np.split(x["ids"], x["offsets"][1:-1])]
    chance = dict(zip(cut(first), np.exp(first["log_prob"]))) | dict(zip(cut(second), np.exp(second["log_prob"])))
    assert abs(sum(chance.values()) - 1) < 1e-3
    a, b = cut(first), cut(second)
    for ids, p in chance.items():
        assert abs(a.count(ids) / n - p) < 0.01
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert abs(b.count(ids) / n - after) < 0.015


def _total_weight(pieces: dict[bytes, float], raw: bytes) -> float:
    """Logarithm of the summed weights of all segmentations, adding one byte at a time."""
    total = [0.0]
    for end in range(1, len(raw) + 1):
        total.append(np.logaddexp.reduce([total[end - n] + pieces[raw[end - n:end]] for n in range(1, min(end, 40) + 1)
                                          if raw[end - n:end] in pieces]))
    return total[-1]


@pytest.mark.parametrize("text", ["https://example.com/" + "archive/of-long_names?page=" * 8, "\u5929\u5730\u7384\u9ec4" * 40,
                                  "if x:\n        return  y\n" + " " * 90, "\u1e9e" * 150])
def test_long_runs_are_sampled_whole(text):
    table, n = segmentation.sampler(PIECES, 0.5).pieces, 400
    found = segmentation.sampler(PIECES, 0.5).sample(pa.array([text] * n), mix(np.arange(n, dtype=np.uint64)), 1)[0]
    logs = np.log(table.weights)
    weights = {bytes([b]): logs[i] for b, i in enumerate(table.byte_ids)}
    for i, piece in enumerate(table.texts):
        if piece:  # a byte may also be a piece of its own: both ways count
            same = i not in table.byte_ids and len(piece) == 1
            weights[piece] = np.logaddexp(weights[piece], logs[i]) if same else logs[i]
    total, crossed = _total_weight(weights, b" " + text.encode()), set()
    for ids, log_prob in zip(np.split(found["ids"], found["offsets"][1:-1]), found["log_prob"]):
        assert abs(logs[ids].sum() - total - log_prob) < 1e-6
        ends = np.cumsum([len(table.texts[i]) for i in ids])
        crossed |= set(range(ends[-1])) - set(ends.tolist())
    if text.startswith("http"):  # wherever a piece of the vocabulary reaches over a place, some draw has one
        raw = b" " + text.encode()
        possible = {at for start in range(len(raw)) for end in range(start + 2, min(start + 32, len(raw)) + 1)
                    if raw[start:end] in weights for at in range(start + 1, end)}
        assert len(crossed & possible) > 0.9 * len(possible)


def test_quality_vote_on_held_out_texts(spark, empty):
    rng = random.Random(1)
    rows = [(i, _text(rng, 60) if i % 3 else "%% ".join(_text(rng, 60).split()), int(i % 3 > 0)) for i in range(300)]
    df = spark.createDataFrame(rows + [(300, None, None), (301, "", None)], "doc_id long, text string, quality int")
    model = quality.fit(df.drop("quality"), df.where("doc_id % 5 > 0").select("doc_id", "quality"), "quality")
    got = {r.doc_id: r.s for r in df.select("doc_id", quality.scorer(spark, model)("text").alias("s")).collect()}
    assert all((got[i] >= 0.5) == bool(q) for i, _, q in rows if i % 5 == 0) and 0 <= got[300] == got[301] <= 1
    none = quality.fit(empty, df.select("doc_id", "quality").limit(0), "quality")
    assert df.select(quality.scorer(spark, none)("text").alias("s")).distinct().collect()[0].s == 0.5


def test_severity_grades_on_held_out_texts(spark, empty):
    """The marker words are made up for the test."""
    rng = random.Random(4)
    rows = [(i, _text(rng, 40, 200) + " grumblix" * (i % 3 > 0) + " snarfolt" * (i % 3 > 1), i % 3) for i in range(600)]
    df = spark.createDataFrame(rows + [(600, None, None)], "doc_id long, text string, grade int")
    model = toxicity.fit(df.drop("grade"), df.where("doc_id % 5 > 0").select("doc_id", "grade"))
    got = {r.doc_id: r for r in toxicity.severity(df, model).collect()}
    right = [got[i].grade == g for i, _, g in rows if i % 5 == 0]
    assert sum(right) > 0.95 * len(right) and np.all(np.diff(model.thresholds) > 0)
    # A text without words has the grades that the thresholds alone imply.
    assert abs(got[600].severity - (1 / (1 + np.exp(model.thresholds))).sum()) < 1e-9
    assert toxicity.severity(empty, toxicity.fit(empty, df.select("doc_id", "grade").limit(0))).count() == 0


def test_marker_grades(spark):
    rows = [(i, ("plain words " + "grumblix " * (i % 4)) if i % 2 else "plain words", i % 2) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.grade for r in toxicity.marker_grades(df.drop("toxic"), df.select("doc_id", "toxic")).collect()}
    assert got == {i: 0 if i % 2 == 0 else 1 + (i % 4 == 3) for i in range(80)}
    assert df.where(F.col("toxic").isNull()).count() == 0


def test_marker_grades_shuffle_texts_as_they_are(spark, monkeypatch):
    plans, store = [], toxicity.reliable_checkpoint
    monkeypatch.setattr(toxicity, "reliable_checkpoint", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    df = spark.createDataFrame([(1, "some words", 1), (2, "more words", 0)], "doc_id long, text string, toxic int")
    toxicity.marker_grades(df.drop("toxic"), df.select("doc_id", "toxic"))
    above, below = plans[0].split("Join Inner")
    assert "split(" in above and "split(" not in below


def test_columns_of_any_name_may_stand_beside_the_texts(spark):
    rows = [(i, f"some words of text {i}\nshared line", "x", "x", "x", "x", "x", "x", "x") for i in range(12)]
    names = ["label", "labelled", "grade", "graded", "toxic", "_doc", "dotted.name"]
    df = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    labels = df.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("mark"))
    assert len(quality.fit(df, labels, "mark").labels) == 12
    assert toxicity.marker_grades(df, labels, "mark").count() == 12
    assert len(toxicity.fit(df, labels, "mark").thresholds) == 1
    kept = line_dedup.drop_common_lines(df)
    assert kept.columns == [*df.columns, "n_lines", "n_dropped"]
    assert {(r.text, r.n_dropped, r["dotted.name"]) for r in kept.collect()} == {(f"some words of text {i}", 1, "x") for i in range(12)}
