"""The Merkle manifest against a plain tree, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from rillet.llm import merkle, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _record(row) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _levels(nodes: list[str], fanout: int = 3) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def _proof(levels: list[list[str]], at: int, fanout: int = 3) -> list[tuple[int, list[str]]]:
    steps = []
    for nodes in levels[:-1]:
        run = nodes[at // fanout * fanout:at // fanout * fanout + fanout]
        steps.append((at % fanout, run[:at % fanout] + run[at % fanout + 1:]))
        at //= fanout
    return steps


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 1, "": 2, "b": 244, "a": 700, "é": 5, "c": 9}
    groups = [(source, i) for source, n in sizes.items() for i in range(n)]
    return [(i, None if i % 7 == 0 else f"tëxt {i}\n" * (i % 3), None if i % 5 else "en", source, i if i % 4 else None)
            for i, (source, _) in enumerate(groups)]


def _trees(rows):
    trees = {}
    for i, text, lang, source, n in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(source, []).append((i, _record((i, source, lang, n, text))))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    lower = {s: _levels([leaf for _, leaf in trees[s]]) for s in order}
    upper = _levels([lower[s][-1][0] for s in order])
    return {i: (leaf, lower[s][-1][0], upper[-1][0], _proof(lower[s], at) + _proof(upper, order.index(s)))
            for s in order for at, (i, leaf) in enumerate(trees[s])}


@pytest.mark.parametrize("levels", [1, 5])  # many small blocks need several rounds of exchange
def test_proofs_equal_those_of_a_plain_tree(spark, rows, levels, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.withColumns({"leaf": merkle.record_digest("doc_id", "source", "lang", "n_chars", "text"), "root": F.lit("x"), "tree": F.lit("x")})
    got = merkle.manifest(leaves, "source", ["doc_id"]).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    want = _trees(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [(s["at"], s.siblings) for s in r.proof]) for r in got} == want and len(got) == len(rows)
    assert all(r.folded == r.root and r.tree == "x" for r in got)


def test_repeated_rows_and_empty_tables(spark):
    leaves = spark.createDataFrame([(1, "a", _hash("x"))] * 4 + [(None, "a", _hash("y"))], "id long, g string, leaf string")
    got = merkle.manifest(leaves, "g", ["id"]).collect()
    assert sorted(r.position for r in got) == [0, 1, 2, 3, 4] and len({r.root for r in got}) == 1
    assert got[0].root == _levels([_hash("y")] + [_hash("x")] * 4)[-1][0]
    assert merkle.manifest(leaves.limit(0), "g", ["id"]).count() == 0


def test_changed_records_do_not_lead_to_the_root(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    want = _trees(rows)
    for r in queries.tamper_check(spark, str(tmp_path)).collect():
        i, text, lang, source, n = rows[r.doc_id]
        changed = zlib.crc32(str(i).encode()) % 2 == 0 and "\n" in (text or "")
        digest = _record((i, source, lang, n, text.replace("\n", ""))) if changed else want[i][0]
        for at, siblings in want[i][3]:
            digest = _hash(*siblings[:at], digest, *siblings[at:])
        assert (r.leaf, r.subroot, r.root) == want[i][:3] and (r.folded_root, r.verified) == (digest, not changed)
        assert r.proof_sha256 == _hash(*[s for _, siblings in want[i][3] for s in siblings])
