"""Removal of lines that many documents share (menus, licences, footers)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rillet.llm.wordhash import slices
from rillet.session import reliable_checkpoint

MIN_DOCUMENTS = 10
MIN_CHARS = 1
SLICE_BYTES = 1 << 20


def _line_keys(min_chars: int):
    """Per document the 128-bit hash of each distinct normalised line and its positions."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=SLICE_BYTES):
                rows, keys, places = [], [], []
                for row, text in enumerate(piece.column("text").cast(pa.large_binary()).to_pylist()):
                    found: dict[bytes, list[int]] = {}
                    # bytes.strip and bytes.lower touch ASCII white space and letters only.
                    for at, line in enumerate((text or b"").split(b"\n")):
                        found.setdefault(line.strip().lower(), []).append(at)
                    for key, at in found.items():
                        if key and (min_chars <= 1 or len(key.decode()) >= min_chars):
                            rows.append(row)
                            keys.append(hashlib.blake2b(key, digest_size=16).digest())
                            places.append(at)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc").take(pa.array(rows, pa.int64())),
                    piece.column("version").take(pa.array(rows, pa.int64())),
                    pa.array(keys, pa.binary()), pa.array(places, pa.list_(pa.int32())),
                ], ["doc", "version", "key", "places"])

    return explode


_REBUILT = StructType([StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])


@F.pandas_udf(_REBUILT)
def _rebuild(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    out = []
    for value, gone in zip(text, dropped):
        lines = (value or "").split("\n")
        gone = set() if gone is None else set(gone)
        out.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the lines found in at least ``min_documents`` documents.

    Lines are compared without ASCII white space at both ends and with A-Z lower-cased; a
    line whose key has fewer than ``min_chars`` characters always stays. Remaining lines
    keep their order. The text column is replaced; ``n_lines`` (before dropping) and
    ``n_dropped`` are added, replacing columns of these names; all other columns stay. A
    NULL text is one empty line. Each row counts as a document, repeated rows included.

    Only hashes are exploded and counted. Texts move once, to meet the positions of their
    dropped lines.
    """
    # Rows that share an id (or have none) are told apart by their text.
    version = F.xxhash64(F.col(text_col))
    keyed = (docs.select(F.col(id_col).cast("string").alias("doc"), version.alias("version"), F.col(text_col).alias("text"))
             .mapInArrow(_line_keys(min_chars), "doc string, version long, key binary, places array<int>"))
    common = reliable_checkpoint(keyed.groupBy("key").agg(F.count("*").alias("n"))
                                 .where(F.col("n") >= min_documents).select("key"))
    dropped = (keyed.join(common, "key").groupBy("doc", "version")
               .agg(F.flatten(F.collect_list("places")).alias("_dropped"))
               .select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "_dropped"))
    # The names of the documents' own columns are free, so each side is named.
    own = lambda c: F.col(f"_docs.`{c}`")
    same = own(id_col).cast("string").eqNullSafe(F.col("_lines._doc")) & (F.xxhash64(own(text_col)) == F.col("_lines._version"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rebuilt = docs.alias("_docs").join(dropped.alias("_lines"), same, "left").select(
        *[own(c).alias(f"c{i}") for i, c in enumerate(names) if c != text_col],
        _rebuild(own(text_col), F.col("_lines._dropped")).alias("_new"))
    return rebuilt.select(*[F.col("_new.text" if c == text_col else f"c{i}").alias(c) for i, c in enumerate(names)],
                          "_new.n_lines", "_new.n_dropped")
