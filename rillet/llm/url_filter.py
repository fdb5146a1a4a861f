"""URL filtering: a list of rules first, then boosted trees for addresses without a rule.

The trees see how an address is written (length, depth, digits, entropy, parameters) and how
often listed addresses below the same host suffix are blocked. They learn from labelled
addresses, for which the ones decided by rules serve.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rillet.llm.wordhash import slices, text_bytes
from rillet.session import reliable_checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLDS = 5
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Rule:
    """Decides all addresses of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block

    @classmethod
    def parse(cls, verdict: str, text: str) -> Rule:
        host, slash, path = text.partition("/")
        return cls(host, slash + path, verdict)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    part = lambda pattern, group: F.coalesce(F.regexp_extract(rest, pattern, group), F.lit(""))
    return F.translate(part("^[^/?#]*", 0), UPPER, LOWER), part("^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule that fits, NULL where none does. Of
    equally long rules the one with the longer host wins."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.host + rule.path).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def lexical_features(url: pa.Array) -> np.ndarray:
    """Per address: bytes, slashes, share of digits, entropy of its bytes in bits, and
    parameters. NULL counts as empty."""
    raw, offsets = text_bytes(url)
    n = len(offsets) - 1
    rows = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(rows * 256 + raw, minlength=n * 256).reshape(n, 256)
    length = counts.sum(1)
    share = counts / np.maximum(length, 1)[:, None]
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(1)
    of = lambda chars: counts[:, [ord(c) for c in chars]].sum(1)
    return np.stack([length, of("/"), of("0123456789") / np.maximum(length, 1), entropy, of("=")], 1).astype(float)


@F.arrow_udf(ArrayType(DoubleType()))
def _lexical(url: pa.Array) -> pa.Array:
    parts = [lexical_features(piece.column("url"))
             for piece in slices(pa.RecordBatch.from_arrays([url], ["url"]), "url", SLICE_BYTES, rows=4096)]
    table = np.concatenate(parts or [np.zeros((0, 5))])
    return pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))


def _suffix(host: Column, labels: int) -> Column:
    """The last labels of a host name."""
    return F.substring_index(host, ".", -labels)


def _rates(labelled: DataFrame, labels: int, prior: float = 5.0) -> DataFrame:
    """Share of blocked addresses per host suffix, drawn towards one half where few are known:
    ``rates`` holds it once over all addresses and once without those of each fold, so that
    no training row sees its own label."""
    counts = (labelled.groupBy(_suffix(F.col("host"), labels).alias(f"suffix{labels}"))
              .agg(*[F.count_if(F.col("fold") != f).alias(f"n{f}") for f in range(FOLDS)], F.count("*").alias(f"n{FOLDS}"),
                   *[F.count_if((F.col("fold") != f) & (F.col("label") == 1)).alias(f"b{f}") for f in range(FOLDS)],
                   F.count_if(F.col("label") == 1).alias(f"b{FOLDS}")))
    rate = lambda f: (F.col(f"b{f}") + prior / 2) / (F.col(f"n{f}") + prior)
    return counts.select(f"suffix{labels}", F.array(*[rate(f) for f in range(FOLDS + 1)]).alias(f"rates{labels}"))


def trained_filter(labelled: DataFrame, max_labelled: int = 50_000, trees: int = 10, depth: int = 3,
                   seed: int = 7) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``labelled`` (``url`` and ``label``, 1 for blocked). Returns a function that
    adds ``block_score`` (0 to 1) to a table with ``url``.

    The trees are fitted on at most ``max_labelled`` addresses, those whose hashes are lowest;
    the rates of host suffixes count all of them. Rows without an address or a label are
    skipped. Where only one label occurs every score is that label, and 0 without any.
    """
    host = host_and_path(F.col("url"))[0]
    known = reliable_checkpoint(labelled.where(F.col("url").isNotNull() & F.col("label").isNotNull()).select(
        "url", F.col("label").cast("double").alias("label"), host.alias("host"), F.pmod(F.xxhash64(host), F.lit(FOLDS)).alias("fold")))
    lowest, highest = known.agg(F.min("label"), F.max("label")).first()
    if lowest == highest:
        return lambda urls: urls.withColumn("block_score", F.lit(lowest or 0.0))
    rates = [reliable_checkpoint(_rates(known, labels)) for labels in (1, 2)]

    def features(urls: DataFrame, fold: Column) -> DataFrame:
        named = urls.withColumns({f"suffix{n}": _suffix(F.coalesce(host, F.lit("")), n) for n in (1, 2)})
        for n, table in enumerate(rates, 1):
            named = named.join(table, f"suffix{n}", "left")
        rate = [F.coalesce(F.get(f"rates{n}", fold), F.lit(0.5)) for n in (1, 2)]
        return named.withColumn("features", array_to_vector(F.concat(_lexical("url"), F.array(*rate))))

    sample = known.orderBy(F.xxhash64("url"), "url", "label").limit(max_labelled)
    training = reliable_checkpoint(features(sample, F.col("fold").cast("int")).select("features", "label"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(training)

    def score(urls: DataFrame) -> DataFrame:
        rows = features(urls.select("url", F.struct("*").alias("row")), F.lit(FOLDS)).select("row", "features")
        kept = [F.col(f"row.`{c}`") for c in urls.columns if c != "block_score"]
        return model.transform(rows).select(*kept, vector_to_array("probability")[1].alias("block_score"))

    return score
