"""Merkle manifest of a data set: proofs that tie every record to one published digest.

Records of a group (such as a source) are the leaves of a tree; the roots of all groups are
the leaves of a second tree, whose root stands for the whole data set. A record with its
proof can be checked on its own, without reading any other record.

Leaves are dealt out in aligned blocks. A block builds its own part of the tree. The digests
above it come from a butterfly exchange: in every round, blocks whose numbers differ in one
digit (to the base of the fanout) swap the digests of their subtrees, and each of them hashes
the common parent. All blocks thus climb to the root together and hold its proof on arrival,
so nothing has to be sent down the tree again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import reliable_checkpoint

FANOUT = 3
BLOCK_LEVELS = 5  # a block holds fanout ** BLOCK_LEVELS leaves


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a record: of each value's UTF-8 length, a colon and the
    value, or of ``-`` for NULL, back to back. Lengths keep neighbouring values apart."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to. It equals the published root only if the
    record is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(
        F.array_join(F.slice(step["siblings"], F.lit(1), step["at"]), ""), digest,
        F.array_join(F.slice(step["siblings"], step["at"] + 1, F.size(step["siblings"])), "")), 256))


def _height(nodes: Column, fanout: int) -> Column:
    """Levels between so many nodes and their root."""
    return F.size(F.filter(F.lit([fanout ** k for k in range(62) if fanout ** k < 1 << 62]), lambda power: power < nodes))


def _digit(number: Column, place: int, fanout: int) -> Column:
    return F.pmod(F.floor(number / F.lit(fanout ** place)), F.lit(fanout)).cast("int")


def _blocks(leaves: DataFrame, fanout: int) -> DataFrame:
    """Leaves in aligned blocks: ``tree``, ``block``, ``total`` (leaves of the tree) and
    ``leaves`` (an array in order of ``key``, then digest).

    Leaves are range-partitioned in their order, so one large tree spreads over many tasks;
    the counts of the ranges tell where each of them starts within its trees.
    """
    ranged = reliable_checkpoint(leaves.repartitionByRange("tree", "key", "leaf").withColumn("range", F.spark_partition_id()))
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("range")
    starts = counts.select("tree", "range", (F.sum("n").over(before) - F.col("n")).alias("start"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    at = F.col("start") + F.row_number().over(Window.partitionBy("tree", "range").orderBy("key", "leaf")) - 1
    return reliable_checkpoint(
        ranged.join(starts, ["tree", "range"]).withColumn("at", at)
        .groupBy("tree", F.floor(F.col("at") / F.lit(fanout ** BLOCK_LEVELS)).alias("block"))
        .agg(F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("at", "leaf", "row"))).alias("leaves")))


def _levels(fanout: int) -> Column:
    """All levels of a block's own tree, from its leaves to its top."""
    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
        return F.transform(runs, lambda start: F.sha2(F.array_join(F.slice(nodes, start, F.lit(fanout)), ""), 256))

    height = F.least(_height(F.col("total"), fanout), F.lit(BLOCK_LEVELS))
    steps = F.slice(F.array(*[F.lit(i) for i in range(BLOCK_LEVELS)]), F.lit(1), height)
    return F.aggregate(steps, F.array(F.col("leaves.leaf")), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _exchange(tops: DataFrame, fanout: int) -> DataFrame:
    """``root`` and ``above`` (the proof from a block's top to the root) for every block.

    The numbers of the blocks are filled up with absent ones to whole subtrees of the last
    round. An absent block learns digests like any other and passes them on, so that every
    block finds a partner in each subtree it needs, and a swap never has more than ``fanout``
    members.
    """
    step = "struct<at:int,siblings:array<string>>"
    blocks = F.ceil(F.col("total") / F.lit(fanout ** BLOCK_LEVELS))
    tops = tops.select("tree", "block", "top", blocks.alias("blocks"), F.array().cast(f"array<{step}>").alias("above"))
    alone, nodes = tops.where("blocks = 1"), tops.where("blocks > 1")
    rounds = nodes.agg(F.max(_height(F.col("blocks"), fanout))).first()[0] or 0
    subtree = F.pow(F.lit(float(fanout)), _height(F.col("blocks"), fanout) - 1).cast("long")
    twin = F.col("block") + F.col("blocks")
    absent = nodes.where(twin < F.ceil(F.col("blocks") / subtree) * subtree).select(
        "tree", twin.alias("block"), F.lit(None).cast("string").alias("top"), "blocks", "above")
    nodes = nodes.union(absent)
    for place in range(rounds):
        climbing = F.col("blocks") > fanout ** place
        digit = F.when(climbing, _digit(F.col("block"), place, fanout)).otherwise(0)
        swaps = (nodes.withColumn("at", digit)
                 .groupBy("tree", "blocks", (F.col("block") - F.col("at") * F.lit(fanout ** place)).alias("swap"))
                 .agg(F.sort_array(F.collect_list(F.struct("at", "block", "top", "above"))).alias("members")))
        parent = F.when(climbing & F.exists("members.top", lambda top: top.isNotNull()), F.sha2(F.array_join("members.top", ""), 256))
        siblings = F.transform(F.filter("members", lambda m: (m["at"] != F.col("one.at")) & m["top"].isNotNull()), lambda m: m["top"])
        nodes = (swaps.select("tree", "blocks", "members", parent.alias("parent"), F.explode("members").alias("one"))
                 .select("tree", "one.block", F.when(climbing, F.col("parent")).otherwise(F.col("one.top")).alias("top"), "blocks",
                         F.when(climbing, F.concat("one.above", F.array(F.struct(F.col("one.at").alias("at"), siblings.alias("siblings")))))
                         .otherwise(F.col("one.above")).alias("above")))
    return alone.union(nodes.where("block < blocks")).select("tree", "block", F.col("top").alias("root"), "above")


def _with_own_proof(blocks: DataFrame, fanout: int) -> DataFrame:
    """One row per leaf, with the part of its proof that lies inside its block."""
    def steps(place: Column, levels: Column) -> Column:
        def step(nodes: Column, level: Column) -> Column:
            node = F.floor(place / F.pow(F.lit(float(fanout)), level)).cast("int")
            at = F.pmod(node, F.lit(fanout))
            run = F.slice(nodes, node - at + 1, F.lit(fanout))
            return F.struct(at.alias("at"), F.filter(run, lambda _, i: i != at).alias("siblings"))
        return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)

    # An array of one element binds the levels, so that they are hashed once a block.
    leaves = F.flatten(F.transform(F.array(_levels(fanout)), lambda levels: F.transform(
        F.col("leaves"), lambda leaf, place: F.struct(leaf.alias("leaf"), steps(place, levels).alias("own")))))
    return blocks.select("root", "subroot", "above", F.explode(leaves).alias("one"))


def _trees(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of all leaves, and root and upper proof of every block."""
    blocks = _blocks(leaves, fanout)
    top = F.element_at(F.element_at(_levels(fanout), -1), 1)
    return blocks, reliable_checkpoint(_exchange(reliable_checkpoint(blocks.select("tree", "block", "total", top.alias("top"))), fanout))


def manifest(leaves: DataFrame, group_col: str, order: list[str], fanout: int = FANOUT) -> DataFrame:
    """Every row of ``leaves`` with ``position`` (from 0, in its group), ``subroot`` (the
    group's digest), ``root`` and ``proof``: for each level, the place ``at`` that the node
    has in its run of siblings, and the others' digests. Columns of these names are replaced.

    ``leaves`` has the column ``leaf``, such as :func:`record_digest` makes, and any others
    that should stay. A group's leaves ascend by ``order``, then by digest; every ``fanout``
    consecutive nodes, at the end possibly fewer, are hashed into their parent until one is
    left. The groups' digests, in the order of the groups, form the upper tree in the same
    way. NULL is a group of its own and comes first. Repeated rows are leaves of their own.
    An empty table has an empty manifest.
    """
    name = lambda c: F.col(f"`{c}`")
    kept = [c for c in leaves.columns if c not in ("position", "subroot", "root", "proof")]
    blocks, lower = _trees(leaves.select(
        F.struct(name(group_col).alias("group")).alias("tree"), F.struct(*[name(c).alias(f"c{i}") for i, c in enumerate(order)]).alias("key"),
        "leaf", F.struct(*[name(c) for c in kept]).alias("row")), fanout)
    groups = lower.where("block = 0").select(F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree").alias("key"),
                                             F.col("root").alias("leaf"), F.col("tree").alias("row"))
    blocks_of_groups, upper = _trees(groups, fanout)
    upper = _with_own_proof(blocks_of_groups.join(upper, ["tree", "block"]).withColumn("subroot", F.lit(None)), fanout)
    upper = reliable_checkpoint(upper.select(F.col("one.leaf.row").alias("tree"), "root", F.concat("one.own", "above").alias("beyond")))
    lower = lower.join(upper.withColumnRenamed("root", "whole"), "tree").select(
        "tree", "block", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("above", "beyond").alias("above"))
    return _with_own_proof(blocks.join(lower, ["tree", "block"]), fanout).select(
        *[F.col(f"one.leaf.row.`{c}`") for c in kept], F.col("one.leaf.at").alias("position"), "subroot", "root",
        F.concat("one.own", "above").alias("proof"))
