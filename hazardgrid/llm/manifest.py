"""A Merkle manifest: one digest that stands for a whole table, and a witness per row that proves it.

Rows are leaves of one tree per group, in order; the roots of the groups are the
leaves of a last tree. At every level two neighbours become the digest of their
digests; a last node without a neighbour becomes the digest of its own.

Leaves are appended in order. A subtree stays open until its sibling is
complete; then the witnesses of all its leaves grow by the sibling's digest.
Aligned blocks of leaves are appended in parallel, and the roots of the blocks are
appended to the next tree in the same way, so no task sees a whole group.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import lookup, staged

#: Levels of a block; it has two to this power leaves.
BLOCK_LEVELS = 10
#: Blocks whose witnesses are sent to every task; about a kilobyte each.
BROADCAST_BLOCKS = 100_000

WITNESS = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values in a form that no other values share: ``-`` for null, else the byte count, ``:`` and the value."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


class Appender:
    """Nodes appended one by one, with a witness for each that grows as subtrees close.

    ``left[k, i]`` and ``right[k, i]`` are the digests beside node ``i`` at level ``k``, empty where it has no neighbour.
    """

    def __init__(self, size: int, levels: int):
        self.left = np.zeros((levels, size), "S64")
        self.right = np.zeros((levels, size), "S64")
        self.open: list[tuple[int, int, int, bytes]] = []  # level, first node, end, digest

    def append(self, node: bytes) -> None:
        at = self.open[-1][2] if self.open else 0
        self.open.append((0, at, at + 1, node))
        while self._close():
            pass

    def _close(self) -> bool:
        """Join the last two open subtrees if they are siblings."""
        if len(self.open) < 2 or self.open[-2][0] != self.open[-1][0]:
            return False
        level, middle, end, right = self.open.pop()
        _, first, _, left = self.open.pop()
        self.right[level, first:middle] = right
        self.left[level, middle:end] = left
        self.open.append((level + 1, first, end, sha256(left + right).hexdigest().encode()))
        return True

    def finish(self, levels: int = 0) -> bytes:
        """The root, at level ``levels`` or where one node remains, if that is higher."""
        while len(self.open) > 1 or self.open[0][0] < levels:
            if not self._close():
                level, first, end, node = self.open.pop()
                self.open.append((level + 1, first, end, sha256(node).hexdigest().encode()))
        return self.open[0][3]


def _append_block(block: pa.Table, block_levels: int) -> pa.Table:
    block = block.sort_by("_place")
    several = block["_size"][0].as_py() > 1 << block_levels
    levels = block_levels if several else (len(block) - 1).bit_length()
    appender = Appender(len(block), levels)
    for node in block["_node"].to_pylist():
        appender.append(node.encode())
    root = appender.finish(levels)
    sides = [pa.array(side.T.ravel()).cast(pa.string()) for side in (appender.left, appender.right)]
    ends = pa.array(np.arange(len(block) + 1, dtype=np.int32) * levels)
    witness = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"]))
    return block.append_column("_witness", witness).append_column("_root", pa.array([root.decode()] * len(block)))


def _grown(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``_witness`` and ``_root``; they have ``_tree``, ``_place`` (from 0), ``_size`` of the tree, and ``_node``."""
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    block = F.shiftright("_place", levels)

    def append(rows: pa.Table) -> pa.Table:
        return _append_block(rows, levels)

    appended = staged(nodes.groupBy("_tree", block.alias("_block")).applyInArrow(append, f"{schema}, _witness {WITNESS}, _root string"))
    if appended.where(F.col("_size") > 1 << levels).isEmpty():
        return appended
    first = F.col("_place") % (1 << levels) == 0
    above = _grown(appended.where(first).select(
        "_tree", block.alias("_place"), F.shiftright(F.col("_size") + ((1 << levels) - 1), levels).alias("_size"),
        F.col("_root").alias("_node")), levels)
    above = lookup(above.select("_tree", F.col("_place").alias("_block"), F.col("_witness").alias("_above"), F.col("_root").alias("_top")), BROADCAST_BLOCKS)
    joined = appended.withColumn("_block", block).join(above, ["_tree", "_block"])
    return joined.withColumns({"_witness": F.concat("_witness", "_above"), "_root": F.col("_top")}).drop("_block", "_above", "_top")


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``_place`` and ``_size`` in their ``_tree``, counted over the parts of a range-partitioned copy."""
    ordered = nodes.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    ordered = staged(ordered.withColumn("_at", F.monotonically_increasing_id()))
    # The upper bits of the number are the part, the lower ones count within it.
    part = F.shiftright("_at", 33)
    runs = ordered.groupBy("_tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = lookup(runs.select(
        "_tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("_size")))
    return ordered.withColumn("_part", part).join(runs, ["_tree", "_part"]).withColumn(
        "_place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def manifest(leaves: DataFrame, group: str, order: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` (of their group), ``root`` (of all) and ``witness``.

    ``leaves`` holds a digest ``leaf`` for each row, such as ``row_digest`` makes. Groups are ordered by their UTF-8
    bytes, null first; leaves by ``order``, null first, and repeated values by their digests. Other columns are
    kept; of these, the names of the three results are replaced and names with a leading underscore are reserved. An
    empty table gives no rows. A row may hold texts of any length: only digests leave its task.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = staged(leaves.select(*[F.col(f"`{c}`") for c in kept], tree.alias("_tree"), F.col("leaf").alias("_node")))
    groups = staged(_grown(_placed(nodes, order, "leaf"), block_levels).drop("_place", "_size", "_node"))
    tops = groups.groupBy("_tree").agg(F.first("_root").alias("_node")).select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_node")
    tops = _grown(_placed(tops, "_group"), block_levels).select(F.col("_group").alias("_tree"), F.col("_witness").alias("_above"), F.col("_root").alias("root"))
    return groups.join(lookup(tops, BROADCAST_BLOCKS), "_tree").select(
        *[F.col(f"`{c}`") for c in kept], F.col("_root").alias("subroot"), "root", F.concat("_witness", "_above").alias("witness"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; it equals the manifest's root only if the row is unchanged."""
    return F.aggregate(witness, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all sibling digests, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(witness, lambda side: F.concat(side["left"], side["right"])), ""), 256)
