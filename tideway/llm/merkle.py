"""A Merkle manifest: one digest for a whole table, and a short proof for every row of it."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideway.session import checkpoint_root

#: Nodes that become one, as a power of two, and the levels that one task builds: a block has 8 ** 4 leaves.
FAN_BITS, BLOCK_LEVELS = 3, 4
FAN, BLOCK = 1 << FAN_BITS, 1 << FAN_BITS * BLOCK_LEVELS
#: Number of the tree whose leaves are the roots of all others.
TOP = -1
PROOF = "array<struct<before string, after string>>"


def row_digest(*columns: Column) -> Column:
    """Digest of the values of a row; each comes with its length, so that none runs into the next."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(field, columns)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all nodes of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _shift(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits.cast("int"))


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree."""
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(62 // FAN_BITS)), lambda k: _shift(size - 1, k * FAN_BITS) > 0))


def _numbered(rows: DataFrame, order: list[str], into: str) -> DataFrame:
    """Add the position of each row in the order of all, nulls first, without a task that sees them all."""
    by = [F.col(c).asc_nulls_first() for c in order]
    rows = (rows.withColumn("_id", F.monotonically_increasing_id()).repartitionByRange(*by, "_id").sortWithinPartitions(*by)
            .withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33)).checkpoint())
    parts = {r["_part"]: r["n"] for r in rows.groupBy("_part").agg(F.count("*").alias("n")).collect()}
    starts, start = [], 0
    for part in sorted(parts):
        starts.append((part, start - (part << 33)))
        start += parts[part]
    # One row for each partition.
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "_part long, _start long"))
    return rows.join(starts, "_part").withColumn(into, F.col("_id") + F.col("_start")).drop("_part", "_id", "_start")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level above nodes (tree, height, level, index, node) that are not roots yet."""
    run = F.array_sort(F.collect_list(F.struct("index", "node")))
    return (nodes.filter("level < height").groupBy("tree", "height", "level", F.shiftright("index", FAN_BITS).alias("index"))
            .agg(F.sha2(F.array_join(run["node"], ""), 256).alias("node")).withColumn("level", F.col("level") + 1))


def _grow(nodes: DataFrame) -> DataFrame:
    """Nodes and all levels above them."""
    everything = nodes
    for _ in range(nodes.agg(F.max(F.col("height") - F.col("level"))).first()[0] or 0):
        nodes = _parents(nodes).checkpoint()
        everything = everything.unionByName(nodes)
    return everything


def _block_root(leaves: Column, levels: Column) -> Column:
    """Root of the sorted leaves of one block."""
    def up(nodes: Column, _: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(nodes) - 1, FAN_BITS)),
                           lambda i: F.sha2(F.array_join(F.slice(nodes, i * FAN + 1, FAN), ""), 256))

    return F.aggregate(F.slice(F.array(*map(F.lit, range(BLOCK_LEVELS))), F.lit(1), levels), leaves, up)[0]


def _siblings(tree: Column, low: int, height: Column, index: Column, size: Column, step: Column) -> Column:
    """Coordinates of the nodes that a proof from the node ``index`` of level ``low`` up to the root needs."""
    levels = F.filter(F.sequence(F.lit(low), F.lit(62 // FAN_BITS)), lambda k: k < height)

    def level(k: Column) -> Column:
        own, last = _shift(index, (k - low) * FAN_BITS), _shift(size - 1, k * FAN_BITS)
        run = F.transform(F.sequence(F.lit(0), F.lit(FAN - 1)), lambda i: F.shiftleft(F.shiftright(own, FAN_BITS), FAN_BITS) + i)
        return F.transform(F.filter(run, lambda i: (i != own) & (i <= last)), lambda i: F.struct(
            tree.cast("long").alias("tree"), k.alias("level"), i.alias("index"), (step + k - low).cast("int").alias("step"), (i < own).alias("left")))

    return F.flatten(F.transform(levels, level))


def _sides(nodes: list[str]) -> tuple[list[tuple[str, str]], list[str]]:
    """What stands before and after each node in its run, and the parents of all runs."""
    sides, parents = [], []
    for at in range(0, len(nodes), FAN):
        run = nodes[at: at + FAN]
        sides += [("".join(run[:i]), "".join(run[i + 1:])) for i in range(len(run))]
        parents.append(sha256("".join(run).encode()).hexdigest())
    return sides, parents


def _expand(top_height: int):
    """Proofs of all leaves of a block from its leaves and the nodes fetched for it."""
    def proofs(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("at")
        if not len(leaves):
            return pa.table({"row": leaves["row"], "subroot": pa.array([], pa.string()), "root": pa.array([], pa.string()),
                             "proof": pa.array([], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})
        height = leaves["height"][0].as_py()
        nodes, inner = leaves["leaf"].to_pylist(), []
        for _ in range(min(height, BLOCK_LEVELS)):
            sides, nodes = _sides(nodes)
            inner.append(sides)
        node, steps = nodes[0], max(0, height - BLOCK_LEVELS)
        outer = [["", ""] for _ in range(steps + top_height)]
        for found in fetched.sort_by([("step", "ascending"), ("index", "ascending")]).to_pylist():
            outer[found["step"]][not found["left"]] += found["node"]
        subroot = node
        for step, (before, after) in enumerate(outer):
            node = sha256((before + node + after).encode()).hexdigest()
            subroot = node if step < steps else subroot
        before, after = [], []
        for at in range(len(leaves)):
            run = [sides[at >> FAN_BITS * level] for level, sides in enumerate(inner)] + outer
            before += [b for b, _ in run]
            after += [a for _, a in run]
        each = len(inner) + len(outer)
        items = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        return pa.table({"row": leaves["row"], "subroot": pa.array([subroot] * len(leaves)), "root": pa.array([node] * len(leaves)),
                         "proof": pa.ListArray.from_arrays(pa.array(range(0, each * len(leaves) + 1, each) if each else [0] * (len(leaves) + 1), pa.int32()), items)})

    return proofs


def prove_rows(rows: DataFrame, tree: str, order: str, leaf: str) -> DataFrame:
    """Every row with the root of its tree, the root of all trees, and its proof: (row, subroot, root, proof).

    Rows with the same value of ``tree`` are the leaves of one tree, by rising
    ``order``; eight neighbours become one node, level by level.  The roots of
    the trees, in the order of their values, are joined in the same way.  Null
    is a value like others and comes first; rows that are equal in ``order``
    stand by rising digest.  ``row`` holds all columns given, whatever their
    names.  An empty table gives no row.

    A task takes a block of neighbouring leaves.  It needs only those nodes
    outside that are siblings of the block's own ancestors.  They are listed
    once for the block, fetched with one join, and serve the proofs of all its
    leaves; nodes within the block are made from the leaves.  Rows travel with
    digests only: select the columns to keep before the call.
    """
    checkpoint_root(rows.sparkSession)
    leaves = _numbered(rows.select(F.col(tree).alias("value"), F.col(order).alias("key"), F.col(leaf).alias("leaf"), F.struct("*").alias("row")),
                       ["value", "key", "leaf"], "at")
    trees = _numbered(leaves.groupBy("value").agg(F.min("at").alias("first"), F.count("*").alias("size")), ["value"], "tree")
    trees = trees.withColumn("height", _height(F.col("size"))).checkpoint()
    count = trees.count()
    leaves = leaves.join(trees.withColumnRenamed("value", "same"), F.col("value").eqNullSafe(F.col("same"))).select(
        "tree", "height", "size", (F.col("at") - F.col("first")).alias("at"), "leaf", "row").withColumn("block", F.shiftright("at", FAN_BITS * BLOCK_LEVELS))

    levels = F.least("height", F.lit(BLOCK_LEVELS))
    sorted_leaves = F.array_sort(F.collect_list(F.struct("at", "leaf")))["leaf"]
    blocks = (leaves.groupBy("tree", "height", "size", "block").agg(sorted_leaves.alias("leaves"))
              .select("tree", "height", "size", "block", _block_root(F.col("leaves"), levels).alias("node")).checkpoint())
    nodes = _grow(blocks.select("tree", "height", levels.alias("level"), F.col("block").alias("index"), "node"))
    top_height = _height(F.lit(count))
    roots = nodes.filter("level = height").select(F.lit(TOP).cast("long").alias("tree"), top_height.alias("height"), F.lit(0).alias("level"),
                                                  F.col("tree").alias("index"), "node").checkpoint()
    nodes = nodes.unionByName(_grow(roots)).select("tree", "level", "index", "node")

    outside = F.greatest(F.col("height") - BLOCK_LEVELS, F.lit(0))
    missing = blocks.select(F.col("tree").alias("own_tree"), F.col("block").alias("own_block"), F.explode(F.concat(
        _siblings(F.col("tree"), BLOCK_LEVELS, F.col("height"), F.col("block"), F.col("size"), F.lit(0)),
        _siblings(F.lit(TOP), 0, top_height, F.col("tree"), F.lit(count), outside))).alias("at")).select("own_tree", "own_block", "at.*")
    fetched = missing.join(nodes, ["tree", "level", "index"]).select("own_tree", "own_block", "step", "index", "left", "node")
    return (leaves.select("tree", "block", "height", "at", "leaf", "row").groupBy("tree", "block").cogroup(fetched.groupBy("own_tree", "own_block"))
            .applyInArrow(_expand(-(-(count - 1).bit_length() // FAN_BITS) if count else 0), StructType(
                [leaves.schema["row"], *StructType.fromDDL(f"subroot string, root string, proof {PROOF}").fields])))
