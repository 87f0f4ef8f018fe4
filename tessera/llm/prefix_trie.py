"""The trie of all conversation prefixes, built from the deepest turns up.

Every prefix gets a hash, and equal conversations become one.  Then the trie is peeled: at each depth,
the conversations that end there join the nodes that came up from below, and all lose their last turn
and meet again under what is left.  Counts and sums travel along, so nodes are complete when found.

Subtrees of up to ``task_turns`` turns are peeled side by side, each whole within a task.  The few nodes
above them first get the sums of those subtrees by an ordinary aggregation and are peeled last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import stored

#: Turns of a subtree that a task holds at a time.
TASK_TURNS = 1 << 16
ROOT = ""
NODES = (
    "node string, parent string, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long"
)


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, size, last) for every prefix of every conversation.

    ``node`` is a 128-bit hash of the prefix; ``size`` counts the bytes of its last text.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(7), role).alias("b"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def digits(value: Column) -> Column:
        return F.lpad(F.hex(value), 16, "0")

    # A turn is hashed with its place, so the running exclusive or depends on the order of turns.
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    return (
        placed.withColumns({
            "first": F.bit_xor(F.xxhash64("depth", "a", "b")).over(so_far),
            "second": F.bit_xor(F.xxhash64("b", "depth", "a")).over(so_far),
        })
        .withColumn("node", F.concat(digits(F.col("first")), digits(F.col("second"))))
        .withColumns({"parent": F.lag("node", 1, ROOT).over(order), "last": F.lead("depth").over(order).isNull()})
        .select("conv_id", "depth", "node", "parent", "size", "last")
    )


def whole_subtrees(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows sorted by ``top`` in tables of about ``size`` rows that cut no subtree."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= size:
            table = pa.Table.from_batches(held)
            start = pc.index(table["top"], table["top"][-1]).as_py()
            if start:
                yield table.slice(0, start)
                held = table.slice(start).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def peel(table: pa.Table) -> pa.RecordBatch:
    """The nodes of some whole subtrees; ``parent_conv_id`` is null where the parent lies outside of them."""
    row = table.to_pydict()
    depths = row["depth"]
    found: list[tuple[str, int, list]] = []
    shorter: dict[str, list[int]] = {}
    for depth, level in groupby(sorted(range(len(depths)), key=depths.__getitem__, reverse=True), depths.__getitem__):
        nodes: dict[str, list] = {}
        for i in level:
            sums = [row[name][i] for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
            if node := nodes.get(row["node"][i]):
                node[0] = min(node[0], row["conv_id"][i])
                node[1:5] = map(sum, zip(node[1:5], sums))
            else:
                nodes[row["node"][i]] = [row["conv_id"][i], *sums, row["parent"][i], row["size"][i]]
        for key, sums in shorter.items():
            if node := nodes.get(key):
                node[1:5] = map(sum, zip(node[1:5], sums))
        shorter = {}
        for key, node in nodes.items():
            node[3] = node[3] or 1
            node[4] += (node[1] - 1) * node[6]
            found.append((key, depth, node))
            above = shorter.setdefault(node[5], [0, 0, 0, 0])
            above[:] = map(sum, zip(above, (node[1], 1, node[3], node[4])))
    smallest = {key: node[0] for key, _, node in found}
    rows = [(key, n[5], depth, n[0], smallest.get(n[5]), *n[1:5]) for key, depth, n in found]
    fields = [field.split() for field in NODES.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), fields)], names=[name for name, _ in fields]
    )


def peeled(rows: DataFrame, size: int) -> DataFrame:
    return rows.mapInArrow(lambda batches: map(peel, whole_subtrees(batches, size)), NODES)


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS
) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and for each conversation the node at which it ends.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further ids, without turns.  Turns are
    ordered by number, null first, and equal numbers by a hash of role and text.  A null role or text
    counts as empty; repeated rows are turns of their own; rows without a conv_id are left out; other
    columns are ignored.  An empty table has no nodes, not even a root.

    Nodes: ``node`` and ``parent`` (hashes; the root is the empty text), ``depth``, ``conv_id`` (the smallest
    member), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (summed over the
    subtree: the bytes of a node's last text for each member but one).  Ends: ``conv_id`` and ``node``.
    """
    paths = stored(prefixes(turns), "prefixes")
    ends = paths.where("last").select("conv_id", "node", "depth")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(ROOT), F.lit(0).cast("long")))

    # Of equal conversations, the smallest id goes on for all.
    merged = ends.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("ended"))
    steps = paths.drop("last").join(merged.select("conv_id", F.col("depth").alias("length"), "ended"), "conv_id")
    large = steps.groupBy("node").agg(F.sum(F.col("length") - F.col("depth") + 1).alias("turns"))
    large = large.where(F.col("turns") > task_turns).select("node", F.lit(True).alias("large"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    steps = steps.join(large, "node", "left").select(
        F.first(F.when(F.col("large").isNull(), F.col("node")), ignorenulls=True).over(so_far).alias("top"),
        "node", "parent", "depth", "size", "conv_id",
        F.when(F.col("depth") == F.col("length"), F.col("ended")).otherwise(zero).alias("n_convs"),
        zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"),
    )
    steps = stored(steps, "steps")
    below = stored(peeled(steps.where("top IS NOT NULL").repartition("top").sortWithinPartitions("top"), task_turns), "subtrees")

    # What is left: the large nodes and the root, with the sums of the subtrees that hang on them.
    tops = below.where("parent_conv_id IS NULL")
    nowhere = F.lit(None)
    hung = tops.select(
        F.col("parent").alias("node"), nowhere.cast("string").alias("parent"), zero.alias("depth"), zero.alias("size"),
        "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
    )
    silent = merged.where(F.col("node") == ROOT).select(
        "node", nowhere.cast("string"), zero, zero, "conv_id", "ended", zero, zero, zero
    )
    crown = steps.where("top IS NULL").drop("top")
    first = crown.where("depth = 1").select(
        "parent", nowhere.cast("string"), zero, zero, "conv_id", zero, zero, zero, zero
    )
    crown = hung.union(crown.select(*hung.columns)).union(silent).union(first).groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth", "size")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    above = stored(peeled(crown.withColumn("top", F.lit(ROOT)).coalesce(1), task_turns), "crown")
    placed = tops.drop("parent_conv_id").join(
        above.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"
    )
    nodes = below.where("parent_conv_id IS NOT NULL").union(placed.select(*below.columns)).union(above)
    return nodes, ends.select("conv_id", "node")


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of each node's own conversation ids, ascending and joined by commas.

    The ids arrive in order and are hashed as they come, so a node may have any number of them.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, ids in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), lambda row: row[0]):
                text = ",".join(str(conv_id) for _, conv_id in ids).encode()
                if node == current:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digests, "node string, ends_sha256 string")
