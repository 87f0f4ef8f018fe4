"""Near-duplicate documents by the Jaccard similarity of their word n-grams, joined with signature trees.

1. Documents become sets of n-gram hashes; equal sets become one.
2. Two sets of a given similarity differ in a known number of elements at most.  With the hash range cut into
   more parts than that, some part holds the same elements in both.  Sets that share a part meet in the group of
   the smallest set in it, so every linked pair meets somewhere.
3. In a group, the sets lie in a tree whose nodes know the OR of their sets' bitmaps and the range of their
   sizes.  The tree is walked against itself; pairs of nodes whose sets can't overlap enough, or are all
   connected already, are passed over.  Pairs of sets that remain are counted exactly.

A group too large for one task is dealt in blocks, each with the group's first set.  Copies and near copies link
to it there.  The few sets that don't are then held against every block.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from tessera.llm.frames import add_columns, row_key, stored, utf8
from tessera.llm.graph import connected_components
from tessera.llm.passages import HASHES
from tessera.llm.simhash import LOWER_ASCII

#: Elements of all sets in a block, at 8 bytes each.
BLOCK_ELEMENTS = 1 << 22
LEAF = 8
SLICE_WORDS = 1 << 17


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The sorted distinct hashes of a text's n-grams; fewer words than ``width`` are one n-gram."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    found = [
        np.unique(HASHES.windows(words[at : at + SLICE_WORDS + width - 1], width))
        for at in range(0, len(words) - width + 1, SLICE_WORDS)
    ]
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def size_classes(percent: int, largest: int = 1 << 40) -> list[tuple[int, int]]:
    """(largest size, parts to cut into) of size classes that grow by half.

    Sets of up to n elements with a similarity of ``percent`` differ in at most (100 - percent) / (100 + percent) * 2n.
    Some spare parts keep sets whose elements leave a few parts empty from meeting in those.
    """
    found, top = [], 1
    while top < largest:
        differing = (100 - percent) * 2 * top // (100 + percent)
        found.append((top, differing + 1 + (2 + differing // 50 if differing else 0)))
        top += max(1, top // 2)
    return found


def part_hashes(elements: np.ndarray, percent: int, classes: list[tuple[int, int]]) -> np.ndarray:
    """A hash of each part of a set's elements; sets of the given similarity share at least one.

    A set near the top of its class may be similar to sets of the next class, so it's cut for that one too.
    """
    size, found = len(elements), []
    own = next(k for k, (top, _) in enumerate(classes) if size <= top)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mixed(elements), out=sums[1:])
    for k in (own, own + 1):
        if k > own and size * 100 < percent * (classes[own][0] + 1):
            break
        top, parts = classes[k]
        edges = np.arange(parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
        edges = np.append(np.searchsorted(elements, edges), size)
        full = np.diff(edges) > 0
        differing = (100 - percent) * 2 * top // (100 + percent)
        # Similar sets share more parts than a set may have empty ones, or else the empty ones count as well.
        wanted = full if (~full).sum() < parts - differing else np.ones(parts, bool)
        number = np.flatnonzero(wanted).astype(np.uint64) + np.uint64(k << 48)
        found.append(mixed((sums[edges[1:]] - sums[edges[:-1]])[wanted] ^ mixed(number + np.uint64(1))))
    return np.concatenate(found)


class SignatureTree:
    """Sets in a binary tree; a node has the OR of their bitmaps, their size range, and how many elements share a bit."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sets, self.percent, self.roots = sets, percent, list(range(len(sets)))
        self.order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        bits = 1 << max(10, (4 * max(map(len, sets))).bit_length())
        self.bits = min(bits, 1 << 16)
        self.top = self.node(0, len(sets))

    def node(self, start: int, end: int) -> dict:
        if end - start > LEAF:
            middle = (start + end) // 2
            kids = self.node(start, middle), self.node(middle, end)
            return {
                "span": (start, end), "kids": kids, "map": kids[0]["map"] | kids[1]["map"], "one": False,
                "low": min(k["low"] for k in kids), "high": max(k["high"] for k in kids), "slack": max(k["slack"] for k in kids),
            }
        own = [self.sets[i] for i in self.order[start:end]]
        whole, slack = np.zeros(self.bits, bool), 0
        for elements in own:
            marked = np.zeros(self.bits, bool)
            marked[elements & np.uint64(self.bits - 1)] = True
            whole |= marked
            slack = max(slack, len(elements) - int(marked.sum()))
        sizes = [len(elements) for elements in own]
        return {"span": (start, end), "kids": None, "map": np.packbits(whole), "one": False, "low": min(sizes), "high": max(sizes), "slack": slack}

    def root(self, i: int) -> int:
        while self.roots[i] != i:
            self.roots[i] = i = self.roots[self.roots[i]]
        return i

    def connected(self, node: dict) -> bool:
        """Whether all sets of a node hang together."""
        if not node["one"]:
            start, end = node["span"]
            first = self.root(self.order[start])
            node["one"] = all(self.root(i) == first for i in self.order[start:end])
        return node["one"]

    def may_link(self, a: dict, b: dict) -> bool:
        """Whether sets of two nodes can be similar, by the sizes and the largest possible overlap."""
        if min(a["high"], b["high"]) * 100 < max(a["low"], b["low"]) * self.percent:
            return False
        most = int(np.bitwise_count(a["map"] & b["map"]).sum()) + min(a["slack"], b["slack"])
        return most * (100 + self.percent) >= (a["low"] + b["low"]) * self.percent

    def linked(self, i: int, j: int) -> bool:
        a, b = sorted((self.sets[i], self.sets[j]), key=len)
        if len(a) * 100 < len(b) * self.percent:
            return False
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        both = int((b[at] == a).sum())
        return both * 100 >= self.percent * (len(a) + len(b) - both)

    def join(self) -> list[int]:
        """For each set, the smallest set that its links lead to."""
        open_pairs = [(self.top, self.top)]
        while open_pairs:
            a, b = open_pairs.pop()
            if self.connected(a) and self.connected(b) and self.root(self.order[a["span"][0]]) == self.root(self.order[b["span"][0]]):
                continue
            if a is not b and not self.may_link(a, b):
                continue
            if a is b and a["kids"]:
                left, right = a["kids"]
                open_pairs += [(left, right), (right, right), (left, left)]
            elif a["kids"] or b["kids"]:
                wide, other = (a, b) if a["kids"] and (not b["kids"] or a["span"][1] - a["span"][0] >= b["span"][1] - b["span"][0]) else (b, a)
                open_pairs += [(kid, other) for kid in wide["kids"]]
            else:
                own, others = self.order[slice(*a["span"])], self.order[slice(*b["span"])]
                for i, j in combinations(own, 2) if a is b else product(own, others):
                    first, second = sorted((self.root(i), self.root(j)))
                    if first != second and self.linked(i, j):
                        self.roots[second] = first
        return [self.root(i) for i in range(len(self.sets))]


def linked_sets(groups: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """(keys, set_key, root) for the sets of each group; ``root`` is the smallest set that links lead to."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_key")
        sets = [np.frombuffer(data, np.uint64) for data in table["elements"].to_pylist()]
        roots = SignatureTree(sets, percent).join()
        return table.select([*keys, "set_key"]).append_column("root", table["set_key"].take(pa.array(roots)))

    return groups.groupBy(*keys).applyInArrow(join, ", ".join(f"{k} long" for k in (*keys, "set_key", "root")))


def links(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Edges (a, b) between set keys, whose components are those of all similar pairs."""
    parts = sets.select("set_key", "n_shingles", F.explode("parts").alias("part"))
    first = parts.groupBy("part").agg(F.min("set_key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    met = stored(parts.join(first, "part").select("leader", "set_key", "n_shingles").distinct(), "met")
    blocks = met.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS).alias("blocks"))
    several = blocks.where("blocks > 1")
    met = met.join(several, "leader", "left").select(
        "leader", "set_key", F.coalesce("blocks", F.lit(1)).alias("blocks"),
        F.pmod(F.xxhash64("set_key"), F.coalesce("blocks", F.lit(1))).alias("block"),
    )

    # One document of each set is read again for its elements.
    needed = sets.join(met.select("set_key").distinct(), "set_key", "left_semi").select("set_key", "key")
    read = docs.join(needed, "key").dropDuplicates(["set_key"])

    def elements(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([shingle_set(t, shingle).tobytes() for t in utf8(batch.column("text"))], pa.binary())]

    full = stored(add_columns(read.select("set_key", "text"), [StructField("elements", BinaryType())], elements, drop=("text",)), "elements")
    zero = F.lit(0).cast("long")
    everywhere = several.select("leader", F.col("leader").alias("set_key"), F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block"))
    dealt = met.select("leader", "set_key", "block").union(everywhere).distinct()
    found = stored(linked_sets(dealt.join(full, "set_key"), ["leader", "block"], percent), "links")

    # Sets of large groups that don't link to the first set are held against all blocks, a bounded number at a time.
    apart = found.join(several, "leader").where("root <> leader").select("leader", "set_key", "blocks").distinct()
    sizes = apart.join(sets.select("set_key", "n_shingles"), "set_key")
    rounds = sizes.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS).alias("rounds"))
    apart = apart.join(rounds, "leader").withColumn("round", F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("rounds")))
    against = (
        met.join(rounds, "leader").select("leader", "block", F.explode(F.sequence(zero, F.col("rounds") - 1)).alias("round"), "set_key")
        .union(apart.select("leader", F.explode(F.sequence(zero, F.col("blocks") - 1)), "round", "set_key")).distinct()
    )
    rest = linked_sets(against.join(full, "set_key"), ["leader", "block", "round"], percent)
    edges = found.select("set_key", "root").union(rest.select("set_key", "root"))
    return edges.where("set_key <> root").toDF("a", "b").distinct()


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Every row's ``n_shingles`` and ``component_id``: the smallest id that links lead to.

    Documents link when their sets of ``shingle``-word n-grams (A-Z in lower case, words between ASCII white
    space) have a Jaccard similarity of ``percent`` hundredths or more.  A text of fewer words is one n-gram.  Null
    and empty texts, and texts of white space, have an empty set and link with nothing, not even each other.
    Repeated rows come back as often as they came in.  Rows without an id take part and never name a component,
    unless all its members lack one.  Texts of any length are taken whole; an empty table gives an empty result.
    Returns all columns but the text; columns named like a new one are replaced.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be 67 to 100")
    docs = docs.drop(*[c for c in ("n_shingles", "component_id") if c not in (id_column, text)])
    classes, column = size_classes(percent), docs.columns.index(text)
    key = row_key(F.col(id_column), F.col(text))

    def signatures(batch: pa.RecordBatch) -> list[pa.Array]:
        keys, sizes, parts = [], [], []
        for data in utf8(batch.column(column)):
            elements = shingle_set(data, shingle)
            sizes.append(len(elements))
            keys.append(int(mixed(mixed(elements).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) if len(elements) else None)
            parts.append(part_hashes(elements, percent, classes).view(np.int64) if len(elements) else None)
        return [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(parts, pa.list_(pa.int64()))]

    fields = [StructField("n_shingles", LongType()), StructField("set_key", LongType()), StructField("parts", ArrayType(LongType()))]
    marked = stored(add_columns(docs.withColumn("_key", key), fields, signatures, drop=(text,)), "shingles")
    full = marked.where("set_key IS NOT NULL")
    chosen = full.groupBy("set_key").agg(F.min("_key").alias("key"), F.min(id_column).alias("first"))
    sets = full.select("set_key", F.col("_key").alias("key"), "n_shingles", "parts").join(chosen.drop("first"), ["set_key", "key"])
    texts = docs.select(key.alias("key"), F.col(text).alias("text"))
    edges = links(texts, sets.dropDuplicates(["set_key"]), shingle, percent)
    placed = chosen.join(connected_components(edges).withColumnsRenamed({"node": "set_key"}), "set_key", "left")
    placed = placed.select("set_key", "first", F.coalesce("root", "set_key").alias("root"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = placed.join(named, "root").select("set_key", "component_id")
    alone = F.when(F.col("set_key").isNull(), F.col(id_column)).otherwise(F.col("component_id"))
    kept = [c for c in marked.columns if c not in ("_key", "set_key", "parts")]
    return marked.join(labels, "set_key", "left").select(*kept, alone.alias("component_id"))
