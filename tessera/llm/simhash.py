"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

For a radius r, ``2^(r+1) - 1`` bit masks are built from the bits' codes so that any two
fingerprints at r or fewer differing bits agree on all bits of at least one mask.  Nothing is left to
chance, so no close pair is missed.  Inside a mask's buckets, close fingerprints meet in the words
between them instead of being compared pair by pair, so a bucket may be of any size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tessera.llm.frames import add_columns, row_key, stored, utf8
from tessera.llm.graph import connected_components

BITS = 64
SEED = 42
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
CHUNK = 1 << 15


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is set when over half of its shingles' XXH64 values have it set.

    Words are what stands between ASCII white space, with A-Z in lower case.  A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *[g + 1 for g in gaps]], [*gaps, len(joined)]
    width = min(shingle, len(words))
    total = len(words) - width + 1
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, CHUNK):
        upto = min(at + CHUNK, total)
        spans = zip(starts[at:upto], ends[at + width - 1 : upto + width - 1])
        values = np.array([digest(joined[s:e], SEED) for s, e in spans], "<u8")
        counts += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with a 64-bit ``simhash`` column; the text column is left out."""
    column = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values = [fingerprint(t, shingle) for t in utf8(batch.column(column))]
        return [pa.array(np.array(values, np.uint64).view(np.int64))]

    return add_columns(docs, [StructField("simhash", LongType())], compute, drop=(text,))


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one avoids any given ``radius`` bits.

    Bit i gets a nonzero code of ``radius + 1`` binary digits.  Mask v holds the bits whose code has
    an odd overlap with v.  ``radius`` codes span at most ``radius`` dimensions, so some nonzero v has
    an even overlap with all of them, and its mask leaves those bits out.
    """
    size = 2 ** (radius + 1)
    return [
        sum(1 << i for i in range(BITS) if (v & (i % (size - 1) + 1)).bit_count() % 2)
        for v in range(1, size)
    ]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_edges(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) whose components are those of all fingerprint pairs within ``radius`` bits.

    ``prints`` has one distinct ``simhash`` per row.  Two words differ in at most r bits exactly when
    one can flip ``ceil(r/2)`` or fewer bits and the other ``floor(r/2)`` or fewer to reach a common
    word.  So the members of a bucket send their flipped forms out, and all that meet in a form are
    linked to its smallest sender; the flips are of bits outside the mask, where alone they differ.
    """
    half, rest = (radius + 1) // 2, radius // 2
    masks = covering_masks(radius)
    tables = F.array(*[
        F.struct(F.lit(v).alias("mask"), F.col("simhash").bitwiseAND(F.lit(signed(m))).alias("bucket"))
        for v, m in enumerate(masks)
    ])
    keyed = prints.select("simhash", F.explode(tables).alias("t")).select("simhash", "t.*")
    shared = keyed.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1").select("mask", "bucket")
    flips = [
        [(signed(sum(1 << i for i in bits)), k) for k in range(half + 1) for bits in combinations([i for i in range(BITS) if not m >> i & 1], k)]
        for m in masks
    ]
    forms = prints.sparkSession.createDataFrame(
        [(v, flip, k) for v, own in enumerate(flips) for flip, k in own], "mask int, flip long, changed int"
    )
    sent = (
        keyed.join(shared, ["mask", "bucket"], "left_semi")
        .join(F.broadcast(forms), "mask")
        .select("simhash", "mask", F.col("simhash").bitwiseXOR(F.col("flip")).alias("form"), "changed")
    )
    # All that meet in a form are within the radius of a sender that flipped at most ``rest`` bits.
    groups = sent.groupBy("mask", "form").agg(
        F.min(F.when(F.col("changed") <= rest, F.col("simhash"))).alias("b"), F.count("*").alias("n")
    ).where("n > 1")
    return sent.join(groups, ["mask", "form"]).where("simhash <> b").select(F.col("simhash").alias("a"), "b").distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Every row's ``simhash`` and ``component_id``: the smallest id that close fingerprints lead to.

    Documents link when their fingerprints differ in at most ``radius`` bits; a component holds all
    that links reach.  Null and empty texts have fingerprint 0 and link like any other.  Repeated rows
    come back as often as they came in.  Rows without an id take part and never name a component.
    Returns all columns but the text, with ``simhash``, ``component`` (the component's own key, a
    fingerprint) and ``component_id``.
    """
    if radius < 1:
        raise ValueError("radius must be 1 or more")
    marked = stored(with_fingerprints(docs, text, shingle), "simhash")
    first = marked.groupBy("simhash").agg(F.min(id_column).alias("first"))
    roots = connected_components(close_edges(first.select("simhash"), radius)).withColumnsRenamed({"node": "simhash"})
    placed = first.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = placed.join(named, "root").select("simhash", F.col("root").alias("component"), "component_id")
    return marked.join(labels, "simhash").select(*marked.columns, "component", "component_id")


def keep_one_of_each(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of several texts under that id the one with the smallest content hash stays, and of exactly
    repeated rows one.  A row without an id stays only if no other member of its group has one.
    """
    key = row_key(F.col(id_column), F.col(text)).alias("key")
    found = near_duplicates(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), key), "id", "text", shingle, radius)
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("key"))
    keepers = found.groupBy("component").agg(F.min(order).alias("first"))
    copies = found.groupBy("key").agg(F.count("*").alias("copies"))
    keepers = keepers.select("first.key").join(copies, "key")
    keyed = docs.withColumn("_key", key)
    once = keyed.join(keepers.where("copies = 1"), F.col("_key") == F.col("key"), "left_semi")
    repeated = keyed.join(keepers.where("copies > 1"), F.col("_key") == F.col("key"), "left_semi").dropDuplicates(["_key"])
    return once.union(repeated).drop("_key")
