"""Pack documents into training sequences along a space-filling curve.

Each document's tokens are hashed into a vector and projected to three dimensions; the place of that
point on a Hilbert curve orders the corpus, so that documents of like wording become neighbours.  The
ordered documents form one stream of tokens that is cut every ``length`` tokens: only the very last
sequence is not full.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tessera.llm.frames import add_columns, parts, stored, utf8
from tessera.llm.tokens import encoder, forget_encoders

DIMENSIONS, CURVE_BITS = 3, 10
HASHED = 4096


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place of each grid point on the Hilbert curve through a cube of ``2**bits`` cells a side."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            flip = (x[axis] >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap if axis else 0
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = keys << 1 | (x[axis] >> level & 1)
    return keys


def projection() -> np.ndarray:
    """Each hashed token's share in the three coordinates: random signs."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (HASHED, DIMENSIONS))


def grid_points(ids: np.ndarray, starts: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The projected mean vector of each document on the curve's grid; ``starts`` are their first ids."""
    rows = (ids.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(20)).astype(np.int32)
    sums = np.stack([np.add.reduceat(axes[:, d][rows], starts, dtype=np.float64) for d in range(axes.shape[1])], axis=1)
    means = sums / np.diff(starts, append=len(ids))[:, None]
    return ((np.arctan(6 * means) / np.pi + 0.5) * (2**CURVE_BITS - 1)).astype(np.int64)


def pack_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row for each piece of a document: where its tokens lie in which sequence.

    A document's tokens are those of the tokenizer file (without special tokens), then ``end_id``; a null
    or empty text is just ``end_id``.  Returns the id column, ``start`` (the document's tokens before the
    piece), ``length``, ``tokens`` (the ids, packed as little-endian unsigned 32-bit), ``ids_crc32`` of
    these bytes, ``doc_tokens``, ``sequence_id`` and ``offset``.  Sequences are full but for the last one.
    Repeated rows are packed as often as they come; other columns are ignored.
    """
    text_at = 1
    axes = projection()

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        words = encoder(tokenizer)
        end = words.packed([end_id])
        packed = [words.ids(data) + end for data in utf8(batch.column(text_at))]
        sizes = np.array([len(p) for p in packed], np.int64) // words.kind.itemsize
        curve = np.zeros(len(packed), np.int64)
        # A few documents at a time, so that long ones need little memory.
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) >> 20, prepend=-1)).tolist() + [len(packed)]
        for a, b in zip(cuts, cuts[1:]):
            ids = np.frombuffer(b"".join(packed[a:b]), words.kind)
            curve[a:b] = hilbert_keys(grid_points(ids, np.cumsum(sizes[a:b]) - sizes[a:b], axes))
        return [pa.array(packed, pa.binary()), pa.array(sizes), pa.array(curve.astype(np.int32))]

    new = [StructField("_ids", BinaryType()), StructField("_size", LongType()), StructField("_curve", IntegerType())]
    encoded = add_columns(docs.select(F.col(id_column), F.col(text).alias("_text")), new, encode, drop=("_text",))
    encoded = stored(encoded.withColumn("_row", F.monotonically_increasing_id()), "tokens")
    starts = stream_starts(encoded)

    fields = [StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    fields.insert(2, StructField("tokens", BinaryType()))
    placed = encoded.select("_row", id_column, "_ids", "_size").join(starts, "_row")
    ids_at, size_at, start_at = (placed.columns.index(c) for c in ("_ids", "_size", "_start"))
    doc_at = placed.columns.index(id_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in parts(batches):
            owners, rows = [], []
            sizes, begins = batch.column(size_at).to_pylist(), batch.column(start_at).to_pylist()
            for row, (data, size, begin) in enumerate(zip(batch.column(ids_at).to_pylist(), sizes, begins)):
                ids = np.frombuffer(data, f"<u{len(data) // size}").astype("<u4").tobytes()
                at = 0
                while at < size:
                    sequence, offset = divmod(begin + at, length)
                    upto = min(size, at + length - offset)
                    piece = ids[4 * at : 4 * upto]
                    owners.append(row)
                    rows.append((at, upto - at, piece, crc32(piece), size, sequence, offset))
                    at = upto
            kinds = [pa.binary() if f.name == "tokens" else pa.int64() for f in fields]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_at).take(pa.array(owners, pa.int32())), *columns], names=[id_column, *[f.name for f in fields]]
            )

    return placed.mapInArrow(cut, StructType([docs.schema[id_column], *fields]))


def stream_starts(encoded: DataFrame) -> DataFrame:
    """(_row, _start): each document's first place in the stream of all tokens in curve order.

    Rows are range-sorted by curve place, equal places by row, so a large group of copies spreads over
    many ranges.  Every range counts its own tokens; the totals of the ranges, one row each, then
    give the ranges' first places.
    """
    ranges = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        number, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column("_size").to_numpy()
            ends = total + np.cumsum(sizes)
            arrays = [batch.column("_row"), pa.array(np.full(len(sizes), number, np.int32)), pa.array(ends - sizes), pa.array(sizes)]
            total = int(ends[-1]) if len(ends) else total
            yield pa.RecordBatch.from_arrays(arrays, names=["_row", "_range", "_local", "_size"])

    ordered = (
        encoded.select("_row", "_size", "_curve", F.xxhash64("_row").alias("_tie"))
        .repartitionByRange(ranges, "_curve", "_tie")
        .sortWithinPartitions("_curve", "_tie")
        .select("_row", "_size")
    )
    local = stored(ordered.mapInArrow(count, "_row long, _range int, _local long, _size long"), "order")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = local.groupBy("_range").agg(F.sum("_size").alias("total")).select(
        "_range", F.coalesce(F.sum("total").over(before), F.lit(0).cast("long")).alias("_base")
    )
    return local.join(F.broadcast(bases), "_range").select("_row", (F.col("_base") + F.col("_local")).alias("_start"))
