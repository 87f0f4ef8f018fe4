"""Remove long passages that stand in more than one place of a corpus, word for word.

1. The corpus is cut into non-overlapping reference blocks of about half a window.  Every repeated
   window holds such a block of its other place, so probing the blocks with every rolling window of
   block length finds all candidates.
2. Around the hits, whole windows are counted exactly.  The windows that stand in several places
   join up into the maximal repeats, and their words go.

Probes and blocks travel as packed arrays, dealt to buckets by hash: a few bytes for each word, no
pairs, and a frequent passage costs only its own places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from tessera.llm.frames import add_columns, row_key, utf8

#: Words hashed at a time, which bounds the memory of long texts, and words packed into one round of rows.
SLICE_WORDS = 1 << 17
PACK_WORDS = 1 << 21
BASE = 0x9E3779B97F4A7C15 | 1
PACKED = "bucket int, tags binary, places binary, docs binary, counts binary"
PLACES = "key long, places binary"


class RollingHash:
    """64-bit hashes of word windows, from running sums over the bytes of a text."""

    def __init__(self) -> None:
        self.codes = np.random.default_rng(20240607).integers(0, 2**64, 256, np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = 1 << size.bit_length()
            with np.errstate(over="ignore"):
                self.powers = np.full(size, BASE, np.uint64)
                self.inverses = np.full(size, pow(BASE, -1, 2**64), np.uint64)
                self.powers[0] = self.inverses[0] = 1
                self.powers, self.inverses = np.cumprod(self.powers), np.cumprod(self.inverses)

    def windows(self, words: list[bytes], width: int) -> np.ndarray:
        """The hash of every run of ``width`` words."""
        text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self._grow(len(text) + 1)
        ends = np.flatnonzero(text == 32)
        starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.codes[text] * self.powers[: len(text)], out=sums[1:])
        mixed = (sums[ends[width - 1 :]] - sums[starts]) * self.inverses[starts]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


HASHES = RollingHash()


def hashed_slices(words: list[bytes], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first word, hashes of the windows from there on) for slices of a text."""
    for at in range(0, len(words) - width + 1, SLICE_WORDS):
        yield at, HASHES.windows(words[at : at + SLICE_WORDS + width - 1], width)


def planes(values: np.ndarray) -> bytes:
    """Integers byte by byte, low bytes first: the empty high bytes then compress to nothing."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack(found: list[tuple[int, np.ndarray, np.ndarray]], buckets: int, tag: type) -> pa.RecordBatch:
    """(document, places, hashes) dealt to buckets by hash, one row a bucket."""
    keys = np.array([k for k, _, _ in found], np.int64)
    owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(p) for _, p, _ in found])
    places, hashes = np.concatenate([p for _, p, _ in found]), np.concatenate([h for _, _, h in found])
    bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    used, firsts = np.unique(bucket[order], return_index=True)
    rows = []
    for number, own in zip(used.tolist(), np.split(order, firsts[1:])):
        owners = owner[own]
        runs = np.flatnonzero(np.diff(owners, prepend=-1))
        counts = np.diff(runs, append=len(owners)).astype(np.uint32)
        rows.append((number, hashes[own].astype(tag).tobytes(), planes(places[own]), keys[owners[runs]].tobytes(), planes(counts)))
    names = [field.split()[0] for field in PACKED.split(", ")]
    kinds = [pa.int32()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def deal_places(keys: np.ndarray, places: np.ndarray, homes: int) -> pa.Table:
    """Places dealt to ``homes`` groups of documents, one packed row a group."""
    home = keys.view(np.uint64) % np.uint64(homes)
    order = np.argsort(home, kind="stable")
    used, firsts = np.unique(home[order], return_index=True)
    rows = []
    for number, own in zip(used.tolist(), np.split(order, firsts[1:]) if len(used) else []):
        runs = np.flatnonzero(np.append(True, np.diff(keys[own]) != 0))
        counts = np.diff(runs, append=len(own)).astype(np.uint32)
        rows.append((number, planes(places[own]), keys[own[runs]].tobytes(), planes(counts)))
    kinds = {"home": pa.int32(), "places": pa.binary(), "docs": pa.binary(), "counts": pa.binary()}
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def unpacked(rows: dict[str, list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(document, place) of every packed place."""
    places = np.concatenate([from_planes(x, np.uint32) for x in rows["places"]])
    counts = np.concatenate([from_planes(x, np.uint32) for x in rows["counts"]])
    return np.repeat(np.concatenate([np.frombuffer(x, np.int64) for x in rows["docs"]]), counts), places


def places_by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a group, with all of its places."""
    keys, places = unpacked(table.to_pydict())
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    runs = np.flatnonzero(np.append(True, np.diff(keys) != 0))
    lists = [places[a:b].tobytes() for a, b in zip(runs, np.append(runs[1:], len(keys)))]
    return pa.table({"key": pa.array(keys[runs]), "places": pa.array(lists, pa.binary())})


def select_places(
    packed: DataFrame, tag: type, homes: int, repeated: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """(key, places) of what ``repeated`` picks from each bucket's (tags, places), one row a document."""

    def pick(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        keys, places = unpacked(rows)
        chosen = repeated(np.concatenate([np.frombuffer(x, tag) for x in rows["tags"]]), places)
        return deal_places(keys[chosen], places[chosen], homes)

    dealt = packed.groupBy("bucket").applyInArrow(pick, "home int, places binary, docs binary, counts binary")
    return dealt.groupBy("home").applyInArrow(places_by_document, PLACES)


def block_hits(block: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Probes whose words also stand in a reference block elsewhere; blocks start at multiples of ``block``."""

    def repeated(tags: np.ndarray, places: np.ndarray) -> np.ndarray:
        own = places % block == 0
        blocks, counts = np.unique(tags[own], return_counts=True)
        if not len(blocks):
            return np.zeros(len(tags), bool)
        at = np.minimum(np.searchsorted(blocks, tags), len(blocks) - 1)
        return np.where(blocks[at] == tags, counts[at], 0) > own

    return repeated


def several(tags: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Windows whose words stand in more than one place."""
    _, back, counts = np.unique(tags, return_inverse=True, return_counts=True)
    return counts[back] > 1


def near(places: bytes, total: int, before: int, after: int) -> np.ndarray:
    """Which of ``total`` positions lie from ``before`` positions ahead of a place to ``after`` behind it."""
    found = np.frombuffer(places, np.uint32).astype(np.int64)
    opened = np.bincount(np.maximum(found - before, 0), minlength=total + 1)
    closed = np.bincount(np.minimum(found + after + 1, total), minlength=total + 1)
    return np.cumsum(opened - closed)[:-1] > 0


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 35
) -> DataFrame:
    """``docs`` without every word that a repeated window of ``window`` words covers.

    Words are what stands between ASCII white space, compared as they are.  A window counts as
    repeated when its words also start anywhere else, in the same document too, so all places of a
    passage lose it.  Adds ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined by one
    space) in place of the text and of input columns with these names.  Null and empty texts have no
    words; texts shorter than a window lose nothing; rows repeated exactly lose all their windows.
    Windows are compared by 64-bit hashes.
    """
    if window < 2:
        raise ValueError("window must be 2 words or more")
    block = (window + 1) // 2  # any window holds a whole block, wherever the blocks begin
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("_key", row_key(F.col(id_column), F.col(text)))

    def packed(batches: Iterator[pa.RecordBatch], width: int, tag: type) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            hits = batch.column("_hits") if "_hits" in batch.schema.names else None
            for row, (key, data) in enumerate(zip(batch.column("_key").to_pylist(), utf8(batch.column(text)))):
                if hits is not None and not hits[row].is_valid:
                    continue
                words = data.split()
                if len(words) < window:
                    continue
                wanted = None if hits is None else near(hits[row].as_py(), len(words) - window + 1, window - block, 0)
                for at, hashes in hashed_slices(words, width):
                    places = np.arange(at, at + len(hashes), dtype=np.uint32)
                    if wanted is not None:
                        chosen = wanted[at : at + len(hashes)]
                        places, hashes = places[chosen], hashes[chosen]
                    if len(places):
                        found.append((key, places, hashes))
                        size += len(places)
                    if size >= PACK_WORDS:
                        yield pack(found, buckets, tag)
                        found, size = [], 0
        if found:
            yield pack(found, buckets, tag)

    probes = keyed.select("_key", text).mapInArrow(lambda batches: packed(batches, block, np.uint32), PACKED)
    hits = select_places(probes, np.uint32, buckets, block_hits(block)).toDF("_key", "_hits")
    # Both joins deal the same columns by the same key, so the texts are shuffled once.
    around = keyed.join(hits, "_key", "left").mapInArrow(lambda batches: packed(batches, window, np.uint64), PACKED)
    repeats = select_places(around, np.uint64, buckets, several).toDF("_key", "_repeats")
    joined = keyed.join(repeats, "_key", "left")
    text_at, repeats_at = joined.columns.index(text), joined.columns.index("_repeats")

    def kept(batch: pa.RecordBatch) -> list[pa.Array]:
        totals, removed, texts = [], [], []
        for data, places in zip(utf8(batch.column(text_at)), batch.column(repeats_at)):
            words = data.split()
            totals.append(len(words))
            if places.is_valid:
                keep = ~near(places.as_py(), len(words), 0, window - 1)
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        return [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]

    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    return add_columns(joined, fields, kept, drop=(text, "_key", "_repeats"))
