"""Ranked full-text search with a length-stratified index.

What a term adds to a score depends on how often the document has it (tf) and on the document's length, by way of
a whole number, the normaliser m.  Documents of equal m form a stratum.  A stratum's postings lie by term and tf,
so an impact is worked out once for each tf and not for each document, and the largest one bounds what a term can
add there.  Strata are visited from the highest bound down, until no further one can reach the best documents.

Documents are dealt to tasks by m.  Each task indexes the terms that the queries ask for and keeps its best
documents for each query; the best of all tasks are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from tessera.llm.frames import add_columns, stored, utf8

#: Terms are runs of ASCII letters, digits and bytes of other characters; A-Z count as lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of query texts that are searched for at a time, bytes of a text whose terms are counted at a time, and
#: postings that a task indexes at a time.
QUERY_BYTES, SLICE_BYTES, TASK_POSTINGS = 1 << 24, 1 << 24, 1 << 21


def count_terms(text: bytes) -> Counter[bytes]:
    """How often a text has each term."""
    spaced, counts, at = text.translate(TERM_BYTES), Counter(), 0
    while at < len(spaced):
        end = spaced.find(b" ", at + SLICE_BYTES)
        end = len(spaced) if end < 0 else end
        counts.update(spaced[at:end].split())
        at = end
    return counts


def with_term_counts(docs: DataFrame, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``n_terms``, and the numbers and counts of the terms of a vocabulary, in place of the text."""
    column = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        totals, terms, times = [], [], []
        for data in utf8(batch.column(column)):
            counts = count_terms(data)
            totals.append(counts.total())
            asked = counts.keys() & vocabulary.keys()
            terms.append([vocabulary[t] for t in asked])
            times.append([counts[t] for t in asked])
        return [pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]

    fields = [StructField("n_terms", LongType()), StructField("terms", ArrayType(IntegerType())), StructField("times", ArrayType(IntegerType()))]
    return add_columns(docs, fields, compute, drop=(text,))


class StratifiedIndex:
    """Postings of some documents by stratum, term and tf, with the impact of each."""

    def __init__(self, table: pa.Table, weights: np.ndarray) -> None:
        table = table.combine_chunks()
        self.ids = table["id"].to_numpy()
        lengths = np.diff(table["terms"].combine_chunks().offsets.to_numpy())
        terms, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        norms, stratum = np.unique(table["norm"].to_numpy(), return_inverse=True)
        self.strata, self.vocabulary = len(norms), len(weights)
        doc = np.repeat(np.arange(len(self.ids)), lengths)
        key = stratum[doc] * self.vocabulary + terms
        order = np.lexsort((times, key))
        self.doc, key, times = doc[order], key[order], times[order]
        heads = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(times, prepend=-1) != 0))
        tf, norm = times[heads], norms[key[heads] // self.vocabulary]
        impact = weights[key[heads] % self.vocabulary] * (1_000_000_000 * tf // (1000 * tf + 12 * norm))
        self.impact = np.repeat(impact, np.diff(heads, append=len(key)))
        self.keys, self.starts = np.unique(key, return_index=True)
        self.ends = np.append(self.starts[1:], len(key))

    def search(self, terms: np.ndarray, times: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the k best documents for a query, among these and the best so far."""
        wanted = np.arange(self.strata)[:, None] * self.vocabulary + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        held = self.keys[at] == wanted
        # Impacts grow with tf, so a term's last posting in a stratum has its largest one.
        bounds = (np.where(held, self.impact[self.ends[at] - 1], 0) * times).sum(axis=1)
        for stratum in np.argsort(-bounds, kind="stable").tolist():
            scores, ids = best
            least = scores[-1] if len(scores) == k else 1
            if bounds[stratum] < least:
                break
            slots = [(slice(self.starts[a], self.ends[a]), n) for a, n in zip(at[stratum][held[stratum]], times[held[stratum]])]
            docs, back = np.unique(np.concatenate([self.doc[s] for s, _ in slots]), return_inverse=True)
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, back, np.concatenate([self.impact[s] * n for s, n in slots]))
            reached = sums >= least
            scores, ids = np.append(scores, sums[reached]), np.append(ids, self.ids[docs[reached]])
            order = np.lexsort((ids, -scores))[:k]
            best = scores[order], ids[order]
        return best


def search_block(docs: DataFrame, text: str, queries: list[Counter[bytes]], k: int) -> DataFrame | None:
    """(query, id, score): the k best documents of each task for each query, by its number; None without any term."""
    vocabulary = {term: number for number, term in enumerate(dict.fromkeys(t for q in queries for t in q))}
    counted = stored(with_term_counts(docs, text, vocabulary), "terms")
    texts, length = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    if not texts or not vocabulary:
        return None
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    asked = [(np.array([vocabulary[t] for t in q], np.int64), np.array(list(q.values()), np.int64)) for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)

        def visit(held: list[pa.RecordBatch]) -> None:
            index = StratifiedIndex(pa.Table.from_batches(held), weights)
            best[:] = [index.search(*query, found, k) if len(query[0]) else found for query, found in zip(asked, best)]

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= 8 * TASK_POSTINGS:
                visit(held)
                held = []
        if held:
            visit(held)
        numbers = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(np.concatenate([ids for _, ids in best])), pa.array(np.concatenate([s for s, _ in best]))],
            names=["query", "id", "score"],
        )

    norm = F.expr(f"75 + cast(n_terms AS decimal(18, 0)) * {25 * texts}BD div {length}BD")
    index = counted.where("id IS NOT NULL AND size(terms) > 0").select("id", norm.alias("norm"), "terms", "times")
    # Equal lengths may be many, so they are split by id.
    dealt = index.repartitionByRange("norm", F.xxhash64("id")).sortWithinPartitions("norm")
    return dealt.mapInArrow(search, "query long, id long, score long")


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text: str = "text",
    item_column: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(item, rank, id, score): the k highest-scoring documents of each item, equal scores by ascending id.

    With N documents that have terms, L terms in all of them and n in one, its normaliser m is 75 + 25nN div L.  A
    term that df documents hold weighs w = floor(1000 ln((2N + 2) / (2df + 1))), and adds w * (10^9 tf div (1000 tf +
    12m)) to the score each time the item has it.  Only scores above 0 count.

    Ids are whole numbers.  Null and empty texts have no terms and are neither found nor counted; documents without an
    id are counted only.  Repeated rows are documents of their own; items that repeat exactly count once.  Texts are
    taken whole.  An empty table on either side gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES)
    results = docs.sparkSession.createDataFrame([], f"item {items.schema['item'].dataType.simpleString()}, rank int, id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = search_block(rows, "text", [count_terms(r.text.encode()) for r in own], k)
        if found is None:
            continue
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        names = docs.sparkSession.createDataFrame([(n, r.item) for n, r in enumerate(own)], f"query long, {results.schema[0].simpleString()}")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        results = results.union(ranked.join(names, "query").select("item", "rank", "id", "score"))
    return results
