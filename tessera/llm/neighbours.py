"""Approximate nearest neighbours from low-dimensional stable projections in a kd-tree.

Projecting with normally distributed weights turns a Euclidean distance d into a projected one whose
square is d² times a chi-square variable.  Vectors are dealt to the leaves of a kd-tree over the
projections.  A query takes its neighbours there by growing projected distance and verifies them on
the original vectors, until the chi-square test says that anything farther out in the projection is
a true neighbour with small probability only.  The same test picks the other leaves it has to visit.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField

from tessera.llm.frames import add_columns, stored

LEAF_ROWS = 2048
VERIFIED_AT_ONCE = 128
FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation of the chi-square quantile."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


@dataclass
class ProjectionTree:
    """A projection and the cuts of a balanced kd-tree over it; node n has the children 2n+1 and 2n+2."""

    weights: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, dimensions: int, depth: int) -> ProjectionTree:
        weights = np.random.default_rng(11).normal(size=(size, dimensions))
        inner = 2**depth - 1
        axes, cuts = np.zeros(inner, np.int64), np.zeros(inner)
        points = [sample @ weights]
        low, high = [np.full(dimensions, -np.inf)], [np.full(dimensions, np.inf)]
        for node in range(inner):
            own = points[node]
            if len(own):
                axes[node] = np.ptp(own, axis=0).argmax()
                cuts[node] = np.median(own[:, axes[node]])
            right = own[:, axes[node]] > cuts[node]
            points += [own[~right], own[right]]
            low += [low[node], low[node].copy()]
            high += [high[node].copy(), high[node]]
            high[-2][axes[node]] = low[-1][axes[node]] = cuts[node]
        return cls(weights, axes, cuts, np.array(low[inner:]), np.array(high[inner:]))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        points, node = vectors @ self.weights, np.zeros(len(vectors), np.int64)
        rows = np.arange(len(vectors))
        for _ in range((len(self.axes) + 1).bit_length() - 1):
            node = 2 * node + 1 + (points[rows, self.axes[node]] > self.cuts[node])
        return node - len(self.axes)

    def reached(self, vector: np.ndarray, radius: float) -> np.ndarray:
        """The leaves whose cells lie within ``radius`` of the vector's projection."""
        point = vector @ self.weights
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((gap**2).sum(axis=1) <= radius**2)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable(vector: Column) -> Column:
    """A vector that is there, not zero, and without null or non-finite components."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector: str = "embedding", k: int = 10,
    dimensions: int = 8, confidence: float = 0.98, sample_rows: int = 32768,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest other rows found for each query row.

    ``is_query`` picks the queries; every row is a candidate for all queries but its own.  ``score`` is the
    Euclidean distance in double precision; nearest first, ties to the smaller id.  Vectors that are null,
    zero or hold null or non-finite components take no part, nor do those of another length than most.
    An id with several rows counts once, at its nearest vector.  The tree's cuts are fitted on a random
    sample of about ``sample_rows`` vectors; the index holds all.  A true neighbour is missed with a
    probability of about ``1 - confidence``.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("asks"))
    rows = rows.where(usable(F.col("v"))).where("id IS NOT NULL").distinct()
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count = common["size"], common["count"]
    rows = rows.where(F.size("v") == size)

    # Of equal vectors only the k + 1 smallest ids can be in any answer, so a large group of copies is small here.
    copies = Window.partitionBy("v").orderBy("id")
    distinct = rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).select("id", "v")

    sample = rows.sample(min(1.0, sample_rows / count), seed=5).select("v").toArrow().column("v")
    depth = max(0, min(int(np.ceil(np.log2(count / LEAF_ROWS))), int(np.log2(sample_rows / 8))))
    tree = ProjectionTree.fit(matrix(sample, size), size, dimensions, depth)
    bound = chi_square_quantile(confidence, dimensions)

    def own_leaf(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(tree.leaves(matrix(batch.column(1), size)).astype(np.int32))]

    leaf = StructField("leaf", IntegerType())
    indexed = stored(add_columns(distinct, [leaf], own_leaf), "vectors")
    queries = add_columns(rows.where("asks").select("id", "v"), [leaf], own_leaf)

    def search(points: pa.Table, asking: pa.Table) -> pa.Table:
        """Each query's nearest rows in one leaf."""
        out: list[tuple[int, int, float]] = []
        if len(points) and len(asking):
            ids, original = points.column("id").to_numpy(), matrix(points.column("v"), size)
            projected = original @ tree.weights
            limits = asking.column("limit").to_pylist() if "limit" in asking.column_names else [None] * len(asking)
            for query, q, limit in zip(asking.column("id").to_pylist(), matrix(asking.column("v"), size), limits):
                spread = ((projected - q @ tree.weights) ** 2).sum(axis=1)
                order = np.argsort(spread)
                order = order[ids[order] != query]
                found, scores, worst = np.zeros(0, np.int64), np.zeros(0), np.inf if limit is None else limit
                for at in range(0, len(order), VERIFIED_AT_ONCE):
                    if spread[order[at]] > bound * worst**2:
                        break
                    chosen = order[at : at + VERIFIED_AT_ONCE]
                    found = np.concatenate((found, ids[chosen]))
                    scores = np.concatenate((scores, np.sqrt(((original[chosen] - q) ** 2).sum(axis=1))))
                    best = np.lexsort((found, scores))
                    best = best[np.sort(np.unique(found[best], return_index=True)[1])[:k]]  # the nearest row of each id
                    found, scores = found[best], scores[best]
                    if len(scores) == k:
                        worst = min(worst, scores[-1])
                out += zip([query] * len(found), found.tolist(), scores.tolist())
        kinds = (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))
        return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(kinds)})

    def searched(asking: DataFrame) -> DataFrame:
        return indexed.groupBy("leaf").cogroup(asking.groupBy("leaf")).applyInArrow(search, FOUND)

    first = stored(searched(queries), "nearest")
    limits = first.groupBy("query_id").agg(F.size(F.collect_set("vec_id")).alias("n"), F.max("score").alias("worst"))
    limits = limits.select(F.col("query_id").alias("id"), F.when(F.col("n") == k, F.col("worst")).alias("limit"))
    asking = queries.join(limits, "id", "left").select("id", "v", "limit", "leaf")

    def other_leaves(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = []
        for q, limit, own in zip(matrix(batch.column(1), size), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            reach = tree.reached(q, np.inf if limit is None else limit * bound**0.5)
            lists.append(reach[reach != own].tolist())
        return [pa.array(lists, pa.list_(pa.int32()))]

    others = add_columns(asking, [StructField("others", ArrayType(IntegerType()))], other_leaves)
    second = searched(others.select("id", "v", "limit", F.explode("others").alias("leaf")))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        first.union(second).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
