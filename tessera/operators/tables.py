"""Generic table transforms: row-delimited splits, typed records, replication with midpoints,
hit ratios, sorting and previews.  All are single projections, generators or aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import normalize_mdy_date, split_by_row_delimiter


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by name; names missing from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position (names holding dots work)."""
    return df.toDF(*names)


def split_values(df: DataFrame, value_col: str = "original_value", sep_col: str = "separator",
                 out_col: str = "split_values") -> DataFrame:
    """Add the pieces of each value split on the delimiter given in the same row."""
    return df.withColumn(out_col, split_by_row_delimiter(value_col, sep_col))


def typed_books(df: DataFrame, window_start: int = 1950, on_error: str = "raise") -> DataFrame:
    """Books as typed records ``(id, authorId, title, link, releaseDate)``: ids as 64-bit integers (nulls
    kept) and ``M/d/yy`` release dates turned into dates."""
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("authorId").cast("bigint").alias("authorId"),
        F.col("title").cast("string").alias("title"),
        F.col("link").cast("string").alias("link"),
        normalize_mdy_date(F.col("releaseDate").cast("string"), window_start, on_error).alias("releaseDate"),
    )


LIMIT_NAMES = {"Lower Confidence Limit": "lcl", "Upper Confidence Limit": "ucl"}


def replicate_rows(df: DataFrame, replicas: int = 1, copy_col: str | None = "copy") -> DataFrame:
    """Every row ``replicas`` times (one scan; a generator, not a self-union or cross join).
    ``copy_col`` numbers the copies 0..n-1 (omit with None).  ``replicas`` below 1 is an error."""
    if replicas is None or int(replicas) < 1:
        raise ValueError("replicas must be at least 1")
    copies = F.explode(F.sequence(F.lit(0), F.lit(int(replicas) - 1)))
    out = df.select("*", copies.alias("_copy"))
    if copy_col:
        return out.withColumnRenamed("_copy", copy_col)
    return out.drop("_copy")


def interval_midpoints(df: DataFrame, replicas: int = 1, mode: str = "noop") -> DataFrame:
    """Replicate a confidence-limit table, rename the limits to ``lcl``/``ucl`` and, by mode (case
    ignored), add the midpoint: ``noop`` adds nothing, ``full`` adds and then drops the derived
    columns (so also nothing), any other mode keeps ``avg = (lcl + ucl) / 2``, ``lcl2`` and
    ``ucl2``."""
    out = rename_columns(replicate_rows(df, replicas), LIMIT_NAMES)
    mode = (mode or "").lower()
    if mode == "noop":
        return out
    derived = {"avg": (F.col("lcl") + F.col("ucl")) / 2, "lcl2": F.col("lcl"), "ucl2": F.col("ucl")}
    out = out.withColumns(derived)
    if mode == "full":
        return out.drop(*derived)
    return out


def hit_ratio(df: DataFrame, predicate: Column, by: Sequence[str] = (), scale: float = 1.0) -> DataFrame:
    """Per group: rows meeting ``predicate`` (hits), all rows (total) and ``scale * hits / total``
    (null when total is 0).  Counting is a partial aggregation, so groups of any size are fine."""
    agg = df.groupBy(*by).agg(F.count_if(predicate).alias("hits"), F.count(F.lit(1)).alias("total"))
    return agg.withColumn("ratio", F.try_divide(F.lit(float(scale)) * F.col("hits"), F.col("total")))


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Global sort with the null order stated in each key."""
    return df.orderBy(*keys)


def preview(df: DataFrame, keys: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in the order of ``keys`` (a top-k, not a full sort)."""
    return df.orderBy(*keys).limit(n)


def distinct_counts(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Exact distinct counts of several columns in one grouping."""
    return df.groupBy(*by).agg(*[F.count_distinct(c).alias(f"distinct_{c}") for c in columns])
