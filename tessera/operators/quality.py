"""Data-quality audits and table maintenance as batch jobs.

A row store applies keys, references and checks one row at a time on write.  Here each becomes a
set-based audit returning the violating rows (or keys), and the maintenance steps (defaults for
new rows, stamped updates, search terms) become projections and joins over whole tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named row check.  The row passes when ``holds`` is true or null (as in SQL)."""

    name: str
    holds: Column


def rule_failures(rules: Iterable[Rule]) -> Column:
    """Array of the names of the rules a row breaks (empty when it breaks none)."""
    flags = [F.when(~F.coalesce(r.holds, F.lit(True)), F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*flags))


def check_rows(df: DataFrame, rules: Sequence[Rule], key: Sequence[str]) -> DataFrame:
    """One row per input row and broken rule: the key columns and ``rule``."""
    return df.select(*key, F.explode(rule_failures(rules)).alias("rule"))


def key_and_rule_counts(df: DataFrame, keys: Sequence[str], rules: Sequence[Rule], unique_name: str,
                        prefix: str = "") -> DataFrame:
    """One pass over ``df`` for its key check and its row rules: rows are counted per key with
    the rule failures alongside (partial aggregation before the shuffle), then one global
    aggregation gives the rows whose key repeats and the rows breaking each rule."""
    failing = [F.count_if(~F.coalesce(r.holds, F.lit(True))).alias(r.name) for r in rules]
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *failing)
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias(unique_name),
        *[F.coalesce(F.sum(r.name), F.lit(0)).cast("bigint").alias(prefix + r.name) for r in rules],
    )
    names = [unique_name] + [prefix + r.name for r in rules]
    slots = [f"_c{i}" for i in range(len(names))]
    long = totals.toDF(*slots).unpivot([], slots, "_slot", "violations")
    labels = F.create_map(*[x for slot, n in zip(slots, names) for x in (F.lit(slot), F.lit(n))])
    return long.select(labels[F.col("_slot")].alias("check_name"), "violations")


def rule_counts(df: DataFrame, rules: Sequence[Rule], prefix: str = "") -> DataFrame:
    """Per rule (zero included): rows breaking it, counted in one pass over ``df``."""
    counts = df.agg(*[F.count_if(~F.coalesce(r.holds, F.lit(True))).alias(r.name) for r in rules])
    long = counts.unpivot([], [r.name for r in rules], "rule", "violations")
    return long.select(F.concat(F.lit(prefix), F.col("rule")).alias("check_name"), "violations")


def key_text(keys: Sequence[str]) -> Column:
    """Key columns as text joined by ``|`` (a null part spelled ``null``)."""
    return F.array_join(F.array(*[F.col(k).cast("string") for k in keys]), "|", "null")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count ``copies``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(key_text(keys).alias("key_value"), "copies")
    )


def check_unique(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """For each ``(table_name, df, key columns)``: repeated key values and their copies."""
    parts = [repeated_keys(df, keys).select(F.lit(name).alias("table_name"), "key_value", "copies")
             for name, df, keys in tables]
    return _union_all(parts)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child.column`` must name an existing ``parent.parent_column``."""

    child_name: str
    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str

    @property
    def label(self) -> str:
        return f"{self.child_name}.{self.column}"


def orphans(ref: Reference) -> DataFrame:
    """Missing parent values of one reference with the number of child rows naming each."""
    return check_references([ref])


def check_references(refs: Sequence[Reference]) -> DataFrame:
    """Child rows whose non-null key has no parent, per reference and missing value.

    Child keys are counted first (partial aggregation collapses a hot key before the shuffle).
    References that point at the same parent column are answered together: their counted keys,
    tagged with the reference, are unioned and anti-joined to that parent once.
    """
    by_parent: dict[tuple[int, str], list[Reference]] = {}
    for ref in refs:
        by_parent.setdefault((id(ref.parent), ref.parent_column), []).append(ref)
    parts = []
    for group in by_parent.values():
        counted = _union_all([
            ref.child.where(F.col(ref.column).isNotNull())
            .groupBy(F.col(ref.column).cast("bigint").alias("_k"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(ref.label).alias("reference"), "_k", "rows")
            for ref in group
        ])
        parent = group[0].parent.select(F.col(group[0].parent_column).cast("bigint").alias("_k"))
        parts.append(counted.join(parent, "_k", "left_anti")
                     .select("reference", F.col("_k").alias("missing_value"), "rows"))
    return _union_all(parts)


def orphan_rows(ref: Reference) -> DataFrame:
    """The child rows themselves whose non-null key has no parent."""
    parents = ref.parent.select(F.col(ref.parent_column).alias(ref.column))
    return ref.child.where(F.col(ref.column).isNotNull()).join(parents, ref.column, "left_anti")


def fill_defaults(new_rows: DataFrame, defaults: dict[str, Column], id_col: str, after_id: int,
                  columns: Sequence[str]) -> DataFrame:
    """Give new rows default values for omitted columns and fresh ids above ``after_id``.

    Ids are ``after_id + 1 + monotonically_increasing_id()``: unique 64-bit values, with gaps, made
    without any shuffle or single-task numbering.  ``columns`` fixes the output column order.
    """
    out = new_rows
    for name, value in defaults.items():
        if name not in new_rows.columns:
            out = out.withColumn(name, value)
    out = out.withColumn(id_col, F.lit(int(after_id) + 1).cast("bigint") + F.monotonically_increasing_id())
    return out.select(*columns)


def stamp_updates(df: DataFrame, updates: DataFrame, keys: Sequence[str], at, stamp_col: str = "last_update") -> DataFrame:
    """Apply keyed updates: every matched row takes the update's values and ``stamp_col = at``,
    changed or not; unmatched rows stay as they are; updates for unknown keys are ignored; several
    updates for one key are an error.
    ``at`` is a ``yyyy-MM-dd HH:mm:ss`` text or a naive datetime, read as wall-clock time."""
    changed = [c for c in updates.columns if c not in keys]
    once = F.when(F.count("*") == 1, F.lit(True)).otherwise(F.raise_error(F.lit("several updates for one key")))
    renamed = updates.groupBy(*keys).agg(*[F.first(c).alias(f"_new_{c}") for c in changed], once.cast("boolean").alias("_matched"))
    joined = df.join(renamed, list(keys), "left")
    matched = F.col("_matched").isNotNull()
    cols = []
    for c in df.columns:
        if c in changed:
            cols.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp_col:
            stamp = F.lit(str(at)).cast(df.schema[c].dataType)
            cols.append(F.when(matched, stamp).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


# English stop words dropped from search terms.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
    "that", "the", "to", "was", "who", "with", "must",
)
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def search_terms(text_cols: Sequence[str], stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Distinct terms of the text columns, sorted: maximal runs of letters and digits, case
    folded, minus stop words.  A null column contributes nothing; no terms gives ``[]``."""
    pieces = [
        F.coalesce(F.regexp_extract_all(F.lower(F.upper(F.col(c))), F.lit(TERM_PATTERN), 0), F.array().cast("array<string>"))
        for c in text_cols
    ]
    terms = F.array_distinct(F.flatten(F.array(*pieces)))
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.array_sort(F.array_except(terms, stop))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
