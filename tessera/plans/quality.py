"""Audits of the raw rental export and table-maintenance jobs.

Jobs take ``(spark, tables_dir)`` and return DataFrames; ``*_SQL`` constants state the same
results in plain SQL.  :func:`run_rental_schema_audit` also writes quarantine and audit tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.operators.quality import Reference, Rule
from tessera.session import run_id
from tessera.sources.tables import read_table

# Primary key of each rental-schema table.
PRIMARY_KEYS = (
    ("category", ("category_id",)), ("film", ("film_id",)), ("actor", ("actor_id",)),
    ("film_actor", ("actor_id", "film_id")), ("film_category", ("film_id", "category_id")),
    ("inventory", ("inventory_id",)), ("renter", ("customer_id",)), ("rental", ("rental_id",)),
    ("payment", ("payment_id",)),
)

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
)

# Ratings the film table allows.
FILM_RATINGS = ("G", "PG", "PG-13", "R", "NC-17")


def film_rules() -> list[Rule]:
    """The film table's column checks: not-null, rating enum, year domain, positive duration."""
    return [
        Rule("title_not_null", F.col("title").isNotNull()),
        Rule("language_not_null", F.col("language_id").isNotNull()),
        Rule("rating_enum", F.col("rating").isin(*FILM_RATINGS)),
        Rule("release_year_range", F.col("release_year").between(1901, 2155)),
        Rule("rental_duration_positive", F.col("rental_duration") > 0),
    ]


def rental_rules() -> list[Rule]:
    """A rental is not returned before it starts."""
    return [Rule("return_after_rental", F.col("return_date") >= F.col("rental_date"))]


def payment_rules() -> list[Rule]:
    """A payment amount is not negative."""
    return [Rule("amount_non_negative", F.col("amount") >= 0)]


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    names = {t for t, _ in PRIMARY_KEYS}
    return {n: read_table(spark, tables_dir, n) for n in sorted(names)}


def _references(t: dict[str, DataFrame]) -> list[Reference]:
    return [Reference(c, t[c], col, t[p], pcol) for c, col, p, pcol in FOREIGN_KEYS]


def check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film rows breaking a column rule, one row per broken rule."""
    return quality.check_rows(read_table(spark, tables_dir, "film"), film_rules(), ["film_id"])


CHECK_ROWS_SQL = """
SELECT film_id, rule FROM (
  SELECT film_id, unnest(list_filter([
    CASE WHEN title IS NULL THEN 'title_not_null' END,
    CASE WHEN language_id IS NULL THEN 'language_not_null' END,
    CASE WHEN NOT coalesce(rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17'), true) THEN 'rating_enum' END,
    CASE WHEN NOT coalesce(release_year BETWEEN 1901 AND 2155, true) THEN 'release_year_range' END,
    CASE WHEN NOT coalesce(rental_duration > 0, true) THEN 'rental_duration_positive' END],
    lambda x: x IS NOT NULL)) AS rule
  FROM film)
"""


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary-key values in every rental-schema table."""
    t = _tables(spark, tables_dir)
    return quality.check_unique([(name, t[name], list(keys)) for name, keys in PRIMARY_KEYS])


def _key_text_sql(keys) -> str:
    return " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_key_text_sql(keys)} AS key_value, count(*) AS copies "
    f"FROM {name} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for name, keys in PRIMARY_KEYS
)


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent, per reference and missing value."""
    return quality.check_references(_references(_tables(spark, tables_dir)))


CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{col}' AS reference, CAST({col} AS BIGINT) AS missing_value, count(*) AS rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p}) GROUP BY {col}"
    for c, col, p, pcol in FOREIGN_KEYS
)


def audit_counts(t: dict[str, DataFrame]) -> DataFrame:
    """Violations per check over the raw export, every check listed (zero included).

    Tables with row rules get their key check and rule checks from one keyed aggregation;
    references sharing a parent are anti-joined to it once.
    """
    rules = {"film": film_rules(), "rental": rental_rules(), "payment": payment_rules()}
    parts = []
    for name, keys in PRIMARY_KEYS:
        if name in rules:
            parts.append(quality.key_and_rule_counts(t[name], list(keys), rules[name], f"unique:{name}",
                                                     f"rule:{name}."))
        else:
            rep = quality.repeated_keys(t[name], list(keys))
            parts.append(rep.agg(F.lit(f"unique:{name}").alias("check_name"),
                                 F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("violations")))
    refs = _references(t)
    orphaned = quality.check_references(refs).groupBy("reference").agg(F.sum("rows").alias("violations"))
    labels = t["category"].sparkSession.createDataFrame([(r.label,) for r in refs], "reference string")
    parts.append(F.broadcast(labels).join(orphaned, "reference", "left").select(
        F.concat(F.lit("ref:"), F.col("reference")).alias("check_name"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("violations").cast("bigint").alias("violations"))


def rental_schema_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, reference and rule violations per check over the raw rental export."""
    return audit_counts(_tables(spark, tables_dir))


def quarantine_rows(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per source table: its violating rows with the name of the check they break."""
    out: dict[str, list[DataFrame]] = {}
    for name, keys in PRIMARY_KEYS:
        df = t[name]
        rep = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
        out.setdefault(name, []).append(df.join(rep, list(keys), "left_semi").withColumn("check_name", F.lit(f"unique:{name}")))
    for ref in _references(t):
        out.setdefault(ref.child_name, []).append(quality.orphan_rows(ref).select(*t[ref.child_name].columns)
                                                  .withColumn("check_name", F.lit(f"ref:{ref.label}")))
    for name, rules in (("film", film_rules()), ("rental", rental_rules()), ("payment", payment_rules())):
        failed = t[name].withColumn("_failed", F.explode(quality.rule_failures(rules)))
        out.setdefault(name, []).append(failed.withColumn("check_name", F.concat(F.lit(f"rule:{name}."), "_failed"))
                                        .drop("_failed"))
    merged = {}
    for name, parts in out.items():
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        merged[name] = df
    return merged


def check_names() -> list[str]:
    """The name of every key, reference and row check."""
    rules = {"film": film_rules(), "rental": rental_rules(), "payment": payment_rules()}
    return [
        *[f"unique:{name}" for name, _ in PRIMARY_KEYS],
        *[f"ref:{child}.{column}" for child, column, _, _ in FOREIGN_KEYS],
        *[f"rule:{name}.{rule.name}" for name, own in rules.items() for rule in own],
    ]


def run_rental_schema_audit(spark: SparkSession, tables_dir: str, out_path: str,
                            run_at: dt.datetime | None = None) -> DataFrame:
    """Nightly audit: write violating rows to ``<out>/quarantine/run=<id>/<table>``, count them per
    check (checks without violations count zero) and add the counts, stamped with the run time, to
    the audit table ``<out>/audit``.  Runs add up in that table; returns this run's rows."""
    run_at = run_at or dt.datetime.now().replace(microsecond=0)
    run = run_id()
    broken = []
    for name, rows in quarantine_rows(_tables(spark, tables_dir)).items():
        path = f"{out_path}/quarantine/run={run}/{name}"
        rows.write.parquet(path)
        broken.append(spark.read.parquet(path).groupBy("check_name").agg(F.count("*").alias("violations")))
    broken.append(spark.createDataFrame([(name, 0) for name in check_names()], "check_name string, violations bigint"))
    reduce(DataFrame.unionByName, broken).groupBy("check_name").agg(F.sum("violations").alias("violations")).select(
        "check_name", "violations", F.lit(run_at).cast("timestamp_ntz").alias("run_at"), F.lit(run).alias("run")
    ).write.mode("append").parquet(f"{out_path}/audit")
    return spark.read.parquet(f"{out_path}/audit").where(F.col("run") == run)


RENTAL_SCHEMA_AUDIT_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'unique:{name}' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM "
     f"(SELECT count(*) AS n FROM {name} GROUP BY {', '.join(keys)} HAVING count(*) > 1)"
     for name, keys in PRIMARY_KEYS]
    + [f"SELECT 'ref:{c}.{col}', count(*) FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p})"
       for c, col, p, pcol in FOREIGN_KEYS]
    + [f"SELECT 'rule:film.{r}', count(*) FILTER (WHERE NOT coalesce({cond}, true)) FROM film" for r, cond in (
        ("title_not_null", "title IS NOT NULL"), ("language_not_null", "language_id IS NOT NULL"),
        ("rating_enum", "rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17')"),
        ("release_year_range", "release_year BETWEEN 1901 AND 2155"),
        ("rental_duration_positive", "rental_duration > 0"))]
    + ["SELECT 'rule:rental.return_after_rental', count(*) FILTER (WHERE return_date < rental_date) FROM rental",
       "SELECT 'rule:payment.amount_non_negative', count(*) FILTER (WHERE amount < 0) FROM payment"]
)


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's search terms from its title and description."""
    film = read_table(spark, tables_dir, "film")
    return film.select("film_id", quality.search_terms(["title", "description"]).alias("terms"))


SEARCH_TERMS_SQL = """
SELECT film_id, list_sort(list_filter(list_distinct(flatten([
         coalesce(regexp_extract_all(lower(upper(title)), '[\\p{L}\\p{Nd}]+'), []),
         coalesce(regexp_extract_all(lower(upper(description)), '[\\p{L}\\p{Nd}]+'), [])])),
       lambda w: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it',
                                    'of', 'on', 'or', 'that', 'the', 'to', 'was', 'who', 'with', 'must'], w))) AS terms
FROM film
"""
