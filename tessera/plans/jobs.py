"""Jobs that read raw inputs and write results: the price export to a database, the yearly text
export, the month-partitioned payment sink, the quote and rental-export audits, the nightly
refresh of the reporting views, and the stored rental tables: keyed merges, the version history, merged
accounts and the wide fact table.

Output locations are arguments.  Jobs never delete what they did not write in the same run:
each write either targets a fresh folder, replaces a database table (``overwrite``), or, where
replacing is the point (month partitions), uses dynamic partition overwrite for exactly the
partitions being written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tessera.operators import accounts, catalog, facts, lateness, periods, prices, rentals, sales
from tessera.plans import prices as price_plans
from tessera.plans import quality as quality_plans
from tessera.session import run_id, work_dir
from tessera.sources import files, jdbc
from tessera.sources.merged import merge_rows, read_stored, replace_rows
from tessera.sources.tables import read_table

# Column layout of the vendor's daily quote export (header names may differ in case).
QUOTE_SCHEMA = StructType([
    StructField("Ticker", StringType()), StructField("Date", DateType()), StructField("Open", DoubleType()),
    StructField("High", DoubleType()), StructField("Low", DoubleType()), StructField("Close", DoubleType()),
    StructField("Adj_Close", DoubleType()), StructField("Volume", LongType()),
])


def read_quote_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """The raw quote CSV with its header: declared types by default (no inference pass), or
    inferred types with the header's own names."""
    return files.read_csv(spark, path, header=True, schema=None if infer_schema else QUOTE_SCHEMA)


def run_month_close_diff_export(spark: SparkSession, quotes_csv: str, url: str, table: str = "month_close_diff",
                                properties: Mapping[str, str] | None = None,
                                defaults: Mapping[str, str] | None = None) -> DataFrame:
    """The price report job: raw quote CSV -> per ticker monthly close mean and max with
    neighbour-month deltas -> replace database table ``table``.  Overwrite makes reruns after a
    failure leave exactly one copy.  Returns the report DataFrame."""
    report = prices.month_close_diff(read_quote_csv(spark, quotes_csv))
    jdbc.write_table(report, url, table, properties=properties, defaults=defaults, mode="overwrite")
    return report


def run_yearly_summary_export(spark: SparkSession, quotes: DataFrame, out_path: str) -> DataFrame:
    """Write the per ticker and year summary as comma-joined text lines to ``out_path``."""
    summary = prices.yearly_summary(prices.with_daily_change(prices.camel_case_columns(quotes)))
    cols = ["ticker", "year", "max_close", "avg_close", "max_diff", "avg_diff"]
    lines = summary.select(*cols, prices.text_lines(summary, cols).alias("line"))
    files.write_text_lines(lines, out_path)
    return lines


def yearly_summary_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly summary lines written as text under the session's work folder; returns the rows."""
    return run_yearly_summary_export(spark, read_table(spark, tables_dir, "daily_quotes"),
                                     work_dir(spark, "yearly-lines"))


def monthly_partition_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments written to one folder per ``yyyy-MM`` of payment date, read back."""
    out = work_dir(spark, "payments-by-month")
    files.write_month_partitions(read_table(spark, tables_dir, "payment"), out, "payment_date")
    return spark.read.parquet(out).select("payment_id", "customer_id", "staff_id", "rental_id", "amount",
                                          "payment_date", "month")


MONTHLY_PARTITION_SINK_SQL = """
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date, strftime(payment_date, '%Y-%m') AS month
FROM payment
"""


def run_quote_feed_audit(spark: SparkSession, quotes: DataFrame, out_path: str) -> DataFrame:
    """Audit the quote feed and write one row per distinct quote row, with how often the feed
    repeated it and the rules it breaks, to ``<out>/run=<id>/status=clean`` or
    ``status=quarantined``.  Every run has its own folder, so a job that stopped half way can
    simply run again.  Returns the run's rows, read back."""
    folder = f"{out_path}/run={run_id()}"
    prices.quote_audit(quotes).select(
        "ticker", "date", "Open", "High", "Low", "Close", "Adj_Close", "Volume", "copies", "reasons", "status"
    ).write.partitionBy("status").parquet(folder)
    return spark.read.parquet(folder)


def quote_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote feed audit run as a job under the work folder: per distinct quote row its copies,
    broken rules and status."""
    audit = run_quote_feed_audit(spark, read_table(spark, tables_dir, "daily_quotes"), work_dir(spark, "quote-audit"))
    return audit.select("ticker", "date", "copies", "reasons", "status")


def rental_schema_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly audit of the raw rental export, written under the work folder; returns the
    violations per check."""
    audit = quality_plans.run_rental_schema_audit(spark, tables_dir, work_dir(spark, "rental-audit"))
    return audit.select("check_name", "violations")


def reporting_views(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rental reporting views over the raw export: lists, sales and stock."""
    return {
        "film_list": catalog.film_list(t["film"], t["film_category"], t["category"], t["film_actor"], t["actor"]),
        "film_list_capitalized": catalog.film_list(t["film"], t["film_category"], t["category"], t["film_actor"],
                                                   t["actor"], capitalized=True),
        "actor_info": catalog.actor_info(t["actor"], t["film_actor"], t["film_category"], t["category"], t["film"]),
        "sales_by_category": sales.sales_by_category(t["payment"], t["rental"], t["inventory"], t["film_category"],
                                                     t["category"]),
        "store_monthly_revenue": sales.store_monthly_revenue(t["payment"], t["rental"], t["inventory"]),
        "film_stock_summary": rentals.film_stock_summary(t["inventory"], t["rental"]),
        "inventory_in_stock": rentals.inventory_in_stock(t["inventory"], t["rental"]),
    }


def run_reporting_views_refresh(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Materialise each reporting view as a Parquet table ``<out>/run=<id>/<view>`` and, once all
    are there, publish the run.  Current rentals are computed once for all views.  Returns one row
    per view with its row count, read back from what was written."""
    names = ["film", "film_category", "category", "film_actor", "actor", "payment", "rental", "inventory"]
    t = {n: read_table(spark, tables_dir, n) for n in names}
    run = run_id()
    folder = f"{out_path}/run={run}"
    rentals.current_rentals(t["rental"]).write.parquet(f"{folder}/current_rental")
    t["rental"] = spark.read.parquet(f"{folder}/current_rental")
    counts = []
    for name, view in reporting_views(t).items():
        view.write.parquet(f"{folder}/{name}")
        counts.append(spark.read.parquet(f"{folder}/{name}").agg(F.lit(name).alias("view"),
                                                                 F.count(F.lit(1)).alias("rows")))
    spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(f"{out_path}/published")
    return reduce(DataFrame.unionByName, counts)


def read_published_view(spark: SparkSession, out_path: str, name: str) -> DataFrame:
    """A reporting view of the newest refresh that finished."""
    run = spark.read.parquet(f"{out_path}/published").agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{out_path}/run={run}/{name}")


def reporting_views_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly refresh of the reporting views into a fresh folder under the work folder."""
    return run_reporting_views_refresh(spark, tables_dir, work_dir(spark, "views"))


# --- stored rental tables ----------------------------------------------------------------------

#: Rentals lie in parts by range of id, since ids never change; new extracts mostly touch the latest parts.
IDS_PER_PART = 1 << 20


def rental_part() -> Column:
    """The part of a stored rental table in which a rental lies."""
    return F.floor(F.col("rental_id") / IDS_PER_PART)


def merge_rental_extract(spark: SparkSession, target: str, extract: DataFrame) -> DataFrame | None:
    """Merge one rental extract into the keyed current-rental table at ``target``.

    The table keeps one row per ``rental_id``: the version with the greatest ``last_update`` across
    the table and the extract, so merging an extract twice, or an older version after a newer one,
    changes nothing.  Returns the new current table.
    """
    columns = rentals.RENTAL_COLUMNS

    def newest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        both = incoming if current is None else current.select(*columns).unionByName(incoming)
        return rentals.current_rentals(both).select(*columns)

    merged = merge_rows(spark, target, extract.select(*columns), rental_part(), newest)
    return None if merged is None else merged.select(*columns)


def merge_rental_history(spark: SparkSession, target: str, extract: DataFrame) -> DataFrame | None:
    """Merge one rental extract into the table at ``target`` that keeps every version of each rental.

    The result depends neither on the order of extracts nor on how they are cut: a version that arrives late is
    fitted in between its neighbours, and an extract merged again changes nothing.  Returns the new table.
    """
    columns = rentals.RENTAL_COLUMNS

    def versions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if current is not None:
            incoming = current.withColumnRenamed("valid_from", "last_update").select(*columns).unionByName(incoming)
        return periods.rental_versions(incoming)

    merged = merge_rows(spark, target, extract.select(*columns), rental_part(), versions)
    return None if merged is None else merged.drop("part")


def merge_rental_extracts(spark: SparkSession, target: str, extracts: list[DataFrame]) -> DataFrame:
    """Merge extracts in the given order; returns the final current table."""
    out = None
    for extract in extracts:
        out = merge_rental_extract(spark, target, extract)
    return out


def run_renter_account_merge(
    spark: SparkSession, renter: DataFrame, rental: DataFrame, payment: DataFrame, out_path: str
) -> DataFrame:
    """Merge accounts that share an email address; one per person takes over all rentals and payments.

    Writes ``accounts`` (each old id with the surviving one), ``rental`` and ``payment`` (all rows, with surviving ids)
    to ``<out>/run=<id>/``.  Returns one row per surviving account.
    """
    folder = f"{out_path}/run={run_id()}"
    accounts.surviving_accounts(renter).write.parquet(f"{folder}/accounts")
    survivors = spark.read.parquet(f"{folder}/accounts")
    for name, rows in (("rental", rental), ("payment", payment)):
        accounts.with_survivor(rows, survivors).write.parquet(f"{folder}/{name}")
    return accounts.account_summary(survivors, *(spark.read.parquet(f"{folder}/{name}") for name in ("rental", "payment")))


def renter_account_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renter accounts merged by email address under the work folder: one row per surviving account."""
    tables = (read_table(spark, tables_dir, name) for name in ("renter", "rental", "payment"))
    return run_renter_account_merge(spark, *tables, work_dir(spark, "accounts"))


RENTER_ACCOUNT_MERGE_SQL = r"""
WITH known AS (
  SELECT customer_id, nullif(lower(regexp_replace(email, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS address FROM renter),
accounts AS (
  SELECT customer_id, CASE WHEN address IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY address) END AS survivor
  FROM known),
cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
r AS (SELECT survivor, count(*) AS rentals, max(rental_date) AS last_rental FROM cur JOIN accounts USING (customer_id) GROUP BY 1),
p AS (SELECT survivor, count(*) AS payments, sum(amount) AS paid
      FROM (SELECT DISTINCT * FROM payment) JOIN accounts USING (customer_id) GROUP BY 1)
SELECT a.survivor AS customer_id,
       coalesce(list(a.customer_id ORDER BY a.customer_id) FILTER (WHERE a.customer_id <> a.survivor), []) AS merged_ids,
       coalesce(any_value(r.rentals), 0) AS rentals, any_value(r.last_rental) AS last_rental,
       coalesce(any_value(p.payments), 0) AS payments, CAST(coalesce(any_value(p.paid), 0) AS DECIMAL(38,2)) AS paid
FROM accounts a LEFT JOIN r ON r.survivor = a.survivor LEFT JOIN p ON p.survivor = a.survivor
GROUP BY a.survivor
"""

#: Stands in rentals and payments for renters who had their data erased.
ERASED = -1


def erase_renters(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """Erase the renters that ``requests`` names by customer_id, and their other accounts, from the tables at ``store``.

    Accounts that share an email address belong to one person.  Their rows leave ``renter``; their rentals and payments
    stay with customer_id -1, so counts and sums don't change.  ``renter`` is replaced last: until then a stopped run
    finds the same accounts when it's repeated, and afterwards there is nothing left to erase.  Returns one row per
    erased account with the rows changed for it; fails if one of them is still named anywhere.
    """
    tables = {name: read_stored(spark, f"{store}/{name}") for name in ("rental", "payment", "renter")}
    named = requests.select("customer_id").distinct()
    people = accounts.surviving_accounts(tables["renter"])
    erased = people.join(people.join(named, "customer_id", "left_semi").select("survivor").distinct(), "survivor", "left_semi")
    erased = erased.select("customer_id").join(named.withColumn("requested", F.lit(True)), "customer_id", "left")
    report = erased.select("customer_id", F.coalesce("requested", F.lit(False)).alias("requested"))
    for name in ("rental", "payment"):
        rows = tables[name].groupBy("customer_id").agg(F.count("*").alias(f"{name}_rows"))
        report = report.join(rows, "customer_id", "left").na.fill(0, [f"{name}_rows"])
    path = f"{store}/erasures/run={run_id()}"
    report.write.parquet(path)
    report = spark.read.parquet(path)
    gone = report.select("customer_id", F.lit(ERASED).cast("long").alias("survivor"))
    for name in ("rental", "payment"):
        tables[name] = replace_rows(spark, f"{store}/{name}", accounts.with_survivor(tables[name], gone))
    tables["renter"] = replace_rows(spark, f"{store}/renter", tables["renter"].join(gone, "customer_id", "left_anti").select(*tables["renter"].columns))
    for name, rows in tables.items():
        if not rows.join(gone, "customer_id", "left_semi").isEmpty():
            raise RuntimeError(f"{name} still names an erased renter")
    return report


def run_late_return_risk(spark: SparkSession, rental: DataFrame, inventory: DataFrame, film: DataFrame, out_path: str) -> DataFrame:
    """Learn how likely rentals are to come back late, and score the open and the held-out ones.

    Keeps the model and its error on the held-out rentals in ``<out>/run=<id>/model`` and ``/error``, and the rentals with
    what they are judged by in ``/cases``: learning and scoring read them many times.
    """
    folder = f"{out_path}/run={run_id()}"
    lateness.lateness_cases(rental, inventory, film).write.parquet(f"{folder}/cases")
    cases = spark.read.parquet(f"{folder}/cases")
    model = lateness.fit_lateness(cases)
    if model:
        model.save(f"{folder}/model")
    scored = lateness.late_risk(cases.where("late IS NULL OR held_out"), model)
    lateness.risk_error(scored).write.parquet(f"{folder}/error")
    return scored.select("rental_id", "customer_id", "held_out", "late_risk")


def late_return_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated probability that each rental still out comes back late; model and error go under the work folder."""
    tables = (read_table(spark, tables_dir, name) for name in ("rental", "inventory", "film"))
    return run_late_return_risk(spark, *tables, work_dir(spark, "late-risk"))


FACT_TABLES = ("rental", "inventory", "film", "film_category", "category", "renter", "payment")


def store_rental_facts(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Build the wide rental table from the raw export and store it at ``target``, one folder per month of rental.

    A rerun replaces the table, also where a rental has moved to another month.  Returns the stored table.
    """
    rows = facts.rental_facts(*(read_table(spark, tables_dir, name) for name in FACT_TABLES))
    return replace_rows(spark, target, rows, "month").select(*rows.columns)


def rental_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide rental table, stored under the work folder."""
    return store_rental_facts(spark, tables_dir, work_dir(spark, "rental-facts"))


RENTAL_FACT_TABLE_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1),
c AS (SELECT film_id, list(DISTINCT name ORDER BY name) AS names
      FROM film_category fc JOIN category k ON fc.category_id = k.category_id GROUP BY 1)
SELECT cur.rental_id, strftime(cur.rental_date, '%Y-%m') AS month, cur.rental_date, cur.return_date, cur.customer_id,
       cur.customer_id IN (SELECT customer_id FROM renter) AS renter_known, cur.inventory_id, i.store_id, i.film_id,
       f.title, f.rating, f.rental_rate, coalesce(c.names, []) AS categories,
       CASE WHEN f.film_id IS NULL THEN NULL WHEN cur.return_date IS NULL THEN 0
            ELSE greatest(date_diff('microsecond', cur.rental_date, cur.return_date) // 86400000000 - f.rental_duration, 0)
       END AS overdue_days,
       coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid
FROM cur LEFT JOIN inventory i ON cur.inventory_id = i.inventory_id LEFT JOIN film f ON i.film_id = f.film_id
LEFT JOIN c ON c.film_id = f.film_id LEFT JOIN p ON p.rental_id = cur.rental_id
"""


def family_films_in_database(spark: SparkSession, url: str, table: str = "FILM",
                             properties: Mapping[str, str] | None = None,
                             defaults: Mapping[str, str] | None = None, **read_options) -> DataFrame:
    """Family films read through a database subquery, so the filter runs in the database.  Databases
    may ignore trailing spaces when they compare text, so the exact rating is tested again here."""
    sql = (f'SELECT * FROM {table} WHERE "rental_rate" > 1 '
           f"AND CAST(\"rating\" AS VARCHAR(32)) IN ('G', 'PG')")
    here = {**(properties or {}), "pushDownPredicate": "false"}
    found = jdbc.read_query(spark, url, sql, properties=here, defaults=defaults, **read_options)
    return found.where(F.col("rating").isin("G", "PG"))


# Column types under which the cast tables' text can be grouped in a database; longer text fails on write.
ACTOR_TEXT_TYPES = "first_name VARCHAR(32000), last_name VARCHAR(32000)"
FILM_TEXT_TYPES = "title VARCHAR(32000)"


def actor_film_counts_in_database(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                                  defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Actor film counts computed by the database (joins and grouping in one subquery), sorted
    here in report order.  Names and titles must be stored as VARCHAR.  They are grouped with a
    closing character, so that databases that ignore trailing spaces keep ``A`` and ``A `` apart."""
    first, last, title = (f"CAST({c} || '.' AS VARCHAR(32001))" for c in ('a."first_name"', 'a."last_name"', 'f."title"'))
    sql = (f'SELECT {first} AS "first_name", {last} AS "last_name", COUNT(DISTINCT {title}) AS "films", '
           'COUNT(DISTINCT f."language_id") AS "languages" '
           'FROM ACTOR a JOIN FILM_ACTOR fa ON a."actor_id" = fa."actor_id" '
           'JOIN FILM f ON fa."film_id" = f."film_id" '
           f"GROUP BY {first}, {last}")
    counts = jdbc.read_query(spark, url, sql, properties=properties, defaults=defaults).select(
        *[F.expr(f"left({c}, length({c}) - 1)").alias(c) for c in ("first_name", "last_name")],
        F.col("films").cast("bigint").alias("films"), F.col("languages").cast("bigint").alias("languages"))
    return counts.orderBy(F.col("languages").desc(), F.col("films").desc(), F.col("first_name").asc(),
                          F.col("last_name").asc())


QUOTE_FEED_AUDIT_SQL = price_plans.QUOTE_FEED_AUDIT_SQL
