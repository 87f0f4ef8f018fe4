"""Structured Streaming jobs over files arriving in a folder.

Every job keeps its progress and state in a checkpoint folder, so a stopped job resumes where it
left off without losing or double counting input.  Row-level outputs go to the file sink (its
commit log makes appends exactly-once).  Aggregates are emitted in update mode through
``foreachBatch`` as an append-only changelog tagged with the batch id; the current value of each
key is the row of its newest batch (:func:`read_changelog`).  A replayed batch re-appends the same
rows, which the reader collapses, so nothing is ever deleted or overwritten; a long changelog is
compacted into a snapshot (:func:`compact_changelog`) that later reads start from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StructField, StructType,
                               TimestampNTZType)

from tessera.functions.columns import month_text
from tessera.plans.jobs import QUOTE_SCHEMA

PAYMENT_SCHEMA = StructType([
    StructField("payment_id", LongType()), StructField("customer_id", LongType()),
    StructField("staff_id", IntegerType()), StructField("rental_id", LongType()),
    StructField("amount", DecimalType(5, 2)), StructField("payment_date", TimestampNTZType()),
])

RENTAL_SCHEMA = StructType([
    StructField("rental_id", LongType()), StructField("rental_date", TimestampNTZType()),
    StructField("inventory_id", LongType()), StructField("customer_id", LongType()),
    StructField("return_date", TimestampNTZType()), StructField("staff_id", IntegerType()),
    StructField("last_update", TimestampNTZType()),
])


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """New files under ``source_dir`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def changelog_writer(path: str):
    """A ``foreachBatch`` function appending each batch's updated rows tagged with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], snapshot: str | None = None,
                   keep_batch: bool = False) -> DataFrame:
    """Current value per key: the row from the key's newest batch.  Rows of a replayed batch are
    identical, so whichever copy ``max_by`` picks is the same.

    With a ``snapshot`` written by :func:`compact_changelog`, only batches newer than the snapshot
    are read from the changelog (each changelog file holds one batch, so Parquet statistics skip
    the older files) and combined with the snapshot.
    """
    log = spark.read.parquet(path)
    if snapshot is not None:
        snap = spark.read.parquet(snapshot)
        upto = snap.agg(F.max("_batch")).first()[0]
        newer = log if upto is None else log.where(F.col("_batch") > F.lit(upto))
        log = snap.select(*log.columns).unionByName(newer)
    values = [c for c in log.columns if c not in set(keys) | {"_batch"}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "_batch"), F.col("_batch")).alias("_v"))
    extra = [F.col("_v._batch").alias("_batch")] if keep_batch else []
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], *extra)


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], snapshot_path: str,
                      previous: str | None = None) -> None:
    """Write the newest row of every key, with its batch id, to a fresh ``snapshot_path``
    (starting from an earlier snapshot when given).  Nothing is deleted; readers pass the newest
    snapshot to :func:`read_changelog` and skip the batches it covers."""
    read_changelog(spark, path, keys, snapshot=previous, keep_batch=True).write.mode("errorifexists").parquet(snapshot_path)


# --- payments -----------------------------------------------------------------------------------

def start_payment_ingest(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                         available_now: bool = True, interval: str = "1 minute",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append arriving payments, once per ``payment_id``, to a table partitioned by ``yyyy-MM``
    of payment date.  The seen ids live in the checkpointed state store (use the RocksDB
    provider for large histories); the file sink commits each batch exactly once."""
    stream = file_stream(spark, source_dir, PAYMENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    out = stream.dropDuplicates(["payment_id"]).withColumn("month", month_text("payment_date"))
    writer = (out.writeStream.format("parquet").partitionBy("month")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _trigger(writer, available_now, interval).start(target_dir)


def start_payment_daily_totals(spark: SparkSession, source_dir: str, changelog_dir: str, checkpoint_dir: str,
                               available_now: bool = True, interval: str = "1 minute",
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily payment count, total and refund count, each payment counted once however often it
    is delivered and however late.  Updated days are appended to a changelog per batch."""
    stream = file_stream(spark, source_dir, PAYMENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    daily = (
        stream.dropDuplicates(["payment_id"])
        .groupBy(F.to_date("payment_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("total"),
             F.count_if(F.col("amount") < 0).alias("refunds"))
    )
    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(changelog_writer(changelog_dir)))
    return _trigger(writer, available_now, interval).start()


def payment_daily_totals(spark: SparkSession, changelog_dir: str, snapshot: str | None = None) -> DataFrame:
    return read_changelog(spark, changelog_dir, ["day"], snapshot).select("day", "payments", "total", "refunds")


# --- rentals ------------------------------------------------------------------------------------

def start_current_rentals(spark: SparkSession, source_dir: str, changelog_dir: str, checkpoint_dir: str,
                          available_now: bool = True, interval: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the newest version of every rental (greatest ``last_update``) as arriving extracts
    are read; the per-rental state lives in the checkpointed state store and changed rentals
    are appended to a changelog each batch."""
    stream = file_stream(spark, source_dir, RENTAL_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    latest = stream.groupBy("rental_id").agg(
        F.max_by(F.struct("inventory_id", "return_date", "last_update"), F.col("last_update")).alias("_v")
    ).select("rental_id", "_v.inventory_id", "_v.return_date", "_v.last_update")
    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(changelog_writer(changelog_dir)))
    return _trigger(writer, available_now, interval).start()


def items_out_by_store(spark: SparkSession, changelog_dir: str, inventory: DataFrame,
                       snapshot: str | None = None) -> DataFrame:
    """Per store of ``inventory``: distinct copies out now and open current rentals on known
    copies (stores with none out show 0)."""
    current = read_changelog(spark, changelog_dir, ["rental_id"], snapshot)
    open_per_item = (
        current.where(F.col("return_date").isNull())
        .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("open"))
    )
    per_store = (
        inventory.select("inventory_id", "store_id").join(open_per_item, "inventory_id")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("items_out"), F.sum("open").cast("bigint").alias("open_rentals"))
    )
    stores = inventory.select("store_id").distinct()
    zero = F.lit(0).cast("bigint")
    return stores.join(per_store, "store_id", "left").select(
        "store_id", F.coalesce("items_out", zero).alias("items_out"), F.coalesce("open_rentals", zero).alias("open_rentals")
    )


def start_rental_payments(spark: SparkSession, rental_dir: str, payment_dir: str, changelog_dir: str, checkpoint_dir: str,
                          available_now: bool = True, interval: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Match payments to rentals as both arrive, in any order.

    The state keeps, per rental id, the newest version of the rental and its earliest payment above 0, so either side
    waits for the other as long as it takes.  Changed rentals are appended to a changelog each batch.
    """
    rental = file_stream(spark, rental_dir, RENTAL_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    payment = file_stream(spark, payment_dir, PAYMENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    version = F.struct("customer_id", "rental_date")
    arrived = rental.select("rental_id", version.alias("version"), "last_update").unionByName(
        payment.select("rental_id", "payment_date", F.when(F.col("amount") > 0, F.col("payment_date")).alias("paid_on")),
        allowMissingColumns=True,
    )
    matched = arrived.groupBy("rental_id").agg(
        F.max_by("version", "last_update").alias("version"), F.min("paid_on").alias("paid_on"), F.max("payment_date").alias("latest")
    )
    writer = (matched.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(changelog_writer(changelog_dir)))
    return _trigger(writer, available_now, interval).start()


def unpaid_rentals(spark: SparkSession, changelog_dir: str, days: int = 7, snapshot: str | None = None) -> DataFrame:
    """Rentals that nobody paid for within ``days`` days, as of the latest payment seen.

    An alert is there as long as it holds: a payment made in time that arrives late withdraws it.
    """
    matched = read_changelog(spark, changelog_dir, ["rental_id"], snapshot)
    latest = matched.agg(F.max("latest")).first()[0]
    due = F.col("version.rental_date") + F.make_dt_interval(F.lit(days))
    late = F.col("paid_on").isNull() | (F.col("paid_on") > F.col("due"))
    return matched.where("version IS NOT NULL").withColumn("due", due).where(late & (F.col("due") <= F.lit(latest).cast("timestamp_ntz"))).select(
        "rental_id", "version.customer_id", "version.rental_date", "due", "paid_on"
    )


# --- quotes -------------------------------------------------------------------------------------

def start_quote_monthly_summary(spark: SparkSession, source_dir: str, changelog_dir: str, checkpoint_dir: str,
                                fmt: str = "parquet", available_now: bool = True, interval: str = "1 minute",
                                max_files_per_trigger: int | None = None, **options: str) -> StreamingQuery:
    """Per ticker and month: rows, close mean and max, kept across batches.  There is no
    watermark, so late quotes still count; the state is one small row per ticker and month."""
    stream = file_stream(spark, source_dir, QUOTE_SCHEMA, fmt=fmt, max_files_per_trigger=max_files_per_trigger,
                         **options)
    summary = stream.groupBy(F.col("Ticker").alias("ticker"), month_text("Date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("Close").alias("close_avg"), F.max("Close").alias("max_close")
    )
    writer = (summary.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(changelog_writer(changelog_dir)))
    return _trigger(writer, available_now, interval).start()


def quote_monthly_summary(spark: SparkSession, changelog_dir: str, snapshot: str | None = None) -> DataFrame:
    return read_changelog(spark, changelog_dir, ["ticker", "month"], snapshot).select(
        "ticker", "month", "rows", "close_avg", "max_close")
