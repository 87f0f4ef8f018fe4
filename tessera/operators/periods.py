"""Rentals as periods: copies rented twice at once, and every version of a rental with the time in which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import month_text
from tessera.operators.rentals import RENTAL_COLUMNS, current_rentals


def overlapping_rentals(rental: DataFrame) -> DataFrame:
    """Each pair of current rentals of one copy that share any time, once.

    A rental holds its copy from ``rental_date`` up to ``return_date``, or without end while that is null; one
    returned at or before its start holds it for no time.  The first rental is the one that starts earlier.

    Rentals aren't compared with each other.  Those of a copy are numbered by their start, so the ones that start
    during a given rental are the numbers that follow its own, up to the last start before its end.  They are
    counted within months first and then over months, so a copy with very many rentals is many tasks' work.
    """
    held = current_rentals(rental).where("return_date IS NULL OR return_date > rental_date")
    columns = ["inventory_id", "rental_id", "rental_date", "return_date"]
    # An end comes before a start at the same moment: such rentals only touch.
    events = F.explode(F.array(
        F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("begins")),
        F.struct(F.col("return_date").alias("at"), F.lit(0).alias("begins")),
    ))
    events = held.select(*columns, events.alias("e")).select(*columns, "e.*").where("at IS NOT NULL")
    events = events.withColumn("month", month_text("at"))
    inside = Window.partitionBy("inventory_id", "month").orderBy("at", "begins", "rental_id")
    begun = F.sum("begins").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    months = events.groupBy("inventory_id", "month").agg(F.sum("begins").alias("n"))
    copy = Window.partitionBy("inventory_id")
    earlier = F.sum("n").over(copy.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    months = months.select("inventory_id", "month", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.sum("n").over(copy).alias("all"))
    number = F.col("begun") + F.col("earlier")
    placed = (
        events.withColumn("begun", begun)
        .join(months, ["inventory_id", "month"])
        .groupBy("inventory_id", "rental_id")
        .agg(
            F.max("rental_date").alias("rental_date"), F.max("return_date").alias("return_date"),
            F.max(F.when(F.col("begins") == 1, number)).alias("place"),
            F.coalesce(F.max(F.when(F.col("begins") == 0, number)), F.max("all")).alias("last"),
        )
    )
    first = placed.where("last > place").select(
        "inventory_id", F.col("rental_id").alias("first_rental_id"), F.col("return_date").alias("first_return"),
        F.explode(F.sequence(F.col("place") + 1, "last")).alias("place"),
    )
    return first.join(placed, ["inventory_id", "place"]).select(
        "inventory_id", "first_rental_id", F.col("rental_id").alias("second_rental_id"),
        F.col("rental_date").alias("overlap_start"), F.least("first_return", "return_date").alias("overlap_end"),
    )


VERSIONED_COLUMNS = ("rental_date", "inventory_id", "customer_id", "return_date", "staff_id")


def rental_versions(rental: DataFrame) -> DataFrame:
    """Every version of each rental with the period in which it held and what it changed.

    Versions are told apart by ``last_update``; exact repeats are one.  The newest one has no ``valid_to``.
    """
    order = Window.partitionBy("rental_id").orderBy("last_update")
    version = F.row_number().over(order)
    names = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in VERSIONED_COLUMNS]
    changed = F.when(version > 1, F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))
    return rental.select(*RENTAL_COLUMNS).distinct().select(
        "rental_id", version.alias("version"), F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(order).alias("valid_to"), *VERSIONED_COLUMNS, changed.alias("changed"),
    )


def rentals_as_of(versions: DataFrame, at: str | dt.datetime) -> DataFrame:
    """The rentals as they were known at a moment, from their versions."""
    moment = F.lit(str(at)).cast("timestamp_ntz")
    held = versions.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    return held.withColumnRenamed("valid_from", "last_update").select(*RENTAL_COLUMNS)


def copy_demand(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store: copies, the most of them out at once and since when, and how often none was left.

    A copy out on several rentals at once counts once.  Comings and goings at the same moment count together, so a
    copy that is handed over directly was never in.  Each copy is followed by itself first; only its own changes
    between in and out go on to its film.
    """
    held = current_rentals(rental).where("return_date IS NULL OR return_date > rental_date")
    moves = F.explode(F.array(
        F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("change")),
    ))
    moves = held.select("inventory_id", moves.alias("m")).select("inventory_id", "m.*").where("at IS NOT NULL")
    one = Window.partitionBy("inventory_id").orderBy("at")
    rented = moves.groupBy("inventory_id", "at").agg(F.sum("change").alias("change")).withColumn("rentals", F.sum("change").over(one))
    is_out = (F.col("rentals") > 0).cast("int")
    changes = rented.select("inventory_id", "at", (is_out - F.coalesce(F.lag(is_out).over(one), F.lit(0))).alias("change")).where("change <> 0")

    shelf = ["film_id", "store_id"]
    copies = inventory.groupBy(*shelf).agg(F.count("*").alias("copies"))
    order = Window.partitionBy(*shelf).orderBy("at")
    levels = (
        changes.join(inventory.select("inventory_id", *shelf), "inventory_id")
        .groupBy(*shelf, "at").agg(F.sum("change").alias("change"))
        .withColumn("out", F.sum("change").over(order))
        .join(copies, shelf)
    )
    empties = (F.col("out") == F.col("copies")) & (F.col("change") > 0)
    peaks = levels.groupBy(*shelf).agg(
        F.max("out").alias("peak_out"), F.min_by("at", F.struct(-F.col("out"), "at")).alias("peak_from"), F.count_if(empties).alias("times_all_out")
    )
    zero = F.lit(0).cast("long")
    return copies.join(peaks, shelf, "left").select(
        *shelf, "copies", F.coalesce("peak_out", zero).alias("peak_out"), "peak_from", F.coalesce("times_all_out", zero).alias("times_all_out")
    )
