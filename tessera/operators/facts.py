"""One wide row per rental, so that reports need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import month_text, overdue_days
from tessera.operators.rentals import MONEY, current_rentals, unique_payments


def rental_facts(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame,
    renter: DataFrame, payment: DataFrame,
) -> DataFrame:
    """Every current rental with its store, film, categories, lateness and payments.

    A rental stays when its copy, film or renter is unknown; what they would give is null.  Lateness is 0 while a
    rental isn't returned.  Films and categories are joined to copies first, which are far fewer than rentals.
    """
    names = (
        film_category.join(F.broadcast(category), "category_id")  # a fixed list of sixteen
        .groupBy("film_id").agg(F.sort_array(F.collect_set("name")).alias("categories"))
    )
    films = film.select("film_id", "title", "rating", "rental_rate", "rental_duration").join(names, "film_id", "left")
    copies = inventory.select("inventory_id", "store_id", "film_id").join(
        films.withColumn("film_known", F.lit(True)), "film_id", "left"
    )
    payments = unique_payments(payment).where("rental_id IS NOT NULL").groupBy("rental_id").agg(
        F.count("*").alias("payments"), F.sum("amount").cast(MONEY).alias("paid")
    )
    known = renter.select("customer_id", F.lit(True).alias("renter_known")).distinct()
    late = overdue_days("rental_date", "return_date", "rental_duration")
    joined = current_rentals(rental).join(payments, "rental_id", "left").join(copies, "inventory_id", "left").join(known, "customer_id", "left")
    return joined.select(
        "rental_id", month_text("rental_date").alias("month"), "rental_date", "return_date", "customer_id",
        F.coalesce("renter_known", F.lit(False)).alias("renter_known"), "inventory_id", "store_id", "film_id", "title", "rating",
        "rental_rate", F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.when(F.col("film_known"), late).alias("overdue_days"), F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid"),
    )
