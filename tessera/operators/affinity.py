"""What the same people rent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.rentals import current_rentals

#: The house account, which many people share.
HOUSE_ACCOUNT = 1


def films_rented_together(rental: DataFrame, inventory: DataFrame, top: int = 5, shared_account: int = HOUSE_ACCOUNT) -> DataFrame:
    """Per film the ``top`` other films by affinity: customers who rented both, as a share of those who rented either.

    Ties go to the smaller film id.  Rentals of ``shared_account`` say nothing about one person and are left out.
    Rentals are reduced to one row per customer and film before films meet, and pairs are counted once for both films.
    """
    current = current_rentals(rental).where(F.col("customer_id") != shared_account)
    rented = current.join(inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id").distinct()
    rented = rented.join(rented.groupBy("film_id").agg(F.count("*").alias("renters")), "film_id")

    one, two = (rented.select("customer_id", F.col("film_id").alias(name), F.col("renters").alias(f"{name}_renters")) for name in ("one", "two"))
    # Few pairs repeat within one task, so they are dealt out before they are counted: tasks then follow the number of pairs.
    pairs = one.join(two, "customer_id").where("one < two").drop("customer_id").repartition("one", "two")
    pairs = pairs.groupBy(*pairs.columns).agg(F.count("*").alias("common"))
    affinity = F.col("common") / (F.col("one_renters") + F.col("two_renters") - F.col("common"))
    both_ways = F.explode(F.array(*[
        F.struct(F.col(film).alias("film_id"), F.col(other).alias("other_film_id")) for film, other in (("one", "two"), ("two", "one"))
    ]))
    place = F.row_number().over(Window.partitionBy("film_id").orderBy(F.desc("affinity"), "other_film_id"))
    return (
        pairs.select("common", affinity.alias("affinity"), both_ways.alias("films"))
        .select("films.*", "common", "affinity").withColumn("place", place).where(F.col("place") <= top)
        .select("film_id", "place", "other_film_id", "common", "affinity")
    )
