"""Sales reports: payments traced through rentals and copies to films, categories and stores.

Payments are first summed per rental (and month where needed), then carried along the chain
rental -> copy -> film, summing again at each step.  Amounts travel as exact integer cents
(bigint), so every level of summing stays in primitive longs, and become decimal(38,2) only in
the final result.  Every join therefore sees at most one row
per key and group instead of one per payment, and a hot customer or film never concentrates raw
payment rows in one task.  ``category`` is a fixed, small table and the only one broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import hours_between, month_text
from tessera.operators.rentals import MONEY, current_rentals, rentals_with_terms, unique_payments


def _cents(amount: str = "amount"):
    return (F.col(amount) * 100).cast("bigint")


def _money(cents):
    """Exact integer cents back to decimal(38,2)."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)


def _paid_per_rental(payment: DataFrame, by_month: bool) -> DataFrame:
    keys = ["rental_id"] + (["month"] if by_month else [])
    p = unique_payments(payment).where(F.col("rental_id").isNotNull())
    if by_month:
        p = p.withColumn("month", month_text("payment_date"))
    return p.groupBy(*keys).agg(F.sum(_cents()).alias("total"), F.count(F.lit(1)).alias("payments"))


def _paid_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame, by_month: bool) -> DataFrame:
    """Payment totals and counts per film (and month), through current rentals and copies."""
    keys = ["month"] if by_month else []
    per_rental = _paid_per_rental(payment, by_month)
    cur = current_rentals(rental).select("rental_id", "inventory_id")
    items = inventory.select("inventory_id", "film_id")
    per_item = per_rental.join(cur, "rental_id").groupBy("inventory_id", *keys).agg(
        F.sum("total").alias("total"), F.sum("payments").alias("payments")
    )
    return per_item.join(items, "inventory_id").groupBy("film_id", *keys).agg(
        F.sum("total").alias("total"), F.sum("payments").alias("payments")
    )


def _per_category(per_film: DataFrame, film_category: DataFrame, category: DataFrame, keys: list[str]) -> DataFrame:
    """Roll film totals up to category names.  A film linked ``k`` times to a category adds its
    amount ``k`` times (as the inner join does) but its payments once (they are distinct)."""
    names = F.broadcast(category.select("category_id", F.col("name").alias("category")))
    links = (
        film_category.select("film_id", "category_id")
        .join(names, "category_id")
        .groupBy("film_id", "category")
        .agg(F.count(F.lit(1)).alias("_links"))
    )
    return per_film.join(links, "film_id").groupBy("category", *keys).agg(
        _money(F.sum(F.col("total") * F.col("_links"))).alias("total"),
        F.sum("payments").cast("bigint").alias("payments"),
    )


def sales_by_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                      category: DataFrame) -> DataFrame:
    """Total payments per category name, largest first; a film in two categories counts in
    both; payments without a full rental -> copy -> film -> category chain are left out."""
    per_film = _paid_per_film(payment, rental, inventory, by_month=False)
    return (
        _per_category(per_film, film_category, category, [])
        .select("category", F.col("total").alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("category").asc())
    )


def category_monthly_sales(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                           film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Per category and payment month: distinct payments and their total."""
    per_film = _paid_per_film(payment, rental, inventory, by_month=True)
    return _per_category(per_film, film_category, category, ["month"]).select("category", "month", "payments", "total")


def store_monthly_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store (null when the chain to a copy is broken) and payment month: count and total."""
    p = unique_payments(payment).withColumn("month", month_text("payment_date"))
    per_rental = p.groupBy("rental_id", "month").agg(F.sum(_cents()).alias("total"), F.count(F.lit(1)).alias("payments"))
    cur = current_rentals(rental).select("rental_id", "inventory_id")
    stores = inventory.select("inventory_id", "store_id")
    return (
        per_rental.join(cur, "rental_id", "left")
        .join(stores, "inventory_id", "left")
        .groupBy("store_id", "month")
        .agg(F.sum("payments").cast("bigint").alias("payments"), _money(F.sum("total")).alias("total"))
    )


def top_renters_per_month(payment: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by payment total in each month (ties: lower id first).

    Totals are summed per month and customer first; the ``row_number() <= top`` filter lets
    Spark keep only each partition's leaders before the shuffle on month.
    """
    per_customer = (
        unique_payments(payment)
        .groupBy(month_text("payment_date").alias("month"), "customer_id")
        .agg(F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("payments"))
    )
    w = Window.partitionBy("month").orderBy(F.col("total").desc(), F.col("customer_id").asc())
    return (
        per_customer.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month", "rank", "customer_id", "total", "payments")
    )


def film_popularity_by_month(rental: DataFrame, inventory: DataFrame, film: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most rented films per month of rental (ties: lower film id first)."""
    rentals = rental.select("rental_id", "rental_date", "inventory_id").distinct()
    per_item = rentals.groupBy(month_text("rental_date").alias("month"), "inventory_id").agg(
        F.count(F.lit(1)).alias("rentals")
    )
    per_film = (
        per_item.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id", "left_semi")
        .groupBy("month", "film_id")
        .agg(F.sum("rentals").cast("bigint").alias("rentals"))
    )
    w = Window.partitionBy("month").orderBy(F.col("rentals").desc(), F.col("film_id").asc())
    ranked = per_film.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(film.select("film_id", "title"), "film_id").select("month", "rank", "film_id", "title", "rentals")


def category_return_behaviour(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                              category: DataFrame) -> DataFrame:
    """Per film category and month of rental: current rentals, returned ones, mean hours kept
    and the share of returned rentals that came back late (kept whole days beyond the film's
    allowance).  A film in two categories counts in both; a repeated category link counts once.

    Rentals are summed per film and month first, then rolled up through the category links.
    """
    r = rentals_with_terms(rental, inventory, film)
    returned = F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    per_film = r.groupBy("film_id", month_text("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(returned).alias("returned"),
        F.sum(F.when(returned, hours_between("rental_date", "return_date"))).alias("hours"),
        F.count_if(returned & (F.col("late_days") > 0)).alias("late"),
    )
    names = F.broadcast(category.select("category_id", F.col("name").alias("category")))
    links = film_category.select("film_id", "category_id").join(names, "category_id").select("film_id", "category").distinct()
    per_cat = per_film.join(links, "film_id").groupBy("category", "month").agg(
        F.sum("rentals").cast("bigint").alias("rentals"), F.sum("returned").cast("bigint").alias("returned"),
        F.sum("hours").alias("hours"), F.sum("late").cast("bigint").alias("late"),
    )
    return per_cat.select(
        "category", "month", "rentals", "returned",
        F.try_divide(F.col("hours"), F.col("returned")).alias("mean_hours_kept"),
        F.try_divide(F.col("late").cast("double"), F.col("returned")).alias("late_share"),
    )


def actor_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_actor: DataFrame,
                  actor: DataFrame) -> DataFrame:
    """Payments credited in full to every cast member of the paid film."""
    per_film = _paid_per_film(payment, rental, inventory, by_month=False)
    cast = film_actor.select("actor_id", "film_id").distinct().join(actor.select("actor_id"), "actor_id", "left_semi")
    per_actor = cast.join(per_film, "film_id").groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("payments").cast("bigint").alias("payments"),
        _money(F.sum("total")).alias("revenue"),
    )
    return actor.select("actor_id", "first_name", "last_name").join(per_actor, "actor_id").select(
        "actor_id", "first_name", "last_name", "films", "payments", "revenue"
    )


def sales_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame, store: DataFrame, staff: DataFrame,
                   address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Total payments per store that owns the rented copy, the store named ``city,country`` and
    its manager ``first last``; sorted by country, city, store id.

    Payments are summed per rental, then per store, before the store's address and manager are
    joined, so the dimension joins see one row per store.
    """
    per_rental = payment.groupBy("rental_id").agg(F.sum(_cents()).alias("total"))
    per_store = (
        per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(_money(F.sum("total")).alias("total_sales"))
    )
    place = (
        store.select("store_id", "manager_staff_id", "address_id")
        .join(address.select("address_id", "city_id"), "address_id")
        .join(city.select("city_id", "city", "country_id"), "city_id")
        .join(country.select("country_id", "country"), "country_id")
        .join(staff.select(F.col("staff_id").alias("manager_staff_id"), "first_name", "last_name"), "manager_staff_id")
    )
    return (
        per_store.withColumnRenamed("store_id", "_sid").join(place, F.col("_sid") == F.col("store_id"))
        .select(
            "store_id",
            F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("manager"),
            "total_sales",
            "city", "country",
        )
        .orderBy("country", "city", "store_id")
        .drop("city", "country")
    )
