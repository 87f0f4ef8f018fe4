"""Renter accounts that belong to one person, and what each person rented and paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import overdue_days, whole_days_between
from tessera.operators.rentals import MONEY, current_rentals, unique_payments


def surviving_accounts(renter: DataFrame) -> DataFrame:
    """(customer_id, survivor) for every account: the smallest id among those that share its email address.

    Case and white space around the address don't matter.  A null or empty address links nobody.
    """
    address = F.lower(F.regexp_replace("email", r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    known = renter.select("customer_id", F.when(address != "", address).alias("address"))
    people = known.where("address IS NOT NULL").groupBy("address").agg(F.min("customer_id").alias("first"))
    return known.join(people, "address", "left").select("customer_id", F.coalesce("first", "customer_id").alias("survivor"))


def with_survivor(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` with each ``customer_id`` replaced by the surviving one; unknown ids stay.

    Only accounts that give way are joined, so the many rows of an account that stays meet nothing.
    """
    moved = accounts.where("survivor <> customer_id")
    changed = rows.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor", "customer_id"))
    return changed.select(*rows.columns)


def account_summary(accounts: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per surviving account: the ids merged into it, and its rentals and payments.

    ``rental`` and ``payment`` carry surviving ids already.
    """
    other = F.when(F.col("customer_id") != F.col("survivor"), F.col("customer_id"))
    people = accounts.groupBy(F.col("survivor").alias("customer_id")).agg(F.sort_array(F.collect_list(other)).alias("merged_ids"))
    rentals = current_rentals(rental).groupBy("customer_id").agg(F.count("*").alias("rentals"), F.max("rental_date").alias("last_rental"))
    payments = unique_payments(payment).groupBy("customer_id").agg(F.count("*").alias("payments"), F.sum("amount").cast(MONEY).alias("paid"))
    return people.join(rentals, "customer_id", "left").join(payments, "customer_id", "left").select(
        "customer_id", "merged_ids", F.coalesce("rentals", F.lit(0)).alias("rentals"), "last_rental",
        F.coalesce("payments", F.lit(0)).alias("payments"), F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid"),
    )


#: Debts by age in days: column and least age, oldest first.
AGES = (("due_90_up", 90), ("due_60_89", 60), ("due_30_59", 30), ("due_0_29", 0))


def balance_ageing(
    renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame, as_of: str | dt.datetime
) -> DataFrame:
    """What each renter owes at a moment, by the age of the debt, and any credit.

    A rental is charged on its date with the film's rate and 1.00 for each day late; a refund is a charge too.
    Payments settle the oldest charges first, so sums by age are enough: each age takes what older ones have left.
    """
    moment = F.lit(str(as_of)).cast("timestamp_ntz")
    copies = inventory.join(film, "film_id").select("inventory_id", "rental_rate", "rental_duration")
    fee = F.col("rental_rate") + overdue_days("rental_date", "return_date", "rental_duration")
    charges = current_rentals(rental).where(F.col("rental_date") <= moment).join(copies, "inventory_id").select(
        "customer_id", F.col("rental_date").alias("at"), fee.cast(MONEY).alias("charge")
    )
    payments = unique_payments(payment).where(F.col("payment_date") <= moment)
    refunds = payments.where("amount < 0").select("customer_id", "payment_date", (-F.col("amount")).cast(MONEY))
    paid = payments.where("amount >= 0").groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("left"))
    age = whole_days_between("at", moment)
    newer = dict(zip([name for name, _ in AGES], [None, *[least for _, least in AGES]]))
    sums = [
        F.sum(F.when((age >= least) & (F.lit(True) if newer[name] is None else age < newer[name]), F.col("charge"))).alias(name)
        for name, least in AGES
    ]
    owed = renter.select("customer_id").join(charges.union(refunds).groupBy("customer_id").agg(*sums), "customer_id", "left")
    owed = owed.join(paid, "customer_id", "left").na.fill(0)
    for name, _ in AGES:
        rest = F.col(name) - F.col("left")
        none = F.lit(0).cast(MONEY)
        owed = owed.withColumns({name: F.greatest(rest, none).cast(MONEY), "left": F.greatest(-rest, none).cast(MONEY)})
    return owed.select("customer_id", *[name for name, _ in AGES[::-1]], F.col("left").alias("credit"))
