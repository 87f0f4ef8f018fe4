"""Film-rental store: current rentals, stock, holders, lateness and balances.

The raw export repeats rows and re-delivers corrected rental versions, so every report starts
from :func:`current_rentals` (newest version per rental) and :func:`unique_payments`.  Reports
aggregate the large fact tables down to their join key before joining dimensions, so a heavily
used key (the house account holds a tenth of all rentals) is collapsed by map-side partial
aggregation instead of being shuffled row by row into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (hours_between, month_end, month_start_back, month_text, overdue_days,
                                      time_then_id_key, trimmed_lower)

RENTAL_COLUMNS = ("rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update")
MONEY = "decimal(38,2)"


def current_rentals(rental: DataFrame) -> DataFrame:
    """One row per ``rental_id``: the version with the greatest ``last_update``.

    Each column is taken with its own ``max_by(column, last_update)``.  Every rental column is
    fixed-width, so the aggregation stays a hash aggregation with a partial step before the
    shuffle on ``rental_id`` (a ``max_by`` over a struct would force a sort-based aggregation).
    Versions equal in ``rental_id`` and ``last_update`` are identical copies, so the per-column
    picks always come from the same version.
    """
    others = [c for c in rental.columns if c not in ("rental_id", "last_update")]
    latest = [F.max_by(c, "last_update").alias(c) for c in others]
    return rental.groupBy("rental_id").agg(*latest, F.max("last_update").alias("last_update")).select(*rental.columns)


def unique_payments(payment: DataFrame) -> DataFrame:
    """Payments with re-delivered copies kept once.

    Copies are identical rows, so a whole-row ``distinct`` keeps exactly one per ``payment_id``;
    unlike a key-only dedupe it lets a later filter on any column (a date range, say) move below
    the dedupe and into the Parquet scan, so a one-month report never shuffles the full history.
    """
    return payment.distinct()


def open_items(current: DataFrame) -> DataFrame:
    """Distinct ``inventory_id`` named by an open (not returned) current rental."""
    return current.where(F.col("return_date").isNull()).select("inventory_id").distinct()


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every inventory copy with ``in_stock``: false when an open current rental names it."""
    out = open_items(current_rentals(rental)).withColumn("_out", F.lit(True))
    return inventory.join(out, "inventory_id", "left").select(
        "inventory_id", "film_id", "store_id", F.col("_out").isNull().alias("in_stock")
    )


def film_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies no open current rental names, as ``film_id, store_id, inventory_id``; a lookup
    for one film and store is a filter on this result."""
    out = open_items(current_rentals(rental))
    return inventory.join(out, "inventory_id", "left_anti").select("film_id", "store_id", "inventory_id")


def film_not_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies out on an open current rental (once each); the complement of :func:`film_in_stock`."""
    out = open_items(current_rentals(rental))
    return inventory.join(out, "inventory_id", "left_semi").select("film_id", "store_id", "inventory_id")


def inventory_holder(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with the customer of its open current rental; with several open, the latest
    ``rental_date`` then highest ``rental_id`` wins; null when none is open."""
    current = current_rentals(rental).where(F.col("return_date").isNull())
    holder = current.groupBy("inventory_id").agg(
        F.max_by("customer_id", time_then_id_key("rental_date", "rental_id")).alias("customer_id")
    )
    return inventory.select("inventory_id").join(holder, "inventory_id", "left")


def film_stock_summary(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store holding copies: copies, copies out now, copies in stock."""
    out = open_items(current_rentals(rental)).withColumn("_out", F.lit(1))
    return (
        inventory.join(out, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count("_out").alias("out"))
        .withColumn("in_stock", F.col("copies") - F.col("out"))
    )


def inventory_turnover(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per copy: current rentals naming it, total fractional hours out over returned rentals
    (return not before rental), and its latest rental time."""
    cur = current_rentals(rental)
    returned = F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    per_item = cur.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum(F.when(returned, hours_between("rental_date", "return_date"))).alias("hours_out"),
        F.max("rental_date").alias("last_rental"),
    )
    return inventory.select("inventory_id", "film_id", "store_id").join(per_item, "inventory_id", "left").select(
        "inventory_id", "film_id", "store_id",
        F.coalesce("rentals", F.lit(0).cast("bigint")).alias("rentals"),
        F.coalesce("hours_out", F.lit(0.0)).alias("hours_out"),
        "last_rental",
    )


def item_terms(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per copy: its film, store, allowed rental days and rate.  Both sides are dimensions, so
    they are joined with each other first and the large rental table is shuffled only once."""
    return inventory.select("inventory_id", "film_id", "store_id").join(
        film.select("film_id", "rental_duration", "rental_rate", "rating"), "film_id"
    )


def rentals_with_terms(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Current rentals joined (inner) to their copy and film terms, with ``late_days``."""
    cur = current_rentals(rental)
    joined = cur.join(item_terms(inventory, film), "inventory_id")
    return joined.withColumn("late_days", overdue_days("rental_date", "return_date", "rental_duration"))


def overdue_report(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per current rental: allowed days and whole days kept beyond them."""
    return rentals_with_terms(rental, inventory, film).select(
        "rental_id", F.col("rental_duration").alias("days_allowed"), F.col("late_days").alias("overdue_days")
    )


def late_returns_by_month(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per month of rental: rentals, returned, still open, late, and late days owed."""
    r = rentals_with_terms(rental, inventory, film)
    return r.groupBy(month_text("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count("return_date").alias("returned"),
        F.count_if(F.col("return_date").isNull()).alias("open"),
        F.count_if(F.col("late_days") > 0).alias("late"),
        F.sum("late_days").alias("late_days"),
    )


def late_fee_collection(rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame) -> DataFrame:
    """Per month of rental: late fees owed (one unit a late day) against what was paid beyond the rate.

    A rental's excess is the sum of all its payments minus the film's rental rate, at least 0; what is
    collected of its fee is the lesser of the two.  Payments without a known rental are not used.
    """
    paid = (
        payment.where(F.col("rental_id").isNotNull()).distinct()
        .groupBy("rental_id").agg(F.sum("amount").cast(MONEY).alias("paid"))
    )
    zero = F.lit(0).cast(MONEY)
    owed = rentals_with_terms(rental, inventory, film).join(paid, "rental_id", "left").select(
        month_text("rental_date").alias("month"),
        F.col("late_days").cast(MONEY).alias("fee"),
        F.greatest(F.coalesce(F.col("paid") - F.col("rental_rate"), zero), zero).cast(MONEY).alias("excess"),
    )
    return owed.groupBy("month").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("fee") > 0).alias("late_rentals"),
        F.sum("fee").cast(MONEY).alias("late_fees"),
        F.sum("excess").cast(MONEY).alias("excess_paid"),
        F.sum(F.least("fee", "excess")).cast(MONEY).alias("late_fees_paid"),
    )


def month_bounds(rental: DataFrame, back_months: int = 3) -> DataFrame:
    """Per rental: the last day of its month and the first day of the month ``back_months``
    earlier."""
    ids = rental.groupBy("rental_id").agg(F.min("rental_date").alias("rental_date"))
    return ids.select(
        "rental_id", "rental_date",
        month_end("rental_date").alias("month_end"),
        month_start_back("rental_date", back_months).alias("back3_start"),
    )


def _ts(value: dt.datetime | str) -> Column:
    """A wall-clock timestamp without zone from text or a naive datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")


def balance_parts(rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame):
    """The two per-event tables a balance is built from: rental charges (fee and late days by
    customer and rental time) and unique payments (amount by customer and payment time)."""
    charges = rentals_with_terms(rental, inventory, film).select(
        "customer_id", "rental_date", F.col("rental_rate").alias("fee"), "late_days"
    )
    paid = unique_payments(payment).select("customer_id", "payment_date", "amount")
    return charges, paid


def customer_balance(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                     payment: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each renter's balance at ``as_of`` (bounds inclusive): rental fees plus one unit per late
    day of rentals up to then, minus payments up to then.  Returns are not capped at ``as_of``;
    a missing part is 0; every renter appears."""
    charges, paid = balance_parts(rental, inventory, film, payment)
    at = _ts(as_of)
    fees = charges.where(F.col("rental_date") <= at).groupBy("customer_id").agg(
        F.sum("fee").cast(MONEY).alias("rent_fees"), F.sum("late_days").alias("late_fees")
    )
    pays = paid.where(F.col("payment_date") <= at).groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY).alias("payments")
    )
    zero = F.lit(0).cast(MONEY)
    out = renter.select("customer_id").join(fees, "customer_id", "left").join(pays, "customer_id", "left")
    rent_fees = F.coalesce("rent_fees", zero)
    late = F.coalesce("late_fees", F.lit(0).cast("bigint"))
    payments = F.coalesce("payments", zero)
    return out.select(
        "customer_id",
        rent_fees.alias("rent_fees"),
        late.alias("late_fees"),
        payments.alias("payments"),
        (rent_fees + late.cast(MONEY) - payments).cast(MONEY).alias("balance"),
    )


def month_end_balances(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                       payment: DataFrame, first_month: str = "2021-01", last_month: str = "2024-12") -> DataFrame:
    """Every renter's balance at the end of every month from ``first_month`` to ``last_month``.

    Charges and payments are summed per customer and month with partial aggregation (events
    before the first month fall into it, events after the last are dropped), then each
    customer's month -> delta map (at most one entry per month) is gathered in one small group.
    Renters are joined to it once; the months are exploded after the join and the running sum
    is a window over rows the join has already partitioned by customer, so the
    renter-by-month grid is never shuffled.
    """
    charges, paid = balance_parts(rental, inventory, film, payment)
    first = F.to_date(F.lit(first_month + "-01"))
    last = F.to_date(F.lit(last_month + "-01"))

    def bucket(ts: str) -> Column:
        return F.greatest(F.trunc(F.to_date(ts), "month"), first)

    # Amounts travel as exact integer cents (bigint), so sums and the running window stay in
    # primitive longs rather than arbitrary-precision decimals; they become decimal(38,2) at the end.
    delta_charges = charges.select(
        "customer_id", bucket("rental_date").alias("m"),
        ((F.col("fee") * 100).cast("bigint") + F.col("late_days") * 100).alias("cents"),
    )
    delta_pays = paid.select("customer_id", bucket("payment_date").alias("m"),
                             (-(F.col("amount") * 100)).cast("bigint").alias("cents"))
    per_month = (
        delta_charges.unionByName(delta_pays)
        .where(F.col("m") <= last)
        .groupBy("customer_id", "m")
        .agg(F.sum("cents").alias("cents"))
    )
    per_customer = per_month.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "cents"))).alias("deltas")
    )
    grid = renter.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("m"),
        F.coalesce(F.element_at("deltas", F.col("m")), F.lit(0).cast("bigint")).alias("cents"),
    )
    w = Window.partitionBy("customer_id").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = (F.sum("cents").over(w).cast("decimal(38,0)") / F.lit(100)).cast(MONEY)
    return grid.select("customer_id", F.date_format("m", "yyyy-MM").alias("month"), balance.alias("balance"))


def store_utilisation_by_month(rental: DataFrame, inventory: DataFrame, first_month: str = "2021-01",
                               last_month: str = "2024-12") -> DataFrame:
    """Per store and month end: copies held, copies out on an open current rental at that
    moment, and the share out.

    A rental is out at the end of month M when it started before M ended and was not returned
    before M ended (never returned counts as out).  Each current rental is expanded into the
    month ends it spans with a generator, clipped to the report's months, so the "open at time t"
    range condition needs no join between rentals and months.  Copies are counted once per
    store and month however many of their rentals overlap.
    """
    first = F.to_date(F.lit(first_month + "-01"))
    last = F.to_date(F.lit(last_month + "-01"))
    cur = current_rentals(rental)
    start = F.greatest(F.trunc(F.to_date("rental_date"), "month"), first)
    returned_month = F.trunc(F.to_date("return_date"), "month")
    stop = F.least(F.coalesce(F.add_months(returned_month, -1), last), last)
    months = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")))
    out_items = (
        cur.select("inventory_id", F.explode(months).alias("m"))
        .distinct()
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "m").agg(F.count(F.lit(1)).alias("out"))
    )
    copies = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    grid = copies.select("store_id", "copies", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    zero = F.lit(0).cast("bigint")
    return grid.join(out_items, ["store_id", "m"], "left").select(
        "store_id", F.date_format("m", "yyyy-MM").alias("month"), "copies",
        F.coalesce("out", zero).alias("out"),
        (F.coalesce("out", zero) / F.col("copies")).alias("share_out"),
    )


def _check_thresholds(min_count, min_amount) -> None:
    if min_count is None or min_amount is None or min_count <= 0 or min_amount <= 0:
        raise ValueError("min_count and min_amount must both be greater than 0")


def _window_end(payment_date: Column) -> Column:
    """Payments count up to the last day of their month at 00:00:00."""
    return payment_date <= F.to_timestamp_ntz(F.last_day(F.to_date(payment_date)))


def rewards_report(renter: DataFrame, payment: DataFrame, as_of: dt.date | str, min_count: int,
                   min_amount) -> DataFrame:
    """Full renter rows whose payment count and sum both strictly exceed the thresholds in the
    calendar month three months before ``as_of``'s month (its last day counted up to 00:00:00)."""
    _check_thresholds(min_count, min_amount)
    start = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -3)
    end = F.to_timestamp_ntz(F.last_day(start))
    pd_ = F.col("payment_date")
    qualifying = (
        unique_payments(payment)
        .where((pd_ >= F.to_timestamp_ntz(start)) & (pd_ <= end))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .where((F.col("n") > min_count) & (F.col("total") > F.lit(min_amount).cast(MONEY)))
    )
    return renter.join(qualifying, "customer_id", "left_semi")


def rewards_all_months(renter: DataFrame, payment: DataFrame, min_count: int, min_amount,
                       first_month: str = "2021-01", last_month: str = "2024-12") -> DataFrame:
    """For every month in range, the renters who qualify for the rewards report about it."""
    _check_thresholds(min_count, min_amount)
    month = month_text("payment_date")
    qualifying = (
        unique_payments(payment)
        .where(_window_end(F.col("payment_date")))
        .select("customer_id", month.alias("month"), "amount")
        .where((F.col("month") >= first_month) & (F.col("month") <= last_month))
        .groupBy("month", "customer_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("total"))
        .where((F.col("payments") > min_count) & (F.col("total") > F.lit(min_amount).cast(MONEY)))
    )
    return qualifying.join(renter.select("customer_id"), "customer_id", "left_semi").select(
        "month", "customer_id", "payments", "total"
    )


def renter_activity_summary(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter: current rentals, open ones, first and last rental time, payments and amount."""
    rents = current_rentals(rental).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    pays = unique_payments(payment).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("paid")
    )
    zero = F.lit(0).cast("bigint")
    return renter.select("customer_id").join(rents, "customer_id", "left").join(pays, "customer_id", "left").select(
        "customer_id",
        F.coalesce("rentals", zero).alias("rentals"),
        F.coalesce("open_rentals", zero).alias("open_rentals"),
        "first_rental", "last_rental",
        F.coalesce("payments", zero).alias("payments"),
        F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid"),
    )


def renter_churn(renter: DataFrame, rental: DataFrame, payment: DataFrame, as_of: dt.datetime | str,
                 months: int = 6) -> DataFrame:
    """Renters whose latest rental up to ``as_of`` started more than ``months`` months before it,
    with that rental's time, their rentals and their payments (count and amount) up to ``as_of``.

    Renters who never rented by ``as_of`` are not listed.  Rentals are current versions and
    payments unique rows; both are aggregated per customer before joining the renter table.
    """
    at = _ts(as_of)
    cutoff = at - F.make_ym_interval(F.lit(0), F.lit(int(months)))
    rents = (
        current_rentals(rental).where(F.col("rental_date") <= at)
        .groupBy("customer_id").agg(F.max("rental_date").alias("last_rental"), F.count(F.lit(1)).alias("rentals"))
        .where(F.col("last_rental") < cutoff)
    )
    pays = unique_payments(payment).where(F.col("payment_date") <= at).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("paid")
    )
    return renter.select("customer_id").join(rents, "customer_id").join(pays, "customer_id", "left").select(
        "customer_id", "last_rental", "rentals",
        F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"),
        F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid"),
    )


def payment_reconciliation(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per current rental: its payments, amount paid, whether unpaid, whether any payment
    predates the rental."""
    pays = unique_payments(payment).where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(MONEY).alias("paid"),
        F.min("payment_date").alias("_first_paid"),
    )
    cur = current_rentals(rental).select("rental_id", "customer_id", "rental_date")
    n = F.coalesce("payments", F.lit(0).cast("bigint"))
    return cur.join(pays, "rental_id", "left").select(
        "rental_id", "customer_id",
        n.alias("payments"),
        F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid"),
        (n == 0).alias("unpaid"),
        F.coalesce(F.col("_first_paid") < F.col("rental_date"), F.lit(False)).alias("prepaid"),
    )


def renter_duplicate_emails(renter: DataFrame) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by two or more renters, with their ids.

    Distinct (address, id) pairs are formed first; one grouping then counts and lists them, so
    no distinct-aggregate rewrite multiplies the work.
    """
    norm = trimmed_lower("email")
    pairs = renter.where(F.col("email").isNotNull()).select(norm.alias("email_norm"), "customer_id").distinct()
    return (
        pairs.groupBy("email_norm")
        .agg(F.count(F.lit(1)).alias("renters"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("renters") >= 2)
    )


def approx_distinct_renters_by_month(rental: DataFrame, inventory: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store and month: exact distinct rentals and an estimate of distinct customers.

    ``approx_count_distinct`` keeps one fixed-size HyperLogLog++ sketch per store and month, merged
    from per-task partial sketches, so memory stays flat however many customers a month has.
    The exact rental count is a separate distinct-then-count aggregation; mixing the two in one
    ``agg`` would make Spark regroup by rental and build a sketch per rental.  ``rsd`` is the
    relative standard deviation of the estimate.
    """
    per_item = rental.select("rental_id", "inventory_id", "customer_id", month_text("rental_date").alias("month"))
    joined = per_item.join(inventory.select("inventory_id", "store_id"), "inventory_id")
    renters = joined.groupBy("store_id", "month").agg(F.approx_count_distinct("customer_id", rsd).alias("renters"))
    rentals = (
        joined.select("store_id", "month", "rental_id").distinct()
        .groupBy("store_id", "month").agg(F.count(F.lit(1)).alias("rentals"))
    )
    return rentals.join(renters, ["store_id", "month"]).select("store_id", "month", "rentals", "renters")


def approx_rental_hours_quantiles(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per store and film rating: exact count, approximate median and 90th percentile of hours
    kept, over current returned rentals (return not before rental)."""
    r = rentals_with_terms(rental, inventory, film).where(
        F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    )
    hours = hours_between("rental_date", "return_date")
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return r.groupBy("store_id", "rating").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "store_id", "rating", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
