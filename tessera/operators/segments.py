"""Score renters against each other by recency, frequency and money."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import seconds_between
from tessera.operators.rentals import current_rentals, unique_payments

#: Ranges of values that are ranked apart from each other, so that no task sorts them all.
RANGES = 100
NEVER = -(2**63)


def fifths(values: DataFrame, columns: list[str]) -> DataFrame:
    """One row with a map from each of the bigint ``columns`` to its four cut points.

    A value above the k-th cut has at least k fifths of all rows below it, exactly.  Equal values are counted before they
    are ranked, and approximate quantiles only deal the values to ranges of similar size.
    """
    counts = values.unpivot([], columns, "measure", "value").groupBy("measure", "value").agg(F.count("*").alias("n"))
    shares = [i / RANGES for i in range(1, RANGES)]
    bounds = counts.groupBy("measure").agg(F.percentile_approx("value", shares).alias("bounds"))
    part = F.size(F.filter("bounds", lambda bound: bound < F.col("value")))
    dealt = counts.join(F.broadcast(bounds), "measure").select("measure", part.alias("part"), "value", "n")

    parts = Window.partitionBy("measure").orderBy("part")
    totals = dealt.groupBy("measure", "part").agg(F.sum("n").alias("size")).select(
        "measure", "part", (F.sum("size").over(parts) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy("measure")).alias("all"),
    )
    running = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value"))
    ranked = dealt.withColumn("up_to", running).join(F.broadcast(totals), ["measure", "part"])
    reached = lambda k: 5 * (F.col("before") + F.col("up_to")) >= k * F.col("all")
    cuts = ranked.groupBy("measure").agg(F.array(*[F.min(F.when(reached(k), F.col("value"))) for k in range(1, 5)]).alias("cuts"))
    return cuts.agg(F.map_from_entries(F.collect_list(F.struct("measure", "cuts"))).alias("cuts"))


def value_segments(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter, scores from 1 to 5 for the latest rental, the number of rentals and the amount paid.

    A score is 1 plus the whole fifths of all renters with a smaller value, so equal values have equal scores.  Renters
    who never rented come before all others in recency.
    """
    since = seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.max("rental_date")) * 1_000_000
    rents = current_rentals(rental).groupBy("customer_id").agg(since.cast("bigint").alias("recency"), F.count("*").alias("frequency"))
    paid = unique_payments(payment).groupBy("customer_id").agg((F.sum("amount") * 100).cast("bigint").alias("money"))
    values = renter.select("customer_id").join(rents, "customer_id", "left").join(paid, "customer_id", "left")
    values = values.fillna({"recency": NEVER, "frequency": 0, "money": 0})

    measures = ["recency", "frequency", "money"]
    score = lambda name: (1 + F.size(F.filter(F.col("cuts")[name], lambda cut: cut < F.col(name)))).alias(name)
    return values.crossJoin(F.broadcast(fifths(values, measures))).select("customer_id", *map(score, measures))
