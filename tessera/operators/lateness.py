"""How likely rentals are to come back late, learned from those that were returned."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import whole_days_between
from tessera.operators.rentals import current_rentals


def lateness_cases(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Current rentals of known films with what was known when they began, and ``late`` once returned.

    A fifth of the returned ones, by id, is held out for measuring the error.
    """
    films = film.select(
        "film_id", "rental_duration", F.col("rental_duration").cast("string").alias("allowed"),
        F.coalesce("rating", F.lit("none")).alias("rating"), F.col("rental_rate").cast("double").alias("rate"),
    )
    rows = current_rentals(rental).join(inventory.select("inventory_id", "film_id").join(films, "film_id"), "inventory_id")
    late = whole_days_between("rental_date", "return_date") > F.col("rental_duration")
    return rows.select(
        "rental_id", "customer_id", (F.col("return_date").isNotNull() & (F.col("rental_id") % 5 == 0)).alias("held_out"),
        late.cast("double").alias("late"), "allowed", "rating", "rate", F.dayofweek("rental_date").cast("string").alias("weekday"),
    )


def fit_lateness(cases: DataFrame) -> PipelineModel | None:
    """A logistic regression over the returned rentals that aren't held out; None if there are none."""
    known = cases.where("late IS NOT NULL AND NOT held_out")
    if known.isEmpty():
        return None
    features = RFormula(formula="late ~ allowed + rating + rate + weekday", handleInvalid="keep")
    return Pipeline(stages=[features, LogisticRegression(maxIter=20, regParam=1e-4)]).fit(known)


def late_risk(cases: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``cases`` with the estimated probability ``late_risk``; null without a model."""
    if model is None:
        return cases.withColumn("late_risk", F.lit(None).cast("double"))
    # The outcome is kept from the model.
    scored = model.transform(cases.withColumnRenamed("late", "outcome"))
    return scored.withColumn("late_risk", vector_to_array("probability")[1]).withColumnRenamed("outcome", "late").select(*cases.columns, "late_risk")


def risk_error(scored: DataFrame) -> DataFrame:
    """(rentals, mean_squared_error) over the held-out rentals."""
    miss = F.col("late_risk") - F.col("late")
    return scored.where("held_out").agg(F.count("*").alias("rentals"), F.avg(miss * miss).alias("mean_squared_error"))
