"""The physical plans are the ones wanted at scale: no Python in the hot path, filters and column
pruning reaching the scan, partial top-k before shuffles, and approximate aggregates that are
within their stated error of a brute-force answer."""

from __future__ import annotations

import inspect
import math
import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import feeds, prices, quality, rentals
from tessera.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def jobs_of(*mods):
    out = []
    for mod in mods:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if fn.__module__ != mod.__name__ or name.startswith("_") or [p.name for p in params[:2]] != ["spark", "tables_dir"]:
                continue
            if any(p.default is inspect._empty for p in params[2:]) or name.endswith(("_refresh", "_export", "_sink", "_audit")):
                continue
            out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("fn", jobs_of(prices, rentals, feeds, quality))
def test_no_python_evaluation_in_plans(spark, small, fn):
    text = plan_text(fn(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("fn", [rentals.top_renters_per_month, rentals.film_popularity_by_month,
                                prices.best_day_per_year])
def test_top_k_is_cut_before_the_shuffle(spark, small, fn):
    df = fn(spark, small)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_filters_and_pruning_reach_the_scan(spark, small):
    text = plan_text(rentals.rewards_report(spark, small))
    assert "GreaterThanOrEqual(payment_date" in text and "LessThanOrEqual(payment_date" in text
    text = plan_text(prices.rising_days(spark, small))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("High" not in s and "Volume" not in s for s in scan)


def test_pairs_of_films_are_dealt_out_before_they_are_counted(spark, small):
    assert re.search(r"hashpartitioning\(one#\d+L, two#\d+L, \d+\), REPARTITION_BY_COL", plan_text(rentals.films_rented_together(spark, small)))


def test_only_the_fixed_category_table_is_broadcast_by_hint(spark, small):
    df = rentals.sales_by_category(spark, small)
    hinted = df._jdf.queryExecution().analyzed().toString()
    assert hinted.count("ResolvedHint") <= 1


def _exact_rank_ok(values, value, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack * n + 1e-9 for r in ranks)


def test_close_quantiles_within_rank_error(spark, odd):
    approx = {(r["ticker"], r["year"]): r for r in prices.approx_monthly_close_quantiles(spark, odd).collect()}
    quotes = read_table(spark, odd, "daily_quotes").where("Close IS NOT NULL")
    groups = quotes.groupBy("Ticker", F.year("Date").alias("y")).agg(F.collect_list("Close").alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        r = approx[(g["Ticker"], g["y"])]
        assert r["n"] == len(g["v"])
        assert _exact_rank_ok(g["v"], r["median"], 0.5, 0.01) and _exact_rank_ok(g["v"], r["p90"], 0.9, 0.01)


def test_rental_hours_quantiles_within_rank_error(spark, odd):
    approx = {(r["store_id"], r["rating"]): r for r in rentals.approx_rental_hours_quantiles(spark, odd).collect()}
    from tessera.functions.columns import hours_between
    from tessera.operators.rentals import rentals_with_terms
    t = {n: read_table(spark, odd, n) for n in ("rental", "inventory", "film")}
    r = rentals_with_terms(t["rental"], t["inventory"], t["film"]).where("return_date >= rental_date")
    groups = r.groupBy("store_id", "rating").agg(
        F.collect_list(hours_between("rental_date", "return_date")).alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        a = approx[(g["store_id"], g["rating"])]
        assert a["n"] == len(g["v"])
        assert _exact_rank_ok(g["v"], a["p50"], 0.5, 0.01) and _exact_rank_ok(g["v"], a["p90"], 0.9, 0.01)


def test_distinct_renters_within_five_percent(spark, sf001):
    approx = rentals.approx_distinct_renters_by_month(spark, sf001)
    rental, inventory = read_table(spark, sf001, "rental"), read_table(spark, sf001, "inventory")
    exact = rental.join(inventory, "inventory_id").groupBy("store_id", F.date_format("rental_date", "yyyy-MM").alias("month")) \
        .agg(F.countDistinct("customer_id").alias("exact"), F.countDistinct("rental_id").alias("rentals"))
    joined = approx.join(exact, ["store_id", "month"], "full").collect()
    assert joined
    for r in joined:
        assert r["rentals"] is not None and r["exact"] is not None
        assert abs(r["renters"] - r["exact"]) <= 0.05 * r["exact"]


def test_month_end_balance_equals_point_balance(spark, sf001):
    months = rentals.month_end_balances(spark, sf001).where("month = '2023-06'")
    point = rentals.customer_balance(spark, sf001, "2023-06-30 23:59:59.999999")
    diff = months.join(point, "customer_id").where(F.col("month") == "2023-06") \
        .where(months["balance"] != point["balance"])
    assert diff.count() == 0 and months.count() == point.count()


def test_stock_lists_partition_the_inventory(spark, odd):
    inv = read_table(spark, odd, "inventory")
    a, b = rentals.film_in_stock(spark, odd), rentals.film_not_in_stock(spark, odd)
    assert a.count() + b.count() == inv.count()
    assert a.join(b, "inventory_id").count() == 0
