"""Every job with a plain-SQL statement of its result returns the same rows as DuckDB running that SQL over
the same Parquet tables (the odd tables hold nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from oracle import assert_same_rows, duck
from tessera.plans import feeds, jobs, prices, quality, rentals

MODULES = [prices, rentals, feeds, quality, jobs]


def _cases():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None:
                out.append(pytest.param(fn, sql, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 50


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn, sql", CASES)
def test_job_matches_sql(spark, cons, folder, fn, sql):
    tables_dir, con = cons[folder]
    assert_same_rows(fn(spark, tables_dir), con, sql)


def test_sorted_reports_come_in_report_order(spark, sf001):
    con = duck(sf001)
    assert_same_rows(rentals.sales_by_category(spark, sf001), con, rentals.SALES_BY_CATEGORY_SQL, ordered=True)
    assert_same_rows(rentals.actor_film_counts(spark, sf001), con, rentals.ACTOR_FILM_COUNTS_SQL, ordered=True)
    assert_same_rows(rentals.preview_rows(spark, sf001), con, rentals.PREVIEW_ROWS_SQL, ordered=True)


TIME_SENSITIVE = ["month_close_diff", "customer_balance", "month_end_balances", "rewards_report",
                  "rewards_all_months", "overdue_days", "inventory_turnover", "late_returns_by_month",
                  "store_monthly_revenue", "month_bounds"]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_results_do_not_depend_on_the_session_time_zone(spark, cons, name):
    tables_dir, con = cons["sf0.01"]
    mod = prices if hasattr(prices, name) else rentals
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(getattr(mod, name)(spark, tables_dir), con, getattr(mod, name.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
