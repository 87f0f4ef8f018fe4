"""Demand, debts, erasure, alerts, archives and backtests on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators import accounts, lateness, periods, series
from tessera.plans import jobs, loads, rentals
from tessera.sources import merged
from tessera.sources.tables import read_table
from tessera.streaming import jobs as streams

D, T = dt.date, dt.datetime
RENTAL = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, return_date timestamp_ntz, "
          "staff_id int, last_update timestamp_ntz")
PAYMENT = "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz"


def day(n):
    return None if n is None else T(2024, 1, 1) + dt.timedelta(days=n)


def rental(key, copy, start, end, who=5, update=None):
    return (key, day(start), copy, who, day(end), 1, day(start if update is None else update))


def paid(key, rental_id, amount, at, who=5):
    return (key, who, 1, rental_id, Decimal(amount), day(at))


def test_copy_demand(spark):
    inventory = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 2, 1)], "inventory_id bigint, film_id bigint, store_id int")
    rows = [
        rental(1, 1, 0, 10), rental(2, 1, 5, 12), rental(3, 2, 8, 9), rental(4, 2, 9, 11),  # copy 2 is handed over on day 9
        rental(5, 2, 20, 30), rental(6, 1, 25, None), rental(7, 3, 4, 4), rental(8, 99, 0, 9),
    ]
    got = {(r.film_id, r.store_id): tuple(r)[2:] for r in periods.copy_demand(inventory, spark.createDataFrame(rows, RENTAL)).collect()}
    assert got == {(1, 1): (2, 2, day(8), 2), (1, 2): (1, 0, None, 0), (2, 1): (1, 0, None, 0)}


def test_payments_settle_the_oldest_debts(spark):
    film = spark.createDataFrame([(1, Decimal("4.00"), 3)], "film_id bigint, rental_rate decimal(4,2), rental_duration smallint")
    inventory = spark.createDataFrame([(1, 1, 1)], "inventory_id bigint, film_id bigint, store_id int")
    renter = spark.createDataFrame([(5,), (6,), (7,)], "customer_id bigint")
    rows = [rental(1, 1, 0, 5), rental(2, 1, 35, None), rental(3, 1, 65, 66), rental(4, 1, 95, 96), rental(5, 1, 101, 102), rental(6, 1, 0, 1, who=99)]
    payments = [paid(1, 4, "9.00", 96), paid(1, 4, "9.00", 96), paid(2, None, "-1.50", 90), paid(3, 1, "8.00", 101), paid(4, 1, "3.00", 100, who=6)]
    tables = [renter, spark.createDataFrame(rows, RENTAL), inventory, film, spark.createDataFrame(payments, PAYMENT)]
    got = {r.customer_id: [str(x) for x in tuple(r)[1:]] for r in accounts.balance_ageing(*tables, as_of=day(100)).collect()}
    # On day 100 the debts are 6.00 (100 days old), 4.00 (65), 4.00 (35), 1.50 (10) and 4.00 (5), and 9.00 is paid.
    assert got == {5: ["5.50", "4.00", "1.00", "0.00", "0.00"], 6: ["0.00"] * 4 + ["3.00"], 7: ["0.00"] * 5}


def test_ageing_adds_up_to_the_balance(spark, odd):
    dues = rentals.balance_ageing(spark, odd)
    total = dues.select("customer_id", (F.col("due_0_29") + F.col("due_30_59") + F.col("due_60_89") + F.col("due_90_up") - F.col("credit")).alias("total"))
    balance = rentals.customer_balance(spark, odd)
    joined = total.join(balance, "customer_id")
    assert joined.count() == dues.count() and joined.where("total <> balance").isEmpty()


def test_backtest_holds_after_signals_only(spark):
    prices = [1.0, 1.0, 4.0, 8.0, 2.0, 1.0, 1.0, 3.0, 6.0]
    rows = [(t, D(2020, 1, 1 + 2 * n), p) for t, upto in (("A", 9), ("B", 3)) for n, p in enumerate(prices[:upto])]
    got = series.crossover_backtest(spark.createDataFrame(rows + rows[:3], "Ticker string, Date date, Adj_Close double"), short=1, long=3).collect()
    # Signals on days 3, 4, 8 and 9, so A is held on days 4, 5 and 9: 8/4 * 2/8 * 6/3.
    assert [tuple(r)[:4] for r in got] == [("A", 6, 3, 2)]
    assert got[0].rule_return == pytest.approx(0.0) and got[0].hold_return == pytest.approx(6 / 4 - 1)


def test_archives_match_columns_by_name_and_report_the_rest(spark, scratch):
    files = {"a": "date,ticker,open\n2020-01-01,A,1.5\n", "b": 'Adj Close,"Ticker",Volume,CURRENCY\n2.5,B,7,USD\n,C,,USD\n', "c": "Ticker\nD\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.write(text)
    table, report = loads.load_archive(spark, scratch, jobs.QUOTE_SCHEMA)
    got = sorted((r.Ticker, r.Date, r.Open, r.Adj_Close, r.Volume) for r in table.collect())
    assert got == [("A", D(2020, 1, 1), 1.5, None, None), ("B", None, None, 2.5, 7), ("C", None, None, None, None), ("D", None, None, None, None)]
    noted = {r.file[-5]: (r.missing, r.unknown) for r in report.collect()}
    assert noted["a"] == (["High", "Low", "Close", "Adj_Close", "Volume"], []) and noted["b"][1] == ["CURRENCY"] and len(noted["c"][0]) == 7


def test_erasure_can_stop_and_run_again(spark, scratch, monkeypatch):
    # Made-up renters: 1 and 2 are one person.
    renter = spark.createDataFrame([(1, "a@x.org"), (2, " A@X.org"), (3, None), (4, "b@x.org")], "customer_id bigint, email string")
    rows = [rental(n, 1, n, None, who=who) for n, who in enumerate([1, 2, 2, 3, 4, -1])]
    payments = [paid(n, n, "1.00", n, who=who) for n, who in enumerate([2, 4])]
    for name, table in {"renter": renter, "rental": spark.createDataFrame(rows, RENTAL), "payment": spark.createDataFrame(payments, PAYMENT)}.items():
        merged.replace_rows(spark, f"{scratch}/{name}", table)
    requests = spark.createDataFrame([(2,), (3,), (77,)], "customer_id bigint")
    replace = jobs.replace_rows

    def stops(spark, target, rows):
        if target.endswith("payment"):
            raise KeyboardInterrupt
        return replace(spark, target, rows)

    monkeypatch.setattr(jobs, "replace_rows", stops)
    with pytest.raises(KeyboardInterrupt):
        jobs.erase_renters(spark, scratch, requests)
    monkeypatch.setattr(jobs, "replace_rows", replace)
    assert sorted(tuple(r)[:2] for r in jobs.erase_renters(spark, scratch, requests).collect()) == [(1, False), (2, True), (3, True)]
    assert jobs.erase_renters(spark, scratch, requests).count() == 0
    left = {name: sorted(r.customer_id for r in merged.read_stored(spark, f"{scratch}/{name}").collect()) for name in ("renter", "rental", "payment")}
    assert left == {"renter": [4], "rental": [-1, -1, -1, -1, -1, 4], "payment": [-1, 4]}


def test_a_payment_in_time_that_arrives_late_withdraws_the_alert(spark, scratch):
    def deliver(name, rows, schema, part):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/{part}")
        streams.start_rental_payments(spark, f"{scratch}/rental/*", f"{scratch}/payment/*", f"{scratch}/log", f"{scratch}/state").awaitTermination()
        return {r.rental_id: r.paid_on for r in streams.unpaid_rentals(spark, f"{scratch}/log").collect()}

    spark.createDataFrame([rental(1, 1, 0, None), rental(2, 1, 0, None), rental(3, 1, 50, None), rental(4, 1, 0, None)], RENTAL).write.parquet(f"{scratch}/rental/a")
    assert deliver("payment", [paid(1, None, "1.00", 40), paid(2, 2, "0.00", 1), paid(3, 4, "2.00", 8), paid(4, 9, "2.00", 1)], PAYMENT, "a") == {1: None, 2: None, 4: day(8)}
    assert deliver("payment", [paid(5, 1, "1.00", 7)], PAYMENT, "b") == {2: None, 4: day(8)}
    assert deliver("rental", [rental(9, 1, 0, None), rental(2, 1, 39, None, update=60)], RENTAL, "b") == {4: day(8)}


def test_late_risk_is_close_to_shares_and_null_without_returns(spark, odd):
    cases = lateness.lateness_cases(*(read_table(spark, odd, n) for n in ("rental", "inventory", "film")))
    known = cases.where("late IS NOT NULL")
    shares = known.where("NOT held_out").groupBy("allowed").agg(F.avg("late").alias("late_risk"))
    plain = lateness.risk_error(known.where("held_out").join(shares, "allowed")).first()
    learned = lateness.risk_error(lateness.late_risk(known.where("held_out"), lateness.fit_lateness(cases))).first()
    assert plain.rentals == learned.rentals and learned.mean_squared_error <= 1.05 * plain.mean_squared_error + 0.001
    still_out = cases.where("late IS NULL")
    assert lateness.fit_lateness(still_out) is None and lateness.late_risk(still_out, None).where("late_risk IS NOT NULL").isEmpty()


def test_late_risk_prepares_the_rentals_once(spark, odd, scratch):
    scored = jobs.run_late_return_risk(spark, *(read_table(spark, odd, n) for n in ("rental", "inventory", "film")), f"{scratch}/risk")
    assert scored.inputFiles() and all("/cases/" in path for path in scored.inputFiles())
