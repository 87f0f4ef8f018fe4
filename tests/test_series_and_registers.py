"""Daily series, risk figures, overlapping rentals, typed deliveries and the establishment register on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.operators import periods, series

D, T = dt.date, dt.datetime
QUOTES = "Ticker string, Date date, Close double, Adj_Close double"
RENTAL = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, return_date timestamp_ntz, "
          "staff_id int, last_update timestamp_ntz")


def test_series_carries_the_last_close_over_gaps(spark):
    days = [D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 3), D(2021, 6, 1), D(2021, 6, 2)]
    rows = [("A", days[0], None, 1.0), ("A", days[1], 5.0, 1.0), ("A", days[1], 5.0, 1.0), ("A", days[3], None, 1.0), ("A", days[4], 7.0, 1.0),
            ("B", days[2], 9.0, 1.0), ("B", days[3], 8.0, 1.0)]
    got = sorted(map(tuple, series.daily_series(spark.createDataFrame(rows, QUOTES)).collect()))
    assert got == [
        ("A", days[0], None, None), ("A", days[1], 5.0, days[1]), ("A", days[2], 5.0, days[1]), ("A", days[3], 5.0, days[1]),
        ("A", days[4], 7.0, days[4]), ("B", days[2], 9.0, days[2]), ("B", days[3], 8.0, days[3]),
    ]


def test_risk_figures(spark):
    prices = {"A": [100.0, 110.0, 99.0, 99.0], "B": [50.0, 50.0, 60.0, 0.0], "C": [0.0, 4.0]}
    days = [D(2020, 12, 30), D(2020, 12, 31), D(2021, 1, 4), D(2021, 1, 5)]
    rows = [(t, day, 0.0, p) for t, listed in prices.items() for day, p in zip(days, listed)]
    got = {(r.ticker, r.year): r for r in series.risk_report(spark.createDataFrame(rows + rows[:2], QUOTES)).collect()}
    assert len(got) == 5
    # A gains -10% and 0% in 2021 and B 20% and -100%, so the market gains 5% and -50%.
    a, b = got["A", 2021], got["B", 2021]
    assert a.volatility == pytest.approx(0.1 / 2**0.5) and a.max_drawdown == 0.0
    assert a.beta == pytest.approx(-0.1 / 0.55) and b.beta == pytest.approx(1.2 / 0.55)
    assert b.max_drawdown == -1.0 and b.days == 2
    # One return a ticker in 2020, and none where the price before was 0.
    assert all(got[t, 2020].volatility is None and got[t, 2020].beta is None for t in "ABC")
    assert got["C", 2020].max_drawdown == 0.0


def rental(key, copy, start, end):
    day = lambda n: None if n is None else T(2024, 1, 1) + dt.timedelta(days=n)
    return (key, day(start), copy, 5, day(end), 1, day(start))


def test_overlaps_are_found_once_and_touching_periods_are_none(spark):
    rows = [rental(1, 7, 0, 10), rental(2, 7, 10, 12), rental(3, 7, 5, None), rental(4, 7, 5, 6), rental(5, 7, 5, 5), rental(6, 7, 9, 2),
            rental(7, 8, 5, 6), rental(8, 9, 0, 70), rental(9, 9, 65, 66)]
    got = {(r.first_rental_id, r.second_rental_id): (r.overlap_start, r.overlap_end)
           for r in periods.overlapping_rentals(spark.createDataFrame(rows + rows[:1], RENTAL)).collect()}
    at = lambda n: T(2024, 1, 1) + dt.timedelta(days=n)
    assert got == {(1, 3): (at(5), at(10)), (1, 4): (at(5), at(6)), (3, 4): (at(5), at(6)), (3, 2): (at(10), at(12)), (8, 9): (at(65), at(66))}


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    rows = [rental(i, draw.randrange(3), start := draw.randrange(200), draw.choice([None, start + draw.randrange(0, 40)])) for i in range(150)]
    want = set()
    for a in rows:
        for b in rows:
            ends = [r[4] or T.max for r in (a, b)]
            if a[2] == b[2] and (a[1], a[0]) < (b[1], b[0]) and b[1] < ends[0] and ends[0] > a[1] and ends[1] > b[1]:
                want.add((a[0], b[0]))
    found = periods.overlapping_rentals(spark.createDataFrame(rows, RENTAL)).collect()
    assert len(found) == len(want) and {(r.first_rental_id, r.second_rental_id) for r in found} == want


def test_a_copy_with_very_many_short_rentals_is_not_compared_pair_by_pair(spark):
    start = "timestamp_ntz'2020-01-01' + make_dt_interval(0, cast(id AS int))"
    rows = spark.range(200_000).selectExpr(
        "id AS rental_id", f"{start} AS rental_date", "7L AS inventory_id", "5L AS customer_id",
        f"{start} + make_dt_interval(0, if(id = 500, 2, 1)) AS return_date", "1 AS staff_id", f"{start} AS last_update",
    )
    assert [(r.first_rental_id, r.second_rental_id) for r in periods.overlapping_rentals(rows).collect()] == [(500, 501)]
