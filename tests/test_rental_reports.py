"""Rental-store reports and key checks against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.operators import quality, rentals, sales

T = dt.datetime
NOON = T(2023, 1, 1, 12)


@pytest.fixture(scope="module")
def shop(spark):
    """Two stores in two countries; film 1 is in two categories, film 3 in none."""
    tables = {
        "country": ("country_id int, country string", [(1, "Peru"), (2, "Chad")]),
        "city": ("city_id int, city string, country_id int", [(1, "Lima", 1), (2, "Sarh", 2), (3, "Nowhere", 9)]),
        "address": ("address_id int, address string, postal_code string, phone string, city_id int",
                    [(1, "1 Elm", "0123", "555", 1), (2, "2 Oak", None, "556", 2), (3, "3 Fir", "9", "557", 3)]),
        "customer": ("customer_id int, store_id int, first_name string, last_name string, address_id int, activebool boolean",
                     [(1, 1, "ANN", "LEE", 1, True), (2, 2, "BO", "RAY", 2, False), (3, 1, "CY", "FOX", 3, True),
                      (4, 1, "DI", "ELK", 8, True)]),
        "staff": ("staff_id int, first_name string, last_name string, address_id int, store_id int",
                  [(1, "Mo", "Hall", 2, 1), (2, "Jo", "Shah", 1, 2), (3, "Al", "Gone", 3, 1)]),
        "store": ("store_id int, manager_staff_id int, address_id int", [(1, 1, 1), (2, 2, 2)]),
        "category": ("category_id int, name string", [(1, "Drama"), (2, "Action")]),
        "film_category": ("film_id int, category_id int", [(1, 1), (1, 2), (2, 2)]),
        "film": ("film_id int, title string, rental_rate decimal(4,2), rental_duration int, rating string",
                 [(1, "ZED", Decimal("2.99"), 3, "G"), (2, "ABBA", Decimal("0.99"), 5, "PG"), (3, "LONE", Decimal("4.99"), 3, "R")]),
        "actor": ("actor_id int, first_name string, last_name string", [(1, "A", "ONE"), (2, "B", "TWO"), (3, "C", "SIX")]),
        "film_actor": ("film_id int, actor_id int", [(1, 1), (2, 1), (3, 2)]),
        "inventory": ("inventory_id int, film_id int, store_id int", [(10, 1, 1), (20, 2, 2), (30, 3, 1)]),
    }
    return {name: spark.createDataFrame(data, columns) for name, (columns, data) in tables.items()}


def rented(spark, *data):
    return spark.createDataFrame(
        [(i, out, item, who, back, 1, stamp) for i, out, item, who, back, stamp in data],
        "rental_id int, rental_date timestamp_ntz, inventory_id int, customer_id int, return_date timestamp_ntz, "
        "staff_id int, last_update timestamp_ntz",
    )


def paid(spark, *data):
    return spark.createDataFrame(
        [(i, who, 1, rental, Decimal(amount), at) for i, who, rental, amount, at in data],
        "payment_id int, customer_id int, staff_id int, rental_id int, amount decimal(5,2), payment_date timestamp_ntz",
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_by_category_counts_a_film_in_each_of_its_categories(spark, shop):
    rental = rented(
        spark, (1, NOON, 20, 1, None, NOON), (1, NOON, 10, 1, None, T(2023, 1, 2)),  # corrected: copy 10, not 20
        (2, NOON, 20, 1, None, NOON), (3, NOON, 30, 1, None, NOON),
    )
    payment = paid(
        spark, (1, 1, 1, "5.00", NOON), (1, 1, 1, "5.00", NOON),  # delivered twice
        (2, 1, 2, "1.50", NOON), (3, 1, 3, "9.00", NOON), (4, 1, None, "7.00", NOON), (5, 1, 99, "7.00", NOON),
    )
    found = sales.sales_by_category(payment, rental, shop["inventory"], shop["film_category"], shop["category"])
    assert rows(found) == [("Action", Decimal("6.50")), ("Drama", Decimal("5.00"))]


def test_sales_by_store_follow_the_copy_and_sort_by_country(spark, shop):
    rental = rented(spark, (1, NOON, 10, 1, None, NOON), (2, NOON, 20, 1, None, NOON), (3, NOON, 30, 1, None, NOON))
    payment = paid(spark, (1, 1, 1, "5.00", NOON), (2, 1, 2, "1.50", NOON), (3, 1, 3, "0.25", NOON), (4, 1, None, "7.00", NOON))
    found = sales.sales_by_store(
        payment, rental, *(shop[t] for t in ("inventory", "store", "staff", "address", "city", "country"))
    )
    assert rows(found) == [
        (2, "Sarh,Chad", "Jo Shah", Decimal("1.50")),
        (1, "Lima,Peru", "Mo Hall", Decimal("5.25")),
    ]


def test_customer_balance_includes_the_moment_and_later_returns(spark, shop):
    rental = rented(
        spark,
        (1, NOON, 10, 1, T(2023, 1, 6, 12), NOON),  # five whole days for a film lent for three: two late
        (2, NOON, 20, 1, None, NOON),  # still out: no late fee yet
        (3, T(2023, 1, 1, 12, 0, 1), 10, 1, None, NOON),  # a second after the moment
        (4, NOON, 10, 7, None, NOON),  # nobody known
    )
    payment = paid(
        spark, (1, 1, 1, "1.00", NOON), (1, 1, 1, "1.00", NOON), (2, 1, 1, "3.00", T(2023, 1, 1, 12, 0, 1)),
        (3, 2, None, "4.00", NOON),
    )
    renter = spark.createDataFrame([(1,), (2,), (3,)], "customer_id int")
    found = rentals.customer_balance(renter, rental, shop["inventory"], shop["film"], payment, as_of=NOON)
    zero = Decimal("0.00")
    assert sorted(rows(found)) == [
        (1, Decimal("3.98"), 2, Decimal("1.00"), Decimal("4.98")),
        (2, zero, 0, Decimal("4.00"), Decimal("-4.00")),
        (3, zero, 0, zero, zero),
    ]


def test_check_unique_reports_repeated_single_and_joint_keys(spark):
    film = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,), (None,)], "film_id int")
    cast = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1)], "film_id int, actor_id int")
    found = quality.check_unique([("film", film, ["film_id"]), ("film_actor", cast, ["actor_id", "film_id"])])
    assert sorted(rows(found)) == [("film", "2", 3), ("film", "null", 2), ("film_actor", "2|1", 2)]


def test_check_references_counts_rows_by_missing_parent(spark):
    parent = spark.createDataFrame([(1,), (2,)], "film_id int")
    copies = spark.createDataFrame([(1,), (8,), (8,), (9,), (None,)], "film_id int")
    links = spark.createDataFrame([(2,), (8,)], "film_id int")
    found = quality.check_references([
        quality.Reference("inventory", copies, "film_id", parent, "film_id"),
        quality.Reference("film_actor", links, "film_id", parent, "film_id"),
    ])
    assert sorted(rows(found)) == [
        ("film_actor.film_id", 8, 1), ("inventory.film_id", 8, 2), ("inventory.film_id", 9, 1)
    ]
