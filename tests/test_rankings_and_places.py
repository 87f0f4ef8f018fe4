"""Nearest places, films rented by the same people and renter scores on small rows, worked out by hand or by comparing all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from tessera.operators import affinity, places, segments

POINTS = "key string, latitude double, longitude double"
RENTAL = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, return_date timestamp_ntz, "
          "staff_id int, last_update timestamp_ntz")
PAYMENT = "payment_id bigint, customer_id bigint, amount decimal(5,2)"


def metres(a, b):
    (lat, lon), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * places.EARTH_RADIUS * math.asin(math.sqrt(min(1.0, h)))


def nearest(spark, rows):
    found = places.nearest_others(spark.createDataFrame(rows, POINTS), ["key"]).collect()
    assert len(found) == len(rows)
    return {r.key: (r.other and r.other.key, r.distance_m) for r in found}


def test_nearest_places_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    rows = [(f"wide{i}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(150)]
    rows += [(f"town{i}", 36 + draw.uniform(0, 1e-3), -79 + draw.uniform(0, 1e-3)) for i in range(150)]
    rows += [(f"pole{i}", 90 - draw.uniform(0, 1e-2), draw.uniform(-180, 180)) for i in range(40)]
    rows += [(f"line{i}", draw.uniform(0, 1), draw.choice([-1, 1]) * (180 - draw.uniform(0, 1e-2))) for i in range(40)]
    got = nearest(spark, rows)
    for key, *at in rows:
        distance, other = min((metres(at, spot), name) for name, *spot in rows if name != key)
        assert got[key][1] == pytest.approx(distance, rel=1e-6) and got[key][0] == other


def test_searches_reach_another_place_but_not_much_further(spark):
    draw = random.Random(7)
    spots = [tuple(draw.gauss(0, 1) for _ in "xyz") for _ in range(60)]
    spots += [(1 + draw.uniform(0, 1e-4), draw.uniform(0, 1e-4), draw.uniform(0, 1e-4)) for _ in range(60)]
    spots = [tuple(v / math.hypot(*at) for v in at) for at in spots]
    df = spark.createDataFrame([(float(n), 0.0, *at) for n, at in enumerate(spots)], "latitude double, longitude double, x double, y double, z double")
    got = {int(r.latitude): r.reach for r in places._reaches(df).collect()}
    assert len(got) == places._reaches(df).count() == len(spots)
    for n, at in enumerate(spots):
        apart = sorted(math.dist(at, other) for m, other in enumerate(spots) if m != n)
        assert any(got[n] == pytest.approx(d, rel=1e-6) for d in apart)
    assert max(got[n] for n in range(60, 120)) < 2e-4


def test_places_at_one_spot_are_at_distance_zero(spark):
    got = nearest(spark, [("a", 10.0, 180.0), ("b", 10.0, -180.0), ("c", 10.0, 180.0), ("d", 90.0, 5.0), ("e", 90.0, 7.0), ("f", -90.0, 0.0)])
    assert {k: v for k, v in got.items() if k != "f"} == {"a": ("c", 0.0), "b": ("a", 0.0), "c": ("a", 0.0), "d": ("e", 0.0), "e": ("d", 0.0)}
    assert got["f"] == ("a", pytest.approx(metres((-90, 0), (10, 180))))


def test_a_single_place_has_no_other(spark):
    assert nearest(spark, [("a", 1.0, 2.0)]) == {"a": (None, None)}
    assert nearest(spark, []) == {}


def rental(key, copy, customer, day=0, version=0):
    at = dt.datetime(2024, 1, 1)
    return (key, at + dt.timedelta(days=day), copy, customer, None, 1, at + dt.timedelta(days=version))


def test_films_of_the_same_people(spark):
    inventory = spark.createDataFrame([(n, n // 10) for n in (10, 11, 20, 30, 40)], "inventory_id bigint, film_id bigint")
    rows = [
        rental(1, 10, 5), rental(2, 11, 5), rental(3, 20, 5), rental(4, 30, 5),  # films 1, 2, 3; film 1 twice
        rental(5, 10, 6), rental(6, 20, 6), rental(7, 40, 1), rental(8, 10, 1),  # films 1, 2; and the house account
        rental(9, 30, 6, version=0), rental(9, 99, 6, version=1),  # corrected to a copy that is unknown
    ]
    df = spark.createDataFrame(rows + rows[:3], RENTAL)
    got = sorted(map(tuple, affinity.films_rented_together(df, inventory).collect()))
    assert got == [(1, 1, 2, 2, 1.0), (1, 2, 3, 1, 0.5), (2, 1, 1, 2, 1.0), (2, 2, 3, 1, 0.5), (3, 1, 1, 1, 0.5), (3, 2, 2, 1, 0.5)]
    assert affinity.films_rented_together(df, inventory, top=1).count() == 3


def test_scores_count_the_renters_below(spark):
    renters = spark.createDataFrame([(n,) for n in range(1, 8)], "customer_id bigint")
    rentals = spark.createDataFrame([rental(1, 1, 1, 3), rental(2, 1, 1, 1), rental(3, 1, 2, 3), rental(4, 1, 3, 9), rental(5, 1, 99, 9)], RENTAL)
    paid = spark.createDataFrame([(i, i, a) for i, a in enumerate(map(Decimal, ["-1", "2", "2", "3.01", "3", "0"]), 1)], PAYMENT)
    got = {r[0]: tuple(r[1:]) for r in segments.value_segments(renters, rentals, paid.union(paid)).collect()}
    # Four never rented: 4 below gives 1 + 20 // 7 = 3, and 6 below gives 1 + 30 // 7 = 5.
    assert got == {1: (3, 5, 1), 2: (3, 3, 3), 3: (5, 3, 3), 4: (1, 1, 5), 5: (1, 1, 4), 6: (1, 1, 1), 7: (1, 1, 1)}


def test_scores_equal_a_plain_count_over_many_values(spark):
    draw = random.Random(8)
    values = [draw.choice([0, draw.randrange(-50, 50), draw.randrange(10**12)]) for _ in range(3000)]
    df = spark.createDataFrame([(v, -v) for v in values], "up bigint, down bigint")
    cuts = segments.fifths(df, ["up", "down"]).first()["cuts"]
    for name, own in (("up", sorted(values)), ("down", sorted(-v for v in values))):
        assert cuts[name] == [own[math.ceil(k * len(own) / 5) - 1] for k in range(1, 5)]


def test_no_renters_have_no_scores(spark):
    empty = [spark.createDataFrame([], schema) for schema in ("customer_id bigint", RENTAL, PAYMENT)]
    assert segments.value_segments(*empty).collect() == []
