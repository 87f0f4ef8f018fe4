"""Small hand-built inputs with the awkward rows: ties, nulls, edges and repeats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import feeds, prices, quality, rentals, sales, tables

D = dt.date
T = dt.datetime


def rows(df, *cols):
    return [tuple(r) for r in df.select(*(cols or df.columns)).collect()]


# --- names ---------------------------------------------------------------------------------------

def test_camel_case_names():
    assert C.camel_case_names(["Adj Close", "authorId", "col_1", "_id"]) == ["adjClose", "authorid", "col_1", "Id"]
    assert C.camel_case_name("Adj_Close") == "adjClose"


def test_camel_case_collision_is_an_error():
    with pytest.raises(ValueError):
        C.camel_case_names(["Adj Close", "adj_close"])


# --- prices --------------------------------------------------------------------------------------

QUOTE_COLS = "Ticker string, Date date, Open double, High double, Low double, Close double, Adj_Close double, Volume bigint"


def quotes(spark, data):
    return spark.createDataFrame(data, QUOTE_COLS)


def test_month_close_diff_decade_reset_and_zero_edges(spark):
    # monthly means 10, 12, 15, 11 in 1998-12, 1999-01, 1999-12, 2000-01
    data = [("AAAAA", D(1998, 12, 1), 1.0, 20.0, 1.0, 10.0, 10.0, 1),
            ("AAAAA", D(1999, 1, 4), 1.0, 20.0, 1.0, 12.0, 12.0, 1),
            ("AAAAA", D(1999, 12, 1), 1.0, 20.0, 1.0, 15.0, 15.0, 1),
            ("AAAAA", D(2000, 1, 3), 1.0, 20.0, 1.0, 11.0, 11.0, 1)]
    out = prices.month_close_diff(quotes(spark, data)).orderBy("month")
    assert rows(out, "prev_avg_diff") == [(10.0,), (2.0,), (3.0,), (11.0,)]
    assert rows(out, "post_avg_diff") == [(-2.0,), (-3.0,), (15.0,), (11.0,)]


def test_month_close_diff_no_reset_null_edges_and_null_values(spark):
    data = [("B", D(1999, 12, 1), 1.0, 2.0, 1.0, 15.0, 1.0, 1),
            ("B", D(2000, 1, 3), 1.0, 2.0, 1.0, 11.0, 1.0, 1),
            ("B", D(2000, 3, 1), None, 2.0, 1.0, None, 1.0, 1)]
    out = prices.month_close_diff(quotes(spark, data), reset=None, missing_neighbour=None).orderBy("month")
    assert rows(out, "month", "prev_avg_diff", "post_avg_diff") == [
        ("1999-12", None, 4.0), ("2000-01", -4.0, None), ("2000-03", None, None)]


def test_best_day_ties_go_to_earliest_date_and_nulls_never_win(spark):
    data = [("A", D(2022, 1, 12), 1.0, 2.0, 1.0, 2.0, 2.0, 1),
            ("A", D(2023, 3, 1), 1.0, 2.0, 1.0, 2.0, 2.0, 1),
            ("A", D(2023, 1, 12), 1.0, 3.0, 1.0, 3.0, 3.0, 1),
            ("A", D(2023, 1, 2), 1.0, 3.0, 1.0, 3.0, 3.0, 1),
            ("A", D(2024, 1, 2), 1.0, 3.0, 1.0, None, 3.0, 1)]
    out = prices.best_day_per_year(quotes(spark, data))
    assert out.columns == ["Ticker", "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume"]
    assert sorted(rows(out, "Date")) == [(D(2022, 1, 12),), (D(2023, 1, 2),)]


def test_monthly_rank_ties_gaps_and_nulls_first(spark):
    data = [("A", D(2020, 1, d), 1.0, 9.0, 1.0, c, 1.0, 1) for d, c in [(1, 5.0), (2, 5.0), (3, 7.0), (6, None)]]
    out = prices.monthly_rank(quotes(spark, data))
    assert sorted(rows(out, "close", "rank"), key=lambda r: r[1]) == [(None, 1), (5.0, 2), (5.0, 2), (7.0, 4)]


def test_monthly_rank_with_a_hot_group_of_copies(spark):
    hot = [("A", D(2020, 1, 2), 1.0, 9.0, 1.0, 6.0, 1.0, 1)] * 500
    data = hot + [("A", D(2020, 1, 1), 1.0, 9.0, 1.0, 5.0, 1.0, 1), ("A", D(2020, 1, 3), 1.0, 9.0, 1.0, 7.0, 1.0, 1)]
    out = prices.monthly_rank(quotes(spark, data))
    got = out.groupBy("close", "rank").count().orderBy("close").collect()
    assert [tuple(r) for r in got] == [(5.0, 1, 1), (6.0, 2, 500), (7.0, 502, 1)]


def test_price_gaps(spark):
    data = [("A", D(2020, 1, 1), 10.0, 11.0, 9.0, 10.0, 10.0, 1),
            ("A", D(2020, 1, 2), 12.0, 13.0, 11.0, 12.5, 12.5, 1),   # +20% gap
            ("A", D(2020, 1, 2), 12.0, 13.0, 11.0, 12.5, 12.5, 1),   # repeated row
            ("A", D(2020, 1, 6), 12.0, 13.0, 11.0, 12.0, 12.0, 1),   # -4%: no gap
            ("A", D(2020, 1, 7), None, 13.0, 11.0, 12.0, 12.0, 1),   # null open
            ("B", D(2020, 1, 2), 5.0, 6.0, 4.0, 5.0, 5.0, 1)]        # first day of B
    got = [(r["ticker"], r["date"], r["prev_close"], round(r["gap"], 6)) for r in prices.price_gaps(quotes(spark, data)).collect()]
    assert got == [("A", D(2020, 1, 2), 10.0, 0.2)]


def test_volume_profile_takes_the_nearest_rank(spark):
    # ten Mondays with volumes 1 to 10, one of them repeated, one Monday and one Tuesday without a volume
    data = [("A", D(2020, 1, 6) + dt.timedelta(weeks=i), 1.0, 2.0, 1.0, 1.0, 1.0, 10 - i) for i in range(10)]
    data += [data[0], ("A", D(2020, 6, 1), 1.0, 2.0, 1.0, 1.0, 1.0, None), ("A", D(2020, 6, 2), 1.0, 2.0, 1.0, 1.0, 1.0, None)]
    assert sorted(rows(prices.volume_profile(quotes(spark, data)))) == [("A", 1, 10, 5.5, 9), ("A", 2, 0, None, None)]


def test_monthly_deviation(spark):
    data = [("A", D(2020, 1, 1), 1.0, 9.0, 1.0, 2.0, 1.0, 1), ("A", D(2020, 1, 2), 1.0, 9.0, 1.0, 4.0, 1.0, 1)]
    out = prices.monthly_deviation(quotes(spark, data)).orderBy("date")
    assert rows(out, "deviation", "diff_max") == [(-1.0, -2.0), (1.0, 0.0)]


def test_rising_and_falling_days_skip_nulls(spark):
    data = [("A", D(2020, 1, 1), 1.0, 2.0, 1.0, 1.2, 1.0, 1), ("A", D(2020, 1, 2), 1.0, 2.0, 1.0, 0.5, 1.0, 1),
            ("A", D(2020, 1, 3), None, 2.0, 1.0, 0.5, 1.0, 1), ("A", D(2020, 1, 6), 1.0, 2.0, 1.0, 1.1, 1.0, 1)]
    df = quotes(spark, data)
    assert rows(prices.rising_days(df), "date") == [(D(2020, 1, 1),)]
    assert rows(prices.falling_days(df), "date", "diff") == [(D(2020, 1, 2), -0.5)]


def test_quote_audit_reasons(spark):
    data = [("A", D(2020, 1, 1), None, 2.0, 1.0, 1.5, 1.5, 1), ("A", D(2020, 1, 2), 1.0, 0.5, 1.2, 1.5, 1.5, 1),
            ("A", D(2020, 1, 2), 1.0, 0.5, 1.2, 1.5, 1.5, 1), ("A", D(2020, 1, 3), 1.0, 2.0, 0.5, 1.5, 1.5, 1)]
    out = {r["date"]: (r["copies"], r["reasons"], r["status"]) for r in prices.quote_audit(quotes(spark, data)).collect()}
    assert out[D(2020, 1, 1)] == (1, ["null_open"], "quarantined")
    assert out[D(2020, 1, 2)] == (2, ["high_below", "low_above"], "quarantined")
    assert out[D(2020, 1, 3)] == (1, [], "clean")


# --- column functions ----------------------------------------------------------------------------

def test_split_by_row_delimiter_is_literal(spark):
    df = spark.createDataFrame([("a.b.", "."), ("a1bdc", "d"), ("x", None), ("a|b", ""), (None, ","),
                                ("p\\Eq\\Er", "\\E"), ("a$^b$^", "$^")], "v string, s string")
    got = rows(df.select(C.split_by_row_delimiter("v", "s").alias("p")))
    assert got == [(["a", "b", ""],), (["a1b", "c"],), (None,), (["a|b"],), (None,), (["p", "q", "r"],),
                   (["a", "b", ""],)]


def test_split_pieces_join_back(spark):
    df = spark.createDataFrame([("x*y**", "*"), ("[a][b]", "]["), ("no sep", "+")], "v string, s string")
    pieces = df.select("v", "s", C.split_by_row_delimiter("v", "s").alias("p"))
    out = pieces.select("v", F.expr("array_join(p, s)").alias("back"))
    assert all(r["v"] == r["back"] for r in out.collect())


def test_split_piece_and_element(spark):
    df = spark.createDataFrame([("1 - a - b", [1.0]), ("a", None)], "t string, g array<double>")
    got = rows(df.select(C.split_piece("t", " - ", 1), C.element_at_or_null("g", 1), C.element_at_or_null("g", 0)))
    assert got == [("a", None, 1.0), (None, None, None)]


def test_composite_key_null_when_any_part_null(spark):
    df = spark.createDataFrame([("NC", "1"), (None, "2")], "s string, i string")
    assert rows(df.select(C.composite_key("s", F.lit("Wake"), "i"))) == [("NC_Wake_1",), (None,)]


def test_normalize_mdy_date(spark):
    df = spark.createDataFrame([("7/4/97",), ("7/4/16",), ("7/4/1997",), ("2/30/16",), (None,), ("12/31/49 x",)], "t string")
    got = rows(df.select(C.normalize_mdy_date("t", 1950)))
    assert got == [(D(1997, 7, 4),), (D(2016, 7, 4),), (D(1997, 7, 4),), (D(2016, 3, 1),), (None,), (D(2049, 12, 31),)]


def test_normalize_mdy_date_rejects_junk(spark):
    df = spark.createDataFrame([("not a date",)], "t string")
    with pytest.raises(Exception):
        df.select(C.normalize_mdy_date("t")).collect()
    assert rows(df.select(C.normalize_mdy_date("t", on_error="null"))) == [(None,)]


def test_capitalize_first(spark):
    df = spark.createDataFrame([("MARY ANN",), (" bob",), (None,), ("élan",)], "t string")
    assert rows(df.select(C.capitalize_first("t"))) == [("Mary ann",), (" bob",), (None,), ("Élan",)]


def test_overdue_days_boundaries(spark):
    start = T(2024, 1, 1)
    df = spark.createDataFrame([(start, start + dt.timedelta(hours=95)), (start, start + dt.timedelta(hours=96)),
                                (start, None), (start, start - dt.timedelta(hours=200))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert rows(df.select(C.overdue_days("a", "b", F.lit(3)))) == [(0,), (1,), (0,), (0,)]


def test_month_bounds(spark):
    df = spark.createDataFrame([(T(2024, 2, 10, 5),), (T(2024, 1, 15),)], "t timestamp_ntz")
    got = rows(df.select(C.month_end("t"), C.month_start_back("t", 3)))
    assert got == [(D(2024, 2, 29), D(2023, 11, 1)), (D(2024, 1, 31), D(2023, 10, 1))]


def test_group_concat(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (1, "b"), (2, None)], "k int, v string")
    out = df.groupBy("k").agg(C.group_concat("v").alias("all"), C.group_concat("v", distinct=True).alias("d"))
    assert sorted(rows(out)) == [(1, "a, b, b", "a, b"), (2, None, None)]


# --- rentals -------------------------------------------------------------------------------------

RENTAL = "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, " \
         "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz"
INVENTORY = "inventory_id bigint, film_id bigint, store_id int, last_update timestamp_ntz"


def test_current_versions_and_stock(spark):
    t0 = T(2024, 1, 1)
    rental = spark.createDataFrame([
        (1, t0, 10, 7, None, 1, t0),                               # open, later returned
        (1, t0, 10, 7, t0 + dt.timedelta(days=1), 1, t0 + dt.timedelta(days=9)),
        (2, t0, 11, 8, None, 1, t0), (2, t0, 11, 8, None, 1, t0),  # open, repeated
        (3, t0 + dt.timedelta(days=2), 11, 9, None, 1, t0),        # second open rental of item 11
        (4, t0, 99, 9, None, 1, t0),                               # unknown item
    ], RENTAL)
    inventory = spark.createDataFrame([(10, 100, 1, t0), (11, 100, 1, t0), (12, 101, 2, t0)], INVENTORY)
    assert rentals.current_rentals(rental).count() == 4
    assert sorted(rows(rentals.inventory_in_stock(inventory, rental), "inventory_id", "in_stock")) == [
        (10, True), (11, False), (12, True)]
    assert sorted(rows(rentals.film_in_stock(inventory, rental), "inventory_id")) == [(10,), (12,)]
    assert rows(rentals.film_not_in_stock(inventory, rental), "inventory_id") == [(11,)]
    assert sorted(rows(rentals.inventory_holder(inventory, rental))) == [(10, None), (11, 9), (12, None)]
    assert sorted(rows(rentals.film_stock_summary(inventory, rental))) == [(100, 1, 2, 1, 1), (101, 2, 1, 0, 1)]


def test_late_fees_collected_never_exceed_what_was_owed_or_paid(spark):
    t0, day = T(2024, 1, 1), dt.timedelta(days=1)
    rental = spark.createDataFrame([
        (1, t0, 10, 7, t0 + 5 * day, 1, t0),   # two days late, 5.00 paid at a rate of 2.00
        (2, t0, 10, 7, t0 + 6 * day, 1, t0),   # three days late, only 1.00 paid
        (3, t0, 10, 7, t0 + 2 * day, 1, t0),   # in time, paid twice the rate
        (4, t0, 10, 7, None, 1, t0),           # still out, unpaid
        (5, t0, 99, 7, None, 1, t0),           # unknown copy
    ], RENTAL)
    inventory = spark.createDataFrame([(10, 100, 1, t0)], INVENTORY)
    film = spark.createDataFrame([(100, 3, Decimal("2.00"), "G")],
                                 "film_id bigint, rental_duration smallint, rental_rate decimal(4,2), rating string")
    pay = [(1, 1, "2.00"), (2, 1, "3.00"), (2, 1, "3.00"), (3, 2, "1.00"), (4, 3, "4.00"), (5, None, "9.00"), (6, 77, "9.00")]
    payment = spark.createDataFrame([(i, r, Decimal(a)) for i, r, a in pay], "payment_id bigint, rental_id bigint, amount decimal(5,2)")
    out = rentals.late_fee_collection(rental, inventory, film, payment)
    assert rows(out) == [("2024-01", 4, 2, Decimal("5.00"), Decimal("5.00"), Decimal("2.00"))]


def test_rewards_thresholds_are_strict(spark):
    renter = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "customer_id bigint, first_name string")
    pay = spark.createDataFrame([
        (1, 1, Decimal("3.00"), T(2024, 1, 5)), (2, 1, Decimal("3.00"), T(2024, 1, 31)),
        (3, 2, Decimal("2.50"), T(2024, 1, 5)), (4, 2, Decimal("2.50"), T(2024, 1, 6)),   # sum equals 5.00
        (5, 3, Decimal("9.00"), T(2024, 1, 5)), (6, 3, Decimal("9.00"), T(2024, 1, 31, 8)),  # too late that day
        (5, 3, Decimal("9.00"), T(2024, 1, 5)),                                            # repeated delivery
    ], "payment_id bigint, customer_id bigint, amount decimal(5,2), payment_date timestamp_ntz")
    out = rentals.rewards_report(renter, pay, "2024-04-15", 1, 5.00)
    assert rows(out, "customer_id") == [(1,)]
    with pytest.raises(ValueError):
        rentals.rewards_report(renter, pay, "2024-04-15", 0, 5.00)
    with pytest.raises(ValueError):
        rentals.rewards_report(renter, pay, "2024-04-15", 1, -1)


def test_top_renters_rank_ties_by_id(spark):
    pay = spark.createDataFrame([(i, c, Decimal(a), T(2024, 1, 2)) for i, c, a in
                                 [(1, 5, "4.00"), (2, 3, "4.00"), (3, 9, "1.00"), (4, 1, "2.00")]],
                                "payment_id bigint, customer_id bigint, amount decimal(5,2), payment_date timestamp_ntz")
    out = sales.top_renters_per_month(pay, top=2)
    assert sorted(rows(out, "rank", "customer_id")) == [(1, 3), (2, 5)]


# --- catalogue -----------------------------------------------------------------------------------


# --- feeds ---------------------------------------------------------------------------------------


def test_union_rejects_different_schemas(spark):
    a = spark.createDataFrame([("x",)], "datasetId string")
    b = spark.createDataFrame([(1,)], "datasetId int")
    with pytest.raises(ValueError):
        feeds.union_feeds(a, b)


# --- quality and tables --------------------------------------------------------------------------

def test_rules_pass_on_null(spark):
    df = spark.createDataFrame([(1, None, 3), (2, "x", -1), (3, "PG", None)], "id int, rating string, d int")
    rules = [quality.Rule("enum", F.col("rating").isin("G", "PG")), quality.Rule("pos", F.col("d") > 0)]
    assert sorted(rows(quality.check_rows(df, rules, ["id"]))) == [(2, "enum"), (2, "pos")]


def test_fill_defaults_gives_unique_ids_above_the_start(spark):
    new = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "src_key")
    out = quality.fill_defaults(new, {"active": F.lit(1)}, "customer_id", 5000, ["src_key", "customer_id", "active"])
    ids = [r["customer_id"] for r in out.collect()]
    assert len(set(ids)) == 1000 and min(ids) > 5000


def test_stamp_updates_touch_matched_rows_only(spark):
    df = spark.createDataFrame([(1, Decimal("1.00"), T(2020, 1, 1)), (2, Decimal("2.00"), T(2020, 1, 1))],
                               "film_id bigint, rental_rate decimal(4,2), last_update timestamp_ntz")
    upd = spark.createDataFrame([(1, Decimal("1.00")), (9, Decimal("5.00"))], "film_id bigint, rental_rate decimal(4,2)")
    out = sorted(rows(quality.stamp_updates(df, upd, ["film_id"], T(2025, 1, 1))))
    assert out == [(1, Decimal("1.00"), T(2025, 1, 1)), (2, Decimal("2.00"), T(2020, 1, 1))]


def test_search_terms_ignore_case_and_stop_words(spark):
    df = spark.createDataFrame([(1, "The Cat and the HAT", "a cat's 2nd life"), (2, None, None)],
                               "id int, title string, description string")
    got = dict(rows(df.select("id", quality.search_terms(["title", "description"]))))
    assert got == {1: ["2nd", "cat", "hat", "life", "s"], 2: []}
    upper = df.select("id", F.upper("title").alias("title"), F.upper("description").alias("description"))
    assert dict(rows(upper.select("id", quality.search_terms(["title", "description"])))) == got


def test_replicate_and_midpoints(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (2, None, 2.0)], "id int, `Lower Confidence Limit` double, "
                                                               "`Upper Confidence Limit` double")
    keep = tables.interval_midpoints(df, 3, "KEEP")
    assert keep.count() == 6 and set(keep.columns) >= {"lcl", "ucl", "avg", "lcl2", "ucl2", "copy"}
    assert sorted({(r["id"], r["avg"]) for r in keep.collect()}, key=str) == [(1, 2.0), (2, None)]
    assert "avg" not in tables.interval_midpoints(df, 1, "Full").columns
    assert "avg" not in tables.interval_midpoints(df, 1, "noop").columns
    with pytest.raises(ValueError):
        tables.replicate_rows(df, 0)


def test_hit_ratio_null_when_empty(spark):
    df = spark.createDataFrame([(0.1, 0.1), (0.9, 0.9)], "x double, y double")
    r = tables.hit_ratio(df, F.col("x") * F.col("x") + F.col("y") * F.col("y") <= 1, scale=4).first()
    assert (r["hits"], r["total"], r["ratio"]) == (1, 2, 2.0)
    r = tables.hit_ratio(df.where("x > 5"), F.col("x") > 0, scale=4).first()
    assert (r["hits"], r["total"], r["ratio"]) == (0, 0, None)


def test_store_utilisation_counts_copies_out_at_month_end(spark):
    t = T
    rental = spark.createDataFrame([
        (1, t(2024, 1, 10), 10, 5, t(2024, 1, 20), 1, t(2024, 1, 20)),   # back within January
        (2, t(2024, 1, 31, 23), 11, 5, t(2024, 2, 1, 1), 1, t(2024, 2, 1)),  # out at end of January only
        (3, t(2024, 2, 15), 12, 6, None, 1, t(2024, 2, 15)),              # still out
        (4, t(2024, 1, 5), 12, 6, t(2024, 1, 1), 1, t(2024, 1, 5)),       # returned before renting
        (5, t(2024, 1, 5), 11, 7, None, 1, t(2024, 1, 5)),                # open, then returned in March
        (5, t(2024, 1, 5), 11, 7, t(2024, 3, 2), 1, t(2024, 3, 2)),
    ], RENTAL)
    inventory = spark.createDataFrame([(10, 1, 1, t(2020, 1, 1)), (11, 1, 1, t(2020, 1, 1)),
                                       (12, 2, 1, t(2020, 1, 1)), (13, 2, 2, t(2020, 1, 1))], INVENTORY)
    out = rentals.store_utilisation_by_month(rental, inventory, "2024-01", "2024-04")
    got = {(r["store_id"], r["month"]): (r["copies"], r["out"]) for r in out.collect()}
    assert got == {(1, "2024-01"): (3, 1), (1, "2024-02"): (3, 2), (1, "2024-03"): (3, 1), (1, "2024-04"): (3, 1),
                   (2, "2024-01"): (1, 0), (2, "2024-02"): (1, 0), (2, "2024-03"): (1, 0), (2, "2024-04"): (1, 0)}


def test_time_then_id_key_orders_like_the_pair(spark):
    pairs = [(T(2024, 1, 1), 5), (T(2024, 1, 1), -7), (T(2024, 1, 1, 0, 0, 0, 1), -9), (T(1969, 12, 31, 23), 10**18),
             (T(2030, 6, 1), -(2**63)), (T(2024, 1, 1), 2**63 - 1)]
    df = spark.createDataFrame(pairs, "ts timestamp_ntz, id bigint")
    got = [(r["ts"], r["id"]) for r in df.orderBy(C.time_then_id_key("ts", "id")).collect()]
    assert got == sorted(pairs)


def test_text_is_trimmed_of_any_white_space(spark):
    from tessera.functions import columns
    row = spark.createDataFrame([("\t a B\u000b\n",)], "t string").select(columns.trimmed_lower("t"), columns.trimmed_upper("t")).first()
    assert tuple(row) == ("a b", "A B")


def test_repeated_update_keys_are_an_error(spark):
    import pytest
    from tessera.operators import quality
    rows = spark.createDataFrame([(1, 2)], "k int, v int")
    updates = spark.createDataFrame([(1, 3), (1, 4)], "k int, v int")
    with pytest.raises(Exception, match="several updates for one key"):
        quality.stamp_updates(rows, updates, ["k"], "2025-01-01 00:00:00").collect()


def test_churn_counts_months_from_the_time_of_day(spark):
    import datetime as dt
    from tessera.operators import rentals
    renter = spark.createDataFrame([(1,)], "customer_id long")
    at = dt.datetime(2024, 1, 1, 9)
    rental = spark.createDataFrame([(1, at, 1, 1, None, 1, at)], "rental_id long, rental_date timestamp_ntz, inventory_id long, "
                                   "customer_id long, return_date timestamp_ntz, staff_id int, last_update timestamp_ntz")
    payment = spark.createDataFrame([], "payment_id long, customer_id long, staff_id int, rental_id long, amount decimal(5,2), payment_date timestamp_ntz")
    assert rentals.renter_churn(renter, rental, payment, "2024-07-01 12:00:00").count() == 1
    assert rentals.renter_churn(renter, rental, payment, "2024-07-01 08:00:00").count() == 0
