"""Loaders over small hand-written files with awkward rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.plans import loads


def write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_delimited_values_split_on_their_own_literal_delimiter(spark, scratch):
    path = write(os.path.join(scratch, "values.csv"),
                 '1,a|b|,|\n'
                 '2,x.y.z,.\n'
                 '3,"p,q,r",","\n'
                 '4,a$^b,$^\n'
                 '5,whole,""\n'
                 '6,,|\n')
    got = {r["id"]: (r["original_value"], r["separator"], r["split_values"])
           for r in loads.load_delimited_values(spark, path).collect()}
    assert got[1] == ("a|b|", "|", ["a", "b", ""])
    assert got[2] == ("x.y.z", ".", ["x", "y", "z"])
    assert got[3] == ("p,q,r", ",", ["p", "q", "r"])
    assert got[4] == ("a$^b", "$^", ["a", "b"])
    assert got[5] == ("whole", "", ["whole"])
    assert got[6] == (None, "|", None)


def test_books_dates_window_rollover_and_nulls(spark, scratch):
    path = write(os.path.join(scratch, "books.csv"),
                 "id,authorId,title,link,releaseDate\n"
                 "1,7,Old,b/1,7/4/97\n"
                 "2,,New,b/2,7/4/16\n"
                 "3,9,Long,b/3,7/4/1997\n"
                 "4,9,Leap,b/4,2/30/16\n"
                 ",9,Missing,b/5,\n")
    got = sorted((r["id"] or 0, r["authorId"], r["releaseDate"]) for r in loads.load_books(spark, path).collect())
    assert got == [(0, 9, None), (1, 7, dt.date(1997, 7, 4)), (2, None, dt.date(2016, 7, 4)),
                   (3, 9, dt.date(1997, 7, 4)), (4, 9, dt.date(2016, 3, 1))]


def test_books_reject_text_that_is_not_a_date(spark, scratch):
    path = write(os.path.join(scratch, "bad.csv"), "id,authorId,title,link,releaseDate\n1,2,T,b/1,soon\n")
    with pytest.raises(Exception):
        loads.load_books(spark, path).collect()
    assert loads.load_books(spark, path, on_error="null").first()["releaseDate"] is None


def test_interval_midpoints_by_mode(spark, scratch):
    path = write(os.path.join(scratch, "limits.csv"),
                 "id,Lower Confidence Limit,Upper Confidence Limit\n1,1.0,3.0\n2,,4.0\n")
    keep = loads.load_interval_midpoints(spark, path, 3, "KeEp")
    assert keep.columns == ["id", "copy", "lcl", "ucl", "avg", "lcl2", "ucl2"]
    rows = sorted((r["id"], r["copy"], r["avg"]) for r in keep.collect())
    assert rows == [(1, 0, 2.0), (1, 1, 2.0), (1, 2, 2.0), (2, 0, None), (2, 1, None), (2, 2, None)]
    assert loads.load_interval_midpoints(spark, path, 1, "full").columns == ["id", "copy", "lcl", "ucl"]
    assert loads.load_interval_midpoints(spark, path, 1, "NOOP").columns == ["id", "copy", "lcl", "ucl"]
    with pytest.raises(ValueError):
        loads.load_interval_midpoints(spark, path, 0, "keep")


def test_sign_ups_get_defaults_and_fresh_ids(spark):
    renter = spark.createDataFrame([(5,), (900,), (42,)], "customer_id bigint")
    new = spark.createDataFrame([(i, 1 + i % 2, "SEG", f"Name {i}", None, i) for i in range(50)],
                                "src_key bigint, store_id int, first_name string, last_name string, email string, "
                                "address_id bigint").repartition(4)
    out = loads.sign_up_renters(renter, new, "2025-01-01", "2025-01-01 00:00:00").collect()
    ids = [r["customer_id"] for r in out]
    assert len(out) == 50 and len(set(ids)) == 50 and min(ids) > 900
    assert all(r["activebool"] and r["active"] == 1 and r["create_date"] == dt.date(2025, 1, 1)
               and r["last_update"] == dt.datetime(2025, 1, 1) for r in out)


@pytest.mark.parametrize("value", ["10000000000000000000", "x1"])
def test_book_ids_that_do_not_fit_stop_the_load(spark, scratch, value):
    path = os.path.join(scratch, "books.csv")
    with open(path, "w") as out:
        out.write(f"id,authorId,title,link,releaseDate\n{value},1,t,l,1/2/03\n")
    with pytest.raises(Exception, match="MALFORMED"):
        loads.load_books(spark, path).collect()


def test_book_ids_are_64_bit(spark, scratch):
    path = write(os.path.join(scratch, "books.csv"), "id,authorId,title,link,releaseDate\n3000000000,4000000000,t,l,1/2/03\n")
    books = loads.load_books(spark, path)
    assert dict(books.dtypes)["id"] == dict(books.dtypes)["authorId"] == "bigint"
    assert tuple(books.first()) == (3000000000, 4000000000, "t", "l", dt.date(2003, 1, 2))
