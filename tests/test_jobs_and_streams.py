"""Jobs that write, and streams that stop and resume: results must be whole and written once."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.operators import periods
from tessera.plans import jobs, quality
from tessera.sources import merged
from tessera.sources.tables import read_table
from tessera.streaming import jobs as streams

T = dt.datetime
RENTAL = "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, " \
         "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz"


def test_rental_merge_is_idempotent_and_order_free(spark, scratch):
    t0 = T(2024, 1, 1)
    old = (1, t0, 10, 5, None, 1, t0)
    new = (1, t0, 10, 5, t0 + dt.timedelta(days=2), 1, t0 + dt.timedelta(days=3))
    other = (2, t0, 11, 6, None, 2, t0)
    a = spark.createDataFrame([new, other, other], RENTAL)
    b = spark.createDataFrame([old], RENTAL)
    target = os.path.join(scratch, "current")
    jobs.merge_rental_extract(spark, target, a)
    jobs.merge_rental_extract(spark, target, b)        # older version arrives late
    out = jobs.merge_rental_extract(spark, target, a)  # same extract again
    assert sorted(tuple(r) for r in out.collect()) == [new, other]
    assert merged.newest_commit(spark, target)[0] == 3


def rented(key, at, **changes):
    row = {"rental_id": key, "rental_date": at, "inventory_id": 10, "customer_id": 5, "return_date": None, "staff_id": 1, "last_update": at}
    return tuple((row | changes).values())


def test_interleaved_merges_keep_both_extracts(spark, scratch, monkeypatch):
    far = 5 * jobs.IDS_PER_PART
    first, second, third = rented(1, T(2024, 1, 1)), rented(2, T(2024, 1, 9)), rented(far, T(2024, 2, 1))
    target, commit = os.path.join(scratch, "current"), merged.commit
    jobs.merge_rental_extract(spark, target, spark.createDataFrame([third], RENTAL))

    def overtaken(*args):
        monkeypatch.setattr(merged, "commit", commit)
        jobs.merge_rental_extract(spark, target, spark.createDataFrame([second], RENTAL))
        return commit(*args)

    before = merged.newest_commit(spark, target)[1]
    monkeypatch.setattr(merged, "commit", overtaken)
    out = jobs.merge_rental_extract(spark, target, spark.createDataFrame([first], RENTAL))
    assert sorted(tuple(r) for r in out.collect()) == [first, second, third]
    assert merged.newest_commit(spark, target)[1]["5"] == before["5"]  # an untouched part stays where it was


def test_a_stopped_merge_leaves_the_table_usable(spark, scratch):
    target = os.path.join(scratch, "current")
    jobs.merge_rental_extract(spark, target, spark.createDataFrame([rented(1, T(2024, 1, 1))], RENTAL))
    for name, content in (("00000002", ""), (".00000003-stopped", '{"0": '), ("00000003", '{"0": ')):
        with open(f"{target}/commits/{name}", "w") as out:
            out.write(content)
    assert [r["rental_id"] for r in merged.read_stored(spark, target).collect()] == [1]
    out = jobs.merge_rental_extract(spark, target, spark.createDataFrame([rented(2, T(2024, 1, 2))], RENTAL))
    assert sorted(r["rental_id"] for r in out.collect()) == [1, 2]


def test_a_corrected_rental_date_replaces_the_rental(spark, scratch):
    target = os.path.join(scratch, "current")
    rows = [rented(1, T(2024, 1, 31)), rented(1, T(2024, 2, 1), last_update=T(2024, 2, 2))]
    for row in rows:
        out = jobs.merge_rental_extract(spark, target, spark.createDataFrame([row], RENTAL))
    assert [tuple(r) for r in out.collect()] == rows[1:]


def test_history_is_the_same_for_any_order_of_extracts(spark, scratch):
    t = [T(2024, 1, day) for day in range(1, 6)]
    versions = [rented(1, t[0]), rented(1, t[0], return_date=t[1], last_update=t[2]),
                rented(1, t[0], return_date=t[1], customer_id=6, last_update=t[3]), rented(2, t[1])]
    want = [
        (1, 1, t[0], t[2], t[0], 10, 5, None, 1, []),
        (1, 2, t[2], t[3], t[0], 10, 5, t[1], 1, ["return_date"]),
        (1, 3, t[3], None, t[0], 10, 6, t[1], 1, ["customer_id"]),
        (2, 1, t[1], None, t[1], 10, 5, None, 1, []),
    ]
    for n, batches in enumerate([[versions + versions], [versions[2:], versions[:1], versions[1:2], versions[2:]], [versions[1:3], versions]]):
        for batch in batches:
            history = jobs.merge_rental_history(spark, f"{scratch}/{n}", spark.createDataFrame(batch, RENTAL))
        assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == want
    known = {at: periods.rentals_as_of(history, at).collect() for at in (t[2], T(2023, 1, 1))}
    assert sorted(map(tuple, known[t[2]])) == [versions[1], versions[3]] and not known[T(2023, 1, 1)]


def test_account_merge_rewrites_ids_and_loses_no_row(spark, scratch):
    renter = spark.createDataFrame(
        [(1, None), (2, " A@x.org\t"), (3, "a@X.ORG"), (4, "  "), (5, ""), (6, "b@x.org"), (7, "\na@x.org")], "customer_id bigint, email string"
    )
    t = T(2024, 3, 1)
    rental = [rented(n, t, customer_id=who) for n, who in enumerate([1, 1, 2, 3, 7, 99])] + [rented(3, t, customer_id=3)]
    rental.append(rented(0, t, customer_id=3, last_update=T(2024, 4, 1)))  # a correction gives rental 0 to another account
    payment = [(n, who, 1, n, Decimal("2.50"), t) for n, who in enumerate([3, 7, 99, 1])] + [(0, 3, 1, 0, Decimal("2.50"), t)]
    out = jobs.run_renter_account_merge(spark, renter, spark.createDataFrame(rental, RENTAL), spark.createDataFrame(payment, PAY), scratch)
    none = Decimal("0.00")
    assert sorted(map(tuple, out.collect())) == [
        (1, [], 1, t, 1, Decimal("2.50")), (2, [3, 7], 4, t, 2, Decimal("5.00")), (4, [], 0, None, 0, none), (5, [], 0, None, 0, none),
        (6, [], 0, None, 0, none),
    ]
    run = glob.glob(f"{scratch}/run=*")[0]
    assert dict(spark.read.parquet(f"{run}/accounts").collect()) == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6, 7: 2}
    written = sorted(r["customer_id"] for r in spark.read.parquet(f"{run}/rental").collect())
    assert written == [1, 1, 2, 2, 2, 2, 2, 99]
    assert sorted(r["customer_id"] for r in spark.read.parquet(f"{run}/payment").collect()) == [1, 2, 2, 2, 99]


def test_fact_table_has_one_copy_of_each_rental_after_a_rerun(spark, small, scratch):
    tables, target = f"{scratch}/tables", f"{scratch}/facts"
    for name in jobs.FACT_TABLES:
        read_table(spark, small, name).write.parquet(f"{tables}/{name}.parquet")
    first = jobs.store_rental_facts(spark, tables, target)
    ids = sorted(r["rental_id"] for r in first.collect())
    moved = read_table(spark, small, "rental").where(F.col("rental_id") == ids[0]).limit(1).withColumns({
        "rental_date": F.lit("2031-05-06 00:00:00").cast("timestamp_ntz"), "last_update": F.lit("2031-05-06 00:00:00").cast("timestamp_ntz"),
    })
    moved.write.mode("append").parquet(f"{tables}/rental.parquet")
    again = jobs.store_rental_facts(spark, tables, target)
    assert sorted(r["rental_id"] for r in again.collect()) == ids == sorted(set(ids))
    assert [r["rental_id"] for r in again.where("month = '2031-05'").collect()] == ids[:1]
    run = merged.newest_commit(spark, target)[1]["all"]
    assert os.path.isdir(f"{target}/data/{run}/month=2031-05")


def test_text_export_lines_parse_back(spark, small, scratch):
    out = os.path.join(scratch, "yearly")
    rows = jobs.run_yearly_summary_export(spark, read_table(spark, small, "daily_quotes"), out)
    written = sorted(r[0] for r in spark.read.text(out).collect())
    assert written == sorted(r["line"] for r in rows.collect())
    for r in rows.collect():
        parts = r["line"].split(",")
        assert parts[0] == r["ticker"] and int(parts[1]) == r["year"]
        for text, col in zip(parts[2:], ["max_close", "avg_close", "max_diff", "avg_diff"]):
            assert (text == "null") if r[col] is None else float(text) == r[col]


def test_quote_audit_job_writes_clean_and_quarantine(spark, odd, scratch):
    quotes = read_table(spark, odd, "daily_quotes")
    jobs.run_quote_feed_audit(spark, quotes, scratch)
    audit = jobs.run_quote_feed_audit(spark, quotes, scratch)  # a second run on the same output
    clean, bad = audit.where("status = 'clean'"), audit.where("status = 'quarantined'")
    assert clean.groupBy("ticker", "date").count().where("count > 1").count() == 0
    assert bad.where(F.size("reasons") == 0).count() == 0
    assert clean.count() + bad.count() == quotes.distinct().count()


def test_rental_audit_writes_quarantine_per_table(spark, odd, scratch):
    quality.run_rental_schema_audit(spark, odd, scratch, T(2024, 12, 31))
    counts = quality.run_rental_schema_audit(spark, odd, scratch, T(2025, 1, 1))
    assert spark.read.parquet(f"{scratch}/audit").count() == 50
    assert counts.count() == 25 and counts.where("run_at IS NULL").count() == 0
    q = spark.read.parquet(f"{scratch}/quarantine/run={counts.first()['run']}/payment")
    by_check = {r["check_name"]: r["violations"] for r in counts.collect()}
    assert q.where("check_name = 'rule:payment.amount_non_negative'").count() == by_check[
        "rule:payment.amount_non_negative"]


def test_reporting_views_refresh(spark, small, scratch):
    jobs.run_reporting_views_refresh(spark, small, scratch)
    out = {r["view"]: r["rows"] for r in jobs.run_reporting_views_refresh(spark, small, scratch).collect()}
    assert set(out) >= {"film_list", "sales_by_category", "film_stock_summary"}
    assert out["film_stock_summary"] == jobs.read_published_view(spark, scratch, "film_stock_summary").count()


PAY = "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount decimal(5,2), " \
      "payment_date timestamp_ntz"


def _deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_payment_streams_resume_without_loss_or_repeats(spark, scratch):
    src = os.path.join(scratch, "in")
    t = T(2024, 3, 1, 10)
    first = [(1, 5, 1, 10, Decimal("2.00"), t), (2, 5, 1, 11, Decimal("-1.00"), t)]
    second = [(1, 5, 1, 10, Decimal("2.00"), t),                       # re-delivered
              (3, 6, 1, 12, Decimal("4.00"), T(2024, 2, 1, 9))]       # late, earlier month
    table, c1 = os.path.join(scratch, "table"), os.path.join(scratch, "ck1")
    log, c2 = os.path.join(scratch, "log"), os.path.join(scratch, "ck2")
    _deliver(spark, first, PAY, f"{src}/d1")
    for _ in range(2):
        streams.start_payment_ingest(spark, f"{src}/*", table, c1).awaitTermination()
        streams.start_payment_daily_totals(spark, f"{src}/*", log, c2).awaitTermination()
        if not os.path.exists(f"{src}/d2"):
            _deliver(spark, second, PAY, f"{src}/d2")
    streams.start_payment_ingest(spark, f"{src}/*", table, c1).awaitTermination()
    streams.start_payment_daily_totals(spark, f"{src}/*", log, c2).awaitTermination()
    ingested = spark.read.parquet(table)
    assert sorted(r["payment_id"] for r in ingested.collect()) == [1, 2, 3]
    assert sorted(r["month"] for r in ingested.collect()) == ["2024-02", "2024-03", "2024-03"]
    daily = {r["day"]: (r["payments"], r["total"], r["refunds"]) for r in streams.payment_daily_totals(spark, log).collect()}
    assert daily == {dt.date(2024, 3, 1): (2, Decimal("1.00"), 1), dt.date(2024, 2, 1): (1, Decimal("4.00"), 0)}


def test_rental_stream_keeps_newest_version(spark, scratch):
    src = os.path.join(scratch, "in")
    t0 = T(2024, 1, 1)
    inv = spark.createDataFrame([(10, 1, 1), (11, 1, 2), (12, 2, 1)], "inventory_id bigint, film_id bigint, store_id int")
    _deliver(spark, [(1, t0, 10, 5, None, 1, t0), (2, t0, 11, 6, None, 1, t0)], RENTAL, f"{src}/d1")
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    streams.start_current_rentals(spark, f"{src}/*", log, ck).awaitTermination()
    _deliver(spark, [(1, t0, 10, 5, t0 + dt.timedelta(days=1), 1, t0 + dt.timedelta(days=2)),
                     (2, t0, 11, 6, t0, 1, t0 - dt.timedelta(days=1))], RENTAL, f"{src}/d2")  # stale correction
    streams.start_current_rentals(spark, f"{src}/*", log, ck).awaitTermination()
    out = sorted(tuple(r) for r in streams.items_out_by_store(spark, log, inv).collect())
    assert out == [(1, 0, 0), (2, 1, 1)]


def test_feed_union_job_from_files(spark, scratch):
    from tessera.plans import feeds
    flat = os.path.join(scratch, "flat.csv")
    with open(flat, "w") as f:
        f.write("OBJECTID,HSISID,NAME,ADDRESS1,ADDRESS2,CITY,STATE,POSTALCODE,PHONENUMBER,RESTAURANTOPENDATE,"
                "FACILITYTYPE,PERMITID,X,Y,GEOCODESTATUS\n")
        f.write('1,0042,"Cafe, the ", 1 Main,,raleigh ,NC,27601,,2019-05-01,Restaurant,7,-78.6,35.8,M\n')
        f.write("2,0043,Grill,2 Oak,,Cary,,27513-1234,919,2020-01-02,Food Stand,8,,,U\n")
    nested = os.path.join(scratch, "nested.json")
    with open(nested, "w") as f:
        f.write('{"recordid": "a1", "record_timestamp": "2024-01-01T00:00:00", "fields": {"id": "0099", '
                '"premise_name": "Deli", "premise_state": "NC", "opening_date": "2018-03-04", '
                '"type_description": "9 - Mobile Food - Cart", "geolocation": [36.0, -78.9]}}\n')
        f.write('{"recordid": "a2", "record_timestamp": "2024-01-02T00:00:00", "fields": {"id": "0100", '
                '"premise_name": "Bar", "closing_date": "2021-01-01", "type_description": "Bar", '
                '"geolocation": [36.1]}}\n')
    out = feeds.run_feeds_union(spark, flat, nested, os.path.join(scratch, "union"))
    rows = {r["datasetId"]: r for r in out.collect()}
    assert set(rows) == {"0042", "0043", "0099", "0100"}
    assert rows["0042"]["name"] == "Cafe, the " and rows["0042"]["city"] == "raleigh " and rows["0042"]["id"] == "NC_Wake_0042"
    assert rows["0043"]["id"] is None and rows["0043"]["geoX"] is None and rows["0043"]["zip"] == "27513-1234"
    assert rows["0099"]["type"] == "Mobile Food" and rows["0099"]["geoY"] == -78.9 and rows["0099"]["county"] == "Durham"
    assert rows["0100"]["type"] is None and rows["0100"]["geoY"] is None and rows["0100"]["dateEnd"] == dt.date(2021, 1, 1)


def test_changelog_compaction_gives_the_same_current_values(spark, scratch):
    log = os.path.join(scratch, "log")
    write = streams.changelog_writer(log)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 5)], [("b", 7), ("c", 6)]]
    for i, rows in enumerate(batches[:3]):
        write(spark.createDataFrame(rows, "k string, v int"), i)
    write(spark.createDataFrame(batches[1], "k string, v int"), 1)     # a replayed batch
    snap = os.path.join(scratch, "snap")
    streams.compact_changelog(spark, log, ["k"], snap)
    write(spark.createDataFrame(batches[3], "k string, v int"), 3)
    full = sorted(tuple(r) for r in streams.read_changelog(spark, log, ["k"]).collect())
    compacted = sorted(tuple(r) for r in streams.read_changelog(spark, log, ["k"], snapshot=snap).collect())
    assert full == compacted == [("a", 3), ("b", 7), ("c", 6)]
