"""Harmonise two county restaurant-inspection feeds into one schema.

The flat feed is a permit export with upper-case headers; the nested feed is an open-data JSON
export whose values sit in a ``fields`` struct.  Both are conformed by a single ``select`` to the
15 columns of :data:`CONFORMED_COLUMNS` with explicit types, then appended by name.  Text is
copied unchanged; audits and counts normalise where they say so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import composite_key, element_at_or_null, split_piece, trimmed_upper

CONFORMED_COLUMNS = (
    ("datasetId", "string"), ("name", "string"), ("address1", "string"), ("address2", "string"),
    ("city", "string"), ("state", "string"), ("zip", "string"), ("tel", "string"),
    ("dateStart", "date"), ("dateEnd", "date"), ("type", "string"),
    ("geoX", "double"), ("geoY", "double"), ("county", "string"), ("id", "string"),
)

# Flat feed header for each conformed column (dateEnd has no source column and stays null).
FLAT_FEED_MAPPING = {
    "datasetId": "HSISID", "name": "NAME", "address1": "ADDRESS1", "address2": "ADDRESS2",
    "city": "CITY", "state": "STATE", "zip": "POSTALCODE", "tel": "PHONENUMBER",
    "dateStart": "RESTAURANTOPENDATE", "type": "FACILITYTYPE", "geoX": "X", "geoY": "Y",
}
FLAT_FEED_DROPPED = ("OBJECTID", "PERMITID", "GEOCODESTATUS")

# Nested feed field (inside ``fields``) for each plain text column.
NESTED_FEED_MAPPING = {
    "datasetId": "id", "name": "premise_name", "address1": "premise_address1", "address2": "premise_address2",
    "city": "premise_city", "state": "premise_state", "zip": "premise_zip", "tel": "premise_phone",
}
NESTED_FEED_DROPPED = ("fields", "geometry", "record_timestamp", "recordid")


def _typed(values: dict[str, Column]) -> list[Column]:
    return [values[name].cast(kind).alias(name) for name, kind in CONFORMED_COLUMNS]


def _with_id(values: dict[str, Column], county: str) -> dict[str, Column]:
    values["county"] = F.lit(county)
    values["id"] = composite_key(values["state"].cast("string"), F.lit(county), values["datasetId"].cast("string"))
    return values


def conform_flat_feed(df: DataFrame, county: str = "Wake", extra: tuple[Column, ...] = ()) -> DataFrame:
    """Flat permit export -> conformed columns (``dateEnd`` null), and ``extra`` ones."""
    values = {out: F.col(src) for out, src in FLAT_FEED_MAPPING.items()}
    values["dateEnd"] = F.lit(None)
    return df.select(*_typed(_with_id(values, county)), *extra)


def _iso_date(text: Column) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def conform_nested_feed(df: DataFrame, county: str = "Durham", extra: tuple[Column, ...] = ()) -> DataFrame:
    """Nested JSON export -> conformed columns, and ``extra`` ones.  Dates are ISO text parsed to dates; ``type``
    is the second piece of ``type_description`` split on `` - `` (null if none); ``geoX`` and
    ``geoY`` are the first and second ``geolocation`` elements (null when missing)."""
    f = "fields."
    values = {out: F.col(f + src) for out, src in NESTED_FEED_MAPPING.items()}
    values["dateStart"] = _iso_date(F.col(f + "opening_date"))
    values["dateEnd"] = _iso_date(F.col(f + "closing_date"))
    values["type"] = split_piece(F.col(f + "type_description"), " - ", 1)
    values["geoX"] = element_at_or_null(F.col(f + "geolocation"), 0)
    values["geoY"] = element_at_or_null(F.col(f + "geolocation"), 1)
    return df.select(*_typed(_with_id(values, county)), *extra)


def union_feeds(a: DataFrame, b: DataFrame) -> DataFrame:
    """Append two conformed feeds by column name; repeated rows stay.  Feeds whose conformed
    schemas differ (names or types) are an error rather than silently widened."""
    if a.schema.simpleString() != b.schema.simpleString():
        raise ValueError(f"conformed feeds differ: {a.schema.simpleString()} vs {b.schema.simpleString()}")
    return a.unionByName(b)


def conformed_union(flat: DataFrame, nested: DataFrame) -> DataFrame:
    return union_feeds(conform_flat_feed(flat), conform_nested_feed(nested))


def nested_latest(nested: DataFrame) -> DataFrame:
    """One record per establishment (``fields.id``) of the nested feed: the most recently
    published (greatest ``record_timestamp``, then greatest ``recordid``), conformed.

    ``max_by`` keeps the choice a partial aggregation, so a hot establishment never gathers all
    its records in one task.
    """
    latest = nested.groupBy(F.col("fields.id").alias("_key")).agg(
        F.max_by(F.struct("fields"), F.struct("record_timestamp", "recordid")).alias("_rec")
    )
    return conform_nested_feed(latest.select("_rec.fields"))


def openings_by_year(union: DataFrame) -> DataFrame:
    """Per county and year: distinct conformed rows opened and closed in that year.

    Each row yields up to two (year, opened, closed) events in one pass, then one aggregation.
    """
    events = F.explode(F.array(
        F.struct(F.year("dateStart").alias("year"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(F.year("dateEnd").alias("year"), F.lit(0).alias("o"), F.lit(1).alias("c")),
    ))
    return (
        union.distinct()
        .select("county", events.alias("e"))
        .where(F.col("e.year").isNotNull())
        .groupBy("county", F.col("e.year").alias("year"))
        .agg(F.sum("e.o").cast("bigint").alias("opened"), F.sum("e.c").cast("bigint").alias("closed"))
    )


ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?$"

FEED_PROBLEMS = ("no_geo", "bad_zip", "no_state", "no_id", "ends_before_start", "no_start")


def feed_problems(union: DataFrame) -> DataFrame:
    """Per county and problem (zero counts included): conformed rows with the problem.

    One aggregation counts every problem at once; the counts are then unpivoted to rows.
    """
    zip_ok = F.trim("zip").rlike(ZIP_PATTERN)
    checks = {
        "no_geo": F.col("geoX").isNull() | F.col("geoY").isNull(),
        "bad_zip": F.col("zip").isNull() | ~zip_ok,
        "no_state": F.col("state").isNull() | (F.trim("state") == ""),
        "no_id": F.col("id").isNull(),
        "ends_before_start": F.coalesce(F.col("dateEnd") < F.col("dateStart"), F.lit(False)),
        "no_start": F.col("dateStart").isNull(),
    }
    counts = union.groupBy("county").agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    return counts.unpivot("county", list(FEED_PROBLEMS), "problem", "rows")


def establishments_by_city_type(union: DataFrame) -> DataFrame:
    """Per county, normalised city (trimmed, upper case) and type: distinct establishments."""
    return union.groupBy("county", trimmed_upper("city").alias("city_norm"), "type").agg(
        F.count_distinct("datasetId").alias("establishments")
    )


def standard_text(text: str) -> Column:
    """Upper case, without white space at the ends and with single spaces inside."""
    return F.upper(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")))


def establishment_register(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """One clean row per establishment of both feeds, from its current record.

    The flat feed's current record has the latest opening date, then the highest ``OBJECTID``; the nested feed's is
    the one published last, then the highest ``recordid``.  Names, cities and states are standardised; zips are
    their first five digits and phones their last ten, or null.  ``records`` counts distinct records.
    """
    flat_order = F.struct(F.col("RESTAURANTOPENDATE"), F.col("OBJECTID")).alias("order")
    nested_order = F.struct(F.col("record_timestamp"), F.col("recordid")).alias("order")
    parts = [conform_flat_feed(flat.distinct(), extra=(flat_order,)), conform_nested_feed(nested.distinct(), extra=(nested_order,))]
    copied = ["name", "city", "state", "zip", "tel", "type", "dateEnd"]
    current = [
        rows.groupBy("county", "datasetId").agg(
            F.max_by(F.struct(*copied), "order").alias("record"), F.min("dateStart").alias("first_start"), F.count("*").alias("records")
        )
        for rows in parts
    ]
    zip_digits, phone_digits = (F.regexp_replace(f"record.{c}", "[^0-9]", "") for c in ("zip", "tel"))
    return current[0].union(current[1]).select(
        "county", "datasetId", *[standard_text(f"record.{c}").alias(c) for c in ("name", "city", "state")],
        F.when(F.length(zip_digits) >= 5, F.left(zip_digits, F.lit(5))).alias("zip"),
        F.when(F.length(phone_digits) >= 10, F.right(phone_digits, F.lit(10))).alias("tel"),
        "record.type", "first_start", "record.dateEnd", "records",
    )


def open_locations(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """(county, datasetId, latitude, longitude) of every establishment whose current record is open and has a valid place.

    Current records are chosen as in :func:`establishment_register`.  The nested feed lists latitude first.
    """
    place = lambda lat, lon, closed: F.struct(lat.alias("latitude"), lon.alias("longitude"), closed.isNotNull().alias("closed"))
    wake = flat.groupBy(F.lit("Wake").alias("county"), F.col("HSISID").alias("datasetId")).agg(
        F.max_by(place(F.col("Y"), F.col("X"), F.lit(None)), F.struct("RESTAURANTOPENDATE", "OBJECTID")).alias("record")
    )
    point = F.col("fields.geolocation")
    durham = nested.groupBy(F.lit("Durham").alias("county"), F.col("fields.id").alias("datasetId")).agg(
        F.max_by(
            place(element_at_or_null(point, 0), element_at_or_null(point, 1), F.col("fields.closing_date")),
            F.struct("record_timestamp", "recordid"),
        ).alias("record")
    )
    rows = wake.union(durham).select("county", "datasetId", "record.*")
    return rows.where("NOT closed AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").drop("closed")
