"""Restaurant feed jobs.

:func:`run_feeds_union` is the file-to-file job (headed CSV + JSON lines in, Parquet out).  The
other jobs take ``(spark, tables_dir)`` with the two feeds stored as ``restaurant_flat`` and
``restaurant_nested`` tables and return DataFrames; ``*_SQL`` constants state the same results in
plain SQL for checking against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import feeds, places
from tessera.session import run_id, work_dir
from tessera.sources import files
from tessera.sources.tables import read_table


def _union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.conformed_union(read_table(spark, tables_dir, "restaurant_flat"),
                                 read_table(spark, tables_dir, "restaurant_nested"))


def run_feeds_union(spark: SparkSession, flat_csv: str, nested_json: str, out_path: str) -> DataFrame:
    """Read the flat feed (headed CSV) and the nested feed (JSON lines) with declared schemas,
    conform both, fail if their schemas differ, and write the union as Parquet to ``out_path``.
    Returns the written table read back."""
    flat = files.read_flat_feed(spark, flat_csv)
    nested = files.read_nested_feed(spark, nested_json)
    union = feeds.union_feeds(feeds.conform_flat_feed(flat.drop(*feeds.FLAT_FEED_DROPPED)),
                              feeds.conform_nested_feed(nested))
    union.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def restaurant_feeds_union_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds conformed to the 15-column schema and appended."""
    return _union(spark, tables_dir)


_FEEDS_UNION = """
SELECT HSISID AS datasetId, NAME AS name, ADDRESS1 AS address1, ADDRESS2 AS address2, CITY AS city,
       STATE AS state, POSTALCODE AS zip, PHONENUMBER AS tel, RESTAURANTOPENDATE AS dateStart,
       CAST(NULL AS DATE) AS dateEnd, FACILITYTYPE AS type, X AS geoX, Y AS geoY, 'Wake' AS county,
       STATE || '_Wake_' || HSISID AS id
FROM restaurant_flat
UNION ALL
SELECT fields.id, fields.premise_name, fields.premise_address1, fields.premise_address2, fields.premise_city,
       fields.premise_state, fields.premise_zip, fields.premise_phone,
       CAST(try_strptime(fields.opening_date, '%Y-%m-%d') AS DATE),
       CAST(try_strptime(fields.closing_date, '%Y-%m-%d') AS DATE),
       string_split(fields.type_description, ' - ')[2],
       fields.geolocation[1], fields.geolocation[2], 'Durham',
       fields.premise_state || '_Durham_' || fields.id
FROM restaurant_nested
"""
RESTAURANT_FEEDS_UNION_SQL = _FEEDS_UNION


def restaurant_nested_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current, conformed record per establishment of the nested feed."""
    return feeds.nested_latest(read_table(spark, tables_dir, "restaurant_nested"))


RESTAURANT_NESTED_LATEST_SQL = """
WITH l AS (SELECT * FROM restaurant_nested
           QUALIFY row_number() OVER (PARTITION BY fields.id ORDER BY record_timestamp DESC, recordid DESC) = 1)
SELECT fields.id AS datasetId, fields.premise_name AS name, fields.premise_address1 AS address1,
       fields.premise_address2 AS address2, fields.premise_city AS city, fields.premise_state AS state,
       fields.premise_zip AS zip, fields.premise_phone AS tel,
       CAST(try_strptime(fields.opening_date, '%Y-%m-%d') AS DATE) AS dateStart,
       CAST(try_strptime(fields.closing_date, '%Y-%m-%d') AS DATE) AS dateEnd,
       string_split(fields.type_description, ' - ')[2] AS type,
       fields.geolocation[1] AS geoX, fields.geolocation[2] AS geoY, 'Durham' AS county,
       fields.premise_state || '_Durham_' || fields.id AS id
FROM l
"""


def restaurant_openings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings and closings per county and year over the de-duplicated union."""
    return feeds.openings_by_year(_union(spark, tables_dir))


RESTAURANT_OPENINGS_BY_YEAR_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM ({_FEEDS_UNION}) x),
e AS (SELECT county, CAST(year(dateStart) AS INTEGER) AS year, 1 AS o, 0 AS c FROM u WHERE dateStart IS NOT NULL
      UNION ALL
      SELECT county, CAST(year(dateEnd) AS INTEGER), 0, 1 FROM u WHERE dateEnd IS NOT NULL)
SELECT county, year, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed FROM e GROUP BY 1, 2
"""


def restaurant_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county and problem: conformed rows with the problem (zeros included)."""
    return feeds.feed_problems(_union(spark, tables_dir))


RESTAURANT_FEED_AUDIT_SQL = f"""
WITH u AS ({_FEEDS_UNION}),
c AS (SELECT county,
        count(*) FILTER (WHERE geoX IS NULL OR geoY IS NULL) AS no_geo,
        count(*) FILTER (WHERE zip IS NULL OR NOT regexp_full_match(trim(zip), '[0-9]{{5}}(-[0-9]{{4}})?')) AS bad_zip,
        count(*) FILTER (WHERE state IS NULL OR trim(state) = '') AS no_state,
        count(*) FILTER (WHERE id IS NULL) AS no_id,
        count(*) FILTER (WHERE dateEnd < dateStart) AS ends_before_start,
        count(*) FILTER (WHERE dateStart IS NULL) AS no_start
      FROM u GROUP BY county)
UNPIVOT c ON no_geo, bad_zip, no_state, no_id, ends_before_start, no_start INTO NAME problem VALUE rows
"""


def restaurants_by_city_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct establishments per county, normalised city and facility type."""
    return feeds.establishments_by_city_type(_union(spark, tables_dir))


RESTAURANTS_BY_CITY_TYPE_SQL = f"""
SELECT county, upper(trim(city)) AS city_norm, type, count(DISTINCT datasetId) AS establishments
FROM ({_FEEDS_UNION}) u GROUP BY 1, 2, 3
"""


def run_restaurant_register(spark: SparkSession, flat: DataFrame, nested: DataFrame, out_path: str) -> DataFrame:
    """Write the register of establishments of both feeds to ``<out>/run=<id>`` and read it back."""
    folder = f"{out_path}/run={run_id()}"
    feeds.establishment_register(flat, nested).write.parquet(folder)
    return spark.read.parquet(folder)


def restaurant_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean, current row per establishment of both feeds, written under the work folder."""
    flat, nested = read_table(spark, tables_dir, "restaurant_flat"), read_table(spark, tables_dir, "restaurant_nested")
    return run_restaurant_register(spark, flat, nested, work_dir(spark, "register"))


RESTAURANT_REGISTER_SQL = r"""
WITH flat AS (
  SELECT 'Wake' AS county, HSISID AS datasetId, NAME AS name, CITY AS city, STATE AS state, POSTALCODE AS zip,
         PHONENUMBER AS tel, FACILITYTYPE AS type, RESTAURANTOPENDATE AS dateStart, CAST(NULL AS DATE) AS dateEnd,
         row_number() OVER (PARTITION BY HSISID ORDER BY RESTAURANTOPENDATE DESC NULLS LAST, OBJECTID DESC) AS place
  FROM (SELECT DISTINCT * FROM restaurant_flat)),
nested AS (
  SELECT 'Durham' AS county, fields.id AS datasetId, fields.premise_name AS name, fields.premise_city AS city,
         fields.premise_state AS state, fields.premise_zip AS zip, fields.premise_phone AS tel,
         string_split(fields.type_description, ' - ')[2] AS type,
         CAST(try_strptime(fields.opening_date, '%Y-%m-%d') AS DATE) AS dateStart,
         CAST(try_strptime(fields.closing_date, '%Y-%m-%d') AS DATE) AS dateEnd,
         row_number() OVER (PARTITION BY fields.id ORDER BY record_timestamp DESC NULLS LAST, recordid DESC) AS place
  FROM (SELECT DISTINCT * FROM restaurant_nested)),
rows AS (SELECT * FROM flat UNION ALL SELECT * FROM nested),
sums AS (SELECT county, datasetId, min(dateStart) AS first_start, count(*) AS records FROM rows GROUP BY ALL),
digits AS (SELECT *, regexp_replace(zip, '[^0-9]', '', 'g') AS z, regexp_replace(tel, '[^0-9]', '', 'g') AS t FROM rows WHERE place = 1)
SELECT d.county, d.datasetId, upper(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'))) AS name,
       upper(trim(regexp_replace(city, '[ \t\r\n]+', ' ', 'g'))) AS city,
       upper(trim(regexp_replace(state, '[ \t\r\n]+', ' ', 'g'))) AS state,
       CASE WHEN length(z) >= 5 THEN left(z, 5) END AS zip, CASE WHEN length(t) >= 10 THEN right(t, 10) END AS tel,
       type, first_start, dateEnd, records
FROM digits d JOIN sums s ON d.county = s.county AND d.datasetId IS NOT DISTINCT FROM s.datasetId
"""


def restaurant_nearest_rival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each open restaurant's nearest other one in either feed, and the distance in metres."""
    flat, nested = read_table(spark, tables_dir, "restaurant_flat"), read_table(spark, tables_dir, "restaurant_nested")
    found = places.nearest_others(feeds.open_locations(flat, nested), ["county", "datasetId"])
    rival = [F.col("other.county").alias("rival_county"), F.col("other.datasetId").alias("rival_id")]
    return found.select("county", "datasetId", *rival, "distance_m")


# Of several restaurants at one place, the smallest id is the rival, and the greatest is the smallest one's.
RESTAURANT_NEAREST_RIVAL_SQL = """
WITH latest AS (
  SELECT 'Wake' AS county, HSISID AS id, Y AS lat, X AS lon, NULL AS closed FROM restaurant_flat
  QUALIFY row_number() OVER (PARTITION BY HSISID ORDER BY RESTAURANTOPENDATE DESC NULLS LAST, OBJECTID DESC) = 1
  UNION ALL
  SELECT 'Durham', fields.id, fields.geolocation[1], fields.geolocation[2], fields.closing_date FROM restaurant_nested
  QUALIFY row_number() OVER (PARTITION BY fields.id ORDER BY record_timestamp DESC, recordid DESC) = 1),
spots AS (SELECT county, id, lat, lon, row_number() OVER (ORDER BY county, id NULLS FIRST) AS n FROM latest
          WHERE closed IS NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (SELECT a.n, b.n AS other, pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS h
          FROM spots a JOIN spots b ON a.n <> b.n),
nearest AS (SELECT n, h, CASE WHEN h = 0 AND n < min(other) THEN max(other) ELSE min(other) END AS other
            FROM (SELECT * FROM pairs QUALIFY h = min(h) OVER (PARTITION BY n)) GROUP BY n, h)
SELECT a.county, a.id AS datasetId, b.county AS rival_county, b.id AS rival_id, 2 * 6371000.0 * asin(sqrt(h)) AS distance_m
FROM spots a LEFT JOIN nearest ON nearest.n = a.n LEFT JOIN spots b ON b.n = nearest.other
"""
