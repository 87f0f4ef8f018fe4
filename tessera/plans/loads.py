"""Loading jobs: typed books from CSV, confidence limits with midpoints, a table delivered in
several formats, and new renter sign-ups with defaults and fresh ids."""

from __future__ import annotations

import csv
import datetime as dt
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tessera.operators import quality, tables
from tessera.sources import files
from tessera.sources.merged import file_system

# Declared layout of the books CSV; releaseDate stays text until parsed as M/d/yy.
BOOK_SCHEMA = StructType([
    StructField("id", LongType()), StructField("authorId", LongType()), StructField("title", StringType()),
    StructField("link", StringType()), StructField("releaseDate", StringType()),
])


def load_books(spark: SparkSession, path: str, window_start: int = 1950, on_error: str = "raise") -> DataFrame:
    """A headed books CSV read with its declared schema into typed records; release dates in
    ``M/d/yy`` become dates and text that is not such a date is rejected."""
    raw = files.read_csv(spark, path, header=True, schema=BOOK_SCHEMA,
                         **{k: v for k, v in files.CSV_ROUND_TRIP.items() if k != "header"})
    return tables.typed_books(raw, window_start, on_error)


def load_delimited_values(spark: SparkSession, path: str, key: str | None = "id") -> DataFrame:
    """A headerless CSV of values and the delimiter to split each one on (preceded by a ``key``
    column when given), read with the columns named ``original_value`` and ``separator``, and
    each value split on its own delimiter taken literally."""
    names = ([key] if key else []) + ["original_value", "separator"]
    types = ([f"`{key}` BIGINT"] if key else []) + ["original_value STRING", "separator STRING"]
    raw = files.read_csv(spark, path, header=False, schema=", ".join(types),
                         **{k: v for k, v in files.CSV_ROUND_TRIP.items() if k != "header"})
    return tables.split_values(raw.toDF(*names)).select(*names, "split_values")


# Declared layout of the confidence-limit CSV: an id and the two limits under their long names.
LIMITS_SCHEMA = StructType([
    StructField("id", LongType()), StructField("Lower Confidence Limit", DoubleType()),
    StructField("Upper Confidence Limit", DoubleType()),
])


def load_interval_midpoints(spark: SparkSession, path: str, replicas: int = 1, mode: str = "noop",
                            schema: StructType | None = LIMITS_SCHEMA) -> DataFrame:
    """A headed confidence-limit CSV (declared layout, or inferred types with ``schema=None``),
    replicated with midpoints by mode."""
    if replicas is None or int(replicas) < 1:
        raise ValueError("replicas must be at least 1")
    raw = files.read_csv(spark, path, header=True, schema=schema,
                         **{k: v for k, v in files.CSV_ROUND_TRIP.items() if k != "header"})
    out = tables.interval_midpoints(raw, replicas, mode)
    cols = ["id", "copy", "lcl", "ucl"] + [c for c in ("avg", "lcl2", "ucl2") if c in out.columns]
    return out.select(*[F.col(c).cast("int") if c == "copy" else F.col(c) for c in cols])


TS_US = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_renter_formats(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """The renter table delivered in several formats, each read with its own reader and options
    (schemas from the source where it has one, declared otherwise), tagged with ``format`` and
    appended.  Keys of ``paths``: csv, json, multiline, xml, avro, orc, parquet."""
    schema = files.RENTER_SCHEMA
    cols = [f.name for f in schema.fields]
    readers = {
        "csv": lambda p: files.read_csv_dialect(spark, p, schema=schema, timestampNTZFormat=TS_US),
        "json": lambda p: files.read_json_lines(spark, p, schema=schema, timestampNTZFormat=TS_US),
        "multiline": lambda p: files.read_json_multiline(spark, p, schema=schema, timestampNTZFormat=TS_US,
                                                         recursiveFileLookup="true"),
        "xml": lambda p: files.read_xml(spark, p, "row", schema=schema, timestampNTZFormat=TS_US,
                                        ignoreSurroundingSpaces="false"),
        "avro": lambda p: files.read_avro(spark, p),
        "orc": lambda p: files.read_orc(spark, p),
        "parquet": lambda p: files.read_parquet(spark, p),
    }
    parts = []
    for fmt, path in paths.items():
        df = readers[fmt](path)
        parts.append(df.select(F.lit(fmt).alias("format"), *[F.col(c).cast(schema[c].dataType) for c in cols]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RENTER_COLUMNS = ["customer_id", "store_id", "first_name", "last_name", "email", "address_id", "activebool",
                  "create_date", "last_update", "active"]


def sign_up_renters(renter: DataFrame, new_rows: DataFrame, load_date: str | dt.date,
                    load_ts: str | dt.datetime) -> DataFrame:
    """New renters with defaults for omitted columns (active, created on ``load_date``, stamped
    ``load_ts``) and fresh ids above every existing ``customer_id``.  The current maximum id is a
    single aggregate value."""
    top = renter.agg(F.max("customer_id")).first()[0] or 0
    defaults = {
        "activebool": F.lit(True),
        "active": F.lit(1),
        "create_date": F.lit(str(load_date)).cast("date"),
        "last_update": F.lit(str(load_ts)).cast("timestamp_ntz"),
    }
    keep = [c for c in new_rows.columns if c not in RENTER_COLUMNS]
    return quality.fill_defaults(new_rows, defaults, "customer_id", top, keep + RENTER_COLUMNS)


def column_key(name: str) -> str:
    """A column name without what deliveries vary: case, spaces and underscores."""
    return name.lower().replace(" ", "").replace("_", "")


def archive_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """File -> column names, for every CSV file below a folder.  Only first lines are read."""
    fs, path = file_system(spark, folder)
    found, headers = fs.listFiles(path, True), {}
    while found.hasNext():
        file = found.next().getPath()
        if file.getName().startswith(("_", ".")):
            continue
        lines = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
        try:
            headers[file.toString()] = next(csv.reader([lines.readLine() or ""]), [])
        finally:
            lines.close()
    return headers


def load_archive(spark: SparkSession, folder: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """CSV files whose columns changed over time, as one table of ``schema``.

    Columns are matched by name, whatever their place; one that a file lacks is null there.  Files with the same
    header are read together.  A value that doesn't fit its type stops the load.  Returns the table and a report of
    (file, missing, unknown): the columns of the schema that each file lacks, and those it has besides.
    """
    wanted = {column_key(field.name): field for field in schema}
    headers, alike = archive_headers(spark, folder), defaultdict(list)
    for file, names in headers.items():
        alike[tuple(names)].append(file)
    table = spark.createDataFrame([], schema)
    for names, paths in sorted(alike.items()):
        keys = [column_key(name) for name in names]
        if len(set(keys)) < len(keys):
            raise ValueError(f"{paths[0]} has two columns of the same name")
        own = StructType([StructField(key, wanted[key].dataType if key in wanted else StringType()) for key in keys])
        rows = spark.read.schema(own).option("header", True).option("mode", "FAILFAST").csv(paths)
        columns = [(F.col(key) if key in keys else F.lit(None).cast(field.dataType)).alias(field.name) for key, field in wanted.items()]
        table = table.unionByName(rows.select(*columns))
    report = [
        (file, [f.name for key, f in wanted.items() if key not in map(column_key, names)], [n for n in names if column_key(n) not in wanted])
        for file, names in sorted(headers.items())
    ]
    return table, spark.createDataFrame(report, "file string, missing array<string>, unknown array<string>")
