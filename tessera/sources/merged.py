"""Stored tables that jobs change by merging rows into them or by replacing them whole.

Rows lie under ``<table>/data/<run>/``, and every change writes to a run folder of its own.  It then commits a
list of where the table's rows are, as ``<table>/commits/<number>``.  The list is written under another name and
renamed when complete, so a change that stops half way leaves the table as it was.  Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession

from tessera.session import run_id


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def newest_commit(spark: SparkSession, target: str) -> tuple[int, dict[str, str]]:
    """(highest commit number, part -> folder of its rows as of the newest commit that can be read)."""
    fs, log = file_system(spark, f"{target}/commits")
    names = [status.getPath().getName() for status in fs.listStatus(log)] if fs.exists(log) else []
    numbers = sorted((int(name) for name in names if name.isdigit()), reverse=True)
    for number in numbers:
        stream = fs.open(file_system(spark, f"{target}/commits/{number:08d}")[1])
        try:
            return numbers[0], json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            continue
        finally:
            stream.close()
    return max(numbers, default=0), {}


def commit(spark: SparkSession, target: str, number: int, folders: dict[str, str]) -> bool:
    """Publish a list of folders; False when another change has taken the number."""
    jvm = spark._jvm
    fs, draft = file_system(spark, f"{target}/commits/.{number:08d}-{uuid.uuid4().hex}")
    path = jvm.org.apache.hadoop.fs.Path(f"{target}/commits/{number:08d}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(folders, sort_keys=True).encode()))
    stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(path), no_options)
    except Py4JJavaError:
        if fs.exists(path):
            return False
        raise
    return True


def _read(spark: SparkSession, target: str, folders: dict[str, str]) -> DataFrame | None:
    return spark.read.parquet(*[f"{target}/data/{folder}" for _, folder in sorted(folders.items())]) if folders else None


def read_stored(spark: SparkSession, target: str) -> DataFrame | None:
    """The table as of its newest commit, or None before the first one."""
    return _read(spark, target, newest_commit(spark, target)[1])


def merge_rows(
    spark: SparkSession, target: str, incoming: DataFrame, part: Column,
    combine: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame | None:
    """Merge rows into the table; only the parts that they touch are written anew.

    ``part`` names the part of a row, incoming or stored.  ``combine`` makes the new rows of the touched parts from
    their current rows (None if there are none) and the incoming ones.  If another merge has committed meanwhile,
    this one starts again from its result.  Returns the new table.
    """
    touched = [str(r[0]) for r in incoming.select(part).distinct().collect()]
    while touched:
        number, folders = newest_commit(spark, target)
        current = _read(spark, target, {p: f for p, f in folders.items() if p in touched})
        run = run_id()
        rows = combine(current, incoming).withColumn("part", part)
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{target}/data/{run}")
        if commit(spark, target, number + 1, folders | {p: f"{run}/part={p}" for p in touched}):
            break
    return read_stored(spark, target)


def replace_rows(spark: SparkSession, target: str, rows: DataFrame, partition: str | None = None) -> DataFrame:
    """Replace the whole table by ``rows``, in one folder for each value of ``partition`` if given.  Returns the new table."""
    run = run_id()
    writer = rows.hint("rebalance", partition).write.partitionBy(partition) if partition else rows.write
    writer.parquet(f"{target}/data/{run}")
    while not commit(spark, target, newest_commit(spark, target)[0] + 1, {"all": run}):
        pass
    return read_stored(spark, target)
