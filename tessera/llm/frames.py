"""Small helpers shared by the corpus operators: Arrow columns, stored intermediates, row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.session import work_dir

#: Bytes of an Arrow batch that are worked on at a time.
PART_BYTES = 4 << 20


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PART_BYTES``, so that what is made from them stays small too."""
    for batch in batches:
        rows = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def add_columns(
    df: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], list[pa.Array]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` with the columns that ``compute`` makes from each Arrow batch.

    An input column named like a new one is replaced by it; ``drop`` names input columns to leave out.
    """
    gone = {f.name.lower() for f in fields} | {name.lower() for name in drop}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in gone]
    names = [df.columns[i] for i in kept] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            arrays = [batch.column(i) for i in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, StructType([df.schema[i] for i in kept] + fields))


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps start there."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: Column) -> Column:
    """A 64-bit key of a row's content; rows that repeat exactly share it and get equal results."""
    return F.xxhash64(*columns)
