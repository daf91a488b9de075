"""Intermediate tables in the cluster's shared folder, and sizes derived from the data."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_output_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    The result is computed once however often it is read, and a lost executor costs only the tasks
    that read it, since every node reaches the files. Shuffle files of the work behind it are freed at once.
    """
    spark, path = df.sparkSession, new_output_path(df.sparkSession, name)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_FREE_SHUFFLES) if before is None else spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``saved`` returned, once all that was derived from it is written itself."""
    path = _folders.pop(table)
    jvm_path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(jvm_path, True)


#: Where the tables of this process lie.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """Bytes of all texts of a column, from one scan."""
    return df.agg(F.sum(F.octet_length(F.col(column)))).first()[0] or 0


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
