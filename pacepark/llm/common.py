"""Helpers that the corpus operators share: written steps, hold-outs, word hashes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacepark.session import new_work_dir

# Rows that a worker turns over at once, so that long texts don't add up.
ROWS_AT_ONCE = 512

Batches = Iterator[pa.RecordBatch]

ASCII_SPACE = " \t\n\x0b\x0c\r"


def written(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` in the shared work area, in a folder per value of ``partition_by``, and read it back.

    Cuts the lineage: a later step that loses an executor rereads these files
    instead of repeating the work. Reading with the known schema also makes an
    empty result readable.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_files(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system that holds ``path``, a plain path or a URI, and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(path if "://" in path else f"file://{os.path.abspath(path.removeprefix('file:'))}")


def id_remainder(id_column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable way to set rows aside."""
    return F.crc32(F.col(id_column).cast("string")) % modulus


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and \\x09-\\x0D, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], *fields: T.StructField) -> DataFrame:
    """Run ``function`` over small Arrow batches of ``df``; it appends or replaces ``fields``."""
    new = {f.name for f in fields}

    def run(batches: Batches) -> Batches:
        small = (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE))
        return function(small)

    return df.mapInArrow(run, T.StructType([*(f for f in df.schema if f.name not in new), *fields]))


def add_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with the columns ``new`` at its end, in place of any of the same name."""
    kept = [name for name in batch.schema.names if name not in new]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *new.values()], [*kept, *new])


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Within the block, jobs run with ``key`` set to ``value``."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def fewer_rows_at_once(spark: SparkSession, rows: int):
    """Within the block, jobs hand rows to Python in batches of at most ``rows``: for rows of many kilobytes."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def shuffles_dropped(spark: SparkSession):
    """Within the block, what a job has shuffled is deleted when the job ends, not when its DataFrame is forgotten."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
