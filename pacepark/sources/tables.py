"""Reading named tables from a folder of Parquet tables.

A table ``name`` lives at ``{tables_dir}/{name}.parquet`` (a file or a folder
of part files). Reads go through ``spark.read.parquet`` so column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Whole named table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
