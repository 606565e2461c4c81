"""Loading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Column pruning and filters written after this call reach the Parquet scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
