"""Schema-checked Parquet reads of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    An explicit schema skips inference and lets Catalyst prune columns and push filters
    into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
