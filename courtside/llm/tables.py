"""Reading input tables, and staging intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.session import staged

__all__ = ["read_table", "staged"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``, on whatever file system holds it."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
