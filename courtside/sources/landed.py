"""Scanning landed responses and picking the fetch that counts.

Landed tables hold every fetch as received: repeats, corrections and late
arrivals. Two primitives recur in every reader:

* ``latest_per_key`` keeps the fetch with the greatest ``fetched_at`` per request
  key. It is a ``row_number() == 1`` window, which Spark plans as a partial
  ``WindowGroupLimit`` below the exchange, so only one candidate per key and map
  task crosses the shuffle.
* ``result_set_rows`` turns a tabular result set into one row per data row with
  the cells matched to ``headers`` by name, whatever their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.schemas import LANDED
from courtside.session import hadoop_path


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a landed table under ``root``: ``<name>.parquet``, a file or folder, else the folder ``<name>``."""
    named, plain = f"{root.rstrip('/')}/{name}.parquet", f"{root.rstrip('/')}/{name}"
    for candidate in (named, plain):
        fs, path = hadoop_path(spark, candidate)
        if fs.exists(path):
            return candidate
    return named


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(table_path(spark, root, name))


def latest_per_key(df: DataFrame, keys: Sequence[str], *tie_break: Column) -> DataFrame:
    """Keep, per key, the row with the greatest ``fetched_at``.

    Rows equal in key and ``fetched_at`` are copies of one response, so any of
    them may stand for it; ``tie_break`` orders the rest when they are not.
    """
    order = [F.col("fetched_at").desc(), *tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def result_sets(df: DataFrame, name: str | Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per result set named ``name`` in each response, with ``keep`` columns."""
    names = [name] if isinstance(name, str) else list(name)
    return (
        df.select(*keep, F.posexplode("payload.resultSets").alias("set_pos", "rs"))
        .where(F.col("rs.name").isin(names))
        .select(
            *keep,
            "set_pos",
            F.col("rs.name").alias("set_name"),
            F.col("rs.headers").alias("headers"),
            F.col("rs.rowSet").alias("rows"),
        )
    )


def result_set_rows(
    df: DataFrame,
    name: str | Sequence[str],
    headers: Sequence[str],
    keep: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """One row per data row of the named result set, cells matched by header name.

    Header positions are looked up once per result set, before the rows are
    exploded. A header the set lacks gives null. ``position`` names an optional
    0-based row-position column, used to keep the first of repeated rows;
    ``set_pos`` is the set's position among the response's result sets.
    """
    sets = result_sets(df, name, keep)
    idx = {h: F.array_position("headers", h).cast("int") - 1 for h in headers}
    sets = sets.select(*keep, "set_pos", "set_name", "rows", *[v.alias(f"_i{n}") for n, v in enumerate(idx.values())])
    exploded = sets.select(
        *keep,
        "set_pos",
        "set_name",
        *[f"_i{n}" for n in range(len(headers))],
        F.posexplode("rows").alias("_pos", "_row"),
    )
    cells = [F.get(F.col("_row"), F.col(f"_i{n}")).alias(h) for n, h in enumerate(headers)]
    extra = [F.col("_pos").alias(position)] if position else []
    return exploded.select(*keep, "set_pos", "set_name", *extra, *cells)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in the given order (a bounded top-1 per key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
