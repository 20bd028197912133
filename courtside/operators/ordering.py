"""Global row positions without a single-partition window.

An unpartitioned ``row_number()`` moves every row into one task, and numbering
rows per date still puts a whole date in one task when one date holds much of
the data. Instead rows are range-partitioned on the full ordering key, which is
unique, so Spark's sampled range bounds cut even a crowded date across
partitions. Each partition is sorted and its rows are numbered as they are
written, so all rows are shuffled once. The row counts per range partition (a
table of at most partitions x groups rows) give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import staged

CHRONOLOGICAL = ["GAME_DATE", "GAME_ID", "TEAM_ID"]
PART = "_range_part"
PLACE = "_range_place"


def numbered_by_range(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` in the order of ``keys``, with range partitions and a number that grows with the order.

    Store the result before it is read: another run could cut the ranges elsewhere.
    """
    spread = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return spread.sortWithinPartitions(*keys).withColumn(PLACE, F.monotonically_increasing_id())


def positions_of(numbered: DataFrame, out: str = "row_number", groups: Sequence[str] = ()) -> DataFrame:
    """The stored rows of numbered_by_range() with their position per ``groups``, the first of its keys."""
    # The number's upper bits are the partition's, the lower 33 count its rows.
    ranged = numbered.withColumn(PART, F.shiftright(PLACE, 33))
    counts = ranged.groupBy(*groups, PART).agg(F.count(F.lit(1)).alias("_c"), F.min(PLACE).alias("_first"))
    by_part = Window.partitionBy(*groups).orderBy(PART)
    offsets = counts.select(
        *groups,
        PART,
        (F.coalesce(F.sum("_c").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("_first")).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*groups)).alias("_n"),
    )
    # The offset table is bounded by partitions x groups; null-safe keys keep null groups.
    cond = [ranged[k].eqNullSafe(offsets[k]) for k in [*groups, PART]]
    joined = ranged.join(F.broadcast(offsets), cond).drop(*[offsets[k] for k in [*groups, PART]])
    return joined.withColumn(out, (F.col("_off") + F.col(PLACE) + 1).cast("bigint")).drop("_off", PART, PLACE)


def positions_by_range(
    df: DataFrame,
    order: Sequence[str],
    out: str = "row_number",
    groups: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``order``, restarting per ``groups``.

    ``order`` must identify a row within its group. Adds ``out`` and ``_n``
    (the group's row count).
    """
    return positions_of(staged(numbered_by_range(df, [*groups, *order], partitions), "ranges"), out, groups)


def chronological_positions(df: DataFrame, groups: Sequence[str] = (), out: str = "row_number") -> DataFrame:
    """Position in (GAME_DATE, GAME_ID, TEAM_ID) order."""
    return positions_by_range(df, CHRONOLOGICAL, out, groups)
