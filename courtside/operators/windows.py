"""Trailing windows that never look ahead.

Every frame is ``rowsBetween(-n, -1)``: the current game is excluded, so a
game's own result can never leak into its features. Frames are ordered by
(GAME_DATE, GAME_ID), a total order within a team, since a team plays a game
once. All expressions over the same key share their windows, so the number of
shuffles doesn't depend on how many columns a feature set has.

Scale note: ``trailing`` alone keeps a key's rows in one window partition. Use
``over_trailing`` where one key may hold a large share of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ORDER = ["GAME_DATE", "GAME_ID"]


def trailing(keys: Sequence[str], n: int, order: Sequence[str] = ORDER) -> WindowSpec:
    """The previous ``n`` rows of the same key, current row excluded."""
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(-n, -1)


_BUCKET = "_trail_bucket"
_PLACE = "_trail_place"
_AFTER = "_trail_after"


def year_bucket(date_col: str = "GAME_DATE") -> Column:
    """A time bucket monotone in the window order: the year, with undated rows first."""
    return F.coalesce(F.year(F.col(date_col)), F.lit(-1))


def over_trailing(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    columns: Callable[[WindowSpec], Sequence[Column]],
    order: Sequence[str] = ORDER,
    bucket: Column | None = None,
) -> DataFrame:
    """``df`` plus ``columns(w)``, where ``w`` is each key's previous ``n`` rows.

    A key holding a large share of the rows is spread over many tasks: rows are
    partitioned by key and time bucket, where the frames of all but a bucket's
    first ``n`` rows are complete. Those first rows reach into earlier buckets,
    but never past a bucket's last ``n`` rows. So a second window, by key alone,
    sees only the first and last ``n`` rows of every bucket and gives the first
    ones the frames they have over the whole key. That is one shuffle of all
    rows and one of the rows at bucket edges.
    """
    part = Window.partitionBy(*keys, _BUCKET)
    place = F.row_number().over(part.orderBy(*order))
    placed = df.withColumn(_BUCKET, year_bucket() if bucket is None else bucket).withColumns(
        {_PLACE: place, _AFTER: F.count(F.lit(1)).over(part) - place}
    )
    first, last = F.col(_PLACE) <= n, F.col(_AFTER) < n
    inner = placed.select("*", *columns(part.orderBy(*order).rowsBetween(-n, -1))).where(~first)
    edge = placed.where(first | last).select("*", *columns(trailing(keys, n, order))).where(first)
    return inner.unionByName(edge).drop(_BUCKET, _PLACE, _AFTER)


def strict_mean(x: Column, w: WindowSpec, n: int) -> Column:
    """Mean over the frame, but 0 unless all ``n`` rows exist and are non-null."""
    return F.when(F.count(x).over(w) == n, F.avg(x).over(w)).otherwise(F.lit(0.0))


def mean(x: Column, w: WindowSpec) -> Column:
    """Mean over the frame; null when the frame is empty."""
    return F.avg(x).over(w)


def std(x: Column, w: WindowSpec) -> Column:
    """Sample standard deviation over the frame; 0 with fewer than two rows."""
    return F.coalesce(F.stddev_samp(x).over(w), F.lit(0.0))


def wins(win: Column, w: WindowSpec) -> Column:
    """Number of wins in the frame (0 on an empty frame)."""
    return F.coalesce(F.sum(win).over(w), F.lit(0)).cast("bigint")


def non_wins(win: Column, w: WindowSpec) -> Column:
    """Number of non-wins in the frame (0 on an empty frame)."""
    return F.coalesce(F.sum(F.lit(1) - win).over(w), F.lit(0)).cast("bigint")


def rolling_mean_strict(df: DataFrame, stats: Sequence[str], n: int = 5, keys=("SEASON", "TEAM_ID")) -> DataFrame:
    """X_rolling: mean of the previous ``n`` games in the same season, 0 until ``n`` exist."""
    w = trailing(list(keys), n)
    return df.withColumns({f"{x}_rolling": strict_mean(F.col(x), w, n) for x in stats})


def zero_filled(df: DataFrame, stats: dict[str, Column]) -> DataFrame:
    """Add the statistic inputs with nulls as 0."""
    return df.withColumns({name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in stats.items()})
