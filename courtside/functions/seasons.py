"""Season arithmetic and career averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season_label(year: Column) -> Column:
    """A starting year as its season label: 2003 -> '2003-04', 1999 -> '1999-00'."""
    return F.when(
        year.isNotNull(),
        F.concat(year.cast("string"), F.lit("-"), F.lpad(F.pmod(year + 1, F.lit(100)).cast("string"), 2, "0")),
    )


def season_of_date(d: Column) -> Column:
    """The season a date belongs to: July to June, so 2026-03-06 is '2025-26'."""
    start = F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1)
    return season_label(start)


def season_year(season_id: Column) -> Column:
    """The first run of four consecutive digits of a season id, as int, or null.

    '2003-04' gives 2003; '22003' gives 2200, the first four digits.
    """
    digits = F.regexp_extract(season_id, r"([0-9]{4})", 1)
    return F.when(digits != "", digits.try_cast("int"))


def points_per_game(points: Column, games: Column) -> Column:
    """points / games rounded to 2 places, halves to even on the scaled value; null when games is 0."""
    return F.rint(F.try_divide(points.cast("double"), games.cast("double")) * 100.0) / 100.0
