"""Column expressions: typed parsing of landed text, season arithmetic, labels.

Everything here returns a ``pyspark.sql.Column`` built from native Spark
functions, so it stays inside whole-stage code generation.
"""

from courtside.functions.parsing import (
    date_prefix,
    minutes_decimal,
    plain_decimal,
    plain_int,
)
from courtside.functions.seasons import (
    points_per_game,
    season_label,
    season_of_date,
    season_year,
)
from courtside.functions.labels import confidence_label, pick_side

__all__ = [
    "confidence_label",
    "date_prefix",
    "minutes_decimal",
    "pick_side",
    "plain_decimal",
    "plain_int",
    "points_per_game",
    "season_label",
    "season_of_date",
    "season_year",
]
