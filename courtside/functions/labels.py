"""Published labels for a home win probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confidence bands of a home win probability p, first match wins:
# p >= .85 or <= .15 'Very Strong Edge'; >= .75 or <= .25 'Clear Edge';
# >= .60 or <= .40 'Slight Edge'; anything else 'Even Match'.
CONFIDENCE_BANDS = [
    (0.85, 0.15, "Very Strong Edge"),
    (0.75, 0.25, "Clear Edge"),
    (0.60, 0.40, "Slight Edge"),
]
EVEN_MATCH = "Even Match"


def confidence_label(p: Column) -> Column:
    """The confidence label of a home win probability; null stays null."""
    expr = None
    for high, low, label in CONFIDENCE_BANDS:
        cond = (p >= high) | (p <= low)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(p.isNotNull(), expr.otherwise(EVEN_MATCH))


def pick_side(p: Column, home: Column, away: Column) -> Column:
    """The home team when p > 0.5, otherwise the away team (a coin flip goes away)."""
    return F.when(p > 0.5, home).otherwise(away)
