"""Comparing all members of a group in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_places() -> Column:
    """The blocks that a member takes part in, as an array of structs (i, j).

    Reads columns ``part`` and ``parts``: the member's part of its group and their number.
    Every two parts meet in the block of their numbers, so each member goes to ``parts`` blocks.
    """
    return F.expr("transform(sequence(0, parts - 1), x -> struct(least(part, x) AS i, greatest(part, x) AS j))")


def all_blocks() -> Column:
    """Every block of a group of ``parts`` parts, for a member that all others must meet."""
    return F.expr(
        "flatten(transform(sequence(0, parts - 1), i -> transform(sequence(i, parts - 1), j -> struct(i AS i, j AS j))))"
    )
