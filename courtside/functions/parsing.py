"""Typed parsing of the text cells the API sends.

ANSI mode is on, so a bad cast raises; every parser here first checks the text
against a pattern and only then casts, giving null (or 0 for minutes) for
anything that is not a plain number. Surrounding white space is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer: optional sign, digits only.
PLAIN_INT = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_int(c: Column | str, kind: str = "bigint") -> Column:
    """The cell as an integer when it is a plain integer, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INT), c.try_cast(kind))


def plain_decimal(c: Column | str) -> Column:
    """The cell as a double when it is a plain decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def minutes_decimal(c: Column | str) -> Column:
    """Minutes text as decimal minutes.

    'M:S' with both parts plain decimal numbers gives M + S / 60, a plain decimal
    number gives itself, and anything else (null, '', 'DNP', '34:', '1:2:3',
    'PT34M21.00S') gives 0.
    """
    c = _col(c)
    parts = F.split(c, ":", -1)
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    two_plain = (F.size(parts) == 2) & first.rlike(PLAIN_DECIMAL) & second.rlike(PLAIN_DECIMAL)
    return (
        F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
        .when(two_plain, first.try_cast("double") + second.try_cast("double") / F.lit(60.0))
        .otherwise(F.lit(0.0))
    )


def date_prefix(c: Column | str) -> Column:
    """The first ten characters of a date cell ('2026-03-05T00:00:00') as a date."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")
