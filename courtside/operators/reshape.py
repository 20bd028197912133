"""Generic reshaping: flattening nested structs into prefixed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(path: list[str], dtype: T.StructType, sep: str) -> list[Column]:
    out = []
    for f in dtype.fields:
        here = [*path, f.name]
        if isinstance(f.dataType, T.StructType):
            out += _leaves(here, f.dataType, sep)
        else:
            ref = ".".join(f"`{p}`" for p in here)
            out.append(F.col(ref).alias(sep.join(here)))
    return out


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column with one column per leaf, named parent<sep>child, placed last.

    Deeper levels join all their parents' names the same way. Arrays are left as they are.
    """
    plain, nested = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            nested += _leaves([f.name], f.dataType, sep)
        else:
            plain.append(F.col(f"`{f.name}`"))
    return df.select(*plain, *nested)
