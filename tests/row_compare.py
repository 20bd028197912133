"""Comparing DataFrames by their rows."""


def rows_of(df):
    """Rows of a DataFrame as sortable tuples, floats rounded."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def _norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)
