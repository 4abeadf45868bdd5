"""Order-insensitive comparison of query results (floats to 6 places, NaN as missing)."""

import math

import pandas as pd


def norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "isoformat"):
        text = str(v)[:26].replace("T", " ")
        return text[:-9] if text.endswith(" 00:00:00") else text
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf) -> list:
    return sorted((tuple(norm_value(x) for x in rec) for rec in pdf.itertuples(index=False)),
                  key=repr)


def assert_same(got, want) -> None:
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    if g != w:
        ws, gs = set(w), set(g)
        extra = [r for r in g if r not in ws][:3]
        missing = [r for r in w if r not in gs][:3]
        raise AssertionError(f"{len(g)} vs {len(w)} rows; extra {extra}; missing {missing}")
