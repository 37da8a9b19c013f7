"""Row-set comparison of a Spark result with a reference result (floats with a tolerance)."""

import datetime
import math

import duckdb
import pandas as pd

from myceliq.sources.tables import SCHEMAS


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "shape") and getattr(v, "shape", ()) != ()):
        return [_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v)]
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, str(x)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    expected = expected[list(actual.columns)]
    a = sorted([tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)], key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for col, x, y in zip(actual.columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (col, ra, re_)
            elif hasattr(x, "date") and hasattr(y, "date") and not isinstance(x, str):
                assert str(x)[:26] == str(y)[:26], (col, ra, re_)
            else:
                assert x == y or str(x) == str(y), (col, ra, re_)
