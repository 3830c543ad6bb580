"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _is_float(v) -> bool:
    return isinstance(v, float)


def _key(row):
    return tuple((0, "") if _is_float(v) else (1, repr(v)) if v is None else (2, repr(v)) for v in row)


def same_rows(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-15) -> tuple[bool, str]:
    """Multiset equality of two row lists; float columns compare within a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if _is_float(u) or _is_float(v):
                if u is None or v is None or not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"rows differ: {x} vs {y}"
            elif u != v:
                return False, f"rows differ: {x} vs {y}"
    return True, ""
