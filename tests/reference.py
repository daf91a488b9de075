"""Run reference SQL in DuckDB over a folder of Parquet tables and compare with a Spark result."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, int):
        return ("d", str(Decimal(v).normalize()))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_equal(spark_df, con, sql: str):
    """(equal, spark-only rows, sql-only rows) comparing as multisets over the Spark columns."""
    cols = spark_df.columns
    rel = con.sql(sql)
    names = rel.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]
    if len(got) != len(want):
        return False, got[:5], want[:5]
    key = _exact_key
    got, want = sorted(got, key=key), sorted(want, key=key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    return not bad, [g for g, _ in bad[:5]], [w for _, w in bad[:5]]


def _exact_key(row):
    """Sort key that ignores float values (compared with a tolerance afterwards)."""
    return repr(tuple(("f",) if isinstance(v, tuple) and v and v[0] == "f" else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is None and b[1] is None
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and not (a and a[0] in ("d", "t")):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b
