"""Comparison helpers: run a reference statement in DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        # A struct compares as its named fields, like a struct returned as a dict.
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _canon_json(v):
    import json

    return None if v is None else json.dumps(json.loads(v), sort_keys=True)


def _rows(cols, rows, json_cols):
    idx = {i for i, c in enumerate(cols) if c in json_cols}
    return [tuple(_canon_json(x) if i in idx else _norm(x) for i, x in enumerate(r)) for r in rows]


def spark_rows(df, json_cols=("record",)):
    return df.columns, _rows(df.columns, df.collect(), json_cols)


def assert_same_rows(df, base_dir: str, sql: str, check_order: bool = False, json_cols=("record",)):
    s_cols, s_rows = spark_rows(df, json_cols)
    d_cols, d_rows = duck_rows(base_dir, sql)
    d_rows = _rows(d_cols, d_rows, json_cols)
    assert s_cols == d_cols, (s_cols, d_cols)
    if check_order:
        assert s_rows == d_rows
        return
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows; "
            f"only in spark: {only_s}; only in reference: {only_d}"
        )
