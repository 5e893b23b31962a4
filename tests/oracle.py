"""Compare a DataFrame with DuckDB's answer to reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["login_log", "accounts", "shop_orders", "coupon_rules", "mask_rules", "chat_messages", "word_stream",
          "visit_lines", "departments", "employees", "exam_scores", "broker_records"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_matches(df, sql: str, data_dir: str):
    cols, expected = duck(sql, data_dir)
    assert list(df.columns) == cols
    got = bag(df.collect())
    want = bag(expected)
    assert got == want, f"extra {list((got - want).items())[:2]} missing {list((want - got).items())[:2]}"
