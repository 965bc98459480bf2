"""Helpers to compare a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "users", "interest_map", "runners", "pizza_menu",
    "site_events", "page_hierarchy", "campaigns", "customer_transactions", "customer_nodes",
    "subscriptions", "weekly_sales", "basket_lines", "product_details", "interest_metrics",
    "pizza_orders", "runner_orders", "orders", "lineitem", "part",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the tables of ``root`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the row bags match (floats within ``rel``), else a description."""
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    if len(na) != len(nb):
        return f"row counts differ: {len(na)} vs {len(nb)}"
    for i, (ra, rb) in enumerate(zip(na, nb)):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {ra} vs {rb}"
            elif x != y:
                return f"row {i}: {ra} vs {rb}"
    return None


def compare_with_sql(df, root: str, sql: str) -> str | None:
    """Compare a Spark DataFrame with the reference SQL on the same tables."""
    cols, ref = duckdb_rows(root, sql)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    return same_rows(got, ref)
