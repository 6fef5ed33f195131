"""Row-set comparison of a Spark result with a DuckDB oracle statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["invoice_lines", "invoice_feed", "market_codes", "segment_centroids", "feature_scaling",
              "score_requests", "anchor_requests", "view_filters"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(map(_plain, v))
    return v


def _same(x, y) -> bool:
    """Equal values; where either is a double, equal to nine digits."""
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(map(_same, x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y))
    return x == y


def _order(row) -> tuple:
    """Exact values decide first, so that doubles which differ in the last digits do not pair different rows."""
    numbers = (float, decimal.Decimal)
    return (tuple(str(v) for v in row if not isinstance(v, numbers)),
            tuple(f"{v:.6e}" for v in row if isinstance(v, numbers)))


def rows_equal(spark_rows, duck_rows, columns):
    """Compare as multisets and list up to six differences; decimals must be equal to the last digit."""
    a, b = (sorted((_plain(tuple(r)) for r in rows), key=_order) for rows in (spark_rows, duck_rows))
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    problems = [f"{c}: {x!r} != {y!r} in {ra}" for ra, rb in zip(a, b) for c, x, y in zip(columns, ra, rb) if not _same(x, y)]
    return problems[:6]
