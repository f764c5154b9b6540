"""Compare a report with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from erpwise.sources.schemas import TABLE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def hashable(rows: list[tuple]) -> list[tuple]:
    """The rows with their lists as tuples."""
    return [tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows]


def same_bag(left: list[tuple], right: list[tuple]) -> bool:
    return Counter(left) == Counter(right)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only in report: {only_l}; only in SQL: {only_r}"
