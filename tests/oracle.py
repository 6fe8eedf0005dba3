"""Compares Spark results with reference SQL run by DuckDB over the same lake."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LAKE_TABLES = ["vendas", "vendas_lote", "clientes", "produtos", "preco_competidores"]


def duck(lake_root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LAKE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{lake_root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("d", v)
    if v is None:
        return ("",)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    return a == b


def _row_key(row):
    return tuple(_norm(v) for v in row)


def rows_of(df) -> list[tuple]:
    return [tuple(list(x) if isinstance(x, list) else x for x in r) for r in df.collect()]


def compare(spark_df, con, sql: str, check_names: bool = True) -> list[str]:
    """Differences between a Spark result and the SQL's rows, as a bag."""
    rel = con.sql(sql)
    expected = [tuple(r) for r in rel.fetchall()]
    got = rows_of(spark_df)
    problems = []
    if check_names and [c.lower() for c in spark_df.columns] != [c.lower() for c in rel.columns]:
        problems.append(f"columns {spark_df.columns} != {rel.columns}")
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    got.sort(key=_row_key)
    expected.sort(key=_row_key)
    for a, b in zip(got, expected):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {a} != {b}")
            if len(problems) > 5:
                break
    return problems
