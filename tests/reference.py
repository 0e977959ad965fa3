"""Run reference SQL in DuckDB and compare result bags with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from cowrie.jobs.reference_sql import load_sql
from cowrie.sources.schemas import RAW_TABLES


def duckdb_rows(sf_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf_dir}/{table}.parquet')")
    rel = con.sql(load_sql(name))
    return rel.columns, rel.fetchall()


def normalize(value):
    if isinstance(value, Decimal):
        return ("dec", format(value.quantize(Decimal("1e-12")).normalize(), "f"))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.9g}"))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normalize(v) for v in value))
    if value is None:
        return ("null",)
    return ("str", str(value))


def bag(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def compare(spark_df, sf_dir: str, name: str) -> list[str]:
    """Differences between a Spark result and the reference SQL (empty when
    the columns and the bags of rows agree)."""
    columns, expected = duckdb_rows(sf_dir, name)
    problems = []
    if list(spark_df.columns) != list(columns):
        problems.append(f"columns {spark_df.columns} != {columns}")
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(expected)
    if got != want:
        missing = [r for r in want if r not in got][:3]
        extra = [r for r in got if r not in want][:3]
        problems.append(f"rows {len(got)} vs {len(want)}; missing {missing}; unexpected {extra}")
    return problems
