"""Comparison helpers: run reference SQL in DuckDB and compare rows as multisets."""

from __future__ import annotations

import contextlib
import datetime
import io
import os
import re

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)


def exchange_inputs(df) -> list[str]:
    """The column lists entering every shuffle of the formatted plan."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    return [
        line for section in sections if re.match(r"\(\d+\) (Exchange|ShuffleQueryStage)", section)
        for line in section.splitlines() if line.startswith("Input")
    ]
