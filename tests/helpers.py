"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "feed_files",
    "vendor_registry",
    "vendor_mappings",
    "validation_rules",
    "publication_aliases",
    "stage_configs",
    "run_events",
    "documents",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the snapshot registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def canon(rows) -> list:
    """Rows as sorted tuples of normalised values (order and float noise removed)."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list:
    return canon(tuple(r) for r in df.collect())
