"""DuckDB views of the source tables, for comparing jobs with SQL."""

from __future__ import annotations

import os

import duckdb

SOURCE_TABLES = [
    "churn_raw", "inbox_lines", "file_manifest", "landing_log", "model_registry", "model_scores", "holdout_scores"
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over the source tables, each registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
