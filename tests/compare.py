"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("plant_registry", "generators", "unit_facilities", "unit_emissions", "fuel_receipts",
              "plant_regions", "generation_by_fuel", "hourly_load", "market_prices", "hub_prices",
              "state_hubs", "benchmark_prices")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        return _norm(v) if isinstance(v, float) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        # Both engines run in UTC; compare instants as naive UTC values.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            v = _norm(v)
            if hasattr(v, "date") and type(v).__name__ in ("datetime", "Timestamp") and v.hour == 0 \
                    and v.minute == 0 and v.second == 0 and v.tzinfo is None:
                v = v.date()
            if isinstance(v, bool):
                v = bool(v)
            elif isinstance(v, int):
                v = int(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=_key)


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def compare_frames(spark_df: pd.DataFrame, sql_df: pd.DataFrame, columns=None) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    columns = list(columns or spark_df.columns)
    problems = []
    missing = [c for c in columns if c not in sql_df.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    if len(spark_df) != len(sql_df):
        problems.append(f"row count {len(spark_df)} != {len(sql_df)}")
    a, b = rows_of(spark_df, columns), rows_of(sql_df, columns)
    for i, (ra, rb) in enumerate(zip(a, b)):
        bad = [c for c, x, y in zip(columns, ra, rb) if not same_value(x, y)]
        if bad:
            problems.append(f"row {i}: {bad}: spark={ra} sql={rb}")
            if len(problems) > 5:
                break
    return problems
