"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "cadastral_offices",
    "cadastral_territories",
    "property_rows",
    "property_store",
    "address_points",
    "geocode_responses",
    "workbooks",
    "workbook_lines",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.0000001")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    cols = columns or spark_df.columns
    got = bag(tuple(r) for r in spark_df.select(*cols).collect())
    rel = con.sql(sql)
    ref_cols = rel.columns
    missing = [c for c in cols if c not in ref_cols]
    assert not missing, f"SQL result lacks columns {missing}"
    want = bag(con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall())
    extra, lost = got - want, want - got
    assert not extra and not lost, f"{sum(extra.values())} extra, {sum(lost.values())} missing; e.g. extra {list(extra)[:2]} missing {list(lost)[:2]}"
