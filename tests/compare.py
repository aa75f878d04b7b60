"""Helpers that compare a Spark report with its DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("products", "bookings", "booking_landings", "buildings", "prices", "filter_requests", "currency_views")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    s_names, s_rows = spark_result
    d_names, d_rows = duck_result
    if s_names != d_names:
        return f"columns differ: spark={s_names} duckdb={d_names}"
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)}\n only spark: {only_s}\n only duckdb: {only_d}"


def diff_in_duckdb(df, base: str, sql: str, limit: int = 5) -> str | None:
    """Compare a Spark result with a reference statement as multisets, inside DuckDB.

    The Spark rows travel as Arrow; both sides are compared with ``EXCEPT ALL`` in each
    direction, doubles rounded to nine places.
    """
    import pyarrow as pa

    table = df.toArrow()
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    con.register("spark_result", table)
    con.execute(f"CREATE TEMP TABLE reference_result AS {sql}")
    ref_names = [r[0] for r in con.execute("DESCRIBE reference_result").fetchall()]
    if table.column_names != ref_names:
        return f"columns differ: spark={table.column_names} duckdb={ref_names}"

    def select(source):
        cols = []
        for field in table.schema:
            name = f'"{field.name}"'
            cols.append(f"round({name}, 9) AS {name}" if pa.types.is_floating(field.type) else name)
        return f"SELECT {', '.join(cols)} FROM {source}"

    only_spark = con.execute(f"{select('spark_result')} EXCEPT ALL {select('reference_result')}").fetchall()
    only_ref = con.execute(f"{select('reference_result')} EXCEPT ALL {select('spark_result')}").fetchall()
    if not only_spark and not only_ref:
        return None
    n_ref = con.execute("SELECT count(*) FROM reference_result").fetchall()[0][0]
    return (f"rows differ: spark={table.num_rows} duckdb={n_ref}\n only spark: {only_spark[:limit]}\n"
            f" only duckdb: {only_ref[:limit]}")
