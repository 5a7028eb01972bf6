"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "seqintake", "plans", "sql")


def oracle_names() -> list[str]:
    return sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def oracle_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def multiset(cols: list[str], rows, order: list[str]) -> list[tuple]:
    idx = [cols.index(c) for c in order]
    out = [tuple(norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=repr)


def compare(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """True when the Spark DataFrame and the SQL give the same multiset of rows."""
    spark_cols = df.columns
    got = multiset(spark_cols, [tuple(r) for r in df.collect()], spark_cols)
    cols, rows = duckdb_rows(tables_dir, sql)
    missing = [c for c in spark_cols if c not in cols]
    if missing:
        return False, f"oracle lacks columns {missing}"
    want = multiset(cols, rows, spark_cols)
    if got == want:
        return True, f"{len(got)} rows"
    extra = [r for r in got if r not in want][:5]
    lack = [r for r in want if r not in got][:5]
    return False, f"spark {len(got)} vs oracle {len(want)} rows; only spark: {extra}; only oracle: {lack}"
