"""Running reference SQL in DuckDB over the same Parquet tables.

Each query's reference SQL (``plans/sql/<query>.sql``) states what the
query returns over views named after the raw tables.  :func:`compare`
runs both and reports the rows that differ, after normalising types
(timestamps to UTC, decimals and floats to a tolerance, arrays to tuples,
JSON object or array text to its parsed value, so key order and spacing do
not matter).
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from pathlib import Path

SQL_DIR = Path(__file__).parent.parent / "lakeward" / "plans" / "sql"


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over views of every table under ``root``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, str) and v[:1] in ("{", "["):
        try:
            return ("json", _norm(json.loads(v), places))
        except ValueError:
            return v
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    """Rows as sorted tuples of comparable plain values."""
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, root: str, places: int = 6) -> tuple[list[tuple], list[tuple]]:
    """Rows only in the Spark result and rows only in the SQL result."""
    cols, ref = duckdb_rows(sql, root)
    got = spark_df.select(*cols).collect()
    a, b = normalise(got, places), normalise(ref, places)
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    return sorted((ca - cb).elements(), key=str), sorted((cb - ca).elements(), key=str)
