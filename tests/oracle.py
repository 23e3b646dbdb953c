"""Compare a Spark result with the rows DuckDB returns for a SQL statement of it."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

TABLES = ("watchlist", "quote_responses", "topic_records", "price_ticks", "viewer_settings")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _split(row):
    """(exact part, float part) of a normalized row; floats are compared with a tolerance."""
    exact = tuple(v if not isinstance(v, float) else None for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(a, b))


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    """Multiset equality, floats equal within ``rel`` (NaN equals NaN)."""
    if len(a) != len(b):
        return False
    a = [tuple(_norm(v) for v in r) for r in a]
    b = [tuple(_norm(v) for v in r) for r in b]
    groups: dict = {}
    for r in a:
        e, f = _split(r)
        groups.setdefault(e, [[], []])[0].append(f)
    for r in b:
        e, f = _split(r)
        if e not in groups:
            return False
        groups[e][1].append(f)
    for fa, fb in groups.values():
        if len(fa) != len(fb):
            return False
        for x, y in zip(sorted(fa), sorted(fb)):
            if not _close(x, y, rel):
                return False
    return True


def compare(spark_df, tables_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> list[str]:
    """Problems found comparing ``spark_df`` with the SQL rows; empty when they agree."""
    cols, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        bad = [i for i, (x, y) in enumerate(zip(got, exp)) if not same_rows([x], [y], rel)]
        if len(got) != len(exp) or bad:
            i = bad[0] if bad else min(len(got), len(exp))
            problems.append(f"ordered rows differ ({len(got)} vs {len(exp)}) from row {i}: "
                            f"{got[i:i + 2]} vs {exp[i:i + 2]}")
        return problems
    if not same_rows(got, exp, rel):
        ca, cb = Counter(got), Counter(exp)
        problems.append(f"rows differ: {len(got)} spark vs {len(exp)} sql; "
                        f"only in spark {list((ca - cb).items())[:3]}; only in sql {list((cb - ca).items())[:3]}")
    return problems
