"""Order-insensitive comparison of result rows from two engines.

Rows are compared as multisets. Decimals and integers must match exactly;
doubles within a relative tolerance.
"""

from __future__ import annotations

import math
from decimal import Decimal


def _canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        return (2, "nan") if math.isnan(v) else (2, f"{v:.6e}")
    if isinstance(v, Decimal):
        return (3, format(v.normalize(), "f"))
    if isinstance(v, int):
        return (3, format(Decimal(v).normalize(), "f"))
    return (4, str(v))


def _key(row):
    return tuple(_canon(v) if not isinstance(v, float) else (2, "") for v in row) + tuple(
        _canon(v) for v in row if isinstance(v, float)
    )


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (int, Decimal)) and isinstance(b, (int, Decimal)) and not isinstance(a, bool):
        return Decimal(a) == Decimal(b)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they agree."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= show:
                break
    return problems


def duckdb_rows(folder: str, sql: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB with the folder's Parquet tables as views."""
    import os

    import duckdb

    con = duckdb.connect()
    names = tables or ["provider_service_lines", "enforcement_actions", "diagnosis_code_lines"]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(folder, n + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]
