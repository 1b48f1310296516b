"""SQL stating the expected result of the claims jobs, written for DuckDB over
the raw tables registered as views under their names (provider_service_lines,
enforcement_actions, diagnosis_code_lines). The tests run each job in Spark
and its SQL in DuckDB and compare the rows.

`sql/star_schema.sql` rebuilds the staging-to-model steps as common table
expressions; each `sql/<job>.sql` states one job's result over them. Those in
`sql/reconciled/` use the model of the reconciled service lines. Jobs
whose output carries surrogate keys (their values are open) have no entry.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("claimstar.plans") / "sql"


def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text(encoding="utf-8")


def star_schema_ctes() -> str:
    return _read("star_schema")


def job_sql(name: str) -> str:
    """Full SQL of one job: the model's CTEs followed by the job's query."""
    body = _read(name)
    return f"WITH {star_schema_ctes()}\n{body}"


def over_lines(lines_sql: str, body: str) -> str:
    """A query over the model of other service lines, which `lines_sql` selects."""
    star = star_schema_ctes().replace("FROM provider_service_lines", "FROM chosen_lines")
    return f"WITH chosen_lines AS MATERIALIZED (\n{lines_sql}\n),\n{star}\n{body}"


def expected_queries() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "star_schema.sql")
    reconciled = {p.name[:-4]: over_lines(job_sql("reconcile_service_lines"), p.read_text(encoding="utf-8"))
                  for p in (_SQL / "reconciled").iterdir()}
    return {n: job_sql(n) for n in names} | reconciled
