"""Run one job from the command line.

    python -m claimstar JOB FOLDER [--set NAME=VALUE ...] [--output PATH] [--rows N]

On a cluster, spark-submit a two-line script that calls
claimstar.__main__.main(), with the package shipped by --py-files.

FOLDER holds the raw tables as Parquet (provider_service_lines.parquet,
enforcement_actions.parquet, diagnosis_code_lines.parquet). The result is
shown, or written as Parquet to PATH, which must not exist yet. --set gives a
parameter of the job, such as departments=Surgery,Diagnostics.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from claimstar import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
        and name not in {"staging", "model"}
    )


def job_settings(job: str, given: list[str]) -> dict[str, object]:
    """NAME=VALUE texts as arguments of a job, whole numbers where its default is one."""
    known = {n: p.default for n, p in list(inspect.signature(getattr(jobs, job)).parameters.items())[2:]}
    out: dict[str, object] = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            raise ValueError(f"{job} has no parameter {name!r}; it has: {', '.join(known) or 'none'}")
        out[name] = int(value) if isinstance(known[name], int) else value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimstar", description="Run a claims billing job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder of raw tables (Parquet)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--output", help="write the result as Parquet to this new path instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show (default 50)")
    args = parser.parse_args(argv)
    try:
        settings = job_settings(args.job, args.set)
    except ValueError as e:
        parser.error(str(e))
    spark = SparkSession.builder.appName(f"claimstar-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder, **settings)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
