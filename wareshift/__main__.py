"""Run a bundled job from the command line.

    spark-submit --py-files wareshift.zip -m wareshift migrate_table /data/snapshot --param source_table=LEDGER_ENTRIES
    python -m wareshift describe_table /data/snapshot --param database=finance --param table=ledger_entries --show 20
    python -m wareshift stage_inventory /data/snapshot --out /data/reports/stage_inventory

``root`` is the folder of Parquet tables the jobs read. With ``--out`` the
result is written there as Parquet (replacing what was there); otherwise up
to ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wareshift.jobs import catalog, migration, runlog, stage, streaming

JOB_MODULES = (catalog, migration, runlog, stage, streaming)


def available_jobs() -> dict[str, object]:
    """Every public job function ``(spark, root, ...)`` of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def _parse_params(pairs: list[str], fn) -> dict[str, object]:
    sig = inspect.signature(fn)
    out: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key not in sig.parameters:
            raise SystemExit(f"{fn.__name__} has no parameter {key!r}")
        default = sig.parameters[key].default
        out[key] = type(default)(value) if isinstance(default, (int, float)) and not isinstance(default, bool) else value
    return out


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="wareshift", description="Run a table-migration job on Spark.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the input tables as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wareshift-{args.job}").getOrCreate()
    fn = jobs[args.job]
    result = fn(spark, args.root, **_parse_params(args.param, fn))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
