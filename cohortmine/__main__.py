"""Run a job from the command line.

    python -m cohortmine list
    python -m cohortmine build_cohort /data/registry --show 20
    python -m cohortmine cohort_plain_rules /data/registry --out /data/out/rules
    python -m cohortmine count_by_segment /data/registry --sql "SELECT * FROM result WHERE n > 9"
    python -m cohortmine import /data/registry --lines a.txt b.txt --lookup codes.csv
    python -m cohortmine study /data/results --lines a.txt b.txt --lookup codes.csv

Each job is a ``run_<name>(spark, tables_dir)`` function of ``cohortmine.plans``;
``--out`` writes its result as Parquet, otherwise the first rows are shown.
``--sql`` queries the result first.  ``import`` makes the tables folder from registry text
files, a lookup CSV and a wide cohort CSV.  ``study`` writes the cohort and its rules as CSV
into the given folder, from text files and a lookup, or from a cohort CSV alone (``--export``).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from cohortmine.operators.views import sql_over_views
from cohortmine.plans import (
    cleaning,
    cohort,
    findings,
    histories,
    intake,
    patterns,
    plain,
    profiles,
    tagged,
)
from cohortmine.plans.study import rules_from_cohort_csv, study_from_files
from cohortmine.session import drop_lineage, get_session
from cohortmine.sources.files import import_files

MODULES = (intake, cohort, histories, profiles, tagged, plain, patterns, findings,
           cleaning)


def jobs() -> dict[str, Callable]:
    """Every ``run_*`` job of the plan modules, by name without the prefix."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_") and callable(getattr(module, name)):
                found[name[len("run_"):]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortmine", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, 'list', 'import' or 'study'")
    parser.add_argument("tables_dir", nargs="?", help="folder of the Parquet tables, or of a study's results")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--sql", help="query over the job's result, a view named 'result'")
    parser.add_argument("--lines", nargs="+", default=[], help="registry text files")
    parser.add_argument("--lookup", help="site lookup CSV")
    parser.add_argument("--export", help="wide cohort CSV file or folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in {"import", "study", *available} or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")
    if args.job == "study" and not args.export and not (args.lines and args.lookup):
        parser.error("a study needs --lines and --lookup, or --export")
    spark = get_session(master=args.master)
    if args.job == "import":
        import_files(spark, args.tables_dir, args.lines, args.lookup, args.export)
        return 0
    if args.job != "study":
        result = available[args.job](spark, args.tables_dir)
    elif args.export:
        result = rules_from_cohort_csv(spark, args.export, f"{args.tables_dir}/rules")
    else:
        result = study_from_files(spark, args.lines, args.lookup, args.tables_dir)
    if args.sql:
        result = sql_over_views(spark, args.sql, result=result)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    drop_lineage(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
