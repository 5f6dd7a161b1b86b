"""Command-line runner: ``spark-submit -m adlens ...`` or ``python -m adlens ...``.

    python -m adlens list
    python -m adlens run JOB --tables DIR --output PATH [--format parquet] [--mode errorifexists]
    python -m adlens write-text JOB --tables DIR --output PATH               (text lines)
    python -m adlens report-table TABLE --tables DIR --reports ROOT          (append to rpt_*)
    python -m adlens report-table TABLE --tables DIR --jdbc URL [--user NAME] [--password-variable NAME]
                                  [--mode append]                            (append to a database table)
    python -m adlens ingest --input RAW_TEXT --output PARQUET
    python -m adlens publish-apps --tables DIR --lookup ROOT
    python -m adlens build-districts --tables DIR --dictionary ROOT
    python -m adlens daily-profiles --tables DIR --store ROOT --day YYYYMMDD [--replace-day]

The cluster's session settings apply; iterative and streaming jobs write to
``spark.checkpoint.dir``, which must name a shared folder.
"""

from __future__ import annotations

import argparse
import os
import sys

from adlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adlens", description="Spark jobs over mobile-advertising logs")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a named job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append", "overwrite", "ignore"])
    rt = sub.add_parser("report-table", help="append a report to its report table")
    rt.add_argument("table")
    rt.add_argument("--tables", required=True)
    target = rt.add_mutually_exclusive_group(required=True)
    target.add_argument("--reports")
    target.add_argument("--jdbc")
    rt.add_argument("--user", help="database user")
    rt.add_argument("--password-variable", help="environment variable that holds the database password")
    rt.add_argument("--mode", default="append", choices=["errorifexists", "append", "overwrite", "ignore"])
    wt = sub.add_parser("write-text", help="write a job's result as text lines")
    wt.add_argument("job")
    wt.add_argument("--tables", required=True)
    wt.add_argument("--output", required=True)
    ing = sub.add_parser("ingest", help="raw log text to typed Parquet")
    ing.add_argument("--input", required=True)
    ing.add_argument("--output", required=True)
    pa = sub.add_parser("publish-apps", help="upsert the app dictionary file into the versioned lookup")
    pa.add_argument("--tables", required=True)
    pa.add_argument("--lookup", required=True)
    bd = sub.add_parser("build-districts", help="upsert the log's cells into the versioned district dictionary")
    bd.add_argument("--tables", required=True)
    bd.add_argument("--dictionary", required=True)
    dp = sub.add_parser("daily-profiles", help="write one day of unified profiles into the profile store")
    dp.add_argument("--tables", required=True)
    dp.add_argument("--store", required=True)
    dp.add_argument("--day", required=True)
    dp.add_argument("--replace-day", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from adlens.plans.catalog import jobs

    if args.command == "list":
        for name, fn in jobs().items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40} {doc[0] if doc else ''}")
        return 0
    spark = build_session(app_name=f"adlens-{args.command}")
    if args.command == "run":
        table = jobs()[args.job](spark, args.tables)
        table.write.mode(args.mode).format(args.format).save(args.output)
    elif args.command == "report-table":
        from adlens.plans.reports import REPORT_TABLES, run_report_table
        from adlens.sources import sinks

        if args.jdbc:
            login = {"user": args.user, "password": os.environ[args.password_variable] if args.password_variable else None}
            login = {key: value for key, value in login.items() if value is not None}
            sinks.write_report_jdbc(REPORT_TABLES[args.table](spark, args.tables), args.jdbc, args.table, args.mode, login)
        else:
            run_report_table(spark, args.tables, args.table, args.reports, args.mode)
    elif args.command == "write-text":
        from adlens.plans.catalog import TEXT_WRITERS

        TEXT_WRITERS[args.job](spark, args.tables, args.output)
    elif args.command == "ingest":
        from adlens.plans.ingest import run_ingest

        run_ingest(spark, args.input, args.output)
    elif args.command == "publish-apps":
        from adlens.plans.apps import run_publish_app_dictionary

        print(run_publish_app_dictionary(spark, args.tables, args.lookup))
    elif args.command == "build-districts":
        from adlens.plans.geo import run_build_district_dictionary

        print(run_build_district_dictionary(spark, args.tables, args.dictionary))
    elif args.command == "daily-profiles":
        from adlens.plans.identity import run_daily_profiles

        print(run_daily_profiles(spark, args.tables, args.store, args.day, args.replace_day))
    return 0


if __name__ == "__main__":
    sys.exit(main())
