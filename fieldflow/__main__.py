"""Command line: ``python -m fieldflow run <job> --data DIR [--out DIR]``."""

from __future__ import annotations

import argparse
import sys

from fieldflow.jobs import JOBS
from fieldflow.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding the raw tables")
    run.add_argument("--out", help="folder for written outputs (fieldflow.output.dir)")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    run.add_argument("--result", help="also write the job's result as Parquet here")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = get_session(master=args.master)
    if args.out:
        spark.conf.set("fieldflow.output.dir", args.out)
    result = JOBS[args.job](spark, args.data)
    if args.result:
        result.write.mode("overwrite").parquet(args.result)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
