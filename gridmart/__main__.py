"""Command line: run one job over a data folder and print or store its result.

    python -m gridmart list
    python -m gridmart run monthly_stats /data/eco [--out /shared/results/monthly_stats]
"""

from __future__ import annotations

import argparse

from gridmart import runtime
from gridmart.plans import catalog


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(catalog.JOBS))
    run.add_argument("data_dir", help="folder holding the raw tables")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(catalog.JOBS):
            print(name)
        return
    spark = runtime.build_session(args.master)
    result = catalog.JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
