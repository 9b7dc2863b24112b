"""Command line: ``python -m shoplens JOB --tables DIR --out DIR [--master URL]``.

Runs one of the writing jobs in ``shoplens.jobs`` and prints the versions it
published, one ``name<TAB>path`` per line.
"""

from __future__ import annotations

import argparse

from shoplens.jobs import JOBS
from shoplens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--purchase-files", help="funnel: read the purchase log from raw files")
    parser.add_argument("--visit-files", help="funnel: read the visit log from raw files")
    parser.add_argument("--sales-export", help="sales-report: read the CSV export directly")
    parser.add_argument("--out", required=True, help="folder receiving the outputs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    extra = {}
    if args.job == "funnel":
        extra = {"purchase_files": args.purchase_files, "visit_files": args.visit_files}
    elif args.job == "sales-report":
        extra = {"export": args.sales_export}
    if not args.tables and not (extra and all(extra.values())):
        parser.error("--tables is required unless every input is given as files")
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    for name, path in JOBS[args.job](spark, args.tables, args.out, **extra).items():
        print(f"{name}\t{path}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
