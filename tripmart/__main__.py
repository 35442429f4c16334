"""Run the monthly job from the command line.

    spark-submit --master yarn -m tripmart LANDED WAREHOUSE 2024-03 [all|trips|zones|weather]
    python -m tripmart LANDED WAREHOUSE 2024-03

Loads the month's deliveries, zones and weather from the landed folder into
the warehouse, rebuilds the star schema and marts, runs the data checks and
prints the check report. Exits non-zero when a check fails.
"""

from __future__ import annotations

import argparse
import sys

from tripmart.sources.requests import DATASETS, check_month


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart", description="Run the monthly trip warehouse job.")
    parser.add_argument("landed", help="folder of landed tables (<name>.parquet)")
    parser.add_argument("warehouse", help="warehouse root folder, reachable from every executor")
    parser.add_argument("month", help="month to process, yyyy-MM")
    parser.add_argument("dataset", nargs="?", default="all", choices=DATASETS)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    try:
        check_month(args.month)
    except ValueError as err:
        parser.error(str(err))

    from tripmart.plans.layers import Layers
    from tripmart.plans.pipeline import run_month_job
    from tripmart.plans.warehouse import Warehouse
    from tripmart.session import build_session

    spark = build_session(master=args.master)
    report = run_month_job(Warehouse(spark, args.warehouse), Layers(spark, args.landed), args.month,
                           args.dataset)
    rows = report.orderBy("table_name", "check_name", "column_name").collect()
    for r in rows:
        print(f"{r.status:4}  {r.failures:>8}  {r.table_name}.{r.column_name or '-'}  {r.check_name}")
    return 1 if any(r.status == "fail" for r in rows) else 0


if __name__ == "__main__":
    sys.exit(main())
