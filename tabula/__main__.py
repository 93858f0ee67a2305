"""Run one dataset job from the command line.

    python -m tabula wine.wine_linear_report /data/tables
    python -m tabula neo.neo_current_approaches /data/tables --out /data/out/current
    python -m tabula wine.wine_csv_report /data/lab/winequality.csv

The job is ``<module>.<function>`` from ``tabula.plans``.  Without ``--out`` the
first rows are shown; with it the result is written as Parquet to a new folder.
Jobs that save models or tables log where they are.  ``--explain`` prints the final physical plan (model jobs still fit first).
Session settings come from ``spark-submit``/``spark-defaults.conf``; jobs that
write need ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

import argparse
import importlib
import logging


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabula", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in tabula.plans, e.g. wine.wine_linear_report")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name, or the file of a job that reads one")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("tabula").setLevel(logging.INFO)
    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"tabula.plans.{module_name}"), function_name)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tabula {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.explain:
        result.explain(mode="formatted")
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
