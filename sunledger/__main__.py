"""Command line: run the full load, or any job, over a folder of input tables.

    python -m sunledger ingest-all --input /data/pv --store /data/pv-store
    python -m sunledger job extract_daily_rows --input /data/pv --output /data/out/daily_rows

`ingest-all` loads all six tables into the store (seeded from the input folder
the first time) and prints the row counts per table and action. Running it
again over the same pages changes nothing; after a stop, rerunning completes it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sunledger.plans import jobs
from sunledger.plans.pipeline import PageLoad, ingest_all
from sunledger.sources.store import TableStore
from sunledger.sources.tables import read_source


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sunledger")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("ingest-all", help="load all six tables from the page log")
    load.add_argument("--input", required=True, help="folder with pv_pages.parquet and the stored tables")
    load.add_argument("--store", required=True, help="store folder (created on first use)")
    load.add_argument("--legacy", action="store_true", help="use the old unit rule")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--input", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("sunledger").getOrCreate()
    if args.command == "ingest-all":
        store = TableStore(spark, args.store, seed=args.input)
        pages = read_source(spark, args.input, "pv_pages")
        summary = ingest_all(store, PageLoad(pages, legacy=args.legacy, materialize=True))
        for row in summary.orderBy("table", "action").collect():
            print(f"{row['table']}\t{row['action']}\t{row['rows']}")
    else:
        getattr(jobs, args.name)(spark, args.input).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
