"""Command line: ``python -m reviewhouse ingest|withdraw|generate_report|compact|sql ...``.

``ingest`` loads every pending ``*.jsonl.gz`` file of a landing folder into
the warehouse as one new load.  ``withdraw`` takes the rows of one delivered
file out again and prints what becomes of its reviews.  ``generate_report`` writes every analysis of
the current reviews under a report folder and prints the manifest.
``compact`` writes snapshots of the current reviews and images, so later
reads resolve only the loads that came after.  ``sql`` runs a query over the
temporary views ``reviews`` and ``review_images`` of the current rows.
"""

from __future__ import annotations

import argparse
import datetime

from pyspark.sql import SparkSession

from reviewhouse.plans import ingest, report, withdraw
from reviewhouse.sources.warehouse import Warehouse


def _arguments(argv=None):
    parser = argparse.ArgumentParser(prog="reviewhouse", description="Load product reviews and report on them.")
    parser.add_argument(
        "command",
        choices=["ingest", "withdraw", "generate_report", "compact", "sql"],
        help="load pending landing files, take one file's rows out again, write the report, compact the current rows, or run SQL",
    )
    parser.add_argument("--query", help="SQL over the views reviews and review_images (sql)")
    parser.add_argument("--from-log", action="store_true", help="compact from the whole log (after rerunning a load)")
    parser.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    parser.add_argument("--database", default="reviews_db", help="catalog database of the tables")
    parser.add_argument("--landing", help="landing folder to load (ingest)")
    parser.add_argument("--file", help="delivered file to take out, as the ledger names it (withdraw)")
    parser.add_argument("--report", help="folder to write the report into (generate_report)")
    parser.add_argument("--batch-size", type=int, default=ingest.BATCH_SIZE,
                        help="records per batch in the per-file load counters (ingest)")
    parser.add_argument("--first-load-wins", action="store_true",
                        help="store only reviews with new keys, each once (ingest)")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = _arguments(argv)
    spark = SparkSession.builder.appName(f"reviewhouse {args.command}").getOrCreate()
    warehouse = Warehouse(spark, args.warehouse, args.database)
    warehouse.create_tables()
    if args.command == "ingest":
        if not args.landing:
            raise SystemExit("ingest needs --landing")
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None, microsecond=0)
        result = ingest.load_folder(warehouse, args.landing, None, now, args.batch_size, args.first_load_wins)
        if result is None:
            print("nothing pending")
        else:
            print(f"load {result.load_id}: {result.reviews_written} reviews, "
                  f"{result.images_written} images, {result.rejects_written} rejects")
            result.file_stats.show(truncate=False)
    elif args.command == "withdraw":
        if not args.file:
            raise SystemExit("withdraw needs --file")
        withdraw.withdraw(warehouse, args.file).show(100, truncate=False)
    elif args.command == "sql":
        if not args.query:
            raise SystemExit("sql needs --query")
        warehouse.register_views()
        spark.sql(args.query).show(100, truncate=False)
    elif args.command == "compact":
        for kind in ("reviews", "review_images"):
            path = warehouse.compact(kind, from_log=args.from_log)
            print(f"{kind}: {path or 'already compact'}")
    else:
        if not args.report:
            raise SystemExit("generate_report needs --report")
        report.generate_report(warehouse.current_reviews(), args.report).show(100, truncate=False)


if __name__ == "__main__":
    main()
