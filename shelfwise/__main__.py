"""Command line: build, resume or convert a warehouse.

    python -m shelfwise build  --root PATH --sf 100 [--format parquet] [--partition]
    python -m shelfwise resume --root PATH --sf 100 [same layout options as the build]
    python -m shelfwise convert --root PATH --sf 100   # file manifests for a built Parquet warehouse
    python -m shelfwise tables --sf 100            # rows each generator produces

The session comes from the environment (``spark-submit`` settings or a local
default); the warehouse database is ``<prefix><scale label>``.
"""

from __future__ import annotations

import argparse

from shelfwise.plans.builds import build_missing_tables, convert_built_warehouse
from shelfwise.plans.warehouse import build_warehouse, resume_warehouse
from shelfwise.session import get_session
from shelfwise.sources.generate import scaled_row_counts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    parser.add_argument("command", choices=["build", "resume", "convert", "tables"])
    parser.add_argument("--root")
    parser.add_argument("--sf", type=float, default=1.0)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--prefix", default="retail_")
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--tasks", type=int, default=None)
    parser.add_argument("--tables", default="", help="comma-separated table filter (build and convert)")
    parser.add_argument("--keep-existing", action="store_true",
                        help="build only absent tables, in the plain layout")
    parser.add_argument("--partition", action="store_true", help="partition facts by date key")
    parser.add_argument("--cluster", action="store_true", help="one file per date partition")
    parser.add_argument("--filter-null-partitions", action="store_true")
    parser.add_argument("--double-for-decimal", action="store_true")
    parser.add_argument("--string-for-date", action="store_true")
    parser.add_argument("--bucket-facts", type=int, default=None,
                        help="bucket sales and returns on their line key into N buckets")
    args = parser.parse_args(argv)
    spark = get_session()
    if args.command == "tables":
        scaled_row_counts(spark, args.sf, args.seed).show(24, truncate=False)
        return
    if not args.root:
        parser.error("--root is required")
    layout = dict(partition_tables=args.partition, cluster=args.cluster,
                  filter_null_partitions=args.filter_null_partitions,
                  double_for_decimal=args.double_for_decimal,
                  string_for_date=args.string_for_date, bucket_facts=args.bucket_facts)
    tables = [t for t in args.tables.split(",") if t]
    if args.command == "convert":
        report = convert_built_warehouse(spark, args.root, args.sf, args.prefix, tables)
    elif args.command == "build" and args.keep_existing:
        if any(layout.values()):
            parser.error("--keep-existing builds the plain layout only")
        report = build_missing_tables(spark, args.root, args.sf, args.format, args.prefix, args.seed,
                                      args.tasks, tables)
    elif args.command == "build":
        report = build_warehouse(spark, args.root, args.sf, args.format, args.prefix, args.seed,
                                 args.tasks, tables, **layout)
    else:
        report = resume_warehouse(spark, args.root, args.sf, args.format, args.prefix, args.seed,
                                  args.tasks, **layout)
    report.show(24, truncate=False)


if __name__ == "__main__":
    main()
