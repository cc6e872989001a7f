"""Builds that differ from the plain one in layout, in what they keep or in what follows.

The ``run_*`` functions take (spark, root) and size the build from the tables
delivered under ``root``; they write to a new folder under the session's shared
work root.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as cat
from shelfwise.operators.stats import analyze_tables, catalog_table_stats
from shelfwise.plans import warehouse as wh
from shelfwise.plans.jobs import convert_database, scale_of_delivery
from shelfwise.schema import GENERATED
from shelfwise.session import scratch_database, scratch_path
from shelfwise.sources.generate.registry import check_table_names


def data_files(spark: SparkSession, path: str) -> int:
    """Number of data files in a table directory, files without rows included."""
    return spark.read.format("binaryFile").load(path).select("length").count()


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a directory holds anything that a table scan would read."""
    if not wh.path_exists(spark, path):
        return False
    fs, where = wh._fs(spark, path)
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(where))


def build_missing_tables(spark: SparkSession, root: str, sf: float, fmt: str = "parquet",
                         database_prefix: str = "retail_", seed: int = 42,
                         partitions: int | None = None, tables=None) -> DataFrame:
    """Build a warehouse without overwriting: table_name, action ('kept' or 'created'), row_count.

    A table whose directory holds data is kept as it is, whatever its rows.
    The database is created only if absent; its entries stay, and tables
    without one get one.
    """
    names = check_table_names(tables)
    dataset, database = wh.dataset_root(root, sf, fmt), wh.database_name(database_prefix, sf)
    actions = {t: "kept" if holds_data(spark, f"{dataset}/{t}") else "created" for t in names}
    wh.build_tables(spark, dataset, [t for t in names if actions[t] == "created"], sf, fmt, seed, partitions,
                    False, False, False, False, False)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{cat.quote(dataset)}/_database'")
    for name in names:
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            cat.register_external_table(spark, database, name, f"{dataset}/{name}", GENERATED[name], fmt)
    wh.run_concurrently([partial(analyze_tables, spark, database, [t]) for t in names], 4)
    done = spark.createDataFrame(list(actions.items()), "table_name string, action string")
    return (cat.table_row_counts(spark, database, names, {}).join(done, "table_name")
            .select("table_name", "action", "row_count"))


def convert_built_warehouse(spark: SparkSession, root: str, sf: float, database_prefix: str = "retail_",
                            tables=None, exclude=("catalog_returns",)) -> DataFrame:
    """Convert the tables of a built Parquet warehouse in place and compare three row counts.

    One row per table: table_name, converted, row_count read through the
    catalog, file_count, manifest_files and manifest_rows (NULL if excluded)
    and statistics_rows, the count that the catalog's statistics hold.
    """
    names = check_table_names(tables)
    dataset, database = wh.dataset_root(root, sf, "parquet"), wh.database_name(database_prefix, sf)
    manifests = (convert_database(spark, database, {t: GENERATED[t] for t in names}, exclude)
                 .groupBy("table_name").agg(F.count(F.lit(1)).alias("manifest_files"),
                                            F.sum("row_count").alias("manifest_rows")))
    measured = [(t, data_files(spark, f"{dataset}/{t}"), catalog_table_stats(spark, f"`{database}`.`{t}`")[0])
                for t in names]
    files = spark.createDataFrame(measured, "table_name string, file_count bigint, statistics_rows bigint")
    return (cat.table_row_counts(spark, database, names, {}).join(files, "table_name")
            .join(manifests, "table_name", "left")
            .select("table_name", F.col("manifest_files").isNotNull().alias("converted"), "row_count",
                    "file_count", "manifest_files", "manifest_rows", "statistics_rows"))


def build_session_views(spark: SparkSession, root: str, sf: float, fmt: str = "parquet", seed: int = 42,
                        partitions: int | None = None, tables=None) -> DataFrame:
    """Generate and write tables, then make them views of this session; no catalog entry is touched."""
    names = check_table_names(tables)
    dataset = wh.dataset_root(root, sf, fmt)
    wh.build_tables(spark, dataset, names, sf, fmt, seed, partitions, False, False, False, False, False)
    counts = cat.register_temp_views(spark, {t: f"{dataset}/{t}" for t in names}, GENERATED, fmt)
    widths = spark.createDataFrame([(t, len(spark.table(t).columns)) for t in names],
                                   "view_name string, column_count int")
    return counts.join(widths, "view_name").select("view_name", "row_count", "column_count")


def layout_report(spark: SparkSession, database: str, dataset: str, names: list[str]) -> DataFrame:
    """Rows, date partitions and files of published tables, and the files that a read of one date scans."""
    rows = []

    def inspect(name: str) -> None:
        key, table = GENERATED[name].partition_column, spark.table(f"`{database}`.`{name}`")
        values = one_date = None
        if key:
            # The catalog lists the dates; a written partition holds at least one row.
            dates = spark.sql(f"SHOW PARTITIONS `{database}`.`{name}`").select(
                F.substring_index("partition", "=", -1).try_cast(table.schema[key].dataType).alias("date"))
            first, values = dates.agg(F.min("date"), F.nullif(F.count(F.lit(1)), F.lit(0))).first()
            one_date = (table.where(F.col(key) == first)
                        .agg(F.count_distinct(F.col("_metadata.file_path"))).first()[0])
        rows.append((name, key, values, data_files(spark, f"{dataset}/{name}"), one_date))

    wh.run_concurrently([partial(inspect, name) for name in names], 4)
    layout = spark.createDataFrame(rows, "table_name string, partition_column string, partition_count bigint, "
                                         "file_count bigint, files_one_date bigint")
    return (cat.table_row_counts(spark, database, names, {}).join(layout, "table_name")
            .select("table_name", "partition_column", "row_count", "partition_count", "file_count",
                    "files_one_date"))


def build_partitioned(spark: SparkSession, root: str, sf: float, database_prefix: str = "retail_",
                      tables=None) -> DataFrame:
    """Build a warehouse whose facts have one directory and one file per date, and report that layout."""
    names = check_table_names(tables)
    wh.build_warehouse(spark, root, sf, database_prefix=database_prefix, tables=names,
                       partition_tables=True, cluster=True)
    return layout_report(spark, wh.database_name(database_prefix, sf), wh.dataset_root(root, sf, "parquet"), names)


def run_build_warehouse_partitioned(spark: SparkSession, root: str) -> DataFrame:
    return build_partitioned(spark, scratch_path(spark, "build-dates"), scale_of_delivery(spark, root),
                             scratch_database("retail") + "_")


def run_build_session_views(spark: SparkSession, root: str) -> DataFrame:
    return build_session_views(spark, scratch_path(spark, "build-views"), scale_of_delivery(spark, root))


def run_convert_built_warehouse(spark: SparkSession, root: str) -> DataFrame:
    base, sf, prefix = scratch_path(spark, "build-convert"), scale_of_delivery(spark, root), scratch_database("retail")
    # Conversion gathers column statistics anyway, except for the table it leaves alone.
    wh.build_warehouse(spark, base, sf, database_prefix=f"{prefix}_", analyze_columns=False)
    analyze_tables(spark, wh.database_name(f"{prefix}_", sf), ["catalog_returns"], True)
    return convert_built_warehouse(spark, base, sf, f"{prefix}_")
