"""Publishing table directories in the Spark catalog.

A published dataset lives in one database that is dropped and recreated on
every publication, so no stale table survives; the tables are external, so
dropping them never deletes a data file.  Each table is declared with its
schema; partitioned tables have their partition directories recovered
(including the NULL partition), since a new partitioned table reads no rows
until they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import TableSpec
from shelfwise.sources.tables import CSV_OPTIONS

def _column_ddl(spec: TableSpec) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)


def _options(fmt: str) -> str:
    if fmt != "csv":
        return ""
    pairs = ", ".join(f"'{k}' '{v}'" for k, v in CSV_OPTIONS.items())
    return f"OPTIONS ({pairs})"


def quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def rebuild_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Drop ``database`` with all its tables and create it empty.

    The current database is moved off first, as dropping the current
    database would leave it current.  A database holding a managed table is
    refused: dropping it would delete that table's data files, and
    publication never deletes data.
    """
    if spark.catalog.databaseExists(database):
        managed = [t.name for t in spark.catalog.listTables(database)
                   if (t.tableType or "").upper() == "MANAGED"]
        if managed:
            raise ValueError(f"database {database} holds managed tables {managed}; "
                             "dropping it would delete their files")
    if spark.catalog.currentDatabase() == database:
        spark.catalog.setCurrentDatabase("default")
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    loc = f" LOCATION '{quote(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def register_external_table(spark: SparkSession, database: str, name: str, path: str,
                            spec: TableSpec, fmt: str = "parquet",
                            partition_column: str | None = None,
                            bucket_by: list[str] | None = None, buckets: int | None = None) -> None:
    """Declare one external table over ``path`` and discover its partitions.

    With ``bucket_by`` the files must have been written bucketed that way
    (``writers.write_bucketed``); the declaration lets joins and
    aggregations on those keys skip their shuffle.
    """
    part = f" PARTITIONED BY (`{partition_column}`)" if partition_column else ""
    bucket = ""
    if bucket_by:
        keys = ", ".join(f"`{k}`" for k in bucket_by)
        bucket = f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {int(buckets)} BUCKETS"
    spark.sql(f"CREATE TABLE `{database}`.`{name}` ({_column_ddl(spec)}) USING {fmt} "
              f"{_options(fmt)}{part}{bucket} LOCATION '{quote(path)}'")
    if partition_column:
        spark.catalog.recoverPartitions(f"`{database}`.`{name}`")


def publish_tables(spark: SparkSession, database: str, tables: dict[str, str],
                   specs: dict[str, TableSpec], fmt: str = "parquet",
                   partition_columns: dict[str, str | None] | None = None,
                   location: str | None = None, make_current: bool = True,
                   buckets: dict[str, tuple[list[str], int]] | None = None) -> DataFrame:
    """Recreate ``database`` and register each ``tables[name]`` directory in it.

    Returns one row per table: name, rows read through the new entry and
    whether it is partitioned (counted lazily by Spark, not on the driver).
    """
    partition_columns = partition_columns or {}
    buckets = buckets or {}
    rebuild_database(spark, database, location)
    for name, path in tables.items():
        keys, n = buckets.get(name, (None, None))
        register_external_table(spark, database, name, path, specs[name], fmt,
                                partition_columns.get(name), keys, n)
    if make_current:
        spark.catalog.setCurrentDatabase(database)
    return table_row_counts(spark, database, list(tables), partition_columns)


def table_row_counts(spark: SparkSession, database: str, names: list[str],
                     partition_columns: dict[str, str | None]) -> DataFrame:
    parts = [spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count",
                     F.lit(bool(partition_columns.get(n))).alias("partitioned"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_temp_views(spark: SparkSession, tables: dict[str, str], specs: dict[str, TableSpec],
                        fmt: str = "parquet", prefix: str = "") -> DataFrame:
    """Session-only views over table directories, with declared schemas.

    No database or permanent table is touched; registering again replaces
    the views.  Partition columns are discovered from the directory names
    and put back in their declared position.
    """
    from shelfwise.sources.tables import read_layout
    names = []
    for name, path in tables.items():
        read_layout(spark, path, specs[name], fmt).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    parts = [spark.table(f"`{n}`").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def is_managed(spark: SparkSession, table: str) -> bool:
    return spark.catalog.getTable(table).tableType.upper() == "MANAGED"


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(
        F.col("col_name") == "Location").select("data_type").collect()
    return rows[0][0]


def table_partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def reregister_table(spark: SparkSession, table: str) -> str:
    """Drop and recreate an external table's entry at the same name and location.

    The new entry repeats the old one's definition: columns, format, options,
    partitioning and buckets.  Managed tables are refused (dropping one would
    delete its files) and left as they were.  Returns 'reregistered' or 'refused'.
    """
    if is_managed(spark, table):
        return "refused"
    definition = spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
    partitioned = bool(table_partition_columns(spark, table))
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(definition)
    if partitioned:
        spark.catalog.recoverPartitions(table)
    return "reregistered"
