"""Merging the small files of a partitioned table, inside its own location.

The rows of partitions with needlessly many files are first copied, as they come,
to a hidden folder of the table that scans skip; then they are merged from the copy
and replace the partitions.  A run that stops while copying has changed nothing.
One that stops while replacing leaves a complete copy, and the next run replaces
the same partitions from it again, so no row is lost or doubled.  Nothing else may
write to the table meanwhile.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.catalog import table_location, table_partition_columns
from shelfwise.session import stored

COPIES = "_compaction"
TARGET_BYTES = 128 << 20


def _folder(file: str) -> Column:
    return F.regexp_extract(file, "^(.*)/", 1)


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """Rows, files, bytes and folder of each partition; the partition's value is ``part``."""
    spark.catalog.refreshTable(table)
    key = table_partition_columns(spark, table)[0]
    return (spark.table(table)
            .groupBy(F.col(key).alias("part"), F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("size"))
            .groupBy("part").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                 F.sum("size").alias("bytes"), F.first(_folder("file")).alias("folder")))


def _listed_files(spark: SparkSession, table: str) -> DataFrame:
    """Number of data files in each folder of the table, from listings alone: no file is opened."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_location(spark, table))
             .select(_folder("_metadata.file_path").alias("folder")))
    return files.groupBy("folder").agg(F.count(F.lit(1)).alias("listed"))


def _in_pieces(rows: DataFrame, key: str) -> DataFrame:
    """Send each partition to as many tasks as it gets files; the same rows go to the same task on a retry."""
    columns = [f"`{c}`" for c in rows.columns if c != "compacted_files"]
    piece = F.pmod(F.xxhash64(*columns), F.col("compacted_files"))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, F.col(key), piece)


def _scattered(target_bytes: int) -> Column:
    """Whether a partition has needlessly many files."""
    return (F.col("files") > 1) & ((F.col("bytes") <= target_bytes)
                                   | (F.col("bytes") / F.col("files") < target_bytes / 2))


def _copy(spark: SparkSession, table: str, target_bytes: int, before: DataFrame) -> bool:
    """Copy the rows of the partitions with needlessly many files, for replacing to merge; False if there are none."""
    key = table_partition_columns(spark, table)[0]
    few = F.greatest(F.lit(1), F.floor(F.col("bytes") / target_bytes))
    scattered = before.where(_scattered(target_bytes)).select("part", few.alias("compacted_files"))
    parts = [r[0] for r in scattered.select("part").collect()]  # directories of one table
    if not parts:
        return False
    # Naming the partitions lets the scan skip all others.
    chosen = F.col(key).isin([p for p in parts if p is not None])
    rows = spark.table(table).where(chosen | F.col(key).isNull() if None in parts else chosen)
    rows = rows.join(scattered, F.col(key).eqNullSafe(F.col("part"))).drop("part")
    rows.write.parquet(f"{table_location(spark, table)}/{COPIES}/{uuid.uuid4().hex}/rows")
    return True


def _pending(spark: SparkSession, location: str) -> list[str]:
    """Complete copies that haven't replaced their partitions yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(f"{location}/{COPIES}")):
        return []
    runs = [str(s.getPath()) for s in fs.listStatus(path(f"{location}/{COPIES}"))]
    return [r for r in runs if fs.exists(path(f"{r}/rows/_SUCCESS")) and not fs.exists(path(f"{r}/done/_SUCCESS"))]


def _replace(spark: SparkSession, table: str) -> None:
    """Put every pending copy in the place of its partitions."""
    location, key = table_location(spark, table), table_partition_columns(spark, table)[0]
    for run in _pending(spark, location):
        schema = spark.table(table).schema.add("compacted_files", "long")
        rows = spark.read.schema(schema).parquet(f"{run}/rows")
        (_in_pieces(rows, key).drop("compacted_files").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(location))
        spark.range(1).write.mode("overwrite").parquet(f"{run}/done")
        # The copy has served; an empty one takes its place.
        spark.range(0).write.mode("overwrite").parquet(f"{run}/rows")
    spark.catalog.refreshTable(table)


def compact_table(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of an external Parquet table with one partition column.

    A partition that fits ``target_bytes`` ends as one file; a larger one gets
    files of about that size.  Partitions already so keep their files.  Returns
    one row per partition: its value, row_count, files_before and files_after.
    """
    _replace(spark, table)  # what an earlier run left unfinished
    before = stored(partition_files(spark, table), "files-before")
    report = [F.col("part").alias(table_partition_columns(spark, table)[0]), F.col("rows").alias("row_count"),
              F.col("files").alias("files_before")]
    if not _copy(spark, table, target_bytes, before):
        return before.select(*report, F.col("files").alias("files_after"))
    _replace(spark, table)
    after = stored(_listed_files(spark, table), "files-after")
    # Only merged partitions have other files than before.
    files_after = F.when(_scattered(target_bytes), F.col("listed")).otherwise(F.col("files"))
    return before.join(after, "folder", "left").select(*report, files_after.alias("files_after"))
