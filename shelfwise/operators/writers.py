"""Table sinks: Parquet, ORC, CSV and JSON, flat or partitioned by a date key.

``overwrite=True`` replaces whatever the location holds (static overwrite:
stale partition directories go too); ``overwrite=False`` leaves an existing
location untouched and writes nothing.  ``cluster=True`` shuffles rows by the
partition key first, so each partition directory receives exactly one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import CSV_OPTIONS, escape_null_marks


def write_table(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = True,
                partition_by: str | None = None, cluster: bool = False,
                max_records_per_file: int | None = None, rebalance: bool = True) -> None:
    """Write ``df`` under ``path``.

    A partitioned write without ``cluster`` is rebalanced on the partition
    key (``rebalance`` hint over the session's shuffle partitions): rows are
    shuffled by the key and adaptive execution splits large keys into
    advisory-sized partitions, so each date gets a few well-sized files
    instead of one small file from every task that holds it.  ``max_records_per_file``
    caps file size inside large partitions; it is not combined with
    ``cluster``, whose point is one file per partition.
    """
    if fmt == "csv":
        df = escape_null_marks(df)
    out = df
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                df.sparkSession.sparkContext.defaultParallelism)
    if partition_by and not cluster and rebalance:
        out = df.hint("rebalance", tasks, partition_by)
    if partition_by and cluster:
        # One shuffle on the key: every row of a key value lands in one task,
        # which writes that partition's single file.  The NULL key hashes to
        # one task as well.  The task count is fixed to the session's shuffle
        # partitions so adaptive execution does not merge the writers into a
        # handful of tasks that each create hundreds of files in turn.
        out = df.repartition(tasks, F.col(partition_by))
    writer = out.write.mode("overwrite" if overwrite else "ignore").format(fmt)
    if fmt == "csv":
        writer = writer.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if max_records_per_file and not cluster:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.save(path)


def files_per_partition(spark, path: str, schema, partition_by: str) -> DataFrame:
    """Rows and distinct data files per partition value of a written directory."""
    df = spark.read.schema(schema).parquet(path)
    return (df.groupBy(partition_by)
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                 F.count_distinct(F.col("_metadata.file_path")).cast("long").alias("file_count")))


def write_bucketed(df: DataFrame, table: str, path: str, keys: list[str], buckets: int,
                   fmt: str = "parquet", overwrite: bool = True) -> None:
    """Write ``df`` as an external catalog table bucketed and sorted by ``keys``.

    Tables bucketed the same way on their join keys (store sales and returns
    on item and ticket, web sales and returns on item and order) join, and
    de-duplicate on those keys, without any shuffle.  Rows are first hash
    partitioned on the keys into ``buckets`` tasks, which is the bucketing
    hash itself, so each task writes exactly one file of one bucket.
    """
    cols = [F.col(k) for k in keys]
    (df.repartition(buckets, *cols).write.mode("overwrite" if overwrite else "ignore")
     .format(fmt).bucketBy(buckets, *keys).sortBy(*keys).option("path", path)
     .saveAsTable(table))


def save_external(df: DataFrame, database: str, table: str, path: str) -> None:
    """Save ``df`` under ``path`` and as an external table of an existing database, replacing both."""
    df.write.mode("overwrite").option("path", path).saveAsTable(f"`{database}`.`{table}`")
