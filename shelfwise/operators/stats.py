"""Optimizer statistics and the exact measures behind them.

``analyze_tables`` stores table statistics (rows, bytes) and column
statistics in the catalog for the cost-based optimizer.  The catalog's
distinct counts are HyperLogLog estimates; ``profile`` computes the same
measures exactly in one aggregation pass per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, MapType,
                               NumericType, StringType, StructType, TimestampType)

SUPPORTED = (NumericType, StringType, DateType, TimestampType, BooleanType, BinaryType)


def statistic_columns(df: DataFrame) -> list[str]:
    """Columns whose type the catalog can hold statistics for."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, SUPPORTED)
            and not isinstance(f.dataType, (ArrayType, MapType, StructType))]


@contextmanager
def distinct_count_error(spark: SparkSession, error: float = 0.02) -> Iterator[None]:
    """Gather the distinct counts of column statistics with this relative standard deviation."""
    key = "spark.sql.statistics.ndv.maxError"
    before = spark.conf.get(key)
    spark.conf.set(key, str(error))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def analyze_table(spark: SparkSession, table: str, columns: bool = True) -> None:
    """Store the table's rows and bytes and, with ``columns``, the statistics of its columns.

    Gathering column statistics counts the rows too, so every file is read once.
    """
    cols = statistic_columns(spark.table(table)) if columns else []
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS{' NOSCAN' if cols else ''}")
    if cols:
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS "
                  + ", ".join(f"`{c}`" for c in cols))


def analyze_tables(spark: SparkSession, database: str, tables: list[str],
                   columns: bool = True) -> None:
    for t in tables:
        analyze_table(spark, f"`{database}`.`{t}`", columns)


def catalog_table_stats(spark: SparkSession, table: str) -> tuple[int | None, int | None]:
    """(rows, bytes) stored in the catalog for ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(
        F.col("col_name") == "Statistics").select("data_type").collect()
    if not rows:
        return None, None
    text = rows[0][0]
    size = int(text.split(" bytes")[0].replace(",", "")) if "bytes" in text else None
    count = int(text.split(", ")[1].split(" rows")[0]) if "rows" in text else None
    return count, size


def catalog_column_stats(spark: SparkSession, table: str, table_name: str) -> DataFrame:
    """Per-column statistics read back from the catalog, as a small DataFrame.

    One ``DESCRIBE`` per column: this reads catalog metadata only, so the
    loop is bounded by the column count, not by the data.
    """
    rows = []
    df = spark.table(table)
    for f in df.schema.fields:
        if f.name not in statistic_columns(df):
            continue
        info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table} `{f.name}`").collect()}

        def val(k):
            v = info.get(k)
            return None if v in (None, "NULL") else v

        is_str = isinstance(f.dataType, StringType)
        rows.append((table_name, f.name,
                     int(val("num_nulls")) if val("num_nulls") is not None else None,
                     float(val("distinct_count")) if val("distinct_count") is not None else None,
                     None if is_str else val("min"), None if is_str else val("max"),
                     int(val("max_col_len")) if is_str and val("max_col_len") is not None else None))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, null_count bigint, "
              "distinct_estimate double, min_value string, max_value string, max_length int")


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Exact per-column measures of a table, one row per column.

    row_count (repeated rows included), null_count, exact distinct count of
    non-NULL values, min and max as text (strings by binary order), and the
    maximum length in characters of string columns.

    Two passes, neither of which multiplies rows per distinct column:
    a single typed aggregation gives counts, bounds and lengths (reshaped
    with ``inline`` into one row per column), and one distinct count over
    (column, value as text) pairs gives the distinct counts.  Rendering a
    value as text keeps distinct values distinct for every supported type,
    and the pairs are de-duplicated map-side before the shuffle.
    """
    cols = statistic_columns(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        is_str = isinstance(df.schema[c].dataType, StringType)
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"),
                 F.min(col).cast("string").alias(f"lo{i}"),
                 F.max(col).cast("string").alias(f"hi{i}"),
                 (F.max(F.length(col)) if is_str else F.lit(None).cast("int")).alias(f"len{i}")]
    structs = [F.struct(F.lit(i).alias("idx"), F.lit(c).alias("column_name"),
                        F.col(f"n{i}").cast("long").alias("null_count"),
                        F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                        F.col(f"len{i}").cast("int").alias("max_length"))
               for i, c in enumerate(cols)]
    measures = df.agg(*aggs).select(F.col("__rows").cast("long").alias("row_count"),
                                    F.inline(F.array(*structs)))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), F.col(f"`{c}`").cast("string").alias("v"))
        for i, c in enumerate(cols)])).alias("p")).select("p.idx", "p.v")
    distinct = (pairs.where(F.col("v").isNotNull()).distinct()
                .groupBy("idx").agg(F.count(F.lit(1)).cast("long").alias("distinct_count")))
    return (measures.join(distinct, "idx", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "row_count",
                    "null_count", F.coalesce("distinct_count", F.lit(0)).cast("long")
                    .alias("distinct_count"), "min_value", "max_value", "max_length"))


def table_statistics(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Gather table statistics (rows, bytes) and read them back from the catalog.

    One ``ANALYZE`` and one ``DESCRIBE`` per table: catalog work bounded by
    the table count; the row counting itself runs as a Spark job per table.
    """
    rows = []
    for t in tables:
        full = f"`{database}`.`{t}`"
        spark.sql(f"ANALYZE TABLE {full} COMPUTE STATISTICS")
        count, size = catalog_table_stats(spark, full)
        rows.append((t, count, size))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, size_in_bytes bigint")
