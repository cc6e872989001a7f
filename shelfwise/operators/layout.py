"""Laying out a table so that filters on several columns each skip most of its files.

Rows are split by the first column into ranges with equally many rows, each of
these by the second column, and so on; every cell becomes one data file, sorted
by the same columns.  A filter on one column then needs the files of one range
of that column, whatever the others hold.

Ties are broken by a hash of the row, so a value that fills a third of the table
is spread over several files instead of making one huge; nulls rank first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIE_BITS = 20


def _ranked(column: str) -> Column:
    """The value with a hash of the row below it, as one ascending number."""
    tie = F.pmod(F.col("__row"), F.lit(1 << _TIE_BITS))
    return F.coalesce(F.col(column), F.lit(-1)).cast("long") * (1 << _TIE_BITS) + tie


def with_cells(df: DataFrame, columns: list[str], splits: list[int]) -> DataFrame:
    """``df`` with ``__cell``, from 0 to the product of ``splits`` less one.

    ``columns`` hold non-negative integers below 2^43 or nulls.  Boundaries are
    approximate quantiles within each cell of the columns before; there is one
    pass over the columns for each of them.
    """
    placed = df.withColumns({"__row": F.xxhash64(*df.columns), "__cell": F.lit(0)})
    for column, parts in zip(columns, splits):
        shares = [i / parts for i in range(1, parts)]
        if not shares:
            continue
        bounds = (placed.groupBy("__cell").agg(F.percentile_approx(_ranked(column), shares, 10_000).alias("bounds"))
                  .collect())  # one row a cell, never more than there will be files
        of = F.create_map(*[F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x)) for r in bounds for x in r])
        above = F.size(F.filter(of[F.col("__cell")], lambda b: b < _ranked(column))) if bounds else F.lit(0)
        placed = placed.withColumn("__cell", F.col("__cell") * parts + above)
    return placed.drop("__row")


def even_splits(files: int, columns: int) -> list[int]:
    """Numbers of ranges, as equal as possible, whose product is ``files``."""
    splits = []
    for left in range(columns, 0, -1):
        wanted = files ** (1 / left)
        parts = min((d for d in range(1, files + 1) if files % d == 0), key=lambda d: abs(math.log(d / wanted)))
        splits.append(parts)
        files //= parts
    return splits


def write_for_filters(df: DataFrame, table: str, path: str, columns: list[str], files: int = 64) -> None:
    """Save ``df`` as the external catalog table ``table`` with ``files`` data files laid out for filters on ``columns``.

    ``files`` needs factors to split by: 64 gives four ranges for each of three
    columns, a prime number leaves all columns but one without a range.
    """
    cells = with_cells(df, columns, even_splits(files, len(columns)))
    (cells.repartitionById(files, F.col("__cell")).sortWithinPartitions("__cell", *columns).select(*df.columns)
     .write.mode("overwrite").option("path", path).saveAsTable(table))


def files_read(df: DataFrame, columns: list[str]) -> DataFrame:
    """How many data files of a stored table a filter for one value of each column needs, on average.

    A file is needed if the value lies between its smallest and largest; every
    distinct value counts once.
    """
    name = F.col("_metadata.file_path").alias("file")
    ranges = (df.select(name, *columns).groupBy("file")
              .agg(*[F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in columns])
              .agg(F.count(F.lit(1)).alias("files"), *[F.collect_list(c).alias(c) for c in columns]))
    parts = []
    for column in columns:
        values = df.select(F.col(column).cast("long").alias("value")).where("value IS NOT NULL").distinct()
        held = ranges.select("files", F.col(column).alias("ranges"))  # one row
        needed = F.size(F.filter("ranges", lambda r: (r["low"] <= F.col("value")) & (r["high"] >= F.col("value"))))
        parts.append(values.join(F.broadcast(held)).groupBy("files")
                     .agg(F.count(F.lit(1)).alias("distinct_values"), F.avg(needed).alias("mean_files_read"))
                     .select(F.lit(column).alias("column_name"), "distinct_values", F.col("files").cast("long"), "mean_files_read"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
