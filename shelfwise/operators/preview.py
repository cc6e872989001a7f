"""Quick looks at catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def preview(spark: SparkSession, table: str, n: int = 100,
            order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows of ``table``; with ``order_by``, the first ``n`` by it.

    Without an ordering Spark stops scanning once it has ``n`` rows
    (``CollectLimit``); with one, each task keeps only its own top ``n``
    (``TakeOrderedAndProject``), so the whole table is never sorted.
    NULLs come first, as in an ascending SQL sort.
    """
    df = spark.table(table)
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
