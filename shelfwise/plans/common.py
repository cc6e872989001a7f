"""Shared pieces of the report plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import JULIAN_OFFSET
from shelfwise.operators.dedupe import distinct_rows
from shelfwise.sources.tables import read_delivered


def distinct_fact(spark: SparkSession, root: str, table: str, columns: list[str],
                  where: Column | None = None) -> DataFrame:
    """Distinct rows of a delivered fact, pruned to ``columns`` and filtered.

    The filter runs before de-duplication (copies are identical, so the
    result is the same) so that it reaches the Parquet scan.
    """
    from shelfwise.operators.dedupe import FACT_KEYS
    cols = list(dict.fromkeys(FACT_KEYS[table] + columns))
    df = read_delivered(spark, root, table).select(*cols)
    if where is not None:
        df = df.where(where)
    return distinct_rows(df, table)


def sql_date(col: str) -> str:
    """DuckDB expression for the calendar day of a date key (reference SQL)."""
    return f"(DATE '1970-01-01' + CAST({col} - {JULIAN_OFFSET} AS INTEGER))"


def dec(col: Column | str, precision: int = 17, scale: int = 2) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},{scale})")
