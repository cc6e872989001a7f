"""Type switches applied to a whole table.

``decimals_to_double`` and ``dates_to_string`` serve engines without decimal
or date types; each is a single schema-driven projection, so it stays inside
one whole-stage-codegen stage and keeps column order and names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Every decimal column becomes the nearest double; others are untouched."""
    return df.select([
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType)
        else F.col(f.name) for f in df.schema.fields])


def dates_to_string(df: DataFrame) -> DataFrame:
    """Every date column becomes ISO text 'yyyy-MM-dd'; integer date keys stay."""
    return df.select([
        F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name)
        if isinstance(f.dataType, DateType) else F.col(f.name) for f in df.schema.fields])


def drop_null_partition(df: DataFrame, column: str | None) -> DataFrame:
    """Rows whose partition key is not NULL; a table without a key is unchanged."""
    if column is None or column not in df.columns:
        return df
    return df.where(F.col(column).isNotNull())
