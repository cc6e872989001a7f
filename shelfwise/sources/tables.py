"""Reading warehouse tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfwise.schema import DELIVERED, TableSpec

# Options that make delimited text round-trip exactly: NULL is spelled with
# the Unicode "symbol for null" (U+2400), so it stays distinct from the empty
# string (written as ""); white space is kept; values may hold the delimiter,
# quotes or line breaks.
NULL_MARK = "\u2400"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARK,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _replace_in_strings(df: DataFrame, pattern: str, by: str) -> DataFrame:
    return df.select(*[F.regexp_replace(F.col(f"`{f.name}`"), pattern, by).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def escape_null_marks(df: DataFrame) -> DataFrame:
    """Lengthen text made only of null marks by one, so that delimited text keeps it apart from NULL."""
    return _replace_in_strings(df, f"^({NULL_MARK}+)\\z", f"$1{NULL_MARK}")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Delimited text as :func:`shelfwise.operators.writers.write_table` writes it."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return _replace_in_strings(df, f"^{NULL_MARK}({NULL_MARK}+)\\z", "$1")


# A root of this form names a catalog database instead of a folder.
DATABASE_ROOT = "database:"


def delivered_path(root: str, name: str) -> str:
    """Path of a delivered table: one Parquet file or directory per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_delivered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A delivered table with its declared column names, order and types.

    ``root`` is the folder that holds the tables, or ``database:<name>`` for
    tables published in the catalog, whose statistics then guide the planner.
    """
    spec = DELIVERED[name]
    if root.startswith(DATABASE_ROOT):
        return spark.table(f"`{root.removeprefix(DATABASE_ROOT)}`.`{name}`").select(*spec.columns)
    return spark.read.schema(spec.schema).parquet(delivered_path(root, name))


def read_layout(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """A table directory in any supported format, reselected in declared order.

    A partition column is discovered from ``key=value`` directories and would
    otherwise move to the end; passing the full schema and reselecting keeps
    the declared position and type.
    """
    if fmt == "csv":
        return read_csv(spark, path, spec.schema).select(*spec.columns)
    return spark.read.schema(spec.schema).format(fmt).load(path).select(*spec.columns)
