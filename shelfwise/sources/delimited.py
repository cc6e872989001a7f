"""Parsing pipe-delimited deliveries into typed tables.

A native table generator writes one line per row with every field followed
by '|', an empty field for NULL.  Lines are split and cast JVM-side with
``try_cast``; a line is well formed when it has exactly the declared number
of fields and every non-empty field casts to its type.  Malformed lines go,
with their text, to a reject folder; well-formed ones are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfwise.schema import TableSpec
from shelfwise.session import prefer_jit_sized_methods


def parse_delimited(lines: DataFrame, spec: TableSpec, sep: str = "|") -> DataFrame:
    """Typed columns plus ``_ok`` (well formed) and ``value`` (the line's text)."""
    fields = spec.schema.fields
    parts = F.split(F.col("value"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    typed, ok = [], F.size(parts) == len(fields) + 1
    ok = ok & (F.try_element_at(parts, F.lit(len(fields) + 1)) == "")
    for i, f in enumerate(fields):
        raw = F.try_element_at(parts, F.lit(i + 1))
        val = F.when(raw == "", F.lit(None)).otherwise(raw.try_cast(f.dataType))
        ok = ok & ((raw == "") | val.isNotNull())
        if isinstance(f.dataType, DecimalType):  # a value that the type would round is malformed
            ok = ok & ((raw == "") | (raw.try_cast("decimal(38,18)") == val))
        typed.append(val.cast(f.dataType).alias(f.name))
    return lines.select("value", F.coalesce(ok, F.lit(False)).alias("_ok"), *typed)


def load_delimited(spark: SparkSession, source: str, spec: TableSpec, target: str,
                   rejects: str, sep: str = "|") -> DataFrame:
    """Load delimited text files under ``source`` into Parquet at ``target``.

    The text is read once for the table and once for the rejects; keeping the
    parsed lines in between would take room for the whole delivery.
    """
    prefer_jit_sized_methods(spark)  # one fused method for all fields would run interpreted
    parsed = parse_delimited(spark.read.text(source), spec, sep)
    parsed.where(~F.col("_ok")).select("value").write.mode("overwrite").text(rejects)
    parsed.where(F.col("_ok")).select(*spec.columns).write.mode("overwrite").parquet(target)
    return spark.read.schema(spec.schema).parquet(target)


def to_delimited(df: DataFrame, sep: str = "|") -> DataFrame:
    """One text line per row, every field followed by ``sep``, NULL as empty."""
    return df.select(F.concat(*[F.concat(F.coalesce(F.col(c).cast("string"), F.lit("")),
                                         F.lit(sep)) for c in df.columns]).alias("value"))
