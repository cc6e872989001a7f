"""Comparing two copies of a table row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def unpaired_rows(first: DataFrame, second: DataFrame, totals: Observation | None = None) -> DataFrame:
    """Rows left over when equal rows of the two tables are paired one to one.

    Rows are equal when every column is; NULL equals only NULL and text compares
    exactly.  Both tables need the same columns.  The result has these columns,
    then ``unpaired_side`` ('first' or 'second') and ``unpaired_copies``, how often
    the row is left over there, so a row repeated any number of times stays one row.

    ``totals`` receives rows_first, rows_second and matched (pairs) when the result
    is computed.  They are summed after the shuffle, in the tasks that produce the
    result, so a repeated task doesn't count twice.
    """
    columns = [f"`{c}`" for c in first.columns]
    in_first = F.col("unpaired_side")
    both = first.withColumn("unpaired_side", F.lit(True)).unionByName(second.withColumn("unpaired_side", F.lit(False)))
    copies = both.groupBy(*columns).agg(F.count_if(in_first).alias("unpaired_first"),
                                        F.count_if(~in_first).alias("unpaired_second"))
    if totals:
        copies = copies.observe(totals, F.sum("unpaired_first").alias("rows_first"),
                                F.sum("unpaired_second").alias("rows_second"),
                                F.sum(F.least("unpaired_first", "unpaired_second")).alias("matched"))
    more = F.col("unpaired_first") - F.col("unpaired_second")
    return copies.where(more != 0).select(*columns, F.when(more > 0, "first").otherwise("second").alias("unpaired_side"),
                                          F.abs(more).alias("unpaired_copies"))


def compare_tables(first: DataFrame, second: DataFrame, name: str, differences: str) -> DataFrame:
    """One row of counts for two copies of table ``name``; unpaired rows are written to ``differences``.

    Columns: table_name, rows_first, rows_second, matched (pairs), only_first, only_second.
    Each table is read once: the counts come from the pass that writes the unpaired rows.
    """
    totals = Observation()
    unpaired_rows(first, second, totals).write.mode("overwrite").parquet(differences)
    # Sums over two empty tables are NULL.
    rows_first, rows_second, matched = (totals.get[k] or 0 for k in ("rows_first", "rows_second", "matched"))
    counts = {"rows_first": rows_first, "rows_second": rows_second, "matched": matched,
              "only_first": rows_first - matched, "only_second": rows_second - matched}
    return first.sparkSession.range(0, 1, 1, 1).select(
        F.lit(name).alias("table_name"), *[F.lit(n).cast("long").alias(c) for c, n in counts.items()])
