"""Totals of the sales mart, kept current while sales, returns and deletions arrive.

The totals are a small table.  A batch changes them by what it adds to and takes
from each group, so the history is never summed again:

1. Its rows are appended to a log with one folder a batch.
2. Only the sale lines that the batch touches are looked up in the log, as they
   were before it and as they are with it.
3. The difference between the two goes into the stored totals, which are saved
   as a new version beside the last one.

A return counts from the batch in which its sale is there too, whichever came
first.  A batch that arrives again finds its lines unchanged and adds nothing; a
batch that stopped half-way is run again under its number and replaces what it
had written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_to_date
from shelfwise.plans.common import dec
from shelfwise.session import stored

KEY = ["channel", "item_sk", "order_number"]
GROUP = ["channel", "month", "category", "state"]
SALE = ["date_key", "category", "state", "net_paid", "net_profit"]
RETURN = ["return_amt", "net_loss"]
MONEY = ["net_paid", "net_profit", "return_amt", "net_loss"]
MEASURES = ["lines", "returned_lines", *MONEY]


def _log(rows: DataFrame, values: list[str], gone: DataFrame | None) -> DataFrame:
    """Rows as the log keeps them: the values of a key, or null once it is deleted."""
    kept = rows.select(*KEY, F.struct(*values).alias("value"))
    if gone is None:
        return kept.dropDuplicates(KEY)
    kept = kept.join(gone.select(*KEY), KEY, "left_anti").dropDuplicates(KEY)
    return kept.unionByName(gone.select(*KEY).distinct(), allowMissingColumns=True)


def _state(log: DataFrame, touched: DataFrame, batch: int, name: str) -> DataFrame:
    """The latest value of each touched key up to ``batch``, for keys that are not deleted."""
    return (log.where(F.col("batch") <= batch).join(touched, KEY, "left_semi").groupBy(*KEY)
            .agg(F.max_by("value", "batch").alias(name)).where(F.col(name).isNotNull()))


def _summed(sales: DataFrame, returns: DataFrame, sign: int) -> DataFrame:
    """What lines and their returns add to each group, or take from it."""
    lines = sales.join(returns, KEY, "left")
    amounts = {"net_paid": "sale.net_paid", "net_profit": "sale.net_profit",
               "return_amt": "back.return_amt", "net_loss": "back.net_loss"}

    def total(value: Column, alias: str) -> Column:
        return (F.coalesce(F.sum(value), F.lit(0)) * sign).alias(alias)

    return (lines.withColumns({"month": F.trunc(key_to_date("sale.date_key"), "month"),
                               "category": F.col("sale.category"), "state": F.col("sale.state")})
            .groupBy(*GROUP).agg(total(F.lit(1), "lines"), total(F.col("back").isNotNull().cast("long"), "returned_lines"),
                                 *[dec(total(F.col(c), name)).alias(name) for name, c in amounts.items()]))


def apply_batch(spark: SparkSession, base: str, batch: int, sales: DataFrame, returns: DataFrame,
                deleted: DataFrame | None = None) -> DataFrame:
    """Apply batch number ``batch`` (from 0) to the totals under ``base`` and return them.

    ``sales`` has ``channel, item_sk, order_number`` and the columns of ``SALE``,
    ``returns`` the same key and those of ``RETURN``; repeated rows count once.
    ``deleted`` has keys of lines that go with their returns, after the batch's
    own rows have arrived.
    """
    logs = {"sales": _log(sales, SALE, deleted), "returns": _log(returns, RETURN, deleted)}
    for name, rows in logs.items():
        rows.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch}")
    read = {name: spark.read.schema(rows.schema.add("batch", "integer")).parquet(f"{base}/{name}") for name, rows in logs.items()}
    touched = stored(reduce(DataFrame.union, [log.where(F.col("batch") == batch).select(*KEY) for log in read.values()])
                     .distinct(), "touched")
    changes = [_summed(_state(read["sales"], touched, upto, "sale"), _state(read["returns"], touched, upto, "back"), sign)
               for upto, sign in ((batch, 1), (batch - 1, -1))]
    if batch:
        changes.append(totals(spark, base, batch - 1))
    now = (reduce(DataFrame.unionByName, changes).groupBy(*GROUP)
           .agg(*[F.sum(m).alias(m) for m in MEASURES]).where(F.col("lines") > 0))
    now.select(*GROUP, *[F.col(m).cast("long") if m not in MONEY else dec(m).alias(m) for m in MEASURES]).write.mode(
        "overwrite").parquet(f"{base}/totals/{batch}")
    return totals(spark, base, batch)


def totals(spark: SparkSession, base: str, batch: int) -> DataFrame:
    """The stored totals as they are after ``batch``."""
    return spark.read.parquet(f"{base}/totals/{batch}")


def lines_sold_between(spark: SparkSession, base: str, first_key: int, last_key: int) -> DataFrame:
    """Keys of the logged sale lines with a date key in the range, to delete them."""
    return (spark.read.parquet(f"{base}/sales").where(F.col("value.date_key").between(first_key, last_key))
            .select(*KEY).distinct())
