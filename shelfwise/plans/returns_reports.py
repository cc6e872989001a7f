"""Reports over returns joined to the sales they undo.

A return matches its sale on (ticket or order number, item).  Both sides are
de-duplicated on exactly that key first, so the join finds at most one sale
per return and reuses the de-duplication's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import year_bounds
from shelfwise.plans.common import dec, distinct_fact, sql_date
from shelfwise.plans.sales_reports import _buckets, _sql_buckets

_D = sql_date


def store_return_lag_buckets(store_sales: DataFrame, store_returns: DataFrame) -> DataFrame:
    """Returns per selling store, by days between sale and return in 30-day buckets."""
    j = store_returns.join(
        store_sales,
        (store_returns.sr_ticket_number == store_sales.ss_ticket_number)
        & (store_returns.sr_item_sk == store_sales.ss_item_sk))
    lag = F.col("sr_returned_date_sk") - F.col("ss_sold_date_sk")
    return j.groupBy("ss_store_sk").agg(*_buckets(lag))


def run_store_return_lag_buckets(spark: SparkSession, root: str) -> DataFrame:
    ss = distinct_fact(spark, root, "store_sales", ["ss_sold_date_sk", "ss_store_sk"],
                       F.col("ss_sold_date_sk").isNotNull() & F.col("ss_store_sk").isNotNull())
    sr = distinct_fact(spark, root, "store_returns", ["sr_returned_date_sk"],
                       F.col("sr_returned_date_sk").isNotNull())
    return store_return_lag_buckets(ss, sr)


STORE_RETURN_LAG_BUCKETS_SQL = f"""
SELECT ss_store_sk, {_sql_buckets('(sr_returned_date_sk - ss_sold_date_sk)')}
FROM (SELECT DISTINCT * FROM store_returns) r
JOIN (SELECT DISTINCT * FROM store_sales) s
  ON r.sr_ticket_number = s.ss_ticket_number AND r.sr_item_sk = s.ss_item_sk
WHERE ss_sold_date_sk IS NOT NULL AND sr_returned_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL
GROUP BY 1
"""


def returned_item_ranks(channels: dict[str, tuple[DataFrame, DataFrame]], top: int = 10) -> DataFrame:
    """Items ranked per channel by the share of units sold that came back.

    ``channels`` maps a channel name to (sales, returns) DataFrames with
    columns number, item_sk, quantity and number, item_sk, return_quantity.
    The rank is a ``rank()`` within the channel over per-item rows (one row
    per item, not per line), and the limit is applied per channel before the
    final exchange.
    """
    parts = []
    for name, (sales, returns) in channels.items():
        r = returns.select(F.col("number").alias("r_number"), F.col("item_sk").alias("r_item"),
                           "return_quantity")
        j = sales.join(r, (sales.number == r.r_number) & (sales.item_sk == r.r_item), "left")
        parts.append(j.groupBy("item_sk")
                     .agg(F.sum("quantity").cast("long").alias("sold"),
                          F.coalesce(F.sum("return_quantity"), F.lit(0)).cast("long")
                          .alias("returned"))
                     .withColumn("channel", F.lit(name)))
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    ranked = (allc.where(F.col("sold").isNotNull() & (F.col("sold") != 0))
              .withColumn("ratio", F.col("returned").cast("double") / F.col("sold").cast("double"))
              .withColumn("rank", F.rank().over(
                  Window.partitionBy("channel").orderBy(F.desc("ratio"))).cast("int")))
    return ranked.where(F.col("rank") <= top).select("channel", "item_sk", "sold", "returned",
                                                      "ratio", "rank")


def run_returned_item_ranks(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    lo, hi = year_bounds(year)
    ss = distinct_fact(spark, root, "store_sales", ["ss_quantity", "ss_sold_date_sk"],
                       F.col("ss_sold_date_sk").between(lo, hi)).select(
        F.col("ss_ticket_number").alias("number"), F.col("ss_item_sk").alias("item_sk"),
        F.col("ss_quantity").alias("quantity"))
    sr = distinct_fact(spark, root, "store_returns", ["sr_return_quantity"]).select(
        F.col("sr_ticket_number").alias("number"), F.col("sr_item_sk").alias("item_sk"),
        F.col("sr_return_quantity").alias("return_quantity"))
    ws = distinct_fact(spark, root, "web_sales", ["ws_quantity", "ws_sold_date_sk"],
                       F.col("ws_sold_date_sk").between(lo, hi)).select(
        F.col("ws_order_number").alias("number"), F.col("ws_item_sk").alias("item_sk"),
        F.col("ws_quantity").alias("quantity"))
    wr = distinct_fact(spark, root, "web_returns", ["wr_return_quantity"]).select(
        F.col("wr_order_number").alias("number"), F.col("wr_item_sk").alias("item_sk"),
        F.col("wr_return_quantity").alias("return_quantity"))
    return returned_item_ranks({"store": (ss, sr), "web": (ws, wr)})


RETURNED_ITEM_RANKS_SQL = f"""
WITH s AS (SELECT 'store' AS channel, ss_item_sk AS item_sk, SUM(ss_quantity) AS sold,
                  COALESCE(SUM(sr_return_quantity), 0) AS returned
           FROM (SELECT DISTINCT * FROM store_sales) s
           LEFT JOIN (SELECT DISTINCT * FROM store_returns) r
             ON s.ss_ticket_number = r.sr_ticket_number AND s.ss_item_sk = r.sr_item_sk
           WHERE year({_D('ss_sold_date_sk')}) = 2001 GROUP BY 2
           UNION ALL
           SELECT 'web', ws_item_sk, SUM(ws_quantity), COALESCE(SUM(wr_return_quantity), 0)
           FROM (SELECT DISTINCT * FROM web_sales) w
           LEFT JOIN (SELECT DISTINCT * FROM web_returns) r
             ON w.ws_order_number = r.wr_order_number AND w.ws_item_sk = r.wr_item_sk
           WHERE year({_D('ws_sold_date_sk')}) = 2001 GROUP BY 2),
r AS (SELECT *, CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) AS ratio FROM s
      WHERE sold IS NOT NULL AND sold <> 0),
k AS (SELECT *, RANK() OVER (PARTITION BY channel ORDER BY ratio DESC) AS rnk FROM r)
SELECT channel, item_sk, CAST(sold AS BIGINT) AS sold, CAST(returned AS BIGINT) AS returned,
       ratio, CAST(rnk AS INTEGER) AS rank FROM k WHERE rnk <= 10
"""


def customers_returning_above_store_average(store_returns: DataFrame,
                                            factor_tenths: int = 12) -> DataFrame:
    """(customer, store) pairs returning more than ``factor`` times the store's mean.

    With n customers and total T at a store, a pair qualifies when
    ``total * n * 10 > factor_tenths * T``; the test is exact decimal
    arithmetic.  Per-store totals are a small aggregate joined back.
    """
    per = (store_returns.groupBy("sr_customer_sk", "sr_store_sk")
           .agg(dec(F.sum("sr_return_amt")).alias("total_return")))
    stores = (per.groupBy(F.col("sr_store_sk").alias("st"))
              .agg(F.sum("total_return").alias("store_total"),
                   F.count(F.lit(1)).alias("customers")))
    j = per.join(stores, per.sr_store_sk == stores.st)
    return (j.where(F.col("total_return") * F.col("customers") * 10
                    > F.col("store_total") * factor_tenths)
            .select("sr_customer_sk", "sr_store_sk", "total_return"))


def run_customers_returning_above_store_average(spark: SparkSession, root: str,
                                                year: int = 2000) -> DataFrame:
    lo, hi = year_bounds(year)
    sr = distinct_fact(spark, root, "store_returns",
                       ["sr_returned_date_sk", "sr_customer_sk", "sr_store_sk", "sr_return_amt"],
                       F.col("sr_returned_date_sk").between(lo, hi)
                       & F.col("sr_customer_sk").isNotNull() & F.col("sr_store_sk").isNotNull()
                       & F.col("sr_return_amt").isNotNull())
    return customers_returning_above_store_average(sr)


CUSTOMERS_RETURNING_ABOVE_STORE_AVERAGE_SQL = f"""
WITH t AS (SELECT sr_customer_sk, sr_store_sk, SUM(sr_return_amt) AS total_return
           FROM (SELECT DISTINCT * FROM store_returns)
           WHERE year({_D('sr_returned_date_sk')}) = 2000 AND sr_customer_sk IS NOT NULL
             AND sr_store_sk IS NOT NULL AND sr_return_amt IS NOT NULL
           GROUP BY 1, 2),
a AS (SELECT sr_store_sk, SUM(total_return) AS tot, COUNT(*) AS n FROM t GROUP BY 1)
SELECT t.sr_customer_sk, t.sr_store_sk, CAST(t.total_return AS DECIMAL(17,2)) AS total_return
FROM t JOIN a ON t.sr_store_sk = a.sr_store_sk
WHERE t.total_return * a.n * 10 > a.tot * 12
"""
