"""Inventory reports over weekly stock readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_month, year_bounds
from shelfwise.plans.common import distinct_fact, sql_date
from shelfwise.sources.tables import read_delivered

_D = sql_date


def inventory_monthly_variation(inventory: DataFrame) -> DataFrame:
    """Mean, sample deviation and coefficient of variation of stock per month."""
    g = (inventory.groupBy("inv_warehouse_sk", "inv_item_sk",
                           key_month("inv_date_sk").cast("int").alias("d_moy"))
         .agg(F.count("inv_quantity_on_hand").alias("readings"),
              F.avg(F.col("inv_quantity_on_hand").cast("double")).alias("mean"),
              F.stddev_samp(F.col("inv_quantity_on_hand").cast("double")).alias("stdev")))
    return (g.where(F.col("readings") >= 2)
            .withColumn("cov", F.when(F.col("mean") == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("stdev") / F.col("mean")))
            .select("inv_warehouse_sk", "inv_item_sk", "d_moy", "readings", "mean", "stdev", "cov"))


def run_inventory_monthly_variation(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    lo, hi = year_bounds(year)
    inv = distinct_fact(spark, root, "inventory", ["inv_quantity_on_hand"],
                        F.col("inv_date_sk").between(lo, hi)
                        & F.col("inv_quantity_on_hand").isNotNull())
    return inventory_monthly_variation(inv)


INVENTORY_MONTHLY_VARIATION_SQL = f"""
WITH g AS (SELECT inv_warehouse_sk, inv_item_sk, CAST(month({_D('inv_date_sk')}) AS INTEGER) AS d_moy,
                  COUNT(inv_quantity_on_hand) AS readings, AVG(CAST(inv_quantity_on_hand AS DOUBLE)) AS mean,
                  STDDEV_SAMP(CAST(inv_quantity_on_hand AS DOUBLE)) AS stdev
           FROM (SELECT DISTINCT * FROM inventory)
           WHERE year({_D('inv_date_sk')}) = 2001 AND inv_quantity_on_hand IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT inv_warehouse_sk, inv_item_sk, d_moy, CAST(readings AS BIGINT) AS readings, mean, stdev,
       CASE WHEN mean = 0 THEN NULL ELSE stdev / mean END AS cov
FROM g WHERE readings >= 2
"""


def inventory_around_date(inventory: DataFrame, item: DataFrame, pivot: int = 2451605,
                          days: int = 30) -> DataFrame:
    """Stock before and after a pivot date, kept when it changed by at most half.

    The ratio bounds 2/3 <= after/before <= 3/2 are tested as integer
    cross-products.
    """
    d = F.col("inv_date_sk")
    q = F.col("inv_quantity_on_hand")
    g = (inventory.groupBy("inv_warehouse_sk", "inv_item_sk")
         .agg(F.coalesce(F.sum(F.when(d < pivot, q)), F.lit(0)).cast("long").alias("inv_before"),
              F.coalesce(F.sum(F.when(d >= pivot, q)), F.lit(0)).cast("long").alias("inv_after")))
    b, a = F.col("inv_before"), F.col("inv_after")
    kept = g.where((b > 0) & (b * 2 <= a * 3) & (a * 2 <= b * 3))
    it = item.select(F.col("i_item_sk"), "i_item_id")
    return (kept.join(it, kept.inv_item_sk == it.i_item_sk, "left")
            .select("inv_warehouse_sk", "inv_item_sk", "i_item_id", "inv_before", "inv_after"))


def run_inventory_around_date(spark: SparkSession, root: str, pivot: int = 2451605,
                              days: int = 30) -> DataFrame:
    inv = distinct_fact(spark, root, "inventory", ["inv_quantity_on_hand"],
                        F.col("inv_date_sk").between(pivot - days, pivot + days))
    return inventory_around_date(inv, read_delivered(spark, root, "item"), pivot, days)


INVENTORY_AROUND_DATE_SQL = """
WITH g AS (SELECT inv_warehouse_sk, inv_item_sk,
                  COALESCE(SUM(CASE WHEN inv_date_sk BETWEEN 2451575 AND 2451604 THEN inv_quantity_on_hand END), 0) AS b,
                  COALESCE(SUM(CASE WHEN inv_date_sk BETWEEN 2451605 AND 2451635 THEN inv_quantity_on_hand END), 0) AS a
           FROM (SELECT DISTINCT * FROM inventory) GROUP BY 1, 2)
SELECT inv_warehouse_sk, inv_item_sk, i.i_item_id, CAST(b AS BIGINT) AS inv_before, CAST(a AS BIGINT) AS inv_after
FROM g LEFT JOIN item i ON g.inv_item_sk = i.i_item_sk
WHERE b > 0 AND b * 2 <= a * 3 AND a * 2 <= b * 3
"""


def inventory_stockouts(inventory: DataFrame) -> DataFrame:
    """Weekly readings of zero stock that follow a positive reading a week earlier.

    Readings of one warehouse and item form a weekly series bounded by the
    calendar; ``lag`` over it finds the reading seven days before.  NULL
    readings are ignored (neither a stockout nor a previous stock level).
    """
    from pyspark.sql import Window
    w = Window.partitionBy("inv_warehouse_sk", "inv_item_sk").orderBy("inv_date_sk")
    prev_date = F.lag("inv_date_sk").over(w)
    prev_qty = F.lag("inv_quantity_on_hand").over(w)
    s = inventory.select("inv_warehouse_sk", "inv_item_sk", "inv_date_sk", "inv_quantity_on_hand",
                         prev_date.alias("prev_date"), prev_qty.alias("previous_quantity"))
    return (s.where((F.col("inv_quantity_on_hand") == 0)
                    & (F.col("prev_date") == F.col("inv_date_sk") - 7)
                    & (F.col("previous_quantity") > 0))
            .select("inv_warehouse_sk", "inv_item_sk", "inv_date_sk",
                    F.col("previous_quantity").cast("int")))


def run_inventory_stockouts(spark: SparkSession, root: str) -> DataFrame:
    inv = distinct_fact(spark, root, "inventory", ["inv_quantity_on_hand"],
                        F.col("inv_quantity_on_hand").isNotNull())
    return inventory_stockouts(inv)


INVENTORY_STOCKOUTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM inventory WHERE inv_quantity_on_hand IS NOT NULL)
SELECT a.inv_warehouse_sk, a.inv_item_sk, a.inv_date_sk, CAST(b.inv_quantity_on_hand AS INTEGER) AS previous_quantity
FROM i a JOIN i b ON a.inv_warehouse_sk = b.inv_warehouse_sk AND a.inv_item_sk = b.inv_item_sk
                 AND b.inv_date_sk = a.inv_date_sk - 7
WHERE a.inv_quantity_on_hand = 0 AND b.inv_quantity_on_hand > 0
"""


def orders_above_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Web order lines that asked for more than their warehouse held at its latest reading.

    The latest reading on or before a day is found once for each item, warehouse
    and day with orders, so a running look-back covers days, never single orders;
    the lines then join their day's reading.
    """
    ordered = orders.where(F.col("ws_sold_date_sk").isNotNull() & F.col("ws_warehouse_sk").isNotNull()
                           & F.col("ws_quantity").isNotNull())
    place = [F.col("inv_item_sk").alias("item"), F.col("inv_warehouse_sk").alias("place")]
    readings = stock.where(F.col("inv_quantity_on_hand").isNotNull()).select(
        *place, F.col("inv_date_sk").alias("day"),
        F.struct("inv_date_sk", F.col("inv_quantity_on_hand").alias("on_hand")).alias("reading"))
    days = ordered.select("ws_item_sk", "ws_warehouse_sk", "ws_sold_date_sk",
                          F.lit(None).cast(readings.schema["reading"].dataType))
    back = Window.partitionBy("item", "place").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    latest = (readings.union(days).groupBy("item", "place", "day").agg(F.max("reading").alias("reading"))
              .withColumn("reading", F.last("reading", ignorenulls=True).over(back))
              .where(F.col("reading").isNotNull()))
    return (ordered.join(latest, (F.col("ws_item_sk") == F.col("item")) & (F.col("ws_warehouse_sk") == F.col("place"))
                         & (F.col("ws_sold_date_sk") == F.col("day")))
            .where(F.col("ws_quantity") > F.col("reading.on_hand"))
            .select("ws_order_number", "ws_item_sk", "ws_warehouse_sk", "ws_sold_date_sk", "ws_quantity",
                    "reading.inv_date_sk", "reading.on_hand",
                    (F.col("ws_quantity") - F.col("reading.on_hand")).alias("shortfall")))


def run_web_orders_above_stock(spark: SparkSession, root: str) -> DataFrame:
    orders = distinct_fact(spark, root, "web_sales", ["ws_warehouse_sk", "ws_sold_date_sk", "ws_quantity"])
    return orders_above_stock(orders, read_delivered(spark, root, "inventory"))


WEB_ORDERS_ABOVE_STOCK_SQL = """
SELECT ws_order_number, ws_item_sk, ws_warehouse_sk, ws_sold_date_sk, ws_quantity, inv_date_sk,
       inv_quantity_on_hand AS on_hand, ws_quantity - inv_quantity_on_hand AS shortfall
FROM (SELECT DISTINCT * FROM web_sales WHERE ws_quantity IS NOT NULL)
ASOF JOIN (SELECT DISTINCT * FROM inventory WHERE inv_quantity_on_hand IS NOT NULL)
  ON ws_item_sk = inv_item_sk AND ws_warehouse_sk = inv_warehouse_sk AND ws_sold_date_sk >= inv_date_sk
WHERE ws_quantity > inv_quantity_on_hand
"""
