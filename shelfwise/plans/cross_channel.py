"""Reports and a reporting table over store and web sales together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_to_date, year_bounds
from shelfwise.operators.catalog import rebuild_database
from shelfwise.operators.writers import save_external
from shelfwise.plans.common import dec, distinct_fact, sql_date
from shelfwise.session import scratch_database, scratch_path
from shelfwise.sources.tables import read_delivered


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months.

    ``purchases`` has ``customer`` and ``date_key``; rows lacking either are
    ignored and repeated rows change nothing.  Rows shrink to one per customer
    and month before they are shuffled, so no customer is heavy.
    """
    day = key_to_date("date_key")
    active = (purchases.where(F.col("customer").isNotNull() & F.col("date_key").isNotNull())
              .select("customer", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct())
    since = (active.withColumn("first", F.min("month").over(Window.partitionBy("customer")))
             .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return (since.withColumn("customers", size)
            .select(F.make_date((F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
                    .alias("cohort_month"),
                    F.col("months_since").cast("int"), "customers", "active",
                    (F.col("active") / F.col("customers")).alias("retention")))


def run_customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    store = read_delivered(spark, root, "store_sales").select(
        F.col("ss_customer_sk").alias("customer"), F.col("ss_sold_date_sk").alias("date_key"))
    web = read_delivered(spark, root, "web_sales").select("ws_bill_customer_sk", "ws_sold_date_sk")
    return cohort_retention(store.union(web))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT ss_customer_sk AS c, date_trunc('month', {sql_date('ss_sold_date_sk')}) AS m FROM store_sales
           WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL
           UNION SELECT ws_bill_customer_sk, date_trunc('month', {sql_date('ws_sold_date_sk')}) FROM web_sales
           WHERE ws_bill_customer_sk IS NOT NULL AND ws_sold_date_sk IS NOT NULL),
f AS (SELECT c, MIN(m) AS cohort FROM p GROUP BY c),
n AS (SELECT cohort, COUNT(*) AS customers FROM f GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort_month, CAST(date_diff('month', f.cohort, p.m) AS INTEGER) AS months_since,
       n.customers, COUNT(*) AS active, COUNT(*) / n.customers AS retention
FROM p JOIN f ON p.c = f.c JOIN n ON n.cohort = f.cohort GROUP BY 1, 2, 3
"""


def channel_crossover(sales: DataFrame) -> DataFrame:
    """Days on which an item's web revenue so far exceeds its store revenue so far.

    ``sales`` has ``item_sk``, ``date_key``, ``web`` and ``store`` amounts.
    Amounts are added up per item and day first, so a running total covers at
    most one row for each day, however well an item sells.
    """
    days = sales.groupBy("item_sk", "date_key").agg(F.sum("web").alias("web"), F.sum("store").alias("store"))
    so_far = Window.partitionBy("item_sk").orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)

    def total(amount: str):
        return dec(F.coalesce(F.sum(amount).over(so_far), F.lit(0)))

    return (days.withColumn("web_total", total("web")).withColumn("store_total", total("store"))
            .where(F.col("web_total") > F.col("store_total"))
            .select("item_sk", key_to_date("date_key").alias("sold_date"), "web_total", "store_total"))


def run_cumulative_channel_crossover(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    first, last = year_bounds(year)
    store = distinct_fact(spark, root, "store_sales", ["ss_sold_date_sk", "ss_ext_sales_price"],
                          F.col("ss_sold_date_sk").between(first, last))
    web = distinct_fact(spark, root, "web_sales", ["ws_sold_date_sk", "ws_ext_sales_price"],
                        F.col("ws_sold_date_sk").between(first, last))
    none = F.lit(None).cast("decimal(7,2)")
    return channel_crossover(
        store.select(F.col("ss_item_sk").alias("item_sk"), F.col("ss_sold_date_sk").alias("date_key"),
                     none.alias("web"), F.col("ss_ext_sales_price").alias("store"))
        .union(web.select("ws_item_sk", "ws_sold_date_sk", "ws_ext_sales_price", none)))


CUMULATIVE_CHANNEL_CROSSOVER_SQL = f"""
WITH s AS (SELECT ss_item_sk AS i, ss_sold_date_sk AS d, NULL AS w, ss_ext_sales_price AS s
           FROM (SELECT DISTINCT * FROM store_sales) WHERE ss_sold_date_sk BETWEEN 2451545 AND 2451910
           UNION ALL SELECT ws_item_sk, ws_sold_date_sk, ws_ext_sales_price, NULL
           FROM (SELECT DISTINCT * FROM web_sales) WHERE ws_sold_date_sk BETWEEN 2451545 AND 2451910),
t AS (SELECT DISTINCT i, d, COALESCE(SUM(w) OVER r, 0) AS web_total, COALESCE(SUM(s) OVER r, 0) AS store_total
      FROM s WINDOW r AS (PARTITION BY i ORDER BY d RANGE UNBOUNDED PRECEDING))
SELECT i AS item_sk, {sql_date('d')} AS sold_date, CAST(web_total AS DECIMAL(17,2)) AS web_total,
       CAST(store_total AS DECIMAL(17,2)) AS store_total
FROM t WHERE web_total > store_total
"""

# Where each channel keeps what the reporting table needs: sales, then returns.
CHANNELS = {
    "store": ("store_sales",
              {"order_number": "ss_ticket_number", "item_sk": "ss_item_sk", "date_key": "ss_sold_date_sk",
               "customer_sk": "ss_customer_sk", "address_sk": "ss_addr_sk", "quantity": "ss_quantity",
               "net_paid": "ss_net_paid", "net_profit": "ss_net_profit"},
              "store_returns",
              {"order_number": "sr_ticket_number", "item_sk": "sr_item_sk", "return_quantity": "sr_return_quantity",
               "return_amt": "sr_return_amt", "net_loss": "sr_net_loss"}),
    "web": ("web_sales",
            {"order_number": "ws_order_number", "item_sk": "ws_item_sk", "date_key": "ws_sold_date_sk",
             "customer_sk": "ws_bill_customer_sk", "address_sk": "ws_bill_addr_sk", "quantity": "ws_quantity",
             "net_paid": "ws_net_paid", "net_profit": "ws_net_profit"},
            "web_returns",
            {"order_number": "wr_order_number", "item_sk": "wr_item_sk", "return_quantity": "wr_return_quantity",
             "return_amt": "wr_return_amt", "net_loss": "wr_net_loss"}),
}


def _renamed(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(old).alias(new) for new, old in names.items()])


def sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct sale line of both channels, with product, buyer's state and return attached.

    Lines with missing or unknown keys stay, with NULLs.  De-duplication and the
    join of returns share one shuffle on item and order.
    """
    def channel(name: str) -> DataFrame:
        sales, columns, returns, return_columns = CHANNELS[name]
        lines = _renamed(distinct_fact(spark, root, sales, list(columns.values())), columns)
        back = _renamed(distinct_fact(spark, root, returns, list(return_columns.values())), return_columns)
        return (lines.join(back.withColumn("returned", F.lit(True)), ["item_sk", "order_number"], "left")
                .withColumn("channel", F.lit(name)))

    return with_product_and_state(spark, root, channel("store").unionByName(channel("web"))).select(
        "channel", "order_number", "item_sk", key_to_date("date_key").alias("sold_date"), "customer_sk", "state", "brand",
        "category", "quantity", "net_paid", "net_profit", F.coalesce("returned", F.lit(False)).alias("returned"),
        "return_quantity", "return_amt", "net_loss")


def with_product_and_state(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Sale lines with the ``brand`` and ``category`` of their ``item_sk`` and the ``state`` of their ``address_sk``."""
    item = read_delivered(spark, root, "item").select(
        F.col("i_item_sk").alias("item_sk"), F.col("i_brand").alias("brand"), F.col("i_category").alias("category"))
    address = read_delivered(spark, root, "customer_address").select(
        F.col("ca_address_sk").alias("address_sk"),
        F.upper(F.regexp_replace("ca_state", r"^\s+|\s+$", "")).alias("state"))
    return lines.join(item, "item_sk", "left").join(address, "address_sk", "left")


def build_sales_mart(spark: SparkSession, root: str, path: str, database: str) -> DataFrame:
    """Write the reporting table under ``path`` as ``database``.sales_mart, replacing earlier data."""
    save_external(sales_mart(spark, root), database, "sales_mart", path)
    return spark.table(f"`{database}`.sales_mart")


def run_build_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    database, base = scratch_database("mart"), scratch_path(spark, "mart")
    rebuild_database(spark, database, f"{base}/database")
    return build_sales_mart(spark, root, f"{base}/sales_mart", database)


BUILD_SALES_MART_SQL = f"""
WITH l AS (
  SELECT 'store' AS channel, ss_ticket_number AS o, ss_item_sk AS i, ss_sold_date_sk AS d, ss_customer_sk AS c,
         ss_addr_sk AS a, ss_quantity AS q, ss_net_paid AS p, ss_net_profit AS f,
         sr_item_sk IS NOT NULL AS returned, sr_return_quantity AS rq, sr_return_amt AS ra, sr_net_loss AS rl
  FROM (SELECT DISTINCT * FROM store_sales) LEFT JOIN (SELECT DISTINCT * FROM store_returns)
       ON ss_item_sk = sr_item_sk AND ss_ticket_number = sr_ticket_number
  UNION ALL
  SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date_sk, ws_bill_customer_sk, ws_bill_addr_sk, ws_quantity,
         ws_net_paid, ws_net_profit, wr_item_sk IS NOT NULL, wr_return_quantity, wr_return_amt, wr_net_loss
  FROM (SELECT DISTINCT * FROM web_sales) LEFT JOIN (SELECT DISTINCT * FROM web_returns)
       ON ws_item_sk = wr_item_sk AND ws_order_number = wr_order_number)
SELECT channel, o AS order_number, i AS item_sk, {sql_date('d')} AS sold_date, c AS customer_sk,
       UPPER(TRIM(ca_state)) AS state, i_brand AS brand, i_category AS category, q AS quantity, p AS net_paid,
       f AS net_profit, returned, rq AS return_quantity, ra AS return_amt, rl AS net_loss
FROM l LEFT JOIN item ON i = i_item_sk LEFT JOIN customer_address ON a = ca_address_sk
"""
