"""Store and web sales reports.

Each report is a function of DataFrames (so it runs on any copy of the
warehouse) plus a ``run_*`` entry that reads a delivered warehouse root.
Repeated deliveries are removed on the fact key before aggregating; calendar
filters are key ranges, so they reach the Parquet scan as pushed filters.
The ``*_SQL`` constants state each report's result in plain SQL over the
delivered tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_month, key_year, year_bounds
from shelfwise.plans.common import dec, distinct_fact, sql_date
from shelfwise.sources.tables import read_delivered

_D = sql_date


# --------------------------------------------------------------------------
# Top items per store
# --------------------------------------------------------------------------

def top_items_per_store(store_sales: DataFrame, year: int = 2001, k: int = 5) -> DataFrame:
    """The ``k`` items with the most units sold at each store in ``year``.

    Ties are broken by the smaller item key.  The per-store limit is a
    ``row_number`` filter, which Spark plans as a group limit applied before
    the shuffle, so each store ships only its local top ``k``.
    """
    qty = (store_sales.groupBy("ss_store_sk", "ss_item_sk")
           .agg(F.sum("ss_quantity").cast("long").alias("quantity")))
    w = Window.partitionBy("ss_store_sk").orderBy(F.desc("quantity"), F.asc("ss_item_sk"))
    return (qty.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("ss_store_sk", "rank", "ss_item_sk", "quantity"))


def run_top_items_per_store(spark: SparkSession, root: str, year: int = 2001,
                            k: int = 5) -> DataFrame:
    lo, hi = year_bounds(year)
    ss = distinct_fact(spark, root, "store_sales", ["ss_store_sk", "ss_quantity", "ss_sold_date_sk"],
                       F.col("ss_sold_date_sk").between(lo, hi) & F.col("ss_store_sk").isNotNull()
                       & F.col("ss_quantity").isNotNull())
    return top_items_per_store(ss, year, k)


TOP_ITEMS_PER_STORE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM store_sales),
q AS (SELECT ss_store_sk, ss_item_sk, SUM(ss_quantity) AS quantity FROM s
      WHERE year({_D('ss_sold_date_sk')}) = 2001 AND ss_store_sk IS NOT NULL
        AND ss_quantity IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ss_store_sk
                                   ORDER BY quantity DESC, ss_item_sk) AS rnk FROM q)
SELECT ss_store_sk, CAST(rnk AS INTEGER) AS rank, ss_item_sk, CAST(quantity AS BIGINT) AS quantity
FROM r WHERE rnk <= 5
"""


# --------------------------------------------------------------------------
# Customers buying in both channels in the same month
# --------------------------------------------------------------------------

def cross_channel_customers(store_sales: DataFrame, web_sales: DataFrame,
                            year: int = 2001) -> DataFrame:
    """Customers who bought in stores and on the web in the same month of ``year``.

    Lines are first counted per (customer, month) in each channel; the
    map-side partial aggregation collapses a heavy customer before the
    shuffle, so a house account with a large share of tickets costs one
    row per month.
    """
    s = (store_sales.groupBy(F.col("ss_customer_sk").alias("customer_sk"),
                             key_month("ss_sold_date_sk").alias("moy"))
         .agg(F.count(F.lit(1)).alias("store_lines")))
    w = (web_sales.groupBy(F.col("ws_bill_customer_sk").alias("customer_sk"),
                           key_month("ws_sold_date_sk").alias("moy"))
         .agg(F.count(F.lit(1)).alias("web_lines")))
    return (s.join(w, ["customer_sk", "moy"])
            .groupBy("customer_sk")
            .agg(F.count(F.lit(1)).cast("int").alias("months_both"),
                 F.sum("store_lines").cast("long").alias("store_lines"),
                 F.sum("web_lines").cast("long").alias("web_lines")))


def run_cross_channel_customers(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    lo, hi = year_bounds(year)
    ss = distinct_fact(spark, root, "store_sales", ["ss_customer_sk", "ss_sold_date_sk"],
                       F.col("ss_sold_date_sk").between(lo, hi) & F.col("ss_customer_sk").isNotNull())
    ws = distinct_fact(spark, root, "web_sales", ["ws_bill_customer_sk", "ws_sold_date_sk"],
                       F.col("ws_sold_date_sk").between(lo, hi)
                       & F.col("ws_bill_customer_sk").isNotNull())
    return cross_channel_customers(ss, ws, year)


CROSS_CHANNEL_CUSTOMERS_SQL = f"""
WITH s AS (SELECT ss_customer_sk AS c, month({_D('ss_sold_date_sk')}) AS m, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM store_sales)
           WHERE year({_D('ss_sold_date_sk')}) = 2001 AND ss_customer_sk IS NOT NULL GROUP BY 1, 2),
w AS (SELECT ws_bill_customer_sk AS c, month({_D('ws_sold_date_sk')}) AS m, COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM web_sales)
      WHERE year({_D('ws_sold_date_sk')}) = 2001 AND ws_bill_customer_sk IS NOT NULL GROUP BY 1, 2)
SELECT s.c AS customer_sk, CAST(COUNT(*) AS INTEGER) AS months_both,
       CAST(SUM(s.n) AS BIGINT) AS store_lines, CAST(SUM(w.n) AS BIGINT) AS web_lines
FROM s JOIN w ON s.c = w.c AND s.m = w.m GROUP BY s.c
"""


# --------------------------------------------------------------------------
# Web spending growing faster than store spending
# --------------------------------------------------------------------------

def _yearly_spend(df: DataFrame, customer: str, date: str, price: str, prefix: str,
                  first: int, second: int) -> DataFrame:
    lo1, hi1 = year_bounds(first)
    lo2, hi2 = year_bounds(second)
    d = F.col(date)
    return (df.groupBy(F.col(customer).alias("customer_sk"))
            .agg(dec(F.sum(F.when(d.between(lo1, hi1), F.col(price)))).alias(f"{prefix}_{first}"),
                 dec(F.sum(F.when(d.between(lo2, hi2), F.col(price)))).alias(f"{prefix}_{second}")))


def channel_growth_customers(store_sales: DataFrame, web_sales: DataFrame,
                             first: int = 2000, second: int = 2001) -> DataFrame:
    """Customers whose web spend grew by a larger ratio than their store spend.

    The ratio test ``web2/web1 > store2/store1`` is evaluated as the exact
    decimal cross-product ``web2*store1 > store2*web1`` (all terms positive).
    """
    s = _yearly_spend(store_sales, "ss_customer_sk", "ss_sold_date_sk", "ss_ext_sales_price",
                      "store", first, second)
    w = _yearly_spend(web_sales, "ws_bill_customer_sk", "ws_sold_date_sk", "ws_ext_sales_price",
                      "web", first, second)
    s1, s2, w1, w2 = (F.col(f"store_{first}"), F.col(f"store_{second}"),
                      F.col(f"web_{first}"), F.col(f"web_{second}"))
    return (s.join(w, "customer_sk")
            .where((s1 > 0) & (s2 > 0) & (w1 > 0) & (w2 > 0) & (w2 * s1 > s2 * w1))
            .select("customer_sk", f"store_{first}", f"store_{second}", f"web_{first}",
                    f"web_{second}"))


def run_channel_growth_customers(spark: SparkSession, root: str, first: int = 2000,
                                 second: int = 2001) -> DataFrame:
    lo, _ = year_bounds(first)
    _, hi = year_bounds(second)
    ss = distinct_fact(spark, root, "store_sales",
                       ["ss_customer_sk", "ss_sold_date_sk", "ss_ext_sales_price"],
                       F.col("ss_sold_date_sk").between(lo, hi) & F.col("ss_customer_sk").isNotNull())
    ws = distinct_fact(spark, root, "web_sales",
                       ["ws_bill_customer_sk", "ws_sold_date_sk", "ws_ext_sales_price"],
                       F.col("ws_sold_date_sk").between(lo, hi)
                       & F.col("ws_bill_customer_sk").isNotNull())
    return channel_growth_customers(ss, ws, first, second)


CHANNEL_GROWTH_CUSTOMERS_SQL = f"""
WITH s AS (SELECT ss_customer_sk AS c,
             SUM(CASE WHEN year({_D('ss_sold_date_sk')}) = 2000 THEN ss_ext_sales_price END) AS s1,
             SUM(CASE WHEN year({_D('ss_sold_date_sk')}) = 2001 THEN ss_ext_sales_price END) AS s2
           FROM (SELECT DISTINCT * FROM store_sales) WHERE ss_customer_sk IS NOT NULL GROUP BY 1),
w AS (SELECT ws_bill_customer_sk AS c,
             SUM(CASE WHEN year({_D('ws_sold_date_sk')}) = 2000 THEN ws_ext_sales_price END) AS w1,
             SUM(CASE WHEN year({_D('ws_sold_date_sk')}) = 2001 THEN ws_ext_sales_price END) AS w2
      FROM (SELECT DISTINCT * FROM web_sales) WHERE ws_bill_customer_sk IS NOT NULL GROUP BY 1)
SELECT s.c AS customer_sk, CAST(s1 AS DECIMAL(17,2)) AS store_2000, CAST(s2 AS DECIMAL(17,2)) AS store_2001,
       CAST(w1 AS DECIMAL(17,2)) AS web_2000, CAST(w2 AS DECIMAL(17,2)) AS web_2001
FROM s JOIN w ON s.c = w.c
WHERE s1 > 0 AND s2 > 0 AND w1 > 0 AND w2 > 0 AND w2 * s1 > s2 * w1
"""


# --------------------------------------------------------------------------
# Web shipping delay
# --------------------------------------------------------------------------

def _buckets(lag) -> list:
    return [
        F.count(F.when(lag <= 30, 1)).cast("long").alias("days_30"),
        F.count(F.when((lag > 30) & (lag <= 60), 1)).cast("long").alias("days_31_60"),
        F.count(F.when((lag > 60) & (lag <= 90), 1)).cast("long").alias("days_61_90"),
        F.count(F.when((lag > 90) & (lag <= 120), 1)).cast("long").alias("days_91_120"),
        F.count(F.when(lag > 120, 1)).cast("long").alias("days_over_120"),
    ]


def web_ship_delay_buckets(web_sales: DataFrame) -> DataFrame:
    """Web order lines per warehouse, ship mode and site, by 30-day shipping delay."""
    keys = ["ws_warehouse_sk", "ws_ship_mode_sk", "ws_web_site_sk"]
    delay = F.col("ws_ship_date_sk") - F.col("ws_sold_date_sk")
    return web_sales.groupBy(*keys).agg(*_buckets(delay))


def run_web_ship_delay_buckets(spark: SparkSession, root: str) -> DataFrame:
    cols = ["ws_sold_date_sk", "ws_ship_date_sk", "ws_warehouse_sk", "ws_ship_mode_sk",
            "ws_web_site_sk"]
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return web_ship_delay_buckets(distinct_fact(spark, root, "web_sales", cols, cond))


def _sql_buckets(lag: str) -> str:
    return (f"COUNT(*) FILTER (WHERE {lag} <= 30) AS days_30, "
            f"COUNT(*) FILTER (WHERE {lag} > 30 AND {lag} <= 60) AS days_31_60, "
            f"COUNT(*) FILTER (WHERE {lag} > 60 AND {lag} <= 90) AS days_61_90, "
            f"COUNT(*) FILTER (WHERE {lag} > 90 AND {lag} <= 120) AS days_91_120, "
            f"COUNT(*) FILTER (WHERE {lag} > 120) AS days_over_120")


WEB_SHIP_DELAY_BUCKETS_SQL = f"""
SELECT ws_warehouse_sk, ws_ship_mode_sk, ws_web_site_sk,
       {_sql_buckets('(ws_ship_date_sk - ws_sold_date_sk)')}
FROM (SELECT DISTINCT * FROM web_sales)
WHERE ws_sold_date_sk IS NOT NULL AND ws_ship_date_sk IS NOT NULL AND ws_warehouse_sk IS NOT NULL
  AND ws_ship_mode_sk IS NOT NULL AND ws_web_site_sk IS NOT NULL
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
# Brand revenue of one category in one calendar month
# --------------------------------------------------------------------------

def category_brand_revenue_by_year(store_sales: DataFrame, item: DataFrame, month: int = 11,
                                   category_id: int = 2) -> DataFrame:
    """Revenue per sale year and brand for one category, counting one month's sales."""
    it = item.where(F.col("i_category_id") == category_id).select(
        F.col("i_item_sk"), "i_brand_id", "i_brand")
    s = store_sales.where(key_month("ss_sold_date_sk") == month)
    return (s.join(it, s.ss_item_sk == it.i_item_sk)
            .groupBy(key_year("ss_sold_date_sk").alias("d_year"), "i_brand_id", "i_brand")
            .agg(dec(F.sum("ss_ext_sales_price")).alias("revenue"),
                 F.count(F.lit(1)).cast("long").alias("lines")))


def run_category_brand_revenue_by_year(spark: SparkSession, root: str, month: int = 11,
                                       category_id: int = 2) -> DataFrame:
    ss = distinct_fact(spark, root, "store_sales", ["ss_sold_date_sk", "ss_ext_sales_price"],
                       F.col("ss_sold_date_sk").isNotNull())
    return category_brand_revenue_by_year(ss, read_delivered(spark, root, "item"), month,
                                          category_id)


CATEGORY_BRAND_REVENUE_BY_YEAR_SQL = f"""
SELECT CAST(year({_D('ss_sold_date_sk')}) AS INTEGER) AS d_year, i_brand_id, i_brand,
       CAST(SUM(ss_ext_sales_price) AS DECIMAL(17,2)) AS revenue, COUNT(*) AS lines
FROM (SELECT DISTINCT * FROM store_sales) s JOIN item i ON s.ss_item_sk = i.i_item_sk
WHERE ss_sold_date_sk IS NOT NULL AND month({_D('ss_sold_date_sk')}) = 11 AND i.i_category_id = 2
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
# Category / class roll-up of gross margin
# --------------------------------------------------------------------------

def category_class_rollup(store_sales: DataFrame, item: DataFrame) -> DataFrame:
    """Margin by category and class with category subtotals and a grand total.

    ``rollup`` yields all three levels in one aggregation; ``grouping_id``
    tells a subtotal from a NULL category or class.  Ranks are taken among
    rows of the same level and parent.
    """
    it = item.select("i_item_sk", "i_category", "i_class")
    j = store_sales.join(it, store_sales.ss_item_sk == it.i_item_sk, "left")
    r = (j.rollup("i_category", "i_class")
         .agg(dec(F.sum("ss_net_profit")).alias("net_profit"),
              dec(F.sum("ss_ext_sales_price")).alias("sales"),
              F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    margin = F.when(F.col("sales").isNull() | (F.col("sales") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("net_profit").cast("double") / F.col("sales").cast("double"))
    r = r.withColumn("level", level.cast("int")).withColumn("margin", margin)
    parent = F.when(F.col("level") == 0, F.col("i_category"))
    w = Window.partitionBy("level", parent).orderBy(F.col("margin").asc_nulls_last())
    return r.select("i_category", "i_class", "level", "net_profit", "sales", "margin",
                    F.rank().over(w).cast("int").alias("rank_in_parent"))


def run_category_class_rollup(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    lo, hi = year_bounds(year)
    ss = distinct_fact(spark, root, "store_sales",
                       ["ss_sold_date_sk", "ss_net_profit", "ss_ext_sales_price"],
                       F.col("ss_sold_date_sk").between(lo, hi))
    return category_class_rollup(ss, read_delivered(spark, root, "item"))


CATEGORY_CLASS_ROLLUP_SQL = f"""
WITH j AS (SELECT i.i_category, i.i_class, s.ss_net_profit, s.ss_ext_sales_price
           FROM (SELECT DISTINCT * FROM store_sales) s LEFT JOIN item i ON s.ss_item_sk = i.i_item_sk
           WHERE year({_D('s.ss_sold_date_sk')}) = 2001),
g AS (SELECT i_category, i_class, 0 AS level, SUM(ss_net_profit) AS np, SUM(ss_ext_sales_price) AS sa FROM j GROUP BY 1, 2
      UNION ALL SELECT i_category, NULL, 1, SUM(ss_net_profit), SUM(ss_ext_sales_price) FROM j GROUP BY 1
      UNION ALL SELECT NULL, NULL, 2, SUM(ss_net_profit), SUM(ss_ext_sales_price) FROM j),
m AS (SELECT *, CASE WHEN sa IS NULL OR sa = 0 THEN NULL ELSE CAST(np AS DOUBLE) / CAST(sa AS DOUBLE) END AS margin FROM g)
SELECT i_category, i_class, CAST(level AS INTEGER) AS level, CAST(np AS DECIMAL(17,2)) AS net_profit,
       CAST(sa AS DECIMAL(17,2)) AS sales, margin,
       CAST(RANK() OVER (PARTITION BY level, CASE WHEN level = 0 THEN i_category END
                         ORDER BY margin ASC NULLS LAST) AS INTEGER) AS rank_in_parent
FROM m
"""


# --------------------------------------------------------------------------
# Item revenue share within its class
# --------------------------------------------------------------------------

def item_revenue_share_in_class(store_sales: DataFrame, item: DataFrame,
                                categories=("Apparel", "Toys", "Garden")) -> DataFrame:
    """Revenue per item version and its percentage of its class's revenue.

    Class totals are a second, tiny aggregate joined back (NULL-safe on the
    class), rather than a window over every item of a class.
    """
    it = item.where(F.col("i_category").isin(list(categories))).select(
        "i_item_sk", "i_item_id", "i_category", "i_class")
    per_item = (store_sales.join(it, store_sales.ss_item_sk == it.i_item_sk)
                .groupBy("i_item_sk", "i_item_id", "i_category", "i_class")
                .agg(dec(F.sum("ss_ext_sales_price")).alias("revenue")))
    totals = (per_item.groupBy(F.col("i_category").alias("t_category"),
                               F.col("i_class").alias("t_class"))
              .agg(F.sum("revenue").alias("class_revenue")))
    j = per_item.join(totals, (per_item.i_category.eqNullSafe(totals.t_category))
                      & (per_item.i_class.eqNullSafe(totals.t_class)))
    share = F.when(F.col("class_revenue").isNull() | (F.col("class_revenue") == 0),
                   F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * F.col("revenue").cast("double")
                   / F.col("class_revenue").cast("double"))
    return j.select("i_item_sk", "i_item_id", "i_category", "i_class", "revenue",
                    share.alias("share"))


def run_item_revenue_share_in_class(spark: SparkSession, root: str,
                                    first_key: int = 2451211, last_key: int = 2451269,
                                    categories=("Apparel", "Toys", "Garden")) -> DataFrame:
    ss = distinct_fact(spark, root, "store_sales", ["ss_sold_date_sk", "ss_ext_sales_price"],
                       F.col("ss_sold_date_sk").between(first_key, last_key))
    return item_revenue_share_in_class(ss, read_delivered(spark, root, "item"), categories)


ITEM_REVENUE_SHARE_IN_CLASS_SQL = """
WITH r AS (SELECT i.i_item_sk, i.i_item_id, i.i_category, i.i_class,
                  SUM(s.ss_ext_sales_price) AS revenue
           FROM (SELECT DISTINCT * FROM store_sales) s JOIN item i ON s.ss_item_sk = i.i_item_sk
           WHERE s.ss_sold_date_sk BETWEEN 2451211 AND 2451269
             AND i.i_category IN ('Apparel', 'Toys', 'Garden')
           GROUP BY 1, 2, 3, 4),
t AS (SELECT *, SUM(revenue) OVER (PARTITION BY i_category, i_class) AS tot FROM r)
SELECT i_item_sk, i_item_id, i_category, i_class, CAST(revenue AS DECIMAL(17,2)) AS revenue,
       CASE WHEN tot IS NULL OR tot = 0 THEN NULL
            ELSE 100.0 * CAST(revenue AS DOUBLE) / CAST(tot AS DOUBLE) END AS share
FROM t
"""


# --------------------------------------------------------------------------
# Monthly revenue deviating from the year's monthly average
# --------------------------------------------------------------------------

def monthly_store_sales_deviation(store_sales: DataFrame, item: DataFrame, year: int = 1999,
                                  threshold_pct: int = 10) -> DataFrame:
    """Store/category months of ``year`` deviating more than 10% from the yearly mean.

    The deviation test is exact: with n months and total T in the year,
    |n*rev - T| * 100 > threshold * T.
    """
    it = item.where(F.col("i_category").isNotNull()).select("i_item_sk", "i_category")
    monthly = (store_sales.join(it, store_sales.ss_item_sk == it.i_item_sk)
               .groupBy("ss_store_sk", "i_category",
                        key_year("ss_sold_date_sk").alias("d_year"),
                        key_month("ss_sold_date_sk").alias("d_moy"))
               .agg(dec(F.sum("ss_ext_sales_price")).alias("revenue")))
    series = Window.partitionBy("ss_store_sk", "i_category").orderBy("d_year", "d_moy")
    yearly = Window.partitionBy("ss_store_sk", "i_category", "d_year")
    m = (monthly
         .withColumn("prev_revenue", F.lag("revenue").over(series))
         .withColumn("next_revenue", F.lead("revenue").over(series))
         .withColumn("y_total", F.sum("revenue").over(yearly))
         .withColumn("y_months", F.count("revenue").over(yearly))
         .where(F.col("d_year") == year))
    rev, tot, n = F.col("revenue"), F.col("y_total"), F.col("y_months")
    return (m.where((tot > 0) & (F.abs(rev * n - tot) * 100 > tot * threshold_pct))
            .select("ss_store_sk", "i_category", F.col("d_year").cast("int"),
                    F.col("d_moy").cast("int"), "revenue",
                    (tot.cast("double") / n.cast("double")).alias("yearly_avg"),
                    "prev_revenue", "next_revenue"))


def run_monthly_store_sales_deviation(spark: SparkSession, root: str,
                                      year: int = 1999) -> DataFrame:
    ss = distinct_fact(spark, root, "store_sales",
                       ["ss_store_sk", "ss_sold_date_sk", "ss_ext_sales_price"],
                       F.col("ss_store_sk").isNotNull() & F.col("ss_sold_date_sk").isNotNull())
    return monthly_store_sales_deviation(ss, read_delivered(spark, root, "item"), year)


MONTHLY_STORE_SALES_DEVIATION_SQL = f"""
WITH m AS (SELECT ss_store_sk, i_category, year({_D('ss_sold_date_sk')}) AS d_year,
                  month({_D('ss_sold_date_sk')}) AS d_moy, SUM(ss_ext_sales_price) AS revenue
           FROM (SELECT DISTINCT * FROM store_sales) s JOIN item i ON s.ss_item_sk = i.i_item_sk
           WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND i_category IS NOT NULL
           GROUP BY 1, 2, 3, 4),
w AS (SELECT *, AVG(CAST(revenue AS DOUBLE)) OVER (PARTITION BY ss_store_sk, i_category, d_year) AS yearly_avg,
             SUM(revenue) OVER (PARTITION BY ss_store_sk, i_category, d_year) AS tot,
             COUNT(revenue) OVER (PARTITION BY ss_store_sk, i_category, d_year) AS n,
             LAG(revenue) OVER (PARTITION BY ss_store_sk, i_category ORDER BY d_year, d_moy) AS prev_revenue,
             LEAD(revenue) OVER (PARTITION BY ss_store_sk, i_category ORDER BY d_year, d_moy) AS next_revenue
      FROM m)
SELECT ss_store_sk, i_category, CAST(d_year AS INTEGER) AS d_year, CAST(d_moy AS INTEGER) AS d_moy,
       CAST(revenue AS DECIMAL(17,2)) AS revenue, yearly_avg,
       CAST(prev_revenue AS DECIMAL(17,2)) AS prev_revenue, CAST(next_revenue AS DECIMAL(17,2)) AS next_revenue
FROM w WHERE d_year = 1999 AND tot > 0 AND abs(revenue * n - tot) * 100 > tot * 10
"""


# --------------------------------------------------------------------------
# Channel / location profit over one month
# --------------------------------------------------------------------------

def channel_location_profit(store_sales: DataFrame, store_returns: DataFrame,
                            web_sales: DataFrame, web_returns: DataFrame,
                            web_sales_all: DataFrame) -> DataFrame:
    """Sales, returns and profit net of return losses per channel and location.

    ``store_sales`` / ``web_sales`` hold the window's sales, the returns the
    window's returns; ``web_sales_all`` supplies the web site of each
    returned order line whatever its sale date.  Locations are joined
    NULL-safely so a NULL location is a group of its own.
    """
    zero = F.lit(0).cast("decimal(17,2)")

    def side(df, loc, sales, profit):
        return (df.groupBy(F.col(loc).alias("location_sk"))
                .agg(F.sum(sales).alias("sales"), F.sum(profit).alias("s_profit")))

    def rside(df, loc, amt, loss):
        return (df.groupBy(F.col(loc).alias("r_location_sk"))
                .agg(F.sum(amt).alias("returns"), F.sum(loss).alias("r_loss")))

    def combine(channel, s, r):
        j = s.join(r, s.location_sk.eqNullSafe(r.r_location_sk), "full")
        return j.select(
            F.lit(channel).alias("channel"),
            F.coalesce(F.col("location_sk"), F.col("r_location_sk")).alias("location_sk"),
            F.lit(False).alias("is_total"),
            dec(F.coalesce(F.col("sales"), zero)).alias("sales"),
            dec(F.coalesce(F.col("returns"), zero)).alias("returns"),
            dec(F.coalesce(F.col("s_profit"), zero) - F.coalesce(F.col("r_loss"), zero), 18)
            .alias("profit"))

    store = combine("store",
                    side(store_sales, "ss_store_sk", "ss_ext_sales_price", "ss_net_profit"),
                    rside(store_returns, "sr_store_sk", "sr_return_amt", "sr_net_loss"))
    sites = web_sales_all.select(F.col("ws_order_number").alias("o"),
                                 F.col("ws_item_sk").alias("i"), "ws_web_site_sk")
    wr = web_returns.join(sites, (web_returns.wr_order_number == sites.o)
                          & (web_returns.wr_item_sk == sites.i)) \
        .dropDuplicates(["wr_order_number", "wr_item_sk"])  # the sales may hold copies
    web = combine("web",
                  side(web_sales, "ws_web_site_sk", "ws_ext_sales_price", "ws_net_profit"),
                  rside(wr, "ws_web_site_sk", "wr_return_amt", "wr_net_loss"))
    detail = store.unionByName(web)
    totals = (detail.groupBy("channel")
              .agg(dec(F.sum("sales")).alias("sales"), dec(F.sum("returns")).alias("returns"),
                   dec(F.sum("profit"), 18).alias("profit"))
              .select("channel", F.lit(None).cast("long").alias("location_sk"),
                      F.lit(True).alias("is_total"), "sales", "returns", "profit"))
    return detail.unionByName(totals)


def run_channel_location_profit(spark: SparkSession, root: str, first_key: int = 2451758,
                                last_key: int = 2451788) -> DataFrame:
    ss = distinct_fact(spark, root, "store_sales",
                       ["ss_sold_date_sk", "ss_store_sk", "ss_ext_sales_price", "ss_net_profit"],
                       F.col("ss_sold_date_sk").between(first_key, last_key))
    sr = distinct_fact(spark, root, "store_returns",
                       ["sr_returned_date_sk", "sr_store_sk", "sr_return_amt", "sr_net_loss"],
                       F.col("sr_returned_date_sk").between(first_key, last_key))
    ws = distinct_fact(spark, root, "web_sales",
                       ["ws_sold_date_sk", "ws_web_site_sk", "ws_ext_sales_price", "ws_net_profit"],
                       F.col("ws_sold_date_sk").between(first_key, last_key))
    wr = distinct_fact(spark, root, "web_returns",
                       ["wr_returned_date_sk", "wr_return_amt", "wr_net_loss"],
                       F.col("wr_returned_date_sk").between(first_key, last_key))
    return channel_location_profit(ss, sr, ws, wr, read_delivered(spark, root, "web_sales"))


CHANNEL_LOCATION_PROFIT_SQL = """
WITH ss AS (SELECT DISTINCT * FROM store_sales), sr AS (SELECT DISTINCT * FROM store_returns),
ws AS (SELECT DISTINCT * FROM web_sales), wr AS (SELECT DISTINCT * FROM web_returns),
s1 AS (SELECT ss_store_sk AS loc, SUM(ss_ext_sales_price) AS sales, SUM(ss_net_profit) AS p
       FROM ss WHERE ss_sold_date_sk BETWEEN 2451758 AND 2451788 GROUP BY 1),
r1 AS (SELECT sr_store_sk AS loc, SUM(sr_return_amt) AS ret, SUM(sr_net_loss) AS l
       FROM sr WHERE sr_returned_date_sk BETWEEN 2451758 AND 2451788 GROUP BY 1),
s2 AS (SELECT ws_web_site_sk AS loc, SUM(ws_ext_sales_price) AS sales, SUM(ws_net_profit) AS p
       FROM ws WHERE ws_sold_date_sk BETWEEN 2451758 AND 2451788 GROUP BY 1),
r2 AS (SELECT ws.ws_web_site_sk AS loc, SUM(wr_return_amt) AS ret, SUM(wr_net_loss) AS l
       FROM wr JOIN ws ON wr.wr_order_number = ws.ws_order_number AND wr.wr_item_sk = ws.ws_item_sk
       WHERE wr_returned_date_sk BETWEEN 2451758 AND 2451788 GROUP BY 1),
d AS (SELECT 'store' AS channel, COALESCE(s1.loc, r1.loc) AS location_sk,
             COALESCE(sales, 0) AS sales, COALESCE(ret, 0) AS returns, COALESCE(p, 0) - COALESCE(l, 0) AS profit
      FROM s1 FULL JOIN r1 ON s1.loc IS NOT DISTINCT FROM r1.loc
      UNION ALL
      SELECT 'web', COALESCE(s2.loc, r2.loc), COALESCE(sales, 0), COALESCE(ret, 0), COALESCE(p, 0) - COALESCE(l, 0)
      FROM s2 FULL JOIN r2 ON s2.loc IS NOT DISTINCT FROM r2.loc)
SELECT channel, location_sk, false AS is_total, CAST(sales AS DECIMAL(17,2)) AS sales,
       CAST(returns AS DECIMAL(17,2)) AS returns, CAST(profit AS DECIMAL(18,2)) AS profit FROM d
UNION ALL
SELECT channel, NULL, true, CAST(SUM(sales) AS DECIMAL(17,2)), CAST(SUM(returns) AS DECIMAL(17,2)),
       CAST(SUM(profit) AS DECIMAL(18,2)) FROM d GROUP BY channel
"""


# --------------------------------------------------------------------------
# Weekly store trend
# --------------------------------------------------------------------------

WEEK0_KEY = 2450815


def weekly_store_sales_trend(store_sales: DataFrame) -> DataFrame:
    """Lines, revenue and profit per store and week, with the change from the week before.

    Weeks start on 1998-01-01 (date key 2450815) and run seven days.  The
    previous week's revenue is that of the calendar week immediately before
    (NULL when the store sold nothing then); change_pct is 100 x (revenue -
    previous) / previous, NULL when either is NULL or the previous is 0, and in
    a last week that the history covers only in part.
    The lag runs over one store's weeks, a series bounded by the calendar.
    """
    week = F.floor((F.col("ss_sold_date_sk") - WEEK0_KEY) / 7).cast("int")
    weekly = (store_sales.groupBy("ss_store_sk", week.alias("week"))
              .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                   dec(F.sum("ss_ext_sales_price")).alias("revenue"),
                   dec(F.sum("ss_net_profit")).alias("net_profit"),
                   F.max("ss_sold_date_sk").alias("last_day")))
    end = weekly.agg(F.max("last_day").alias("end"))
    weekly = weekly.crossJoin(F.broadcast(end))  # one row
    w = Window.partitionBy("ss_store_sk").orderBy("week")
    prev = F.when(F.lag("week").over(w) == F.col("week") - 1, F.lag("revenue").over(w))
    out = weekly.withColumn("prev_week_revenue", prev)
    p, r = F.col("prev_week_revenue"), F.col("revenue")
    partial = F.col("end") < WEEK0_KEY + F.col("week") * 7 + 6
    change = F.when(p.isNull() | r.isNull() | (p == 0) | partial, F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * (r - p).cast("double") / p.cast("double"))
    from shelfwise.functions.dates import key_to_date
    return out.select("ss_store_sk", key_to_date(F.lit(WEEK0_KEY) + F.col("week") * 7)
                      .alias("week_start"), "lines", "revenue", "net_profit",
                      "prev_week_revenue", change.alias("change_pct"))


def run_weekly_store_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    ss = distinct_fact(spark, root, "store_sales",
                       ["ss_store_sk", "ss_sold_date_sk", "ss_ext_sales_price", "ss_net_profit"],
                       F.col("ss_store_sk").isNotNull() & F.col("ss_sold_date_sk").isNotNull())
    return weekly_store_sales_trend(ss)


WEEKLY_STORE_SALES_TREND_SQL = """
WITH w AS (SELECT ss_store_sk, CAST(floor((ss_sold_date_sk - 2450815) / 7) AS INTEGER) AS week,
                  COUNT(*) AS lines, SUM(ss_ext_sales_price) AS revenue, SUM(ss_net_profit) AS net_profit
           FROM (SELECT DISTINCT * FROM store_sales)
           WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL GROUP BY 1, 2)
SELECT a.ss_store_sk, DATE '1998-01-01' + a.week * 7 AS week_start, CAST(a.lines AS BIGINT) AS lines,
       CAST(a.revenue AS DECIMAL(17,2)) AS revenue, CAST(a.net_profit AS DECIMAL(17,2)) AS net_profit,
       CAST(b.revenue AS DECIMAL(17,2)) AS prev_week_revenue,
       CASE WHEN b.revenue IS NULL OR a.revenue IS NULL OR b.revenue = 0
                 OR 2450815 + a.week * 7 + 6 > (SELECT MAX(ss_sold_date_sk) FROM store_sales
                                                WHERE ss_store_sk IS NOT NULL) THEN NULL
            ELSE 100.0 * CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS change_pct
FROM w a LEFT JOIN w b ON a.ss_store_sk = b.ss_store_sk AND b.week = a.week - 1
"""
