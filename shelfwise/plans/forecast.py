"""Weekly demand forecast per item and store.

A multiplicative level x seasonality model, fitted entirely with DataFrame
aggregations:

* season(store, month of year): the store's mean weekly units in weeks
  starting in that month over its mean weekly units, pooled over all items
  so that sparse items borrow the store's seasonal shape (the
  November-December peak); months give each index about twenty weekly
  observations a year, where weeks of the year would give one;
* level(item, store): the mean over the trailing ``level_weeks`` weeks of
  units divided by that week's seasonal index (weeks without sales count as
  zero), so the season already in the recent weeks is not counted twice;
* forecast(item, store, h) = level x season(store, month of the h-th week
  after the last week of history), for h = 1..horizon.

History ends with its last complete week; sales after it are left out.  Only
pairs that sold in the trailing window are forecast.  Week 0 starts on
1998-01-01 (date key 2450815).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_to_date
from shelfwise.plans.common import distinct_fact

WEEK0_KEY = 2450815


def weekly_units(store_sales: DataFrame) -> DataFrame:
    week = F.floor((F.col("ss_sold_date_sk") - WEEK0_KEY) / 7).cast("int")
    return (store_sales.groupBy("ss_store_sk", "ss_item_sk", week.alias("week"))
            .agg(F.sum("ss_quantity").cast("long").alias("units"),
                 F.max("ss_sold_date_sk").alias("last_day")))


def week_month(week):
    """Month of year of the day a week starts."""
    return F.month(key_to_date(F.lit(WEEK0_KEY) + week * 7))


def seasonal_index(weekly: DataFrame) -> DataFrame:
    """(store, month of year) -> the store's seasonal index; one row per pair."""
    store_week = (weekly.groupBy("ss_store_sk", "week").agg(F.sum("units").alias("units"))
                  .withColumn("moy", week_month(F.col("week"))))
    store_mean = store_week.groupBy("ss_store_sk").agg(F.avg("units").alias("store_mean"))
    return (store_week.groupBy("ss_store_sk", "moy").agg(F.avg("units").alias("moy_mean"))
            .join(store_mean, "ss_store_sk")
            .select(F.col("ss_store_sk").alias("s_store"), F.col("moy").alias("s_moy"),
                    (F.col("moy_mean") / F.col("store_mean")).alias("seasonal_index")))


def item_demand_forecast(store_sales: DataFrame, horizon: int = 4,
                         level_weeks: int = 13) -> DataFrame:
    weekly = weekly_units(store_sales)
    last = weekly.agg((F.floor((F.max("last_day") + 1 - WEEK0_KEY) / 7) - 1).cast("int").alias("last_week"))
    weekly = weekly.crossJoin(F.broadcast(last)).where(F.col("week") <= F.col("last_week"))
    season = seasonal_index(weekly)
    recent = (weekly.where(F.col("week") > F.col("last_week") - level_weeks)
              .withColumn("moy", week_month(F.col("week"))))
    # The seasonal table has one row per store and month, so it grows with the
    # store count; Spark decides from its measured size whether to broadcast.
    recent = recent.join(season, (recent.ss_store_sk == season.s_store)
                         & (recent.moy == season.s_moy), "left")
    idx = F.coalesce(F.col("seasonal_index"), F.lit(1.0))
    level = (recent.groupBy("ss_store_sk", "ss_item_sk", "last_week")
             .agg((F.sum(F.col("units") / F.when(idx > 0, idx).otherwise(F.lit(1.0)))
                   / F.lit(float(level_weeks))).alias("level")))
    horizons = level.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    future = (level.crossJoin(F.broadcast(horizons))
              .withColumn("target_week", F.col("last_week") + F.col("horizon"))
              .withColumn("moy", week_month(F.col("target_week"))))
    j = future.join(season, (future.ss_store_sk == season.s_store)
                    & (future.moy == season.s_moy), "left")
    return j.select(
        "ss_store_sk", "ss_item_sk", "horizon",
        key_to_date(F.lit(WEEK0_KEY) + F.col("target_week") * 7).alias("week_start"),
        "level", idx.alias("seasonal_index"), (F.col("level") * idx).alias("forecast_units"))


def run_item_demand_forecast(spark: SparkSession, root: str, horizon: int = 4) -> DataFrame:
    ss = distinct_fact(spark, root, "store_sales",
                       ["ss_store_sk", "ss_sold_date_sk", "ss_quantity"],
                       F.col("ss_store_sk").isNotNull() & F.col("ss_sold_date_sk").isNotNull()
                       & F.col("ss_quantity").isNotNull())
    return item_demand_forecast(ss, horizon)
