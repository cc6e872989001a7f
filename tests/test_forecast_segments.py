"""Forecast and segments against brute-force recomputations in pandas."""

import math

import duckdb

from shelfwise.plans.forecast import WEEK0_KEY, run_item_demand_forecast


def _distinct_sales(root):
    return duckdb.sql(f"""SELECT DISTINCT * FROM '{root}/store_sales.parquet'""").df()


def test_forecast_level_and_season_match_brute_force(spark, sf01):
    import datetime as dt
    ss = _distinct_sales(sf01)
    ss = ss.dropna(subset=["ss_store_sk", "ss_sold_date_sk", "ss_quantity"])
    ss["week"] = ((ss.ss_sold_date_sk - WEEK0_KEY) // 7).astype(int)

    def moy(week):
        return (dt.date(1998, 1, 1) + dt.timedelta(days=7 * int(week))).month

    last = int(ss.ss_sold_date_sk.max() + 1 - WEEK0_KEY) // 7 - 1  # the last complete week
    ss = ss[ss.week <= last]
    weekly = ss.groupby(["ss_store_sk", "ss_item_sk", "week"]).ss_quantity.sum().reset_index()
    store_week = weekly.groupby(["ss_store_sk", "week"]).ss_quantity.sum().reset_index()
    store_week["moy"] = store_week.week.map(moy)
    store_mean = store_week.groupby("ss_store_sk").ss_quantity.mean().to_dict()
    moy_mean = store_week.groupby(["ss_store_sk", "moy"]).ss_quantity.mean().to_dict()

    def index(store, month):
        key = (store, month)
        return moy_mean[key] / store_mean[store] if key in moy_mean else 1.0

    recent = weekly[weekly.week > last - 13]
    level = {}
    for r in recent.itertuples():
        key = (r.ss_store_sk, r.ss_item_sk)
        level[key] = level.get(key, 0.0) + r.ss_quantity / index(r.ss_store_sk, moy(r.week)) / 13.0
    got = run_item_demand_forecast(spark, sf01).collect()
    assert {(r.ss_store_sk, r.ss_item_sk) for r in got} == set(level)
    assert sorted({r.horizon for r in got}) == [1, 2, 3, 4]
    for r in got:
        assert math.isclose(r.level, level[(r.ss_store_sk, r.ss_item_sk)], rel_tol=1e-9)
        expect = index(r.ss_store_sk, moy(last + r.horizon))
        assert math.isclose(r.seasonal_index, expect, rel_tol=1e-9)
        assert math.isclose(r.forecast_units, r.level * r.seasonal_index, rel_tol=1e-9)
        assert r.forecast_units >= 0


def test_forecast_held_out_accuracy(spark, sf01):
    """Fit on history ending 8 weeks early; score the next 4 weeks.

    The forecast must beat forecasting zero and be no worse than the plain
    trailing mean of the same pairs (root mean squared error).
    """
    from pyspark.sql import functions as F

    from shelfwise.plans.common import distinct_fact
    from shelfwise.plans.forecast import item_demand_forecast, weekly_units
    ss = distinct_fact(spark, sf01, "store_sales", ["ss_store_sk", "ss_sold_date_sk", "ss_quantity"],
                       F.col("ss_store_sk").isNotNull() & F.col("ss_sold_date_sk").isNotNull()
                       & F.col("ss_quantity").isNotNull())
    week = F.floor((F.col("ss_sold_date_sk") - WEEK0_KEY) / 7)
    cut = ss.select(F.max(week)).first()[0] - 8
    train = ss.where(week <= cut)
    forecast = item_demand_forecast(train)
    trailing = (weekly_units(train).where(F.col("week") > cut - 13)
                .groupBy("ss_store_sk", "ss_item_sk").agg((F.sum("units") / 13.0).alias("mean13")))
    actual = weekly_units(ss.where((week > cut) & (week <= cut + 4))).select(
        "ss_store_sk", "ss_item_sk", (F.col("week") - cut).alias("horizon"), F.col("units").alias("actual"))
    scored = (forecast.join(trailing, ["ss_store_sk", "ss_item_sk"])
              .join(actual, ["ss_store_sk", "ss_item_sk", "horizon"], "left").fillna(0, ["actual"]))
    r = scored.agg(*[F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2))).alias(c)
                     for c in ("forecast_units", "mean13")],
                   F.sqrt(F.avg(F.pow(F.col("actual"), 2))).alias("zero")).first()
    assert r.forecast_units < r.zero
    assert r.forecast_units <= r.mean13


def test_forecast_ignores_an_unfinished_week(spark):
    from shelfwise.plans.forecast import item_demand_forecast
    # Made-up sales of 5 units a day over 20 weeks, then two days of the next week.
    days = [(1, 7, WEEK0_KEY + d, 5) for d in range(142)]
    schema = "ss_store_sk long, ss_item_sk long, ss_sold_date_sk long, ss_quantity int"
    whole, cut = (sorted(map(tuple, item_demand_forecast(spark.createDataFrame(x, schema)).collect()))
                  for x in (days, days[:140]))
    assert whole == cut and len(whole) == 4 and whole[0][4] == 35.0
