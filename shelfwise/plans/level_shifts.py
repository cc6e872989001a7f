"""Weeks in which a product's demand moved to a lasting new level.

Season and growth move all products alike, so a product is judged by its share
of all units sold in a week.  The series of shares is cut into periods with
levels of their own where that explains it better than chance would.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_to_date
from shelfwise.plans.common import distinct_fact
from shelfwise.sources.tables import read_delivered

FIRST_WEEK = 2450815  # date key of 1998-01-01, where a week starts
SHORTEST = 8  # points of a period, at least


def best_cuts(series: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the periods of a series start, the first at 0.

    The periods have the smallest sum of squared deviations from their means
    plus a penalty for each cut: twice the noise times the logarithm of the
    length, with half the mean squared step between neighbours as the noise.
    Of equally good cuts the fewest win, then the earliest.  The best cuts of every
    beginning of the series are found from those of shorter ones.
    """
    n = len(series)
    if n < 2 * shortest:
        return [0]
    penalty = np.mean(np.diff(series) ** 2) * np.log(n)
    centred = series - series.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    rounding = 1e-11 * squares[-1]
    cost = np.full(n + 1, np.inf)
    cost[0] = -penalty
    starts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + penalty + np.maximum(spread, 0)
        ties = np.flatnonzero(total <= total.min() + rounding)
        starts[end] = min(((*starts[i], int(i)) for i in ties), key=lambda cuts: (len(cuts), cuts))
        cost[end] = total[starts[end][-1]]
    return list(starts[n])


def demand_levels(units: DataFrame) -> DataFrame:
    """``product, week, points, level``: the periods of every product, each with its first week and mean share.

    ``units`` has ``product``, ``week`` (a number) and ``units``, one row for a
    product and week at most.  Weeks in which nothing was sold are no points; a
    product that wasn't sold in some other week has a share of 0 there.
    """
    # One row a week of the calendar, however many sales there are.
    totals = units.groupBy("week").agg(F.sum("units").alias("n")).where("n > 0").orderBy("week").collect()
    weeks, sold = (np.array([r[i] for r in totals], np.int64) for i in (0, 1))

    def cut(product: pd.DataFrame) -> pd.DataFrame:
        shares = np.zeros(len(weeks))
        counted = product[product["week"].isin(weeks)]
        shares[np.searchsorted(weeks, counted["week"])] = counted["units"]
        shares /= sold
        starts = best_cuts(shares) if len(weeks) else []
        ends = [*starts[1:], len(weeks)]
        return pd.DataFrame({"product": product["product"].iloc[0], "week": weeks[starts],
                             "points": [b - a for a, b in zip(starts, ends)],
                             "level": [shares[a:b].mean() for a, b in zip(starts, ends)]})

    return units.groupBy("product").applyInPandas(cut, "product string, week long, points int, level double")


def run_demand_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    sides = []
    for table, item, day, quantity in (("store_sales", "ss_item_sk", "ss_sold_date_sk", "ss_quantity"),
                                       ("web_sales", "ws_item_sk", "ws_sold_date_sk", "ws_quantity")):
        lines = distinct_fact(spark, root, table, [item, day, quantity],
                              F.col(day).isNotNull() & F.col(quantity).isNotNull())
        week = F.floor((F.col(day) - FIRST_WEEK) / 7)
        sides.append(lines.groupBy(F.col(item).alias("item"), week.alias("week")).agg(F.sum(quantity).alias("units")))
    item = read_delivered(spark, root, "item").select("i_item_sk", F.col("i_item_id").alias("product"))
    units = (sides[0].union(sides[1]).join(item, F.col("item") == F.col("i_item_sk"))
             .groupBy("product", "week").agg(F.sum("units").cast("long").alias("units")))
    return demand_levels(units).select(
        F.col("product").alias("i_item_id"), key_to_date(F.col("week") * 7 + FIRST_WEEK).alias("first_week"),
        "points", "level")
