"""Price elasticity per category, with product and month effects taken out.

In each category ``ln(units) = e * ln(price) + product + month`` is fitted by
ordinary least squares.  Products are too many for columns of their own, so they
are taken out by subtracting each product's means; what remains are the normal
equations of the price and the months, a matrix that stays small however many
products there are.  Tasks add up their products' matrices and send one for each
category.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_to_date
from shelfwise.plans.common import distinct_fact
from shelfwise.sources.tables import read_delivered

TOLERANCE = 1e-9


def monthly_observations(lines: DataFrame) -> DataFrame:
    """``category, product, month, units, price`` from sale lines with ``date_key, quantity, amount``."""
    day = key_to_date("date_key")
    return (lines.groupBy("category", "product", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
            .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("amount"))
            .select("category", "product", "month", "units", (F.col("amount") / F.col("units")).cast("double").alias("price"))
            .where((F.col("units") > 0) & (F.col("price") > 0)))


def _equations(months: int):
    """Sums the normal equations of the products that a task holds, by category.

    The variables are ln(units), ln(price) and one dummy a month.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, list] = {}
        for batch in batches:
            for category, at, units, price in zip(batch["category"], batch["months"], batch["units"], batch["prices"]):
                x = np.zeros((len(at), months + 2))
                x[:, 0], x[:, 1] = np.log(units), np.log(price)
                x[np.arange(len(at)), np.asarray(at) + 2] = 1
                centred = x - x.mean(0)
                total = sums.setdefault(category, [0, 0, np.zeros((months + 2, months + 2))])
                total[0] += len(at)
                total[1] += 1
                total[2] += centred.T @ centred
        yield pd.DataFrame([(c, n, p, m.ravel().tolist()) for c, (n, p, m) in sums.items()],
                           columns=["category", "observations", "products", "matrix"])
    return run


def _solved(category: str, observations: int, products: int, matrix: np.ndarray) -> tuple:
    """The elasticity and its standard error from a category's normal equations."""
    dummies = matrix[2:, 2:]
    weights, axes = np.linalg.eigh(dummies)
    solid = weights > TOLERANCE * max(weights.max(initial=0), 1)
    inverse = (axes[:, solid] / weights[solid]) @ axes[:, solid].T
    # What the months leave of units and price.
    left = matrix[:2, :2] - matrix[:2, 2:] @ inverse @ matrix[2:, :2]
    if left[1, 1] <= TOLERANCE * observations:
        return category, observations, products, None, None
    slope = left[0, 1] / left[1, 1]
    free = observations - products - int(solid.sum()) - 1
    error = np.sqrt(max(left[0, 0] - slope * left[0, 1], 0) / free / left[1, 1]) if free > 0 else None
    return category, observations, products, float(slope), None if error is None else float(error)


def price_elasticity(observations: DataFrame) -> DataFrame:
    """``i_category, observations, products, elasticity, std_error`` from :func:`monthly_observations`.

    The elasticity is null where prices don't vary beyond what products and
    months explain; the error also without residual degrees of freedom.
    """
    first, last = observations.agg(F.min("month"), F.max("month")).first()
    months = 0 if first is None else last - first + 1
    products = (observations.groupBy("category", "product")  # one entry a month at most
                .agg(F.collect_list(F.struct((F.col("month") - F.lit(first or 0)).alias("month"), "units", "price")).alias("seen"))
                .select("category", F.col("seen.month").alias("months"), F.col("seen.units").alias("units"),
                        F.col("seen.price").alias("prices")))
    sums = products.mapInPandas(_equations(months), "category string, observations long, products long, matrix array<double>")

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        matrix = np.sum([np.asarray(m) for m in part["matrix"]], 0).reshape(months + 2, months + 2)
        row = _solved(part["category"].iloc[0], int(part["observations"].sum()), int(part["products"].sum()), matrix)
        return pd.DataFrame([row], columns=["i_category", "observations", "products", "elasticity", "std_error"])

    return sums.groupBy("category").applyInPandas(
        solve, "i_category string, observations long, products long, elasticity double, std_error double")


def run_category_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    present = F.col("ss_sold_date_sk").isNotNull() & F.col("ss_quantity").isNotNull() & F.col("ss_ext_sales_price").isNotNull()
    sales = distinct_fact(spark, root, "store_sales", ["ss_sold_date_sk", "ss_quantity", "ss_ext_sales_price"], present)
    item = read_delivered(spark, root, "item").where(F.col("i_category").isNotNull())
    lines = sales.join(item.select("i_item_sk", "i_item_id", "i_category"), F.col("ss_item_sk") == F.col("i_item_sk"))
    return price_elasticity(monthly_observations(lines.select(
        F.col("i_category").alias("category"), F.col("i_item_id").alias("product"), F.col("ss_sold_date_sk").alias("date_key"),
        F.col("ss_quantity").alias("quantity"), F.col("ss_ext_sales_price").alias("amount"))))
