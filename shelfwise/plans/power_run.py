"""Running the decision-support reports one after another over a published warehouse."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.catalog import publish_tables
from shelfwise.operators.stats import analyze_tables
from shelfwise.operators.writers import save_external
from shelfwise.plans import inventory_reports as inv
from shelfwise.plans import returns_reports as rr
from shelfwise.plans import sales_reports as sr
from shelfwise.schema import DELIVERED
from shelfwise.session import scratch_database, scratch_path
from shelfwise.sources.tables import DATABASE_ROOT, delivered_path

TABLES = ["store_sales", "store_returns", "web_sales", "web_returns", "inventory", "item"]

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "category_brand_revenue_by_year": sr.run_category_brand_revenue_by_year,
    "customers_returning_above_store_average": rr.run_customers_returning_above_store_average,
    "store_return_lag_buckets": rr.run_store_return_lag_buckets,
    "item_revenue_share_in_class": sr.run_item_revenue_share_in_class,
    "category_class_rollup": sr.run_category_class_rollup,
    "monthly_store_sales_deviation": sr.run_monthly_store_sales_deviation,
    "top_items_per_store": sr.run_top_items_per_store,
    "cross_channel_customers": sr.run_cross_channel_customers,
    "channel_growth_customers": sr.run_channel_growth_customers,
    "web_ship_delay_buckets": sr.run_web_ship_delay_buckets,
    "channel_location_profit": sr.run_channel_location_profit,
    "inventory_monthly_variation": inv.run_inventory_monthly_variation,
    "inventory_around_date": inv.run_inventory_around_date,
    "returned_item_ranks": rr.run_returned_item_ranks,
}


def power_run(spark: SparkSession, database: str, results: str,
              reports: dict[str, Callable[[SparkSession, str], DataFrame]] = REPORTS) -> DataFrame:
    """Run ``reports`` in order over the tables of ``database``, each by itself.

    Each complete result is saved under the folder ``results`` and as a table of
    the database named after its report, replacing an earlier one.  Returns
    position, report, row_count of the saved table, and seconds until it was saved.
    """
    rows = []
    for position, (name, report) in enumerate(reports.items(), 1):
        start = time.perf_counter()
        save_external(report(spark, f"{DATABASE_ROOT}{database}"), database, name, f"{results}/{name}")
        seconds = time.perf_counter() - start
        rows.append((position, name, spark.table(f"`{database}`.`{name}`").count(), seconds))
    return spark.createDataFrame(rows, "position int, report string, row_count long, seconds double")


def run_benchmark_power_run(spark: SparkSession, root: str) -> DataFrame:
    database, base = scratch_database("power"), scratch_path(spark, "power")
    publish_tables(spark, database, {t: delivered_path(root, t) for t in TABLES}, DELIVERED,
                   location=f"{base}/database", make_current=False)
    analyze_tables(spark, database, TABLES, columns=True)
    return power_run(spark, database, f"{base}/results")
