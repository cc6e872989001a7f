"""The generator registry and whole-dataset entry points."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import ALL_TABLES, FACT_TABLES
from shelfwise.session import prefer_jit_sized_methods
from shelfwise.sources.generate import dimensions as D
from shelfwise.sources.generate import facts as X
from shelfwise.sources.generate.scaling import dimension_rows, inventory_rows

GENERATORS: dict[str, Callable[..., DataFrame]] = {
    "store_sales": X.gen_store_sales,
    "store_returns": X.gen_store_returns,
    "catalog_sales": X.gen_catalog_sales,
    "catalog_returns": X.gen_catalog_returns,
    "web_sales": X.gen_web_sales,
    "web_returns": X.gen_web_returns,
    "inventory": X.gen_inventory,
    "call_center": D.gen_call_center,
    "catalog_page": D.gen_catalog_page,
    "customer": D.gen_customer,
    "customer_address": D.gen_customer_address,
    "customer_demographics": D.gen_customer_demographics,
    "date_dim": D.gen_date_dim,
    "household_demographics": D.gen_household_demographics,
    "income_band": D.gen_income_band,
    "item": D.gen_item,
    "promotion": D.gen_promotion,
    "reason": D.gen_reason,
    "ship_mode": D.gen_ship_mode,
    "store": D.gen_store,
    "time_dim": D.gen_time_dim,
    "warehouse": D.gen_warehouse,
    "web_page": D.gen_web_page,
    "web_site": D.gen_web_site,
}


def check_table_names(tables: Iterable[str] | None) -> list[str]:
    """The requested tables in canonical order; empty or None means all 24.

    Names match exactly, in lower case; an unknown name raises before
    anything is generated or written.
    """
    if not tables:
        return list(ALL_TABLES)
    wanted = list(tables)
    unknown = [t for t in wanted if t not in GENERATORS]
    if unknown:
        raise ValueError(f"unknown warehouse tables: {', '.join(sorted(unknown))}")
    return [t for t in ALL_TABLES if t in set(wanted)]


def generate_table(spark: SparkSession, name: str, sf: float = 1, seed: int = 42,
                   partitions: int | None = None) -> DataFrame:
    """One generated table.  ``partitions`` sets the task count (rows do not depend on it).

    Generator stages are wide projections of many hash draws; the session's
    huge-method limit is lowered to the JIT's limit (if still at Spark's
    default) so those stages stay JIT-compiled.
    """
    check_table_names([name])
    prefer_jit_sized_methods(spark)
    gen = GENERATORS[name]
    if partitions is None:
        return gen(spark, sf, seed)
    return gen(spark, sf, seed, partitions)


def generate(spark: SparkSession, sf: float = 1, tables: Iterable[str] | None = None,
             seed: int = 42, partitions: int | None = None) -> dict[str, DataFrame]:
    """Lazily planned tables at scale ``sf``, keyed by name."""
    return {t: generate_table(spark, t, sf, seed, partitions) for t in check_table_names(tables)}


def scaled_row_counts(spark: SparkSession, sf: float, seed: int = 42) -> DataFrame:
    """Rows each generator produces at ``sf``: one row per table.

    Dimension sizes follow the sizing rule directly.  Fact sizes depend on
    the drawn line count of each order and on the return decision of each
    line, so they are counted by running only those draws over the order
    range (no other column is computed).
    """
    rows = []
    for name in ALL_TABLES:
        if name in FACT_TABLES and name != "inventory":
            continue
        n = inventory_rows(sf) if name == "inventory" else dimension_rows(name, sf)
        rows.append((name, n))
    dims = spark.createDataFrame(rows, "table_name string, row_count bigint")
    counted = None
    for sales, returns, tag in (("store_sales", "store_returns", "sr"),
                                ("catalog_sales", "catalog_returns", "cr"),
                                ("web_sales", "web_returns", "wr")):
        lines = X.line_plan(spark, sales, sf, seed)
        returned = X.is_returned(seed, tag, F.col("lid"))
        c = lines.agg(F.count(F.lit(1)).cast("long").alias(sales),
                      F.count_if(returned).cast("long").alias(returns))
        c = c.select(F.inline(F.array(
            F.struct(F.lit(sales).alias("table_name"), F.col(sales).alias("row_count")),
            F.struct(F.lit(returns).alias("table_name"), F.col(returns).alias("row_count")))))
        counted = c if counted is None else counted.unionByName(c)
    return counted.unionByName(dims)
