"""Item history: versions in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_delivered


def current_item_versions(item: DataFrame) -> DataFrame:
    """The latest version of each product (latest start date, then largest key).

    A ``row_number() = 1`` filter per product; Spark applies it as a group
    limit on each side of the shuffle, so only one row per product moves.
    """
    w = Window.partitionBy("i_item_id").orderBy(F.col("i_rec_start_date").desc_nulls_last(),
                                               F.col("i_item_sk").desc())
    return (item.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def run_current_item_versions(spark: SparkSession, root: str) -> DataFrame:
    return current_item_versions(read_delivered(spark, root, "item"))


CURRENT_ITEM_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY i_item_id
                               ORDER BY i_rec_start_date DESC NULLS LAST, i_item_sk DESC) AS rn
  FROM item) WHERE rn = 1
"""
