"""Checking that a migrated or rebuilt warehouse still holds the same rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shelfwise.operators.compare import compare_tables
from shelfwise.plans.warehouse import run_concurrently


def compare_warehouses(first: dict[str, DataFrame], second: dict[str, DataFrame], differences: str) -> DataFrame:
    """Compare the tables of two warehouses by name; one row of counts for each table.

    The unpaired rows of each table are written to a folder of its name under
    ``differences``, with the side they come from.
    """
    counts: dict[str, DataFrame] = {}

    def compare(name: str) -> None:
        counts[name] = compare_tables(first[name], second[name], name, f"{differences}/{name}")

    run_concurrently([lambda name=name: compare(name) for name in first], 4)
    return reduce(DataFrame.unionByName, [counts[name] for name in first])
