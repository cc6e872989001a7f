"""Deterministic generation of the 24 warehouse tables.

Each table is a ``spark.range`` of row ids mapped through column expressions
of keyed hashes (``functions.draws``): no generator reads or joins another
table's output, no value depends on task boundaries, and no row passes
through Python.  Foreign keys are drawn inside the parent's dense key range,
and facts compute the dimension version in force on the sale date from the
same version rule the dimension uses.  Returns re-derive their sales' lines
from the same draws and keep about a tenth of them.
"""

from shelfwise.sources.generate.registry import (
    GENERATORS, generate, generate_table, scaled_row_counts)

__all__ = ["GENERATORS", "generate", "generate_table", "scaled_row_counts"]
