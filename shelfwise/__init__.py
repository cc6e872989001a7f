"""shelfwise: a retail decision-support warehouse built with Spark DataFrames.

The package generates the 24 tables of a retail warehouse (store, catalog and
web sales with their returns, weekly inventory and 17 dimensions) from
DataFrame expressions, writes them in several file layouts, publishes them in
the Spark catalog, gathers optimizer statistics, records per-file manifests
in place, and runs the warehouse's analytic and maintenance jobs.

Subpackages:

* ``sources``   - reading declared tables, parsing delimited deliveries, and
                  the deterministic table generators.
* ``functions`` - column expressions shared by jobs (date keys, keyed draws,
                  type switches).
* ``operators`` - sinks, catalog publication, statistics, manifests,
                  preview, de-duplication, validation and maintenance.
* ``plans``     - analytic reports and end-to-end warehouse builds.
* ``streaming`` - incremental ingest and running aggregates.
"""

__all__ = ["schema", "session"]
