"""Jobs over a delivered warehouse root.

Every ``run_*`` function takes (spark, root), where ``root`` holds one
Parquet table per delivered table (``<root>/<name>.parquet``), and returns
the job's result as a DataFrame.  Jobs that write put their output in a new
folder under the session's shared work root (``spark.checkpoint.dir``), which
outlives the returned DataFrame.  Generator jobs size their output from the
delivery: the scale is the delivered customer count over 40,000 per unit.
"""

from __future__ import annotations

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.conversions import dates_to_string, decimals_to_double, drop_null_partition
from shelfwise.operators import catalog as cat
from shelfwise.operators import quality
from shelfwise.operators.dedupe import distinct_rows
from shelfwise.operators.layout import files_read, write_for_filters
from shelfwise.operators.manifest import file_manifest
from shelfwise.operators.preview import preview
from shelfwise.operators.stats import analyze_tables, catalog_column_stats, distinct_count_error, profile
from shelfwise.operators.writers import files_per_partition, write_table
from shelfwise.plans import warehouse as wh
from shelfwise.schema import DELIVERED, DELIVERED_FACTS, DELIVERED_TABLES, GENERATED, TableSpec
from shelfwise.session import scratch_database, scratch_path
from shelfwise.sources.generate.registry import check_table_names, generate_table, scaled_row_counts
from shelfwise.sources.tables import delivered_path, read_csv, read_delivered, read_layout

CUSTOMERS_PER_UNIT = 40_000
PARTITION_KEYS = {"store_sales": "ss_sold_date_sk", "store_returns": "sr_returned_date_sk",
                  "web_sales": "ws_sold_date_sk", "web_returns": "wr_returned_date_sk",
                  "inventory": "inv_date_sk"}


def scale_of_delivery(spark: SparkSession, root: str) -> float:
    """Scale factor of a delivered warehouse, from its customer count."""
    n = read_delivered(spark, root, "shopper").count()
    return max(round(n / CUSTOMERS_PER_UNIT, 6), 1e-6)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Generators sized from the delivery
# ---------------------------------------------------------------------------

def _gen(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return generate_table(spark, name, scale_of_delivery(spark, root))
    run.__name__ = f"run_gen_{name}"
    run.__doc__ = f"Generate {name} at the delivery's scale."
    return run


# Delivered columns that must find their row in a generated fixed-size dimension.
COVERAGE = {
    "customer_demographics": ("cd_demo_sk", [
        ("store_sales", "ss_cdemo_sk"), ("store_returns", "sr_cdemo_sk"),
        ("web_sales", "ws_bill_cdemo_sk"), ("web_sales", "ws_ship_cdemo_sk"),
        ("web_returns", "wr_refunded_cdemo_sk"), ("web_returns", "wr_returning_cdemo_sk"),
        ("shopper", "c_current_cdemo_sk")]),
    "household_demographics": ("hd_demo_sk", [
        ("store_sales", "ss_hdemo_sk"), ("store_returns", "sr_hdemo_sk"),
        ("web_sales", "ws_bill_hdemo_sk"), ("web_sales", "ws_ship_hdemo_sk"),
        ("web_returns", "wr_refunded_hdemo_sk"), ("web_returns", "wr_returning_hdemo_sk"),
        ("shopper", "c_current_hdemo_sk")]),
    "date_dim": ("d_date_sk", [
        ("store_sales", "ss_sold_date_sk"), ("store_returns", "sr_returned_date_sk"),
        ("web_sales", "ws_sold_date_sk"), ("web_sales", "ws_ship_date_sk"),
        ("web_returns", "wr_returned_date_sk"), ("inventory", "inv_date_sk")]),
    "time_dim": ("t_time_sk", [
        ("store_sales", "ss_sold_time_sk"), ("store_returns", "sr_return_time_sk"),
        ("web_sales", "ws_sold_time_sk"), ("web_returns", "wr_returned_time_sk")]),
    "ship_mode": ("sm_ship_mode_sk", [("web_sales", "ws_ship_mode_sk")]),
    "reason": ("r_reason_sk", [("store_returns", "sr_reason_sk"), ("web_returns", "wr_reason_sk")]),
}


def warn_uncovered(spark: SparkSession, root: str, dimension: DataFrame, name: str) -> None:
    """Warn about delivered columns with keys outside the generated dimension.

    The dimension's keys are gapless, so the smallest and largest key in use
    decide; each delivered table is scanned once for them.
    """
    key, refs = COVERAGE[name]
    low, high = dimension.agg(F.min(key), F.max(key)).first()
    for table in dict.fromkeys(t for t, _ in refs):
        columns = [c for t, c in refs if t == table]
        used = read_delivered(spark, root, table).agg(
            *[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).first()
        for c in columns:
            if used[f"min_{c}"] is not None and (used[f"min_{c}"] < low or used[f"max_{c}"] > high):
                warnings.warn(f"generated {name} lacks keys that {table}.{c} uses: it covers {low} to {high}")


def covering_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Generate a fixed-size dimension and check that it covers the delivery's keys."""
    dim = generate_table(spark, name, scale_of_delivery(spark, root))
    warn_uncovered(spark, root, dim, name)
    return dim


def _covering(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return covering_dimension(spark, root, name)
    run.__name__ = f"run_gen_{name}"
    run.__doc__ = f"Generate {name} and check that it covers the delivery's {name} keys."
    return run


def run_gen_income_band(spark: SparkSession, root: str) -> DataFrame:
    """Generate income bands and check the delivery's households, which refer to them."""
    sf = scale_of_delivery(spark, root)
    warn_uncovered(spark, root, generate_table(spark, "household_demographics", sf), "household_demographics")
    return generate_table(spark, "income_band", sf)


run_gen_store_sales = _gen("store_sales")
run_gen_store_returns = _gen("store_returns")
run_gen_catalog_sales = _gen("catalog_sales")
run_gen_catalog_returns = _gen("catalog_returns")
run_gen_web_sales = _gen("web_sales")
run_gen_web_returns = _gen("web_returns")
run_gen_inventory = _gen("inventory")
run_gen_call_center = _gen("call_center")
run_gen_catalog_page = _gen("catalog_page")
run_gen_customer = _gen("customer")
run_gen_customer_address = _gen("customer_address")
run_gen_customer_demographics = _covering("customer_demographics")
run_gen_date_dim = _covering("date_dim")
run_gen_household_demographics = _covering("household_demographics")
run_gen_item = _gen("item")
run_gen_promotion = _gen("promotion")
run_gen_reason = _covering("reason")
run_gen_ship_mode = _covering("ship_mode")
run_gen_store = _gen("store")
run_gen_time_dim = _covering("time_dim")
run_gen_warehouse = _gen("warehouse")
run_gen_web_page = _gen("web_page")
run_gen_web_site = _gen("web_site")


def run_gen_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of all 24 generators at the delivery's scale."""
    return scaled_row_counts(spark, scale_of_delivery(spark, root))


def run_gen_parallel(spark: SparkSession, root: str, tasks: int = 10) -> DataFrame:
    """store_sales generated by ``tasks`` parallel tasks (same rows for any count)."""
    return generate_table(spark, "store_sales", scale_of_delivery(spark, root), partitions=tasks)


def generate_and_write(spark: SparkSession, target: str, sf: float, tables, seed: int = 42,
                       partitions: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Write only the chosen tables under ``target``; one row per written table.

    The filter is checked first, so an unknown name fails before any write.
    """
    names = check_table_names(tables)
    for name in names:
        write_table(generate_table(spark, name, sf, seed, partitions), f"{target}/{name}", fmt)
    return _union([read_layout(spark, f"{target}/{n}", GENERATED[n], fmt)
                   .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count") for n in names])


def run_gen_table_filter(spark: SparkSession, root: str,
                         tables=("store_sales", "store_returns", "item", "date_dim")) -> DataFrame:
    return generate_and_write(spark, scratch_path(spark, "gen-filter"),
                              scale_of_delivery(spark, root), list(tables))


def run_build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build the full 24-table warehouse at the delivery's scale."""
    sf = scale_of_delivery(spark, root)
    return wh.build_warehouse(spark, scratch_path(spark, "build"), sf,
                              database_prefix=scratch_database("retail") + "_")


# ---------------------------------------------------------------------------
# Type switches and filters
# ---------------------------------------------------------------------------

def run_cast_decimal_to_double(spark: SparkSession, root: str) -> DataFrame:
    return decimals_to_double(read_delivered(spark, root, "store_sales"))


def run_cast_date_to_string(spark: SparkSession, root: str) -> DataFrame:
    return dates_to_string(read_delivered(spark, root, "item"))


def run_filter_null_partition(spark: SparkSession, root: str) -> DataFrame:
    return drop_null_partition(read_delivered(spark, root, "store_returns"), "sr_returned_date_sk")


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------

def _write_and_read(spark, name: str, fmt: str, **kw) -> DataFrame:
    df = read_delivered(spark, kw.pop("root"), name)
    path = scratch_path(spark, f"write-{fmt}")
    write_table(df, path, fmt, **kw)
    return read_layout(spark, path, DELIVERED[name], fmt)


def run_write_parquet(spark: SparkSession, root: str) -> DataFrame:
    # Read back with the files' own schema: Parquet needs none from elsewhere.
    path = scratch_path(spark, "write-parquet")
    write_table(read_delivered(spark, root, "store_sales"), path, "parquet")
    return spark.read.parquet(path)


def run_write_csv(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, "shopper", "csv", root=root)


def run_write_json(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, "customer_address", "json", root=root)


def run_write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "write-partitioned")
    write_table(read_delivered(spark, root, "web_sales"), path, partition_by="ws_sold_date_sk")
    back = read_layout(spark, path, DELIVERED["web_sales"])
    return back.groupBy("ws_sold_date_sk").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def run_write_clustered(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "write-clustered")
    write_table(read_delivered(spark, root, "store_sales"), path, partition_by="ss_sold_date_sk",
                cluster=True)
    return files_per_partition(spark, path, DELIVERED["store_sales"].schema, "ss_sold_date_sk")


def export_portable_csv(df: DataFrame, path: str) -> None:
    """Delimited text for engines without decimal or date types."""
    write_table(dates_to_string(decimals_to_double(df)), path, "csv")


def run_export_csv_portable(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "export-csv")
    item = read_delivered(spark, root, "item")
    export_portable_csv(item, path)
    schema = dates_to_string(decimals_to_double(item)).schema
    return read_csv(spark, path, schema)


# ---------------------------------------------------------------------------
# Catalog, statistics and manifests
# ---------------------------------------------------------------------------

def _delivered_paths(root: str, names=DELIVERED_TABLES) -> dict[str, str]:
    return {n: delivered_path(root, n) for n in names}


def run_publish_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Register every delivered table as an external table of a fresh database."""
    db = scratch_database("publish")
    return cat.publish_tables(spark, db, _delivered_paths(root), DELIVERED,
                              location=scratch_path(spark, "publish-db"))


def run_catalog_temp_views(spark: SparkSession, root: str) -> DataFrame:
    return cat.register_temp_views(spark, _delivered_paths(root), DELIVERED)


def analyze_and_profile(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Store table and column statistics, and report the exact measures."""
    with distinct_count_error(spark):
        wh.run_concurrently([partial(analyze_tables, spark, database, [t], True) for t in tables], 4)
    return _union([profile(spark.table(f"`{database}`.`{t}`"), t) for t in tables])


def run_analyze_warehouse(spark: SparkSession, root: str) -> DataFrame:
    db = scratch_database("analyze")
    cat.publish_tables(spark, db, _delivered_paths(root), DELIVERED,
                       location=scratch_path(spark, "analyze-db"), make_current=False)
    return analyze_and_profile(spark, db, list(DELIVERED_TABLES))


def run_approx_column_stats(spark: SparkSession, root: str) -> DataFrame:
    db = scratch_database("colstats")
    names = ["store_sales", "shopper"]
    cat.publish_tables(spark, db, _delivered_paths(root, names), DELIVERED,
                       location=scratch_path(spark, "colstats-db"), make_current=False)
    with distinct_count_error(spark):
        analyze_tables(spark, db, names, columns=True)
    return _union([catalog_column_stats(spark, f"`{db}`.`{t}`", t) for t in names])


def run_preview_table(spark: SparkSession, root: str, table: str = "store_sales",
                      n: int = 100, order_by=None) -> DataFrame:
    db = scratch_database("preview")
    cat.publish_tables(spark, db, _delivered_paths(root, [table]), DELIVERED,
                       location=scratch_path(spark, "preview-db"), make_current=False)
    return preview(spark, f"`{db}`.`{table}`", n, order_by)


def run_convert_in_place(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "convert")
    write_table(read_delivered(spark, root, "store_sales"), path)
    m = file_manifest(spark, path, DELIVERED["store_sales"], bound_column="ss_sold_date_sk")
    return m.select("file_path", "file_size", "row_count",
                    F.col("min_ss_sold_date_sk").alias("min_date_sk"),
                    F.col("max_ss_sold_date_sk").alias("max_date_sk"))


def run_convert_partitioned(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "convert-part")
    write_table(read_delivered(spark, root, "web_returns"), path,
                partition_by="wr_returned_date_sk")
    m = file_manifest(spark, path, DELIVERED["web_returns"], partition_column="wr_returned_date_sk")
    return m.select("file_path", "partition_value", "file_size", "row_count")


def run_convert_reregister(spark: SparkSession, root: str,
                           tables=("store_returns", "web_returns")) -> DataFrame:
    db = scratch_database("reregister")
    cat.publish_tables(spark, db, _delivered_paths(root, list(tables)), DELIVERED,
                       location=scratch_path(spark, "reregister-db"), make_current=False)
    return reregister_tables(spark, db, list(tables))


def reregister_tables(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Drop and recreate each table's entry in place; refuse managed tables."""
    rows = [(t, cat.reregister_table(spark, f"`{database}`.`{t}`")) for t in tables]
    acts = spark.createDataFrame(rows, "table_name string, action string")
    counts = _union([spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).cast("long")
                                                            .alias("row_count"))
                     .select(F.lit(t).alias("table_name"), "row_count") for t in tables])
    return acts.join(counts, "table_name").select("table_name", "action", "row_count")


def convert_database(spark: SparkSession, database: str, tables: dict[str, TableSpec],
                     exclude=("catalog_returns",)) -> DataFrame:
    """Manifest every table of ``database`` in place, re-register and analyze it, reconcile counts.

    Returns all manifests together (table_name, file_path, file_size,
    row_count, partition_value as text).  Raises if a table's summed
    manifest rows differ from the rows read through its new entry.
    """
    todo = []
    for name, spec in tables.items():
        full = f"`{database}`.`{name}`"
        if name in exclude or cat.is_managed(spark, full):
            continue
        parts = cat.table_partition_columns(spark, full)
        todo.append((name, spec, full, cat.table_location(spark, full), parts[0] if parts else None))
    results: dict[str, DataFrame] = {}

    def adopt(name, spec, location, part):
        results[name] = file_manifest(spark, location, spec, partition_column=part)

    # Manifests are independent Spark jobs; catalog entries are then
    # recreated one at a time.
    wh.run_concurrently([partial(adopt, n, sp, loc, p) for n, sp, _, loc, p in todo], 4)
    manifests = []
    for name, _, full, _, part in todo:
        cat.reregister_table(spark, full)
        pv = F.col("partition_value").cast("string") if part else F.lit(None).cast("string")
        manifests.append(results[name].select(F.lit(name).alias("table_name"), "file_path",
                                              "file_size", "row_count",
                                              pv.alias("partition_value")))
    # A recreated entry has no statistics.
    with distinct_count_error(spark):
        wh.run_concurrently([partial(analyze_tables, spark, database, [t[0]]) for t in todo], 4)
    report = _union(manifests)
    sums = {r[0]: r[1] for r in report.groupBy("table_name").agg(F.sum("row_count")).collect()}
    for name, total in sums.items():
        rows = spark.table(f"`{database}`.`{name}`").count()
        if rows != total:
            raise RuntimeError(f"{name}: manifest holds {total} rows, table reads {rows}")
    return report


def run_convert_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish the delivered tables as Parquet directories (facts partitioned), then convert."""
    base = scratch_path(spark, "convert-wh")
    parts = {name: (PARTITION_KEYS.get(name) if name in ("store_returns", "web_returns") else None)
             for name in DELIVERED_TABLES}
    wh.run_concurrently([partial(write_table, read_delivered(spark, root, name), f"{base}/{name}",
                                 partition_by=parts[name])
                         for name in DELIVERED_TABLES], 4)
    db = scratch_database("convert")
    cat.publish_tables(spark, db, {n: f"{base}/{n}" for n in DELIVERED_TABLES}, DELIVERED,
                       partition_columns=parts, location=f"{base}/_database", make_current=False)
    return convert_database(spark, db, {n: DELIVERED[n] for n in DELIVERED_TABLES})


# ---------------------------------------------------------------------------
# Loading, de-duplication and quality
# ---------------------------------------------------------------------------

def load_partitioned(spark: SparkSession, df: DataFrame, table: str, path: str,
                     quarantine_path: str, database: str) -> DataFrame:
    """Load a delivery into a date-partitioned table, quarantining NULL dates.

    Repeated deliveries count once.  The write is rebalanced on the date
    key, so adaptive execution splits a heavy day over several tasks and
    each day gets a few well-sized files; the write overwrites, so loading
    the same delivery again leaves the same table.
    """
    key = PARTITION_KEYS[table]
    spec = DELIVERED[table]
    undated = distinct_rows(df.where(F.col(key).isNull()), table)  # copies share their date
    undated.write.mode("overwrite").parquet(quarantine_path)
    write_table(distinct_rows(df.where(F.col(key).isNotNull()), table), path, partition_by=key)
    cat.rebuild_database(spark, database, f"{path}_database")
    cat.register_external_table(spark, database, table, path, spec, "parquet", key)
    return spark.table(f"`{database}`.`{table}`").select(*spec.columns)


def run_load_store_sales_partitioned(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "load")
    return load_partitioned(spark, read_delivered(spark, root, "store_sales"), "store_sales",
                            f"{base}/store_sales", f"{base}/store_sales_quarantine",
                            scratch_database("load"))


def dedupe_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Rewrite each fact with one copy of every distinct row; report what was removed."""
    wh.run_concurrently([partial(write_table, distinct_rows(df, name), f"{target}/{name}")
                         for name, df in tables.items()], 4)
    report = []
    for name, df in tables.items():
        out = spark.read.parquet(f"{target}/{name}")
        rows_in = df.agg(F.count(F.lit(1)).cast("long").alias("rows_in"))
        rows_out = out.agg(F.count(F.lit(1)).cast("long").alias("rows_out"))
        report.append(rows_in.crossJoin(rows_out).select(
            F.lit(name).alias("table_name"), "rows_in", "rows_out",
            (F.col("rows_in") - F.col("rows_out")).alias("rows_removed")))
    return _union(report)


def run_dedupe_fact_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_tables(spark, {n: read_delivered(spark, root, n) for n in DELIVERED_FACTS},
                         scratch_path(spark, "dedupe"))


def run_quarantine_orphan_returns(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "orphans")
    returns = distinct_rows(read_delivered(spark, root, "store_returns"), "store_returns")
    _, orphans = quality.split_orphan_returns(returns, read_delivered(spark, root, "store_sales"))
    orphans.write.mode("overwrite").parquet(f"{base}/store_returns_quarantine")
    orphans = read_layout(spark, f"{base}/store_returns_quarantine", DELIVERED["store_returns"])
    kept = returns.join(orphans, ["sr_ticket_number", "sr_item_sk"], "left_anti")
    kept.select(*returns.columns).write.mode("overwrite").parquet(f"{base}/store_returns")
    return orphans


def run_referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity_report(
        {n: read_delivered(spark, root, n) for n in DELIVERED_TABLES})


def validate_sales(df: DataFrame, quarantine_path: str) -> DataFrame:
    """Check pricing rules, write failing rows with their rule, and report per rule."""
    return quality.quarantine_failures(df, quality.store_sales_rules(), quarantine_path)


def run_validate_store_sales(spark: SparkSession, root: str) -> DataFrame:
    ss = distinct_rows(read_delivered(spark, root, "store_sales"), "store_sales")
    return validate_sales(ss, scratch_path(spark, "validate") + "/quarantine")


# ---------------------------------------------------------------------------
# Pipeline steps on their own
# ---------------------------------------------------------------------------

def written_tables(spark: SparkSession, dataset: str, tables: list[str]) -> DataFrame:
    """Rows and data files of each table directory under ``dataset``, files without rows included."""
    from shelfwise.plans.builds import data_files
    return _union([spark.read.schema(GENERATED[t].schema).parquet(f"{dataset}/{t}")
                   .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                   .select(F.lit(t).alias("table_name"), "row_count",
                           F.lit(data_files(spark, f"{dataset}/{t}")).cast("long").alias("file_count"))
                   for t in tables])


def run_gen_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Generate all 24 tables and write them under the scale-labelled root (no catalog)."""
    from shelfwise.schema import ALL_TABLES
    sf = scale_of_delivery(spark, root)
    dataset = wh.dataset_root(scratch_path(spark, "dataset"), sf, "parquet")
    names = list(ALL_TABLES)
    wh.build_tables(spark, dataset, names, sf, "parquet", 42, None, False, False, False,
                    False, False)
    return written_tables(spark, dataset, names)


def run_stats_tables(spark: SparkSession, root: str) -> DataFrame:
    """Table statistics of every delivered table, gathered and read back from the catalog."""
    from shelfwise.operators.stats import table_statistics
    db = scratch_database("tablestats")
    cat.publish_tables(spark, db, _delivered_paths(root), DELIVERED,
                       location=scratch_path(spark, "tablestats-db"), make_current=False)
    return table_statistics(spark, db, list(DELIVERED_TABLES))


def run_stats_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column statistics of every delivered table, gathered and read back from the catalog."""
    db = scratch_database("allcolstats")
    names = list(DELIVERED_TABLES)
    cat.publish_tables(spark, db, _delivered_paths(root, names), DELIVERED,
                       location=scratch_path(spark, "allcolstats-db"), make_current=False)
    with distinct_count_error(spark):
        analyze_tables(spark, db, names, columns=True)
    return _union([catalog_column_stats(spark, f"`{db}`.`{t}`", t) for t in names])


def partition_report(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Discovered partitions and readable rows per partitioned table."""
    parts = []
    for t in tables:
        full = f"`{database}`.`{t}`"
        n_parts = len(spark.sql(f"SHOW PARTITIONS {full}").collect())
        parts.append(spark.table(full).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(t).alias("table_name"),
                             F.lit(n_parts).cast("long").alias("partitions"), "row_count"))
    return _union(parts)


def run_catalog_discover_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Write the delivered facts partitioned by date key, register them, recover partitions."""
    base = scratch_path(spark, "discover")
    for name in DELIVERED_FACTS:
        write_table(read_delivered(spark, root, name), f"{base}/{name}",
                    partition_by=PARTITION_KEYS[name])
    db = scratch_database("discover")
    cat.publish_tables(spark, db, {n: f"{base}/{n}" for n in DELIVERED_FACTS}, DELIVERED,
                       partition_columns=PARTITION_KEYS, location=f"{base}/_database",
                       make_current=False)
    return partition_report(spark, db, list(DELIVERED_FACTS))


def _rows_per_table_sql(label: str, extra: str = "") -> str:
    """Reference SQL: one row per delivered table with its row count."""
    parts = [f"SELECT '{t}' AS {label}{extra}, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
             for t in DELIVERED_TABLES]
    return "\nUNION ALL\n".join(parts)


PUBLISH_CATALOG_SQL = "SELECT table_name, row_count, false AS partitioned FROM (\n" + \
    _rows_per_table_sql("table_name") + "\n)"
CATALOG_TEMP_VIEWS_SQL = _rows_per_table_sql("view_name")
CATALOG_EXTERNAL_TABLES_SQL = "SELECT table_name, 'EXTERNAL' AS table_type, row_count FROM (\n" + \
    _rows_per_table_sql("table_name") + "\n)"


def external_tables_report(spark: SparkSession, database: str) -> DataFrame:
    """Every table of ``database`` with its catalog type and readable rows."""
    entries = [(t.name, (t.tableType or "").upper()) for t in spark.catalog.listTables(database)
               if not t.isTemporary]
    kinds = spark.createDataFrame(entries, "table_name string, table_type string")
    counts = _union([spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).cast("long")
                                                            .alias("row_count"))
                     .select(F.lit(n).alias("table_name"), "row_count") for n, _ in entries])
    return kinds.join(counts, "table_name").select("table_name", "table_type", "row_count")


def run_catalog_external_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered table becomes an external table; the database becomes current."""
    db = scratch_database("external")
    cat.publish_tables(spark, db, _delivered_paths(root), DELIVERED,
                       location=scratch_path(spark, "external-db"), make_current=True)
    return external_tables_report(spark, db)


def run_layout_sales_for_filters(spark: SparkSession, root: str, files: int = 64) -> DataFrame:
    """Store sales rewritten so that filters on date, item and customer each skip files; files read for each column."""
    columns = ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk"]
    database, base = scratch_database("layout"), scratch_path(spark, "layout")
    cat.rebuild_database(spark, database, f"{base}/database")
    table = f"`{database}`.store_sales"
    write_for_filters(read_delivered(spark, root, "store_sales"), table, f"{base}/store_sales", columns, files)
    return files_read(spark.table(table), columns)
