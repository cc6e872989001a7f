"""End-to-end warehouse jobs: build, resume, publish, analyze and convert.

A build generates the chosen tables at one scale, writes each under a
scale-labelled root (``<root>/SourceFiles<label>_<format>/<table>``), drops
and recreates the database ``<prefix><label>``, registers every directory as
an external table, recovers partitions, gathers table and column statistics
and makes the database current.  After a table's write completes a one-row
build marker is written inside its directory (under ``_build``, which scans
skip); a resumed build keeps exactly the tables whose marker matches its
arguments and regenerates the rest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.conversions import dates_to_string, decimals_to_double, drop_null_partition
from shelfwise.operators.catalog import publish_tables, quote
from shelfwise.operators.stats import analyze_tables
from shelfwise.operators.writers import write_bucketed, write_table
from shelfwise.schema import ALL_TABLES, FACT_TABLES, GENERATED, TableSpec
from shelfwise.session import prefer_jit_sized_methods
from shelfwise.sources.generate.registry import check_table_names, generate_table
from shelfwise.sources.generate.scaling import scale_label

MARKER_DIR = "_build"

# Join keys the sales and returns of each channel are bucketed on, so that a
# return finds its sale in the same bucket.
FACT_BUCKET_KEYS = {
    "store_sales": ["ss_item_sk", "ss_ticket_number"],
    "store_returns": ["sr_item_sk", "sr_ticket_number"],
    "catalog_sales": ["cs_item_sk", "cs_order_number"],
    "catalog_returns": ["cr_item_sk", "cr_order_number"],
    "web_sales": ["ws_item_sk", "ws_order_number"],
    "web_returns": ["wr_item_sk", "wr_order_number"],
}


def dataset_root(root: str, sf: float, fmt: str) -> str:
    return f"{root.rstrip('/')}/SourceFiles{scale_label(sf)}_{fmt}"


def database_name(prefix: str, sf: float) -> str:
    return f"{prefix}{scale_label(sf)}".lower()


def converted_spec(name: str, double_for_decimal: bool, string_for_date: bool) -> TableSpec:
    """The declared layout of a generated table after the type switches."""
    spec = GENERATED[name]
    parts = []
    for part in spec.ddl.split(", "):
        col, kind = part.split(" ", 1)
        if double_for_decimal and kind.startswith("decimal"):
            kind = "double"
        if string_for_date and kind == "date":
            kind = "string"
        parts.append(f"{col} {kind}")
    return TableSpec(name, ", ".join(parts), spec.key, spec.partition_column)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _marker(spark: SparkSession, name: str, sf: float, fmt: str, seed: int, layout: str) -> DataFrame:
    return spark.createDataFrame([(name, float(sf), fmt, int(seed), layout)],
                                 "table_name string, sf double, format string, seed bigint, "
                                 "layout string")


def marker_matches(spark: SparkSession, table_path: str, name: str, sf: float, fmt: str,
                   seed: int, layout: str) -> bool:
    """True when the table's write completed earlier with these arguments."""
    marker = f"{table_path}/{MARKER_DIR}"
    if not path_exists(spark, f"{marker}/_SUCCESS"):  # absent or half written
        return False
    rows = spark.read.parquet(marker).collect()
    return len(rows) == 1 and tuple(rows[0]) == (name, float(sf), fmt, int(seed), layout)


def _build_one(spark: SparkSession, dataset: str, name: str, sf: float, fmt: str, seed: int,
               partitions: int | None, partition_tables: bool, cluster: bool,
               filter_null_partitions: bool, double_for_decimal: bool,
               string_for_date: bool, bucket_facts: int | None = None) -> None:
    spec = GENERATED[name]
    df = generate_table(spark, name, sf, seed, partitions)
    if double_for_decimal:
        df = decimals_to_double(df)
    if string_for_date:
        df = dates_to_string(df)
    key = spec.partition_column if partition_tables else None
    if key and filter_null_partitions:
        df = drop_null_partition(df, key)
    path = f"{dataset}/{name}"
    if bucket_facts and name in FACT_BUCKET_KEYS:
        write_bucketed(df, f"`{_staging(dataset)}`.`{name}`", path, FACT_BUCKET_KEYS[name],
                       bucket_facts, fmt)
    else:
        write_table(df, path, fmt, overwrite=True, partition_by=key,
                    cluster=cluster and bool(key))
    layout = _layout(partition_tables, cluster, filter_null_partitions, double_for_decimal,
                     string_for_date, bucket_facts)
    _marker(spark, name, sf, fmt, seed, layout).coalesce(1).write.mode("overwrite") \
        .parquet(f"{path}/{MARKER_DIR}")


def run_concurrently(tasks, concurrency: int) -> None:
    """Run independent Spark actions from ``concurrency`` driver threads.

    Small tables leave most of a cluster idle; submitting several jobs at
    once lets the scheduler fill it.  Any failure is raised after the
    others finish.
    """
    if concurrency <= 1:
        for t in tasks:
            t()
        return
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e


def _staging(dataset: str) -> str:
    """Name of the database that receives bucketed writes of one dataset."""
    import hashlib
    return "shelfwise_staging_" + hashlib.sha1(dataset.encode()).hexdigest()[:12]


def build_tables(spark: SparkSession, dataset: str, tables: list[str], sf: float, fmt: str,
                 seed: int, partitions: int | None, partition_tables: bool, cluster: bool,
                 filter_null_partitions: bool, double_for_decimal: bool,
                 string_for_date: bool, concurrency: int = 4,
                 bucket_facts: int | None = None) -> None:
    """Generate and write ``tables``; each gets its build marker once written.

    Tables are independent, so up to ``concurrency`` are generated and
    written at once, largest first.  With ``bucket_facts`` the sales and
    returns facts are written bucketed on their line key (through a staging
    database, since bucketed files are written by a catalog table).
    """
    if bucket_facts and partition_tables:
        raise ValueError("bucketed facts are written unpartitioned")
    prefer_jit_sized_methods(spark)
    if bucket_facts:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{_staging(dataset)}` "
                  f"LOCATION '{quote(dataset)}/_staging'")
    order = sorted(tables, key=lambda t: (t not in FACT_TABLES, ALL_TABLES.index(t)))
    run_concurrently([partial(_build_one, spark, dataset, name, sf, fmt, seed, partitions,
                              partition_tables, cluster, filter_null_partitions,
                              double_for_decimal, string_for_date, bucket_facts)
                      for name in order],
                     concurrency)


def _layout(partition_tables, cluster, filter_null, double_for_decimal, string_for_date,
            bucket_facts=None) -> str:
    return (f"partitioned={int(partition_tables)};clustered={int(cluster)};"
            f"nullfilter={int(filter_null)};double={int(double_for_decimal)};"
            f"datestring={int(string_for_date)};buckets={int(bucket_facts or 0)}")


def publish_dataset(spark: SparkSession, dataset: str, database: str, tables: list[str],
                    fmt: str, partition_tables: bool, double_for_decimal: bool,
                    string_for_date: bool, analyze_columns: bool = True,
                    bucket_facts: int | None = None) -> DataFrame:
    """Recreate the database, register the dataset's tables and analyze them."""
    specs = {t: converted_spec(t, double_for_decimal, string_for_date) for t in tables}
    parts = {t: (GENERATED[t].partition_column if partition_tables else None) for t in tables}
    buckets = ({t: (FACT_BUCKET_KEYS[t], bucket_facts) for t in tables if t in FACT_BUCKET_KEYS}
               if bucket_facts else None)
    publish_tables(spark, database, {t: f"{dataset}/{t}" for t in tables}, specs, fmt, parts,
                   location=f"{dataset}/_database", buckets=buckets)
    run_concurrently([partial(analyze_tables, spark, database, [t], analyze_columns)
                      for t in tables], 4)
    spark.catalog.setCurrentDatabase(database)
    return _report(spark, database, tables)


def _report(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    parts = []
    for t in tables:
        parts.append(spark.table(f"`{database}`.`{t}`")
                     .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(t).alias("table_name"), "row_count",
                             F.lit(GENERATED[t].partition_column).cast("string")
                             .alias("partition_column")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(spark: SparkSession, root: str, sf: float = 1, fmt: str = "parquet",
                    database_prefix: str = "retail_", seed: int = 42,
                    partitions: int | None = None, tables=None, partition_tables: bool = False,
                    cluster: bool = False, filter_null_partitions: bool = False,
                    double_for_decimal: bool = False, string_for_date: bool = False,
                    analyze_columns: bool = True, bucket_facts: int | None = None) -> DataFrame:
    """Generate, write, publish and analyze a warehouse; one report row per table.

    ``tables`` is the table filter (empty means all 24); unknown names fail
    before anything is written.  ``partitions`` is the task count per
    generator (rows never depend on it); by default each generator uses at
    least 10 tasks and about 2M rows per task, so the work spreads over a
    large cluster at large scales.
    """
    names = check_table_names(tables)
    dataset = dataset_root(root, sf, fmt)
    build_tables(spark, dataset, names, sf, fmt, seed, partitions, partition_tables, cluster,
                 filter_null_partitions, double_for_decimal, string_for_date,
                 bucket_facts=bucket_facts)
    return publish_dataset(spark, dataset, database_name(database_prefix, sf), names, fmt,
                           partition_tables, double_for_decimal, string_for_date, analyze_columns,
                           bucket_facts)


def resume_warehouse(spark: SparkSession, root: str, sf: float = 1, fmt: str = "parquet",
                     database_prefix: str = "retail_", seed: int = 42,
                     partitions: int | None = None, partition_tables: bool = False,
                     cluster: bool = False, filter_null_partitions: bool = False,
                     double_for_decimal: bool = False, string_for_date: bool = False,
                     analyze_columns: bool = True, bucket_facts: int | None = None) -> DataFrame:
    """Finish an interrupted build: keep finished tables, regenerate the rest.

    A table is finished when its build marker matches these arguments; any
    other table, including one with partial files, is rewritten from
    scratch.  Then the database is republished and analyzed as by a build.
    Returns table_name, action ('kept' or 'regenerated') and row_count.
    """
    names = check_table_names(None)
    dataset = dataset_root(root, sf, fmt)
    layout = _layout(partition_tables, cluster, filter_null_partitions, double_for_decimal,
                     string_for_date, bucket_facts)
    actions = {t: ("kept" if marker_matches(spark, f"{dataset}/{t}", t, sf, fmt, seed, layout)
                   else "regenerated") for t in names}
    todo = [t for t in names if actions[t] == "regenerated"]
    build_tables(spark, dataset, todo, sf, fmt, seed, partitions, partition_tables, cluster,
                 filter_null_partitions, double_for_decimal, string_for_date,
                 bucket_facts=bucket_facts)
    report = publish_dataset(spark, dataset, database_name(database_prefix, sf), names, fmt,
                             partition_tables, double_for_decimal, string_for_date,
                             analyze_columns, bucket_facts)
    acts = spark.createDataFrame(list(actions.items()), "table_name string, action string")
    return report.join(acts, "table_name").select("table_name", "action", "row_count")
