"""Data-quality jobs: orphan returns, referential integrity and pricing rules."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def split_orphan_returns(returns: DataFrame, sales: DataFrame,
                         ticket: tuple[str, str] = ("sr_ticket_number", "ss_ticket_number"),
                         item: tuple[str, str] = ("sr_item_sk", "ss_item_sk")
                         ) -> tuple[DataFrame, DataFrame]:
    """(kept, orphans): returns with and without a sale of the same ticket and item.

    A sale matches whatever NULLs it holds elsewhere.  Both sides are
    semi/anti joins against the sales keys only, so no sale column moves.
    """
    keys = sales.select(F.col(ticket[1]).alias("_t"), F.col(item[1]).alias("_i"))
    cond = (F.col(ticket[0]) == F.col("_t")) & (F.col(item[0]) == F.col("_i"))
    return returns.join(keys, cond, "left_semi"), returns.join(keys, cond, "left_anti")


# Every checked reference between the delivered tables: child table, child
# column, parent table, parent key.
REFERENCES = [
    ("store_sales", "ss_customer_sk", "shopper", "c_customer_sk"),
    ("store_returns", "sr_customer_sk", "shopper", "c_customer_sk"),
    ("web_sales", "ws_bill_customer_sk", "shopper", "c_customer_sk"),
    ("web_sales", "ws_ship_customer_sk", "shopper", "c_customer_sk"),
    ("web_returns", "wr_refunded_customer_sk", "shopper", "c_customer_sk"),
    ("web_returns", "wr_returning_customer_sk", "shopper", "c_customer_sk"),
    ("store_sales", "ss_addr_sk", "customer_address", "ca_address_sk"),
    ("store_returns", "sr_addr_sk", "customer_address", "ca_address_sk"),
    ("web_sales", "ws_bill_addr_sk", "customer_address", "ca_address_sk"),
    ("web_sales", "ws_ship_addr_sk", "customer_address", "ca_address_sk"),
    ("web_returns", "wr_refunded_addr_sk", "customer_address", "ca_address_sk"),
    ("web_returns", "wr_returning_addr_sk", "customer_address", "ca_address_sk"),
    ("shopper", "c_current_addr_sk", "customer_address", "ca_address_sk"),
    ("store_sales", "ss_item_sk", "item", "i_item_sk"),
    ("store_returns", "sr_item_sk", "item", "i_item_sk"),
    ("web_sales", "ws_item_sk", "item", "i_item_sk"),
    ("web_returns", "wr_item_sk", "item", "i_item_sk"),
    ("inventory", "inv_item_sk", "item", "i_item_sk"),
    ("store_sales", "ss_store_sk", "store", "s_store_sk"),
    ("store_returns", "sr_store_sk", "store", "s_store_sk"),
    ("web_sales", "ws_warehouse_sk", "warehouse", "w_warehouse_sk"),
    ("inventory", "inv_warehouse_sk", "warehouse", "w_warehouse_sk"),
    ("store_returns", "sr_ticket_number", "store_sales", "ss_ticket_number"),
    ("web_returns", "wr_order_number", "web_sales", "ws_order_number"),
]


def referential_integrity_report(tables: dict[str, DataFrame],
                                 references=REFERENCES) -> DataFrame:
    """Per child column: non-NULL rows, orphan values and the rows holding them.

    Each child table is scanned once: its checked columns are unpivoted with
    ``stack`` into (child, parent, value) and counted per value (partial
    aggregation collapses hot values map-side).  One left join with all
    parents' distinct keys, tagged by parent, then gives all three numbers.
    """
    by_child: dict[str, list] = {}
    for child_t, child_c, parent_t, parent_k in references:
        by_child.setdefault(child_t, []).append((child_c, parent_t, parent_k))
    counted = None
    for child_t, cols in by_child.items():
        args = ", ".join(f"'{child_t}.{c}', '{pt}.{pk}', CAST(`{c}` AS BIGINT)" for c, pt, pk in cols)
        stacked = tables[child_t].selectExpr(f"stack({len(cols)}, {args}) AS (child, parent, value)")
        part = (stacked.where(F.col("value").isNotNull())
                .groupBy("child", "parent", "value").agg(F.count(F.lit(1)).alias("n")))
        counted = part if counted is None else counted.unionByName(part)
    parents = None
    for parent_t, parent_k in sorted({(pt, pk) for _, _, pt, pk in references}):
        p = (tables[parent_t].select(F.lit(f"{parent_t}.{parent_k}").alias("parent"),
                                     F.col(parent_k).cast("long").alias("value"))
             .where(F.col("value").isNotNull()).distinct())
        parents = p if parents is None else parents.unionByName(p)
    lost = F.col("found").isNull()
    totals = (counted.join(parents.withColumn("found", F.lit(True)), ["parent", "value"], "left")
              .groupBy("child")
              .agg(F.sum("n").alias("child_rows"), F.count_if(lost).alias("orphan_values"),
                   F.sum(F.when(lost, F.col("n"))).alias("orphan_rows")))
    children = [(f"{ct}.{cc}", f"{pt}.{pk}") for ct, cc, pt, pk in references]
    spark = counted.sparkSession
    all_children = spark.createDataFrame(children, "child string, parent string")
    return (all_children.join(totals, "child", "left")
            .select("child", "parent",
                    F.coalesce("child_rows", F.lit(0)).cast("long").alias("child_rows"),
                    F.coalesce("orphan_values", F.lit(0)).cast("long").alias("orphan_values"),
                    F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows")))


def _eq_rule(result: str, *terms: str, expr: Column) -> tuple[list[str], Column]:
    return [result, *terms], F.col(result) != expr


def store_sales_rules() -> dict[str, tuple[list[str], Column]]:
    """Rule name -> (terms that must be non-NULL, failure condition)."""
    c = F.col
    return {
        "ext_sales_price": _eq_rule("ss_ext_sales_price", "ss_sales_price", "ss_quantity",
                                    expr=c("ss_sales_price") * c("ss_quantity")),
        "ext_list_price": _eq_rule("ss_ext_list_price", "ss_list_price", "ss_quantity",
                                   expr=c("ss_list_price") * c("ss_quantity")),
        "ext_wholesale_cost": _eq_rule("ss_ext_wholesale_cost", "ss_wholesale_cost", "ss_quantity",
                                       expr=c("ss_wholesale_cost") * c("ss_quantity")),
        "ext_discount_amt": _eq_rule("ss_ext_discount_amt", "ss_ext_list_price",
                                     "ss_ext_sales_price",
                                     expr=c("ss_ext_list_price") - c("ss_ext_sales_price")),
        "net_paid": _eq_rule("ss_net_paid", "ss_ext_sales_price", "ss_coupon_amt",
                             expr=c("ss_ext_sales_price") - c("ss_coupon_amt")),
        "net_paid_inc_tax": _eq_rule("ss_net_paid_inc_tax", "ss_net_paid", "ss_ext_tax",
                                     expr=c("ss_net_paid") + c("ss_ext_tax")),
        "net_profit": _eq_rule("ss_net_profit", "ss_net_paid", "ss_ext_wholesale_cost",
                               expr=c("ss_net_paid") - c("ss_ext_wholesale_cost")),
        "sales_le_list": (["ss_sales_price", "ss_list_price"],
                          c("ss_sales_price") > c("ss_list_price")),
        "quantity_range": (["ss_quantity"], (c("ss_quantity") < 1) | (c("ss_quantity") > 100)),
    }


def quarantine_failures(df: DataFrame, rules: dict[str, tuple[list[str], Column]],
                        quarantine_path: str) -> DataFrame:
    """Write each failing row with the rule it breaks; report rule, rows_checked, rows_failed.

    A rule is checked on rows where all its terms are non-NULL; comparisons are
    exact on decimal values.  The counts are observed while the failing rows
    are written, so the input is computed once and only failing rows multiply.
    """
    counts, broken, measures = Observation(), [], []
    for i, (name, (terms, failed)) in enumerate(rules.items()):
        outcome = F.when(reduce(and_, [F.col(t).isNotNull() for t in terms]), failed)
        broken.append(F.when(outcome, F.lit(name)))
        measures += [F.count(outcome).alias(f"checked{i}"), F.count_if(outcome).alias(f"failed{i}")]
    (df.observe(counts, *measures)
     .select("*", F.explode(F.array_compact(F.array(*broken))).alias("rule"))
     .write.mode("overwrite").parquet(quarantine_path))
    found = counts.get
    return df.sparkSession.createDataFrame(
        [(name, found[f"checked{i}"], found[f"failed{i}"]) for i, name in enumerate(rules)],
        "rule string, rows_checked bigint, rows_failed bigint")
