"""Removing repeated deliveries.

A repeated delivery is identical in every column to an earlier row.  For the
fact tables, rows that agree on the table's key are such copies, so dropping
duplicates on the key finds the same repeats while hashing only the key
columns; the shuffle it needs is on the key, which later joins on the same
key reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FACT_KEYS = {
    "store_sales": ["ss_item_sk", "ss_ticket_number"],
    "store_returns": ["sr_item_sk", "sr_ticket_number"],
    "web_sales": ["ws_item_sk", "ws_order_number"],
    "web_returns": ["wr_item_sk", "wr_order_number"],
    "inventory": ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk"],
}


def distinct_rows(df: DataFrame, table: str | None = None) -> DataFrame:
    """One copy of each delivered row.

    With a known fact ``table`` the key decides (its copies are identical);
    otherwise every column is compared, NULL matching NULL.
    """
    if table in FACT_KEYS and all(c in df.columns for c in FACT_KEYS[table]):
        return df.dropDuplicates(FACT_KEYS[table])
    return df.dropDuplicates()
