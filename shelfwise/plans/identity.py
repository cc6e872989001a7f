"""Grouping customer rows that belong to the same person.

Two rows are linked when their trimmed, lower-cased e-mail addresses are
equal, or when trimmed, lower-cased first and last names and the three birth
date parts are all present and equal.  Links are transitive, so a person is
a connected component of the graph whose edges are shared keys.

Rows that share a key are never paired: each row is linked to the smallest row
of its key, and the components of those links are the people.  Chains of any
length resolve; the rounds grow with the logarithm of the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.sources.tables import read_delivered


def _clean(col: str):
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def identity_keys(shopper: DataFrame) -> DataFrame:
    """(c_customer_sk, key) memberships: one per e-mail and one per name+birth date."""
    email = shopper.select("c_customer_sk", F.concat(F.lit("e:"), _clean("c_email_address"))
                           .alias("key")).where(F.col("key").isNotNull())
    parts = ["c_first_name", "c_last_name", "c_birth_day", "c_birth_month", "c_birth_year"]
    complete = None
    for p in parts:
        complete = F.col(p).isNotNull() if complete is None else complete & F.col(p).isNotNull()
    name = (shopper.where(complete)
            .select("c_customer_sk", F.concat_ws("\u0001", F.lit("n:"), _clean("c_first_name"),
                                                  _clean("c_last_name"),
                                                  F.col("c_birth_day").cast("string"),
                                                  F.col("c_birth_month").cast("string"),
                                                  F.col("c_birth_year").cast("string")).alias("key")))
    return email.unionByName(name)


def resolve_identities(shopper: DataFrame) -> DataFrame:
    """c_customer_sk, person_sk (smallest key of its person), group_size."""
    members = identity_keys(shopper).where(F.col("c_customer_sk").isNotNull())
    first = members.groupBy("key").agg(F.min("c_customer_sk").alias("first_sk"))
    people = connected_components(members.join(first, "key"), "c_customer_sk", "first_sk")
    labels = (shopper.select("c_customer_sk")
              .join(people, F.col("c_customer_sk") == F.col("node"), "left")
              .select(F.col("c_customer_sk").cast("long"),
                      F.coalesce("component", "c_customer_sk").cast("long").alias("person_sk")))
    sizes = (labels.groupBy(F.col("person_sk").alias("sized_sk"))
             .agg(F.count(F.lit(1)).cast("long").alias("group_size")))
    return (labels.join(sizes, F.col("person_sk").eqNullSafe(F.col("sized_sk")))
            .select("c_customer_sk", "person_sk", "group_size"))


def run_shopper_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return resolve_identities(read_delivered(spark, root, "shopper"))
