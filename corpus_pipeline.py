"""Preparing a document table for language-model training, in five stages.

Each stage takes the documents its predecessor kept and returns those it keeps
itself, with the same columns; the last returns packed sequences.  :func:`run`
stores every stage's result before the next one reads it, so a failed run costs
one stage and every stage sees real table sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.credentials import redact_secrets
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.repetition import repetition_rules
from shelfwise.llm.simhash import near_duplicates
from shelfwise.llm.suffix_dedup import remove_repeated_passages
from shelfwise.session import stored


def _enclosed(docs: DataFrame, *shown: str) -> DataFrame:
    """``docs`` with its other columns inside ``rest``, where they can't clash with what an operator adds."""
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in shown]
    return docs.select(*shown, F.struct(*rest).alias("rest"))


def _restored(changed: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, but for ``new`` ones."""
    return changed.select(*[new.get(c, F.col(f"rest.c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    judged = repetition_rules(_enclosed(docs.withColumn("judged", F.col("text")), "judged"), "judged")
    return _restored(judged.where("kept"), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or one without an id if all lack it."""
    # Nulls rank last; the hash tells rows that share an id apart.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("doc_id", "text").alias("mark"))
    marked = _enclosed(docs.withColumn("of", key), "of")
    groups = near_duplicates(docs.select(key.alias("key"), "text"), "key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return _restored(marked.join(first, F.col("of") == F.col("key")).dropDuplicates(["of"]), docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing left go."""
    left = (remove_repeated_passages(_enclosed(docs, "doc_id", "text"), "doc_id", whole_characters=True)
            .withColumn("left", F.make_valid_utf8(F.col("kept").cast("string"))).where(F.trim("left") != ""))
    return _restored(left, docs, doc_id=F.col("doc_id"), text=F.col("left"), n_chars=F.length("left").cast("long"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced."""
    clean = redact_secrets(_enclosed(docs, "text"))
    return _restored(clean, docs, text=F.col("text"), n_chars=F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Full training sequences of neighbouring documents."""
    return pack_documents(docs, "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("passage removal", passage_dedup),
    ("secret redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
