"""Building blocks shared by the generators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_of
from shelfwise.functions.draws import below, between, business_id, nullify, pick
from shelfwise.schema import GENERATED
from shelfwise.sources.generate import vocab

# Validity ranges of dimension versions: a business key with one version is
# valid from FIRST_START; with two, the second starts at TWO_SPLIT; with three,
# the later ones start at THREE_SPLITS.
FIRST_START = dt.date(1997, 3, 1)
TWO_SPLIT = dt.date(2000, 3, 1)
THREE_SPLITS = (dt.date(1999, 3, 1), dt.date(2001, 3, 1))

# Sales run over these date keys: 1998-01-02 to 2003-01-02.
FIRST_SALE_KEY = key_of("1998-01-02")
LAST_SALE_KEY = key_of("2003-01-02")


def id_range(spark: SparkSession, n: int, partitions: int) -> DataFrame:
    """Row ids 0..n-1 split over ``partitions`` tasks."""
    return spark.range(0, n, 1, max(1, min(partitions, n)))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order the columns as the generated table declares them."""
    spec = GENERATED[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def mask_nulls(df: DataFrame, table: str, keep: list[str], row_id: str, seed: int,
               pct: float = 0.02) -> DataFrame:
    """NULL a few percent of every column not in ``keep``, independently per column.

    The draw is the same keyed hash as ``functions.draws.nullify`` (stream
    ``null:<table>.<column>`` of the row id column ``row_id``), written as
    one SQL expression per column so that building the plan stays cheap.
    """
    cols = []
    for name in df.columns:
        if name in keep:
            cols.append(F.col(name))
            continue
        draw = (f"CAST(xxhash64({int(seed)}, 'null:{table}.{name}', `{row_id}`) & "
                f"{(1 << 53) - 1} AS DOUBLE) / {float(1 << 53)!r}D")
        cols.append(F.expr(f"CASE WHEN {draw} < {float(pct)!r}D THEN NULL ELSE `{name}` END")
                    .alias(name))
    return df.select(cols)


def money(cents: Column, precision: int = 7) -> Column:
    """Exact decimal amount from integer cents.

    Multiplying by 0.01 gives the same amount as dividing by 100, which would
    first work out a quotient of 38 digits for every value.
    """
    return (cents.cast("decimal(18,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(
        f"decimal({precision},2)")


def words(seed: int, tag: str, row: Column, lo: int, hi: int, vocabulary=None) -> Column:
    """Invented text of ``lo``..``hi`` words."""
    vocabulary = vocabulary or vocab.WORDS
    drawn = F.array(*[pick(vocabulary, seed, f"{tag}:{j}", row) for j in range(hi)])
    return F.concat_ws(" ", F.slice(drawn, 1, between(lo, hi, seed, f"{tag}:n", row)))


def syllable_name(n: Column) -> Column:
    """A name spelled from the decimal digits of ``n`` (the same n, the same name)."""
    digits = F.split(n.cast("string"), "")
    return F.array_join(F.transform(digits, lambda d: F.element_at(
        F.lit(vocab.SYLLABLES), d.cast("int") + 1)), "")


def person(seed: int, tag: str, row: Column) -> Column:
    return F.concat_ws(" ", pick(vocab.FIRST_NAMES, seed, tag + ":f", row),
                       pick(vocab.LAST_NAMES, seed, tag + ":l", row))


def date_key_between(first: str, last: str, seed: int, tag: str, row: Column) -> Column:
    return between(key_of(first), key_of(last), seed, tag, row)


# ---------------------------------------------------------------------------
# Versions
# ---------------------------------------------------------------------------

def versioned(ids: DataFrame) -> DataFrame:
    """Version layout of a history-keeping dimension.

    Rows come in blocks of six holding three business keys with one, two and
    three versions.  Adds ``sk`` (1-based), ``bkey`` (0-based business key),
    ``version``, ``rec_start`` and ``rec_end`` (NULL for the last version).
    """
    r = F.col("id")
    pos = r % 6
    kind = F.when(pos == 0, 0).when(pos <= 2, 1).otherwise(2)
    version = F.when(pos == 0, 1).when(pos <= 2, pos).otherwise(pos - 2)
    d = F.lit
    start = (F.when(version == 1, d(FIRST_START))
             .when(kind == 1, d(TWO_SPLIT))
             .when(version == 2, d(THREE_SPLITS[0]))
             .otherwise(d(THREE_SPLITS[1])))
    end = (F.when((kind == 1) & (version == 1), d(TWO_SPLIT - dt.timedelta(days=1)))
           .when((kind == 2) & (version == 1), d(THREE_SPLITS[0] - dt.timedelta(days=1)))
           .when((kind == 2) & (version == 2), d(THREE_SPLITS[1] - dt.timedelta(days=1))))
    return ids.select(
        (r + 1).alias("sk"), ((r / 6).cast("long") * 3 + kind).alias("bkey"),
        version.alias("version"), start.cast("date").alias("rec_start"),
        end.cast("date").alias("rec_end"))


def in_force(bkey: Column, date_key: Column) -> Column:
    """Surrogate key of a business key's version in force on ``date_key``."""
    kind = bkey % 3
    base = (bkey / 3).cast("long") * 6 + F.when(kind == 0, 0).when(kind == 1, 1).otherwise(3)
    k2 = key_of(TWO_SPLIT)
    k3a, k3b = key_of(THREE_SPLITS[0]), key_of(THREE_SPLITS[1])
    offset = (F.when(kind == 1, (date_key >= k2).cast("int"))
              .when(kind == 2, (date_key >= k3a).cast("int") + (date_key >= k3b).cast("int"))
              .otherwise(0))
    return base + offset + 1


def tax_percent(seed: int, table: str, sk: Column, top: int) -> Column:
    """Whole tax percent (0..top) of a dimension row; facts recompute it from the key."""
    return between(0, top, seed, f"{table}:tax", sk)


# ---------------------------------------------------------------------------
# Addresses
# ---------------------------------------------------------------------------

def address(prefix: str, seed: int, tag: str, row: Column, suite_pct: float = 0.4) -> list[Column]:
    """Address columns describing one consistent place.

    City, county, state, zip and offset come from one entry of the place
    list, so they always agree; the last two zip digits are drawn.
    """
    place = (below(len(vocab.PLACES), seed, tag + ":place", row) + 1).cast("int")

    def field(i):
        return F.element_at(F.lit([p[i] for p in vocab.PLACES]), place)

    zip5 = F.concat(field(3), F.lpad(between(0, 99, seed, tag + ":zip", row).cast("string"), 2, "0"))
    if suite_pct > 0:
        suite = nullify(F.concat(F.lit("Suite "),
                                 between(1, 999, seed, tag + ":suite", row).cast("string")),
                        suite_pct, seed, tag + ":suite", row)
    else:
        suite = F.lit(None).cast("string")
    return [
        between(1, 999, seed, tag + ":num", row).cast("string").alias(f"{prefix}street_number"),
        F.concat_ws(" ", pick(vocab.STREET_NAMES, seed, tag + ":st1", row),
                    pick(vocab.STREET_NAMES, seed, tag + ":st2", row))
        .alias(f"{prefix}street_name"),
        pick(vocab.STREET_TYPES, seed, tag + ":type", row).alias(f"{prefix}street_type"),
        suite.alias(f"{prefix}suite_number"),
        field(0).alias(f"{prefix}city"),
        field(1).alias(f"{prefix}county"),
        field(2).alias(f"{prefix}state"),
        zip5.alias(f"{prefix}zip"),
        F.lit("United States").alias(f"{prefix}country"),
        field(4).cast("decimal(5,2)").alias(f"{prefix}gmt_offset"),
    ]


def text_id(prefix: str, n: Column) -> Column:
    return business_id(prefix, n)
