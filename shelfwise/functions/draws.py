"""Keyed pseudo-random draws.

Every generated value is a pure function of (seed, stream tag, row id), built
from Spark's ``xxhash64``.  No draw depends on the task a row lands in, so a
table is the same whatever the number of tasks, and any subset of tables can
be regenerated alone with identical rows.

Row ids may be given as columns or as column names.  With names, each draw
is written as one SQL expression, which keeps building wide generator plans
cheap; both forms compute the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1
_SCALE53 = float(1 << 53)

Id = Column | str


def _names(ids) -> bool:
    return all(isinstance(i, str) for i in ids)


def _quote(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(int(value))


def _hash_sql(seed: int, tag: str, ids) -> str:
    return f"xxhash64({int(seed)}, {_quote(tag)}, {', '.join(f'`{i}`' for i in ids)})"


def _below_sql(n: int, seed: int, tag: str, ids) -> str:
    return f"pmod({_hash_sql(seed, tag, ids)}, CAST({int(n)} AS BIGINT))"


def _uniform_sql(seed: int, tag: str, ids) -> str:
    return f"(CAST({_hash_sql(seed, tag, ids)} & {_MASK53} AS DOUBLE) / {_SCALE53!r}D)"


def _cols(ids) -> list[Column]:
    return [F.col(i) if isinstance(i, str) else i for i in ids]


def hash_of(seed: int, tag: str, *ids: Id) -> Column:
    """A 64-bit keyed hash of the row id(s) for one named stream."""
    if _names(ids):
        return F.expr(_hash_sql(seed, tag, ids))
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *_cols(ids))


def uniform(seed: int, tag: str, *ids: Id) -> Column:
    """A double uniform in [0, 1)."""
    if _names(ids):
        return F.expr(_uniform_sql(seed, tag, ids))
    return hash_of(seed, tag, *ids).bitwiseAND(F.lit(_MASK53)).cast("double") / _SCALE53


def below(n: int | Column, seed: int, tag: str, *ids: Id) -> Column:
    """A long uniform in [0, n)."""
    if isinstance(n, int) and _names(ids):
        return F.expr(_below_sql(n, seed, tag, ids))
    bound = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(hash_of(seed, tag, *ids), bound.cast("long"))


def between(lo: int, hi: int, seed: int, tag: str, *ids: Id) -> Column:
    """An int uniform in [lo, hi]."""
    if _names(ids):
        return F.expr(f"CAST({int(lo)} + {_below_sql(hi - lo + 1, seed, tag, ids)} AS INT)")
    return (F.lit(lo) + below(hi - lo + 1, seed, tag, *ids)).cast("int")


def pick(values: list, seed: int, tag: str, *ids: Id) -> Column:
    """One element of a fixed list, uniformly."""
    if _names(ids):
        array = ", ".join(_quote(v) for v in values)
        return F.expr(f"element_at(array({array}), "
                      f"CAST({_below_sql(len(values), seed, tag, ids)} + 1 AS INT))")
    return F.element_at(F.lit(list(values)), (below(len(values), seed, tag, *ids) + 1).cast("int"))


def chance(pct: float, seed: int, tag: str, *ids: Id) -> Column:
    """True with probability ``pct`` (0..1)."""
    if _names(ids):
        return F.expr(f"{_uniform_sql(seed, tag, ids)} < {float(pct)!r}D")
    return uniform(seed, tag, *ids) < F.lit(float(pct))


def nullify(value: Column, pct: float, seed: int, tag: str, *ids: Id) -> Column:
    """``value``, or NULL with probability ``pct``."""
    return F.when(chance(pct, seed, "null:" + tag, *ids), F.lit(None)).otherwise(value)


def business_id(prefix: str, n: Column) -> Column:
    """A 16-character business id: a letter prefix and a zero-padded number."""
    return F.concat(F.lit(prefix), F.lpad(n.cast("string"), 16 - len(prefix), "0"))
