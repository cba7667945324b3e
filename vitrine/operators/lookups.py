"""Lookup-based recoding and filling (exact-match dimension lookups).

A lookup is a DataFrame of (key, value).  No join strategy is forced: Spark
broadcasts a lookup whose size in bytes is known to be small and shuffles a
larger one, so a lookup that grows never exhausts executor memory.  Keys are
made unique first (smallest value wins) so a lookup can never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def unique_lookup(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Reduce a lookup to one value per non-NULL key (the smallest, deterministically)."""
    return (lookup.where(F.col(key).isNotNull())
                  .groupBy(key).agg(F.min(value).alias(value)))


def attach(df: DataFrame, on: Column | str, lookup: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add column ``out``: the lookup value whose key equals ``on`` exactly, NULL on a miss.

    Row count and order of ``df`` are kept (left join on unique keys).  The
    joined key column ``__lk_<out>`` is left for the caller's final projection.
    """
    tag = f"__lk_{out}"
    lk = unique_lookup(lookup, key, value).select(F.col(key).alias(tag), F.col(value).alias(out))
    left_key = F.col(on) if isinstance(on, str) else on
    return df.join(lk, left_key == F.col(tag), "left")


def _lookup_join(df: DataFrame, on: Column | str, lookup: DataFrame, key: str, value: str,
                 out: str) -> DataFrame:
    return attach(df, on, lookup, key, value, out)


def recode(df: DataFrame, column: str, lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Replace ``column`` by the lookup value whose key equals it exactly; a miss gives NULL.

    Column order is kept.  The recoding overwrites its input, so an unknown
    value is lost (and an already recoded value does not match a key).
    """
    tmp = f"__recoded_{column}"
    joined = _lookup_join(df, column, lookup, key, value, tmp)
    return joined.select(*[F.col(tmp).alias(c) if c == column else F.col(c) for c in df.columns])


def fill_missing(df: DataFrame, column: str, by: str, lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Fill a NULL ``column`` with the lookup value for ``by``; any non-NULL value is kept.

    An empty or wrong value is not NULL and so is never replaced.
    """
    tmp = f"__fill_{column}"
    joined = _lookup_join(df, by, lookup, key, value, tmp)
    return joined.select(*[F.coalesce(F.col(c), F.col(tmp)).alias(c) if c == column else F.col(c)
                           for c in df.columns])
