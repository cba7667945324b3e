"""Reusable grouping, ordering and de-duplication operators.

All of them are built from hash aggregation with map-side partial
aggregation, so a hot key (one product or one customer on a large share of
the rows) is collapsed inside each map task before the shuffle rather than
landing whole in one reducer.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables whose repeated keys are exact re-deliveries.

    Runs as an aggregate, so copies are merged map-side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def in_small_parts(df: DataFrame, rows: int, per_part: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, split by ``keys`` into parts of about ``per_part`` rows.

    For steps that hold many rows per input row in memory: the number of parts grows with the table, so a task's
    memory does not.  There are at least as many parts as the cluster runs tasks at once.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, math.ceil(rows / per_part)), *keys)


def average_by(df: DataFrame, keys: Sequence[str] | str, value: str, alias: str,
               scale: int | None = None) -> DataFrame:
    """Mean of ``value`` per group; NULL values are ignored and a NULL key is a group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    mean = F.avg(value)
    if scale is not None:
        mean = F.round(mean, scale)
    return df.groupBy(*keys).agg(mean.alias(alias))


def order_by(df: DataFrame, column: str, *ties: str, descending: bool = False) -> DataFrame:
    """Global sort on an output column, NULLs last, then ascending tie-breakers."""
    first = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    return df.orderBy(first, *[F.asc_nulls_last(t) for t in ties])


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row that sorts last under ``order``.

    ``order`` compares field by field with NULL below any value (a struct
    comparison), and ``values`` take part in the comparison too, so the choice
    is deterministic.  This is an aggregate (``max`` of a struct), not a window:
    a skewed key costs one running maximum per map task, not one sorted group.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v).alias(f"v_{v}") for v in values])
    out = df.groupBy(*keys).agg(F.max(packed).alias("__last"))
    return out.select(*keys, *[F.col(f"__last.v_{v}").alias(v) for v in values])


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in a ``rank`` column.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a merge of
    at most k rows per partition, so no task ever sorts the whole input; the
    ranking window then runs over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
