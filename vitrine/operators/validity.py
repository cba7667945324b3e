"""Values that hold for a period: looking up the one that was valid on a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_valid_on(df: DataFrame, key: str, day: Column | str, periods: DataFrame, period_key: str, first: str,
                    last: str, period_id: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the period of ``key`` that holds on ``day`` (both end days included).

    A NULL ``last`` leaves the period open.  Of several periods the one with the latest ``first`` day counts, then the
    greatest ``period_id``.  No period, key or day gives NULL.  A key's periods are gathered into one row first, so the
    join is an equality join on the key, and overlapping periods never multiply rows.
    """
    day = F.col(day) if isinstance(day, str) else day
    of_key = periods.where(F.col(period_key).isNotNull()).groupBy(F.col(period_key).alias("__key")).agg(
        F.collect_list(F.struct(F.col(first).alias("first"), F.col(period_id).alias("id"), F.col(last).alias("last"),
                                F.col(value).alias("value"))).alias("__periods"))
    holds = F.filter("__periods", lambda p: (p["first"] <= day) & (p["last"].isNull() | (day <= p["last"])))
    return (df.join(of_key, F.col(key) == F.col("__key"), "left")
            .withColumn(out, F.array_max(holds)["value"]).drop("__key", "__periods"))
