"""Whether a column's values are spread differently from one month to the next."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIMIT = 1.63  # of the two-sample Kolmogorov-Smirnov test: one alarm in a hundred without any drift


def monthly_drift(df: DataFrame, date: str, columns: Sequence[str], limit: float = LIMIT) -> DataFrame:
    """Per column and month with values in it and in the month before: both counts, the distance, and ``drifted``.

    The distance is the greatest difference between the two months' shares of values at or below any value.  Rows
    without a date or value are ignored.  Rows are first reduced to counts of distinct values; each count then stands
    for its own month and, as the month before, for the next.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = (df.where(F.col(date).isNotNull()).select(F.trunc(date, "month").alias("mes"), F.inline(values))
              .where("value IS NOT NULL").groupBy("column_name", "mes", "value").agg(F.count("*").alias("n")))
    none = F.lit(0).cast("bigint")
    both = (counts.select("column_name", "mes", "value", "n", none.alias("before"))
            .unionByName(counts.select("column_name", F.add_months("mes", 1).alias("mes"), "value", none.alias("n"),
                                       F.col("n").alias("before")))
            .groupBy("column_name", "mes", "value").agg(F.sum("n").alias("n"), F.sum("before").alias("before")))
    month = Window.partitionBy("column_name", "mes")
    below = month.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = both.select("column_name", "mes", F.sum("n").over(below).alias("below"), F.sum("before").over(below).alias("below_before"),
                         F.sum("n").over(month).alias("n"), F.sum("before").over(month).alias("previous_n"))
    distance = F.abs(F.col("below") / F.col("n") - F.col("below_before") / F.col("previous_n"))
    found = shares.where("n > 0 AND previous_n > 0").groupBy("column_name", "mes", "n", "previous_n").agg(
        F.max(distance).alias("distance"))
    chance = F.sqrt((F.col("n") + F.col("previous_n")) / (F.col("n").cast("double") * F.col("previous_n")))
    return found.withColumn("drifted", F.col("distance") > limit * chance)
