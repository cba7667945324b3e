"""Quality metrics that are kept up to date from new data alone.

Every batch leaves one small row of state per column: exact counts, and sketches of its distinct values and of its
distribution.  Sketches merge, so the metrics of all data so far come from the stored rows, never from older data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import lake

DISTINCT_BITS = 14   # 2^14 registers: a standard error of 0.8 % of the distinct values
QUANTILE_K = 1600    # a rank error of about 0.2 %
_NUMERIC = ("int", "bigint", "double")


def summarise(df: DataFrame, batch: str) -> DataFrame:
    """State of one batch, one row per column, from a single pass over its rows."""
    fields = df.schema.fields
    measures = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        measures += [F.count(c).alias(f"n{i}"), F.hll_sketch_agg(c.cast("string"), DISTINCT_BITS).alias(f"d{i}")]
        if f.dataType.simpleString() in _NUMERIC:
            measures.append(F.kll_sketch_agg_double(c.cast("double"), QUANTILE_K).alias(f"q{i}"))
    one = df.agg(F.count("*").alias("rows"), *measures)
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"n{i}").alias("non_null_count"),
                        F.col(f"d{i}").alias("distinct_sketch"),
                        (F.col(f"q{i}") if f"q{i}" in one.columns else F.lit(None).cast("binary")).alias("value_sketch"))
               for i, f in enumerate(fields)]
    return one.select(F.lit(batch).alias("batch"), F.inline(F.array(*columns)))


def add_batch(spark: SparkSession, df: DataFrame, batch: str, table: str, path: str) -> bool:
    """Add the state of ``df`` to catalog table ``table``, unless a batch of this name is there already.

    Returns whether it was added.  The state of a batch is one file, so a stopped run leaves all of it or nothing.
    """
    if lake.table_exists(spark, table) and not spark.table(table).where(F.col("batch") == batch).isEmpty():
        return False
    lake.publish(summarise(df, batch).coalesce(1), table, path, mode="append")
    return True


def metrics(state: DataFrame) -> DataFrame:
    """Metrics of all batches together: row_count, non_null_count, distinct_values (estimated), median (estimated)."""
    merged = state.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("non_null_count").alias("non_null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.kll_merge_agg_double("value_sketch").alias("values"))
    measured = F.col("values").isNotNull() & (F.coalesce(F.kll_sketch_get_n_double("values"), F.lit(0)) > 0)
    return merged.select("column_name", "row_count", "non_null_count", "distinct_values",
                         F.when(measured, F.kll_sketch_get_quantile_double("values", F.lit(0.5))).alias("median"))
