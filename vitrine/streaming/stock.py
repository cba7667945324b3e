"""Expected stock per product from stock readings and sales that arrive as streams.

A product's state is its latest reading and the sales made after it.  A later reading replaces the old one and lets go
of the sales before it, so the state never holds more than the sales since the last count.  Sales are kept by their id:
one that arrives again changes nothing, and one that arrives late counts if it was made after the reading.
"""

from __future__ import annotations

import json
import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.sources import lake
from vitrine.streaming import jobs as streams

_EXPECTED = "id_produto bigint, reading_time string, reading_stock int, sold_since bigint"


def events(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Cleaned sales and readings as one stream; times are text, which sorts as they do."""
    def of(df: DataFrame, reading: bool, key: str, units: str) -> DataFrame:
        known = df.where(F.col("id_produto").isNotNull() & F.col("horario").isNotNull() & F.col(units).isNotNull())
        return known.select("id_produto", F.lit(reading).alias("reading"), F.col("horario").cast("string").alias("at"),
                            F.col(key).alias("id"), F.col(units).cast("bigint").alias("units"))

    return of(sales, False, "id_venda", "quantidade").unionByName(of(inventory, True, "id_estoque", "quantidade_em_estoque"))


def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take the arrived events of one product into its state and give its expected stock, once it has a reading."""
    last, sold = json.loads(state.get[0]) if state.exists else (None, {})
    for batch in batches:
        for reading, at, number, units in zip(batch["reading"], batch["at"], batch["id"].tolist(), batch["units"].tolist()):
            if reading:
                last = max(last or [at, number, units], [at, number, units])
            elif last is None or at > last[0]:
                sold[str(number)] = [at, units]
        if last:
            sold = {k: v for k, v in sold.items() if v[0] > last[0]}
    state.update((json.dumps([last, sold]),))
    if last:
        yield pd.DataFrame({"id_produto": [key[0]], "reading_time": [last[0]], "reading_stock": [last[2]],
                            "sold_since": [sum(units for _, units in sold.values())]})


def run_live_stock(sales: DataFrame, inventory: DataFrame, table: str, home: str, stop_after: int | None = None) -> DataFrame:
    """Run both streams until the available input is consumed; ``table`` holds one row per product with a reading.

    Every micro-batch replaces the rows of the products it touched, by publishing a new version of this small table.
    A batch that is repeated after a stop gives the same rows again.
    """
    spark, path = sales.sparkSession, f"{home}/table"
    expected = events(sales, inventory).groupBy("id_produto").applyInPandasWithState(
        follow, _EXPECTED, "held string", "update", GroupStateTimeout.NoTimeout)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = lake.checkpoint_table(batch, "live_stock").select(
            "id_produto", F.col("reading_time").cast("timestamp_ntz").alias("reading_time"), "reading_stock", "sold_since",
            (F.col("reading_stock") - F.col("sold_since")).alias("expected_stock"))
        versions = sorted(streams._list_versions(batch.sparkSession, path))
        if versions:
            before = batch.sparkSession.read.schema(fresh.schema).parquet(versions[-1])
            fresh = before.join(fresh.select("id_produto"), "id_produto", "left_anti").unionByName(fresh)
        lake.publish(fresh, table, path)

    writer = expected.writeStream.outputMode("update").option("checkpointLocation", f"{home}/_checkpoint").foreachBatch(merge)
    streams._run(writer, stop_after)
    versions = sorted(streams._list_versions(spark, path))
    if not versions:
        return spark.createDataFrame([], "id_produto bigint, reading_time timestamp_ntz, reading_stock int, sold_since bigint, "
                                         "expected_stock bigint")
    return lake.register(spark, table, versions[-1], spark.read.parquet(versions[-1]).schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
