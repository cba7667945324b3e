"""Jobs that follow the sales table over time: row changes between versions, metrics kept up to date per batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import running_metrics
from vitrine.operators.aggregates import one_per_key
from vitrine.operators.changes import apply_changes, differing_hashes, row_changes
from vitrine.plans import sales_reports, silver
from vitrine.sources import lake, raw

VERSIONED_SALES = "sales_silver_versioned"


def repaired_sales(bronze: DataFrame, states: DataFrame, products: DataFrame) -> DataFrame:
    """Sales silver with one row per sale id, in which misspelt states have their code as well.

    The spellings that the exact recoding cannot map are added to its lookup, so cleaning stays one pass.
    """
    repairs = sales_reports.unmapped_state_values(bronze, states).where("raw_value IS NOT NULL AND suggested_uf IS NOT NULL")
    known = states.select("Nome_estado", "UF").unionByName(
        repairs.select(F.col("raw_value").alias("Nome_estado"), F.col("suggested_uf").alias("UF")))
    return silver.clean_sales(one_per_key(bronze, "ID_venda"), known, products)


def publish_with_changes(spark: SparkSession, new: DataFrame, table: str, path: str) -> DataFrame:
    """Publish ``new`` as the next version of ``table``; its row changes are published as ``<table>_changes``.

    Copies of the table elsewhere can follow by applying the changes.  They are applied to the old version here, and
    the job fails if that does not give the new one.
    """
    old = spark.read.schema(spark.table(table).schema).parquet(lake.table_location(spark, table))
    published = lake.publish(new, table, path)
    changes = lake.publish(row_changes(old, published), f"{table}_changes", f"{path}_changes")
    if not differing_hashes(apply_changes(old, changes), published).isEmpty():
        raise RuntimeError(f"the changes of {table} do not lead from its old version to the new one")
    return changes


def silver_version_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish sales silver, then its repaired version, and list the changed rows between the two."""
    bronze, states, products = (raw.read_raw(spark, raw_dir, t) for t in (raw.SALES_RAW, raw.STATES, raw.PRODUCTS))
    path = lake.default_table_path(spark, "silver", VERSIONED_SALES)
    lake.publish(silver.clean_sales(bronze, states, products), VERSIONED_SALES, path)
    changes = publish_with_changes(spark, repaired_sales(bronze, states, products), VERSIONED_SALES, path)
    return changes.select("id_venda", "change", "copies", "uf_cliente")


def incremental_quality_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quality metrics of sales silver, built up year by year; the last year is delivered twice and counts once."""
    bronze, states, products = (raw.read_raw(spark, raw_dir, t) for t in (raw.SALES_RAW, raw.STATES, raw.PRODUCTS))
    years = sorted((r[0] for r in bronze.select("Ano").distinct().collect()), key=lambda y: (y is None, y))
    state = f"sales_metrics_{uuid.uuid4().hex[:8]}"  # every run starts without state
    path = lake.default_table_path(spark, "silver", state)
    for year in years + years[-1:]:
        batch = bronze.where(F.col("Ano").eqNullSafe(F.lit(year)))
        running_metrics.add_batch(spark, silver.clean_sales(batch, states, products), f"year {year}", state, path)
    if not years:
        running_metrics.add_batch(spark, silver.clean_sales(bronze, states, products), "no rows", state, path)
    return running_metrics.metrics(spark.table(state))
