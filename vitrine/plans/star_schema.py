"""The sales table as a star: a fact table with keys into customer, product and date dimensions.

A dimension row keeps its key for good: a rerun looks up the keys already given and numbers only new members.  Key 0
is the row 'unknown', whose attributes are NULL; facts without a value, or with one that the dimension lacks, use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import sales_reports
from vitrine.plans.models import dense_index
from vitrine.sources import lake

UNKNOWN = 0
KEY = "chave"


def _publish(df: DataFrame, name: str) -> DataFrame:
    return lake.publish(df, name, lake.default_table_path(df.sparkSession, "gold", name))


def publish_dimension(members: DataFrame, natural: str, name: str) -> DataFrame:
    """Publish the rows of ``members`` (one per value of ``natural``) with their keys, and the row 'unknown'."""
    spark = members.sparkSession
    members = lake.checkpoint_table(members.where(F.col(natural).isNotNull()), name)
    if lake.table_exists(spark, name):
        given = spark.table(name).where(F.col(KEY) != UNKNOWN).select(natural, KEY)
    else:
        given = members.select(natural, F.lit(0).cast("bigint").alias(KEY)).where("false")
    first = (given.agg(F.max(KEY)).first()[0] or UNKNOWN) + 1
    fresh = dense_index(members.join(given, natural, "left_anti"), natural, "n")
    keys = given.unionByName(fresh.select(natural, (F.col("n") + F.lit(first).cast("bigint")).alias(KEY)))
    unknown = spark.range(1).select(F.lit(UNKNOWN).cast("bigint").alias(KEY))
    rows = members.join(keys, natural).select(KEY, *members.columns)
    return _publish(rows.unionByName(unknown, allowMissingColumns=True), name)


def _check_keys(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Fail if a fact has no row in a dimension."""
    lost = facts.join(dimension.select(F.col(KEY).alias(key)), key, "left_anti")
    if not lost.isEmpty():
        raise RuntimeError(f"facts with {key} values that have no dimension row")


def sales_star_schema(spark: SparkSession, products: DataFrame, sales_table: str = "sales_silver") -> DataFrame:
    """Publish dim_cliente, dim_produto, dim_data and fato_vendas from the published sales table.

    Returns the facts joined back to their dimensions: one row per sale, with the dimensions' attributes.
    """
    silver = spark.table(sales_table)
    sales = sales_reports.sales_in_small_parts(silver, silver.count(), "data", "id_produto", "id_cliente", "quantidade", "preco_unitario")
    days = silver.select("data").distinct().select("data", F.year("data").alias("ano"), F.month("data").alias("mes"),
                                                   F.dayofmonth("data").alias("dia"))
    catalogue = products.select(F.col("ID_produto").alias("id_produto"), F.col("Produto").alias("produto"),
                                F.col("Categoria_produto").alias("categoria_produto"))
    dimensions = {"id_cliente": publish_dimension(sales_reports.customer_master(silver).drop("conflicting"), "id_cliente", "dim_cliente"),
                  "id_produto": publish_dimension(catalogue, "id_produto", "dim_produto"),
                  "data": publish_dimension(days, "data", "dim_data")}
    facts = sales
    for natural, dimension in dimensions.items():
        keys = dimension.select(natural, F.col(KEY).alias(f"{KEY}_{natural}")).where(F.col(natural).isNotNull())
        facts = facts.join(keys, natural, "left").withColumn(
            f"{KEY}_{natural}", F.coalesce(f"{KEY}_{natural}", F.lit(UNKNOWN).cast("bigint")))
    facts = _publish(facts.select("id_venda", *[f"{KEY}_{n}" for n in dimensions], "quantidade", "preco_unitario"), "fato_vendas")
    joined = facts
    for natural, dimension in dimensions.items():
        _check_keys(facts, dimension, f"{KEY}_{natural}")
        wanted = {"id_cliente": ["uf_cliente"], "id_produto": ["categoria_produto"]}.get(natural, [])
        joined = joined.join(dimension.select(F.col(KEY).alias(f"{KEY}_{natural}"), natural, *wanted), f"{KEY}_{natural}")
    return joined.select("id_venda", "data", "id_produto", "categoria_produto", "id_cliente", "uf_cliente", "quantidade", "preco_unitario")
