"""Jobs that go from one named catalog table to the next: bronze to silver, silver to published reports.

Only landing reads raw files.  Everything after it reads tables by name, so each step sees exactly what the step
before has published, and any of them can be rerun alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.cleaning import revenue
from vitrine.plans import inventory_reports, quality_reports, sales_reports, silver, social_reports, storage_jobs
from vitrine.sources import lake, raw

MONTHLY_PRODUCTS = "monthly_products"
QUALITY_OUTCOMES = "silver_quality_outcomes"


def refresh_silver(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Land the raw files as bronze tables and build the three silver tables from those by name."""
    storage_jobs.ingest_bronze(spark, raw_dir)
    states, products = (raw.read_raw(spark, raw_dir, t) for t in (raw.STATES, raw.PRODUCTS))

    def build(which: str) -> DataFrame:
        return silver.run_catalog_job(spark, which, storage_jobs.BRONZE_NAMES[silver.RAW_TABLE_OF[which]], states, products)

    # The tables do not depend on each other, so their jobs are submitted together.
    with ThreadPoolExecutor(max_workers=3) as pool:
        return dict(zip(silver.SILVER_NAMES, pool.map(build, silver.SILVER_NAMES)))


def check_silver(spark: SparkSession, products: DataFrame, states: DataFrame) -> DataFrame:
    """Evaluate the ruleset of every silver table and publish all outcomes as one table."""
    sales, inventory, social = (spark.table(silver.SILVER_NAMES[w]) for w in ("sales", "inventory", "social"))
    outcomes = {silver.SALES_SILVER: quality_reports.sales_quality_ruleset(sales, products, states),
                silver.INVENTORY_SILVER: quality_reports.inventory_quality_ruleset(inventory, products),
                silver.SOCIAL_SILVER: quality_reports.social_quality_ruleset(social)}
    rows = reduce(DataFrame.unionByName, [o.select(F.lit(name).alias("table_name"), "*") for name, o in outcomes.items()])
    return lake.publish(rows, QUALITY_OUTCOMES, lake.default_table_path(spark, "gold", QUALITY_OUTCOMES))


def monthly_products(sales: DataFrame, inventory: DataFrame, social: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product and month with a sale, post or reading: units, revenue, posts, mean rating, closing stock.

    Each source is aggregated to product and month on its own; only those small results are put together.
    """
    known = products.select(F.col("ID_produto").alias("id_produto"), F.col("Produto").alias("__name"))
    month = ["id_produto", F.year("data").alias("ano"), F.month("data").alias("mes")]

    def of_catalogue(rows: DataFrame) -> DataFrame:
        return rows.where("data IS NOT NULL").join(known.select("id_produto"), "id_produto", "left_semi")

    sold = (of_catalogue(sales_reports.sales(sales, "id_produto", "data", "preco_unitario", "quantidade"))
            .groupBy(*month).agg(F.sum("quantidade").alias("units"), F.sum(revenue()).alias("revenue")))
    posts = social_reports.posts(social).where("data IS NOT NULL").select("data", "produto", "avaliacao")
    posted = (posts.join(known, posts["produto"] == known["__name"]).groupBy(*month)
              .agg(F.count("*").alias("posts"), F.avg("avaliacao").alias("mean_post_rating")))
    last = F.max(F.struct("data", *inventory_reports.READING_ORDER))
    stock = of_catalogue(inventory).groupBy(*month).agg(last[inventory_reports.STOCK].alias("closing_stock"))
    parts = sold.unionByName(posted, allowMissingColumns=True).unionByName(stock, allowMissingColumns=True)
    none = F.lit(0).cast("bigint")
    return parts.groupBy("id_produto", "ano", "mes").agg(  # every value comes from one part at most
        F.coalesce(F.max("units"), none).alias("units"), F.max("revenue").alias("revenue"),
        F.coalesce(F.max("posts"), none).alias("posts"), F.max("mean_post_rating").alias("mean_post_rating"),
        F.max("closing_stock").alias("closing_stock"))


def retail_lake_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land, clean, check and summarise in one run; returns the published monthly product table."""
    refresh_silver(spark, raw_dir)
    products = raw.read_raw(spark, raw_dir, raw.PRODUCTS)
    check_silver(spark, products, raw.read_raw(spark, raw_dir, raw.STATES))
    monthly = monthly_products(*(spark.table(silver.SILVER_NAMES[w]) for w in ("sales", "inventory", "social")), products)
    return lake.publish(monthly, MONTHLY_PRODUCTS, lake.default_table_path(spark, "gold", MONTHLY_PRODUCTS))


# Key column of each published report.
REPORT_KEYS = {"rating_by_platform": "plataforma", "revenue_by_state": "uf_cliente",
               "category_revenue_share": "categoria_produto", "social_rating_by_product": "produto",
               "latest_stock_per_product": "id_produto"}
_NUMERIC = ("int", "bigint", "double")


def publish_reports(spark: SparkSession, products: DataFrame) -> dict[str, DataFrame]:
    """Rebuild the standing reports from the silver tables by name and publish each under its own name."""
    sales, inventory, social = (spark.table(silver.SILVER_NAMES[w]) for w in ("sales", "inventory", "social"))
    reports = {"rating_by_platform": social_reports.rating_by_platform(social),
               "revenue_by_state": sales_reports.revenue_by_state(sales),
               "category_revenue_share": sales_reports.category_revenue_share(sales),
               "social_rating_by_product": social_reports.social_rating_by_product(social),
               "latest_stock_per_product": inventory_reports.latest_stock_per_product(inventory, products)}

    def publish(name: str) -> DataFrame:
        return lake.publish(reports[name], name, lake.default_table_path(spark, "gold", name))

    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        return dict(zip(reports, pool.map(publish, reports)))


def long_form(report: DataFrame, name: str, key: str) -> DataFrame:
    """One row per report row and numeric column outside the key: report, item, measure, value."""
    measures = [f.name for f in report.schema if f.name != key and f.dataType.simpleString() in _NUMERIC]
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("item"), F.inline(values))


def published_reports_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh the silver tables, publish the standing reports from them, and read all reports back as one table."""
    refresh_silver(spark, raw_dir)
    published = publish_reports(spark, raw.read_raw(spark, raw_dir, raw.PRODUCTS))
    return reduce(DataFrame.unionByName, [long_form(r, name, REPORT_KEYS[name]) for name, r in published.items()])
