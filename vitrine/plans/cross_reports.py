"""Reports that combine sales, social posts and stock readings with the product catalogue.

Each side is aggregated to its report grain first (product, product-day or
product-month) and only those small results are joined, so the large tables
are never joined to each other row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import kernels
from vitrine.functions.cleaning import revenue
from vitrine.operators.aggregates import one_per_key, top_k
from vitrine.plans import inventory_reports
from vitrine.sources import lake


def _catalogue(products: DataFrame) -> DataFrame:
    return products.select(F.col("ID_produto").alias("id_produto"), F.col("Produto").alias("produto"),
                           F.col("Categoria_produto").alias("categoria_produto"))


def product_overview(sales: DataFrame, social: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """One row per catalogue product: units, revenue, sales and social ratings, posts, latest stock."""
    s = one_per_key(sales.select("id_venda", "id_produto", "preco_unitario", "quantidade", "avaliacao"), "id_venda")
    sg = s.where(F.col("id_produto").isNotNull()).groupBy("id_produto").agg(
        F.sum("quantidade").alias("__units"),
        F.sum(revenue()).alias("revenue"),
        F.avg("avaliacao").alias("sales_rating"))
    p = one_per_key(social.select("id_social", "produto", "avaliacao"), "id_social")
    pg = p.where(F.col("produto").isNotNull()).groupBy("produto").agg(
        F.count("*").alias("__posts"), F.avg("avaliacao").alias("social_rating"))
    stock = inventory_reports.latest_stock_per_product(inventory, products) \
        .select("id_produto", F.col("quantidade_em_estoque").alias("latest_stock"))
    cat = _catalogue(products)
    j = cat.join(sg, "id_produto", "left").join(pg, "produto", "left").join(stock, "id_produto", "left")
    return j.select(
        "id_produto", "produto", "categoria_produto",
        F.coalesce("__units", F.lit(0).cast("bigint")).alias("units"),
        "revenue", "sales_rating",
        F.coalesce("__posts", F.lit(0).cast("bigint")).alias("posts"),
        "social_rating",
        (F.col("sales_rating") - F.col("social_rating")).alias("rating_gap"),
        "latest_stock")


def sold_units_reconciliation(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units sold per product and day: sales records against inventory readings."""
    s = one_per_key(sales.select("id_venda", "id_produto", "data", "quantidade"), "id_venda") \
        .where(F.col("id_produto").isNotNull() & F.col("data").isNotNull())
    sg = s.groupBy("id_produto", "data").agg(F.coalesce(F.sum("quantidade"), F.lit(0).cast("bigint")).alias("sales_units"))
    r = inventory_reports.readings(inventory)
    ig = r.groupBy("id_produto", "data").agg(
        F.coalesce(F.sum("quantidade_vendida"), F.lit(0).cast("bigint")).alias("inventory_units"))
    j = sg.join(ig, ["id_produto", "data"], "full_outer")
    su = F.coalesce("sales_units", F.lit(0).cast("bigint"))
    iu = F.coalesce("inventory_units", F.lit(0).cast("bigint"))
    return j.select("id_produto", "data", su.alias("sales_units"), iu.alias("inventory_units"),
                    (su - iu).alias("difference"))


def category_consistency(sales: DataFrame, inventory: DataFrame, social: DataFrame, products: DataFrame) -> DataFrame:
    """Rows whose category contradicts the catalogue, counted per source, product and category."""
    by_id = (products.where(F.col("ID_produto").isNotNull())
                              .groupBy(F.col("ID_produto").alias("__id"))
                              .agg(F.min("Categoria_produto").alias("__cat")))
    by_name = (products.where(F.col("Produto").isNotNull())
                                .groupBy(F.col("Produto").alias("__name"))
                                .agg(F.min("ID_produto").alias("__id"), F.min("Categoria_produto").alias("__cat")))

    def contradicting(df: DataFrame, source: str, id_col: F.Column, cat: DataFrame, cond) -> DataFrame:
        j = df.join(cat, cond, "inner")
        bad = j.where(F.col("categoria_produto").isNotNull() & (F.col("categoria_produto") != F.col("__cat")))
        return bad.select(F.lit(source).alias("source"), id_col.alias("id_produto"),
                          F.col("categoria_produto").alias("observed_category"))

    s = contradicting(sales.select("id_produto", "categoria_produto"), "sales", F.col("id_produto"),
                      by_id, F.col("id_produto") == F.col("__id"))
    i = contradicting(inventory.select("id_produto", "categoria_produto"), "inventory", F.col("id_produto"),
                      by_id, F.col("id_produto") == F.col("__id"))
    o = contradicting(social.select("produto", "categoria_produto"), "social", F.col("__id"),
                      by_name, F.col("produto") == F.col("__name"))
    return s.unionByName(i).unionByName(o).groupBy("source", "id_produto", "observed_category") \
            .agg(F.count("*").alias("rows"))


def _month_index(date_col: str = "data") -> F.Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def buzz_sales_correlation(sales: DataFrame, social: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product, the Pearson correlation of monthly posts and monthly units sold.

    Months without data count as zero.  The correlation is computed from
    per-product sums over the months that have data plus the number of months
    in the range, so no product x month grid is materialised.
    """
    s = one_per_key(sales.select("id_venda", "id_produto", "data", "quantidade"), "id_venda") \
        .where(F.col("data").isNotNull())
    sm = s.groupBy("id_produto", _month_index().alias("m")).agg(
        F.coalesce(F.sum("quantidade"), F.lit(0).cast("bigint")).cast("double").alias("units"))
    p = one_per_key(social.select("id_social", "produto", "data"), "id_social").where(F.col("data").isNotNull())
    pm = p.groupBy("produto", _month_index().alias("m")).agg(F.count("*").cast("double").alias("posts"))
    names = (products.where(F.col("Produto").isNotNull()).groupBy("Produto")
                              .agg(F.min("ID_produto").alias("__id")))
    pm = pm.join(names, pm["produto"] == names["Produto"], "left").select(
        F.col("__id").alias("id_produto"), "m", F.lit(0.0).alias("units"), "posts")
    cat = products.select(F.col("ID_produto").alias("id_produto"), F.lit(None).cast("int").alias("m"),
                          F.lit(0.0).alias("units"), F.lit(0.0).alias("posts"))
    rows = sm.select("id_produto", "m", "units", F.lit(0.0).alias("posts")).unionByName(pm).unionByName(cat)
    grid = rows.groupBy("id_produto", "m").agg(F.sum("units").alias("y"), F.sum("posts").alias("x"))
    months = grid.agg((F.max("m") - F.min("m") + 1).alias("months"))
    on_month = F.col("m").isNotNull()
    per = grid.groupBy("id_produto").agg(
        F.sum(F.when(on_month, F.col("x"))).alias("sx"), F.sum(F.when(on_month, F.col("y"))).alias("sy"),
        F.sum(F.when(on_month, F.col("x") * F.col("x"))).alias("sxx"),
        F.sum(F.when(on_month, F.col("y") * F.col("y"))).alias("syy"),
        F.sum(F.when(on_month, F.col("x") * F.col("y"))).alias("sxy"))
    per = per.withColumn("months", months.scalar())
    n = F.col("months").cast("double")
    sx, sy = F.coalesce("sx", F.lit(0.0)), F.coalesce("sy", F.lit(0.0))
    vx = n * F.coalesce("sxx", F.lit(0.0)) - sx * sx
    vy = n * F.coalesce("syy", F.lit(0.0)) - sy * sy
    cov = n * F.coalesce("sxy", F.lit(0.0)) - sx * sy
    corr = F.when((vx > 1e-9 * n * n) & (vy > 1e-9 * n * n), cov / F.sqrt(vx * vy))
    per = per.select("id_produto", F.col("months").cast("bigint").alias("months"), corr.alias("correlation"))
    return per.join(products.select(F.col("ID_produto").alias("id_produto")).distinct(), "id_produto", "left_semi")


def daily_sales_vs_posts(sales: DataFrame, social: DataFrame) -> DataFrame:
    """Per day: sales count and revenue beside posts and their mean rating."""
    s = one_per_key(sales.select("id_venda", "data", "preco_unitario", "quantidade"), "id_venda") \
        .where(F.col("data").isNotNull())
    sg = s.groupBy("data").agg(F.count("*").alias("sales_count"), F.sum(revenue()).alias("revenue"))
    p = one_per_key(social.select("id_social", "data", "avaliacao"), "id_social").where(F.col("data").isNotNull())
    pg = p.groupBy("data").agg(F.count("*").alias("posts"), F.avg("avaliacao").alias("mean_post_rating"))
    j = sg.join(pg, "data", "full_outer")
    return j.select("data", F.coalesce("sales_count", F.lit(0).cast("bigint")).alias("sales_count"), "revenue",
                    F.coalesce("posts", F.lit(0).cast("bigint")).alias("posts"), "mean_post_rating")


def product_pair_affinity(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product pairs bought by the most customers.

    Sales are first reduced to distinct (customer, product) rows.  A pair has no
    more customers than the rarer of its products, so the pairs of the ``k`` most
    bought products set a bar, and products with fewer customers than the k-th
    best of those pairs are left out without changing the answer.  Each task
    counts the pairs of its customers, and a final aggregation sums the counts.
    """
    bought = lake.checkpoint_table(
        sales.select("id_cliente", "id_produto")
        .where(F.col("id_cliente").isNotNull() & F.col("id_produto").isNotNull()).distinct(), "purchases")
    buyers = bought.groupBy("id_produto").agg(F.count("*").alias("buyers"))
    order = [F.desc("customers"), F.asc("product_a"), F.asc("product_b")]
    busiest = buyers.orderBy(F.desc("buyers"), "id_produto").limit(k)
    best = _pair_customers(bought.join(busiest, "id_produto", "left_semi")).orderBy(*order).limit(k).collect()
    bar = best[-1]["customers"] if len(best) == k else 1
    ranked = top_k(_pair_customers(bought.join(buyers.where(F.col("buyers") >= bar), "id_produto", "left_semi")), k, order)
    return ranked.select("rank", "product_a", "product_b", "customers")


def _pair_customers(bought: DataFrame) -> DataFrame:
    """Number of customers of every product pair in distinct (id_cliente, id_produto) rows."""
    partial = (bought.repartition("id_cliente").sortWithinPartitions("id_cliente")
               .mapInPandas(kernels.pair_counts, "product_a bigint, product_b bigint, customers bigint"))
    return partial.groupBy("product_a", "product_b").agg(F.sum("customers").alias("customers"))


def replenishment_plan(sales: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: units sold in the last 90 days, stock, days it lasts, and units to order for 30 days."""
    s = one_per_key(sales.select("id_venda", "id_produto", "data", "quantidade"), "id_venda")
    last_day = sales.agg(F.max("data")).scalar()
    sold = (s.where(F.col("data") > F.date_sub(last_day, 90)).groupBy("id_produto")
            .agg(F.sum("quantidade").alias("units")))
    stock = inventory_reports.latest_readings(inventory, products).select(
        "id_produto", F.col(inventory_reports.STOCK).alias("stock"))
    plan = (_catalogue(products).join(sold, "id_produto", "left").join(stock, "id_produto", "left")
            .withColumn("units_90d", F.coalesce("units", F.lit(0).cast("bigint"))))
    at_hand = F.greatest(F.col("stock"), F.lit(0)).cast("bigint")
    wanted = F.expr("(units_90d + 2) DIV 3")
    return plan.select("id_produto", "produto", "units_90d", "stock",
                       F.when(F.col("stock").isNotNull() & (F.col("units_90d") > 0), at_hand * 90 / F.col("units_90d"))
                       .alias("days_of_cover"),
                       F.greatest(wanted - at_hand, F.lit(0).cast("bigint")).alias("reorder_units"))


def oversold_sales(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sales of more units than the product's latest stock reading before the sale showed.

    Sales and readings are lined up per product and day, so a product with very
    many sales is spread over its days; only each day's last reading is carried
    over to later days.
    """
    stock = F.col(inventory_reports.STOCK)
    seen = F.struct(F.col("horario").alias("reading_time"), "id_estoque", stock.alias("stock"))
    readings = (inventory.where(F.col("id_produto").isNotNull() & F.col("horario").isNotNull() & stock.isNotNull())
                .select("id_produto", "horario", seen.alias("reading")))
    sold = (one_per_key(sales.select("id_venda", "id_produto", "horario", "quantidade"), "id_venda")
            .where(F.col("id_produto").isNotNull() & F.col("horario").isNotNull() & F.col("quantidade").isNotNull())
            .withColumn("sale", F.struct("id_venda", "quantidade")).select("id_produto", "horario", "sale"))
    events = readings.unionByName(sold, allowMissingColumns=True).withColumn("day", F.to_date("horario"))
    days = events.groupBy("id_produto", "day").agg(F.max("reading").alias("last"))
    earlier = Window.partitionBy("id_produto").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("id_produto", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # At equal times readings come before sales, and the greatest reading comes last.
    so_far = (Window.partitionBy("id_produto", "day").orderBy("horario", F.col("sale").isNotNull(), "reading")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lined_up = (events.withColumn("today", F.last("reading", ignorenulls=True).over(so_far)).where(F.col("sale").isNotNull())
                .join(carried, ["id_produto", "day"])
                .select("sale.id_venda", "id_produto", "horario", "sale.quantidade", F.coalesce("today", "carried").alias("r")))
    missing = F.col("quantidade").cast("bigint") - F.greatest(F.col("r.stock"), F.lit(0))
    return (lined_up.where(F.col("r").isNotNull()).select("id_venda", "id_produto", "horario", "quantidade", "r.reading_time",
                                                         "r.stock", missing.alias("missing_units"))
            .where("missing_units > 0"))
