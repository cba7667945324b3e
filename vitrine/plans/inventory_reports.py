"""Reports over stock readings (``inventory_silver`` and the raw inventory table).

Reading ids are reused by different readings, so most reports first keep one
copy of each distinct whole row.  The order of readings within a product is
(data, horario with NULL first, id_estoque, stock with NULL first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.aggregates import last_by

STOCK = "quantidade_em_estoque"
READING_ORDER = ["horario", "id_estoque", STOCK, "quantidade_novos_produtos", "quantidade_vendida"]


def readings(inventory: DataFrame, need_date: bool = True) -> DataFrame:
    """Distinct whole readings with a product id (and a date unless ``need_date`` is False)."""
    cond = F.col("id_produto").isNotNull()
    if need_date:
        cond = cond & F.col("data").isNotNull()
    return inventory.where(cond).distinct()


def _catalogue_names(products: DataFrame) -> DataFrame:
    return products.where(F.col("ID_produto").isNotNull()).groupBy("ID_produto") \
                   .agg(F.min("Produto").alias("produto"))


def latest_stock_per_product(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Most recent reading of each product: its date, time and units in stock."""
    return latest_readings(inventory, products).drop("id_estoque")


def latest_readings(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Most recent reading of each product with its id, which decides between readings of the same time."""
    r = inventory.where(F.col("id_produto").isNotNull() & F.col("data").isNotNull())
    last = last_by(r, ["id_produto"], ["data", *READING_ORDER], ["data", "horario", STOCK, "id_estoque"])
    names = _catalogue_names(products)
    j = last.join(names, last["id_produto"] == names["ID_produto"], "left")
    return j.select(last["id_produto"], "produto", "data", "horario", STOCK, "id_estoque")


def daily_closing_stock(inventory: DataFrame) -> DataFrame:
    """Per product and day: closing stock, readings, units received and units sold."""
    r = readings(inventory)
    closing = F.max(F.struct(*[F.col(c) for c in READING_ORDER])).alias("__last")
    g = r.groupBy("id_produto", "data").agg(
        closing,
        F.count("*").alias("readings"),
        F.coalesce(F.sum("quantidade_novos_produtos"), F.lit(0).cast("bigint")).alias("received"),
        F.coalesce(F.sum("quantidade_vendida"), F.lit(0).cast("bigint")).alias("sold"))
    return g.select("id_produto", "data", F.col(f"__last.{STOCK}").alias("closing_stock"),
                    "readings", "received", "sold")


def stockout_days(inventory: DataFrame) -> DataFrame:
    """Per product: days closing at or below zero stock, the first and last such day, days observed."""
    d = daily_closing_stock(inventory)
    out = F.col("closing_stock") <= 0
    g = d.groupBy("id_produto").agg(
        F.count_if(out).alias("stockout_days"),
        F.min(F.when(out, F.col("data"))).alias("first_stockout"),
        F.max(F.when(out, F.col("data"))).alias("last_stockout"),
        F.count("*").alias("days_observed"))
    return g.where(F.col("stockout_days") > 0)


def inventory_turnover(inventory: DataFrame) -> DataFrame:
    """Per product: units sold, mean stock and turnover (units sold / mean stock)."""
    r = readings(inventory, need_date=False)
    g = r.groupBy("id_produto").agg(
        F.coalesce(F.sum("quantidade_vendida"), F.lit(0).cast("bigint")).alias("units_sold"),
        F.avg(STOCK).alias("mean_stock"))
    return g.withColumn("turnover", F.when(F.col("mean_stock") > 0, F.col("units_sold") / F.col("mean_stock")))


def stock_flow_gaps(inventory: DataFrame) -> DataFrame:
    """Check consecutive readings: stock should equal previous stock + received - sold.

    The predecessor of a reading is found in two steps so that no task holds a
    whole product's history: within its day (a window over product and day),
    and for a day's first reading, the closing reading of the product's
    previous day with readings (a window over one row per product and day).
    """
    r = readings(inventory).select("id_produto", "data", *READING_ORDER)
    in_day = Window.partitionBy("id_produto", "data").orderBy(*[F.asc_nulls_first(c) for c in READING_ORDER])
    r = r.withColumn("__prev", F.lag(STOCK).over(in_day)) \
         .withColumn("__first", F.row_number().over(in_day) == 1)
    days = last_by(r, ["id_produto", "data"], READING_ORDER, [STOCK]).withColumnRenamed(STOCK, "__close")
    by_day = Window.partitionBy("id_produto").orderBy("data")
    days = days.withColumn("__prev_close", F.lag("__close").over(by_day)) \
               .withColumn("__has_prev_day", F.row_number().over(by_day) > 1) \
               .select("id_produto", "data", "__prev_close", "__has_prev_day")
    j = r.join(days, ["id_produto", "data"])
    prev = F.when(F.col("__first"), F.col("__prev_close")).otherwise(F.col("__prev"))
    has_prev = ~F.col("__first") | F.col("__has_prev_day")
    expected = prev.cast("bigint") + F.col("quantidade_novos_produtos").cast("bigint") \
        - F.col("quantidade_vendida").cast("bigint")
    gap = F.when(has_prev, F.col(STOCK).cast("bigint") - expected)
    g = j.withColumn("__gap", gap).groupBy("id_produto").agg(
        F.count("__gap").alias("pairs_checked"),
        F.count_if(F.col("__gap") != 0).alias("mismatches"),
        F.coalesce(F.sum(F.abs("__gap")), F.lit(0).cast("bigint")).alias("total_abs_gap"))
    return g


def inventory_bad_dates(raw_inventory: DataFrame) -> DataFrame:
    """Raw date texts the strict rule rejects, grouped by shape (digits as '9')."""
    from vitrine.functions.cleaning import parse_date_pattern
    bad = raw_inventory.select("Data").where(parse_date_pattern("Data").isNull())
    return bad.groupBy(F.regexp_replace("Data", "[0-9]", "9").alias("shape")).agg(
        F.count("*").alias("rows"), F.min("Data").alias("example"))


def inventory_name_repairs(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Inventory names that still differ from the catalogue, with a suggested catalogue name."""
    names = products.select(F.col("Produto").alias("__p")).where(F.col("__p").isNotNull()).distinct()
    off = inventory.select("produto", "id_produto").join(names, F.col("produto") == F.col("__p"), "left_anti")
    g = off.groupBy("produto").agg(F.count("*").alias("rows"),
                                   F.min("id_produto").alias("__lo"), F.max("id_produto").alias("__hi"))
    by_name = products.select(F.col("Produto").alias("__byname")).distinct()
    collapsed = F.trim(F.regexp_replace(F.col("produto"), " +", " "))
    j = g.join(by_name, collapsed == F.col("__byname"), "left")
    by_id = _catalogue_names(products).select(F.col("ID_produto").alias("__id"), F.col("produto").alias("__byid"))
    j = j.join(by_id, (F.col("__lo") == F.col("__hi")) & (F.col("__lo") == F.col("__id")), "left")
    return j.select("produto", "rows", F.coalesce("__byname", "__byid").alias("suggested"))


def monthly_units_by_category(inventory: DataFrame) -> DataFrame:
    """Units received, units sold and mean stock per category and month."""
    r = inventory.where(F.col("data").isNotNull()).distinct()
    return r.groupBy("categoria_produto", F.year("data").alias("ano"), F.month("data").alias("mes")).agg(
        F.count("*").alias("readings"),
        F.coalesce(F.sum("quantidade_novos_produtos"), F.lit(0).cast("bigint")).alias("received"),
        F.coalesce(F.sum("quantidade_vendida"), F.lit(0).cast("bigint")).alias("sold"),
        F.avg(STOCK).alias("mean_stock"))
