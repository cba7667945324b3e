"""Reports over cleaned sales (``sales_silver``) and the raw sales table.

Sales reports count one row per ``id_venda`` (re-delivered copies are
identical).  Revenue of a sale is unit price times quantity, NULL if either is
NULL; zero and negative values count as they are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.cleaning import date_from_parts, revenue
from vitrine.functions.text import folded, nfc
from vitrine.operators.aggregates import in_small_parts, one_per_key, share, top_k
from vitrine.operators.similar_text import similar_pairs
from vitrine.operators.validity import attach_valid_on
from vitrine.sources import lake


def sales(silver: DataFrame, *columns: str) -> DataFrame:
    """One row per sale id, keeping only the columns a report needs."""
    cols = ["id_venda", *[c for c in columns if c != "id_venda"]]
    return one_per_key(silver.select(*cols), "id_venda")


SALES_PER_PART = 250_000


def sales_in_small_parts(silver: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``sales`` for reports that need many columns or make several rows of a sale: no task holds more than a small part."""
    cols = ["id_venda", *columns]
    return one_per_key(in_small_parts(silver.select(*cols), rows, SALES_PER_PART, "id_venda"), "id_venda")


def _revenue_cols(df: DataFrame) -> DataFrame:
    return df.withColumn("__rev", revenue())


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Sales, units and revenue per calendar month of the sale date (undated sales left out)."""
    s = _revenue_cols(sales(silver, "data", "preco_unitario", "quantidade")).where(F.col("data").isNotNull())
    return s.groupBy(F.year("data").alias("ano"), F.month("data").alias("mes")).agg(
        F.count("*").alias("sales_count"),
        F.coalesce(F.sum("quantidade"), F.lit(0).cast("bigint")).alias("units"),
        F.sum("__rev").alias("revenue"),
    )


def revenue_by_state(silver: DataFrame) -> DataFrame:
    """Sales, distinct customers, revenue and share of all revenue per recoded state code."""
    s = _revenue_cols(sales(silver, "uf_cliente", "id_cliente", "preco_unitario", "quantidade"))
    g = s.groupBy("uf_cliente").agg(
        F.count("*").alias("sales_count"),
        F.count_distinct("id_cliente").alias("customers"),
        F.sum("__rev").alias("revenue"),
    )
    # Window over the small per-state result gives the grand total without a second scan.
    return g.withColumn("share_of_revenue", share(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())))


def revenue_by_region(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Sales and revenue per macro-region of the recoded state; counts sales whose raw region disagrees."""
    s = _revenue_cols(sales(silver, "uf_cliente", "regiao_cliente", "preco_unitario", "quantidade"))
    st = states.where(F.col("UF").isNotNull()).groupBy("UF").agg(F.min("Regiao").alias("regiao"))
    j = s.join(st, s["uf_cliente"] == st["UF"], "left")
    mismatch = F.col("regiao_cliente").isNotNull() & (F.col("regiao_cliente") != F.col("regiao"))
    return j.groupBy("regiao").agg(
        F.count("*").alias("sales_count"),
        F.sum("__rev").alias("revenue"),
        F.count_if(mismatch).alias("mismatched_region"),
    )


def channel_origin_mix(silver: DataFrame) -> DataFrame:
    """Sales, revenue and share of all sales per (channel, traffic source) pair as stored."""
    s = _revenue_cols(sales(silver, "canal_venda", "origem_venda", "preco_unitario", "quantidade"))
    g = s.groupBy("canal_venda", "origem_venda").agg(F.count("*").alias("sales_count"),
                                                   F.sum("__rev").alias("revenue"))
    return g.withColumn("share_of_sales", share(F.col("sales_count"), F.sum("sales_count").over(Window.partitionBy())))


def payment_method_share(silver: DataFrame) -> DataFrame:
    """Shares of sales and of revenue, and the mean ticket, per payment method as stored."""
    s = _revenue_cols(sales(silver, "metodo_pagamento", "preco_unitario", "quantidade"))
    g = s.groupBy("metodo_pagamento").agg(F.count("*").alias("sales_count"),
                                          F.sum("__rev").alias("revenue"),
                                          F.count("__rev").alias("__with_rev"))
    w = Window.partitionBy()
    return g.select(
        "metodo_pagamento", "sales_count",
        share(F.col("sales_count"), F.sum("sales_count").over(w)).alias("share_of_sales"),
        "revenue",
        share(F.col("revenue"), F.sum("revenue").over(w)).alias("share_of_revenue"),
        share(F.col("revenue"), F.col("__with_rev")).alias("mean_ticket"),
    )


def top_products_by_revenue(silver: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, with catalogue name and units."""
    s = _revenue_cols(sales(silver, "id_produto", "preco_unitario", "quantidade")).where(F.col("id_produto").isNotNull())
    g = s.groupBy("id_produto").agg(F.sum("__rev").alias("revenue"),
                                    F.coalesce(F.sum("quantidade"), F.lit(0).cast("bigint")).alias("units")) \
         .where(F.col("revenue").isNotNull())
    ranked = top_k(g, k, [F.desc("revenue"), F.asc("id_produto")])
    cat = products.where(F.col("ID_produto").isNotNull()).groupBy("ID_produto").agg(F.min("Produto").alias("catalogue_name"))
    out = ranked.join(cat, ranked["id_produto"] == cat["ID_produto"], "left")
    return out.select("rank", ranked["id_produto"], "catalogue_name", "units", "revenue")


def category_revenue_share(silver: DataFrame) -> DataFrame:
    """Sales, revenue and share of all revenue per category after the fill step."""
    s = _revenue_cols(sales(silver, "categoria_produto", "preco_unitario", "quantidade"))
    g = s.groupBy("categoria_produto").agg(F.count("*").alias("sales_count"), F.sum("__rev").alias("revenue"))
    return g.withColumn("share_of_revenue", share(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())))


def customer_summary(silver: DataFrame) -> DataFrame:
    """One row per customer: sales, units, revenue, first and last purchase day, mean rating."""
    s = _revenue_cols(sales(silver, "id_cliente", "data", "preco_unitario", "quantidade", "avaliacao")) \
        .where(F.col("id_cliente").isNotNull())
    return s.groupBy("id_cliente").agg(
        F.count("*").alias("sales_count"),
        F.coalesce(F.sum("quantidade"), F.lit(0).cast("bigint")).alias("units"),
        F.sum("__rev").alias("revenue"),
        F.min("data").alias("first_purchase"),
        F.max("data").alias("last_purchase"),
        F.avg("avaliacao").alias("mean_rating"),
    )


def _most_frequent(df: DataFrame, key: str, column: str) -> DataFrame:
    """Per key, the most frequent non-NULL value of ``column`` (ties: smallest value)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(key, column).agg(F.count("*").alias("__n"))
    w = Window.partitionBy(key).orderBy(F.desc("__n"), F.asc(column))
    return counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(key, column)


def top_customers(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest revenue, with their most frequent name and state."""
    s = _revenue_cols(sales(silver, "id_cliente", "preco_unitario", "quantidade")).where(F.col("id_cliente").isNotNull())
    g = s.groupBy("id_cliente").agg(F.count("*").alias("sales_count"), F.sum("__rev").alias("revenue")) \
         .where(F.col("revenue").isNotNull())
    ranked = top_k(g, k, [F.desc("revenue"), F.asc("id_cliente")])
    # Names and states are looked up only for the k ranked customers (semi join before counting).
    attrs = sales(silver, "id_cliente", "nome_cliente", "uf_cliente").join(
        ranked.select("id_cliente"), "id_cliente", "left_semi")
    names = _most_frequent(attrs, "id_cliente", "nome_cliente")
    ufs = _most_frequent(attrs, "id_cliente", "uf_cliente")
    out = ranked.join(names, "id_cliente", "left").join(ufs, "id_cliente", "left")
    return out.select("rank", "id_cliente", "nome_cliente", "uf_cliente",
                      "sales_count", "revenue")


def age_band_sales(silver: DataFrame) -> DataFrame:
    """Sales, revenue and mean rating per ten-year age band (NULL age is its own band)."""
    s = _revenue_cols(sales(silver, "idade_cliente", "preco_unitario", "quantidade", "avaliacao"))
    band = (F.floor(F.col("idade_cliente") / 10) * 10).cast("int")
    return s.groupBy(band.alias("age_band")).agg(
        F.count("*").alias("sales_count"), F.sum("__rev").alias("revenue"), F.avg("avaliacao").alias("mean_rating"))


def rating_by_gender(silver: DataFrame) -> DataFrame:
    """Rated sales and mean purchase rating (two decimals) per gender as stored."""
    s = sales(silver, "genero_cliente", "avaliacao")
    return s.groupBy("genero_cliente").agg(F.count("avaliacao").alias("rated_sales"),
                                           F.round(F.avg("avaliacao"), 2).alias("mean_rating"))


def hourly_sales_profile(silver: DataFrame) -> DataFrame:
    """Sales and revenue per hour of the sale timestamp."""
    s = _revenue_cols(sales(silver, "horario", "preco_unitario", "quantidade")).where(F.col("horario").isNotNull())
    return s.groupBy(F.hour("horario").cast("int").alias("hour")).agg(
        F.count("*").alias("sales_count"), F.sum("__rev").alias("revenue"))


def weekday_sales_profile(silver: DataFrame) -> DataFrame:
    """Sales, revenue and active days per ISO weekday of the sale date."""
    s = _revenue_cols(sales(silver, "data", "preco_unitario", "quantidade")).where(F.col("data").isNotNull())
    iso_weekday = ((F.dayofweek("data") + 5) % 7 + 1).cast("int")
    return s.groupBy(iso_weekday.alias("weekday")).agg(
        F.count("*").alias("sales_count"), F.sum("__rev").alias("revenue"),
        F.count_distinct("data").alias("active_days"))


def repeat_customer_share(silver: DataFrame) -> DataFrame:
    """Customers who bought on at least two distinct days, as a count and a share."""
    s = silver.select("id_cliente", "data").where(F.col("id_cliente").isNotNull())
    days = s.groupBy("id_cliente").agg(F.count_distinct("data").alias("days"))
    return days.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("days") >= 2).alias("repeat_customers"),
    ).withColumn("repeat_share", share(F.col("repeat_customers"), F.col("customers")))


def daily_revenue_running_total(silver: DataFrame) -> DataFrame:
    """Revenue per sale day and its running total since the first day."""
    s = _revenue_cols(sales(silver, "data", "preco_unitario", "quantidade")).where(F.col("data").isNotNull())
    daily = s.groupBy("data").agg(F.coalesce(F.sum("__rev"), F.lit(0.0)).alias("day_revenue"))
    # One row per calendar day: the running sum runs over a few thousand rows at most.
    w = Window.orderBy("data").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("day_revenue").over(w))


def category_month_growth(silver: DataFrame) -> DataFrame:
    """Revenue per category and month with the previous month's revenue and the growth."""
    s = _revenue_cols(sales(silver, "data", "categoria_produto", "preco_unitario", "quantidade")) \
        .where(F.col("data").isNotNull())
    g = s.groupBy("categoria_produto", F.year("data").alias("ano"), F.month("data").alias("mes")).agg(
        F.coalesce(F.sum("__rev"), F.lit(0.0)).alias("revenue"))
    prev = g.select(F.col("categoria_produto").alias("__c"),
                    F.when(F.col("mes") == 12, F.col("ano") + 1).otherwise(F.col("ano")).alias("__a"),
                    F.when(F.col("mes") == 12, F.lit(1)).otherwise(F.col("mes") + 1).alias("__m"),
                    F.col("revenue").alias("previous_revenue"))
    j = g.join(prev, g["categoria_produto"].eqNullSafe(prev["__c"]) & (g["ano"] == prev["__a"]) & (g["mes"] == prev["__m"]),
               "left")
    return j.select("categoria_produto", "ano", "mes", "revenue", "previous_revenue",
                    F.when(F.col("previous_revenue") != 0, F.col("revenue") / F.col("previous_revenue") - 1)
                    .alias("growth"))


def price_spread_by_product(silver: DataFrame) -> DataFrame:
    """Count, minimum, maximum, mean and population deviation of unit price per product."""
    s = sales(silver, "id_produto", "preco_unitario").where(F.col("id_produto").isNotNull() & F.col("preco_unitario").isNotNull())
    return s.groupBy("id_produto").agg(
        F.count("*").alias("sales_count"), F.min("preco_unitario").alias("min_price"),
        F.max("preco_unitario").alias("max_price"), F.avg("preco_unitario").alias("mean_price"),
        F.stddev_pop("preco_unitario").alias("stddev_price"),
        F.count_if(F.col("preco_unitario") <= 0).alias("non_positive"))


def customer_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Customers whose rows carry more than one name, gender, age or state."""
    s = silver.select("id_cliente", "nome_cliente", "genero_cliente", "idade_cliente", "uf_cliente") \
              .where(F.col("id_cliente").isNotNull())
    g = s.groupBy("id_cliente").agg(
        F.count("*").alias("rows"),
        F.count_distinct("nome_cliente").alias("names"),
        F.count_distinct("genero_cliente").alias("genders"),
        F.count_distinct("idade_cliente").alias("ages"),
        F.count_distinct("uf_cliente").alias("states"))
    return g.where((F.col("names") > 1) | (F.col("genders") > 1) | (F.col("ages") > 1) | (F.col("states") > 1))


def _trimmed(value: Column) -> Column:
    """Text without any white space around it (tabs, line ends and Unicode spaces too)."""
    return F.regexp_replace(value, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def unmapped_state_values(raw_sales: DataFrame, states: DataFrame) -> DataFrame:
    """Raw state values the recoding cannot map, with the code they would get after normalising."""
    st = states.select("UF", "Nome_estado")
    names = st.select(F.col("Nome_estado").alias("__n")).distinct()
    v = raw_sales.select(F.col("UF_cliente").alias("raw_value"))
    off = v.join(names, v["raw_value"] == names["__n"], "left_anti")
    counts = off.groupBy("raw_value").agg(F.count("*").alias("rows"))
    # Normalised text is computed on the distinct values only (a few hundred), not on every sale.
    keyed = counts.withColumn("__k", F.lower(_trimmed(nfc(F.col("raw_value")))))
    nk = st.select(F.lower(_trimmed(nfc(F.col("Nome_estado")))).alias("__k"), F.col("UF").alias("__uf_by_name")) \
           .groupBy("__k").agg(F.min("__uf_by_name").alias("__uf_by_name"))
    codes = st.select(F.col("UF").alias("__code")).distinct()
    j = keyed.join(nk, "__k", "left")
    j = j.join(codes, F.upper(_trimmed(F.col("raw_value"))) == F.col("__code"), "left")
    return j.select("raw_value", "rows", F.coalesce("__uf_by_name", "__code").alias("suggested_uf"))


def unknown_products(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Raw product names not in the catalogue, with row counts, ids seen and a likely match."""
    cat = products.select(F.col("Produto").alias("__p")).distinct()
    v = raw_sales.select(F.col("Produto").alias("raw_value"), "ID_produto")
    off = v.join(cat, v["raw_value"] == cat["__p"], "left_anti")
    counts = off.groupBy("raw_value").agg(
        F.count("*").alias("rows"),
        F.array_sort(F.collect_set("ID_produto")).alias("product_ids"))
    folded = products.select(F.lower(F.trim("Produto")).alias("__k"), F.col("Produto").alias("catalogue_match")) \
                     .groupBy("__k").agg(F.min("catalogue_match").alias("catalogue_match"))
    j = counts.join(folded, F.lower(F.trim(F.col("raw_value"))) == F.col("__k"), "left")
    return j.select("raw_value", "rows", "product_ids", "catalogue_match")


QUARANTINE_REASONS = ["bad_price", "bad_quantity", "no_category", "no_date", "no_state", "unknown_product"]


def quarantine_reasons(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale (one per id) with the sorted list of reasons it cannot be used (empty when usable)."""
    s = one_per_key(silver, "id_venda")
    ids = products.select(F.col("ID_produto").alias("__known")).where(F.col("__known").isNotNull()).distinct()
    j = s.join(ids, s["id_produto"] == ids["__known"], "left")
    checks = {
        "bad_price": F.col("preco_unitario").isNull() | (F.col("preco_unitario") <= 0),
        "bad_quantity": F.col("quantidade").isNull() | (F.col("quantidade") < 1),
        "no_category": F.col("categoria_produto").isNull() | (F.col("categoria_produto") == ""),
        "no_date": F.col("data").isNull(),
        "no_state": F.col("uf_cliente").isNull(),
        "unknown_product": F.col("__known").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in sorted(checks.items())]),
                       lambda x: x.isNotNull())
    return j.select(*s.columns, reasons.alias("reasons"))


def customer_cohort_retention(silver: DataFrame) -> DataFrame:
    """Share of the customers of each first-purchase month who buy again in every later month.

    Months are numbered from year 0.  A customer contributes one row per month
    with a purchase, so repeated sales rows change nothing, and the months in
    which nobody of a cohort bought are filled in from its first month to the
    last month of all sales.
    """
    month = F.year("data") * 12 + F.month("data") - 1
    bought = silver.where(F.col("id_cliente").isNotNull() & F.col("data").isNotNull()).select("id_cliente", month.alias("m"))
    customers = bought.groupBy("id_cliente").agg(F.min("m").alias("first"), F.collect_set("m").alias("months"))
    active = (customers.select("first", F.explode("months").alias("m"))
              .groupBy("first", "m").agg(F.count("*").alias("n")))
    cohorts = lake.checkpoint_table(
        active.groupBy("first").agg(F.map_from_entries(F.collect_list(F.struct("m", "n"))).alias("active")), "cohorts")
    last = cohorts.agg(F.max(F.array_max(F.map_keys("active"))))
    grid = cohorts.withColumn("last", last.scalar()).select("first", "active", F.explode(F.sequence("first", "last")).alias("m"))
    there = F.coalesce(F.try_element_at("active", F.col("m")), F.lit(0).cast("bigint"))
    size = F.try_element_at("active", F.col("first"))
    return grid.select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
                       (F.col("m") - F.col("first")).alias("months_since"), size.alias("customers"),
                       there.alias("active_customers"), share(there, size).alias("retention"))


def sales_dashboard_cube(silver: DataFrame) -> DataFrame:
    """Sales, customers and revenue for every subset of month, category, state and channel.

    Sales are first summed per customer and combination of all four, so the
    sixteen groupings work on those sums and not on single sales.  All sums of
    a customer are in one small part, where the customer is counted once per
    group; only the groups' totals are shuffled after that.
    """
    dims = ["mes_venda", "categoria_produto", "uf_cliente", "canal_venda"]
    rows = silver.count()
    s = _revenue_cols(sales_in_small_parts(silver, rows, "data", *dims[1:], "id_cliente", "preco_unitario", "quantidade"))
    per_customer = (s.withColumn("mes_venda", F.trunc("data", "month")).groupBy(*dims, "id_cliente")
                    .agg(F.count("*").alias("n"), F.sum("__rev").alias("rev")))
    subsets = [kept for size in range(len(dims) + 1) for kept in combinations(dims, size)]
    groups = F.array(*[F.struct(F.lit(",".join(kept)).alias("grouped_by"), *[F.when(F.lit(d in kept), F.col(d)).alias(d) for d in dims])
                       for kept in subsets])
    grouped = in_small_parts(per_customer, rows, SALES_PER_PART // 4, "id_cliente").select("id_cliente", "n", "rev", F.inline(groups))
    return grouped.groupBy("grouped_by", *dims).agg(F.sum("n").alias("sales_count"), F.count_distinct("id_cliente").alias("customers"),
                                                    F.sum("rev").alias("revenue"))


CUSTOMER_ATTRIBUTES = ["nome_cliente", "genero_cliente", "idade_cliente", "cidade_cliente", "uf_cliente", "regiao_cliente"]


def customer_master(silver: DataFrame) -> DataFrame:
    """One record per customer: the most frequent value of each attribute, and the attributes with several values.

    Ties go to the smallest value.  Values are counted per customer, attribute
    and value first, so a customer with very many sales is no burden.
    """
    s = sales_in_small_parts(silver, silver.count(), "id_cliente", *CUSTOMER_ATTRIBUTES).where(F.col("id_cliente").isNotNull())
    # Ages are compared as numbers, all other values as text.
    values = F.array(*[F.struct(F.lit(c).alias("name"),
                                F.when(F.lit(c == "idade_cliente"), F.col("idade_cliente")).alias("number"),
                                F.col(c).cast("string").alias("text")) for c in CUSTOMER_ATTRIBUTES])
    counted = s.select("id_cliente", F.inline(values)).groupBy("id_cliente", "name", "number", "text").agg(F.count("*").alias("n"))
    best, several = [], []
    for c in CUSTOMER_ATTRIBUTES:
        here = (F.col("name") == c) & F.col("text").isNotNull()
        top = F.min(F.when(here, F.struct((-F.col("n")).alias("n"), "number", "text")))
        best.append((top["number"] if c == "idade_cliente" else top["text"]).alias(c))
        several.append(F.when(F.count_if(here) > 1, F.lit(c)))
    return counted.groupBy("id_cliente").agg(*best, F.array_sort(F.array_compact(F.array(*several))).alias("conflicting"))


def category_on_day(raw_sales: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per sale with the category its product had on that day, from a catalogue that changes over time.

    ``categoria_produto`` is the recorded category, filled from the catalogue only where it is NULL.
    """
    s = one_per_key(raw_sales.select(F.col("ID_venda").alias("id_venda"), date_from_parts("Ano", "Mes", "Dia").alias("data"),
                                     F.col("ID_produto").alias("id_produto"), "Categoria_produto"), "id_venda")
    dated = attach_valid_on(s, "id_produto", "data", periods, "ID_produto", "Inicio", "Fim", "ID_vigencia",
                            "Categoria_produto", "categoria_na_data")
    return dated.select("id_venda", "data", "id_produto", "categoria_na_data",
                        F.coalesce("Categoria_produto", "categoria_na_data").alias("categoria_produto"))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customers of equal gender and state whose names are at most two edits apart.

    Names count in lower case and composed form with single spaces.  Customers of one name are one entry of the
    search, so a common name is compared once.
    """
    name = F.trim(F.regexp_replace(folded("nome_cliente"), r"[\s\p{Z}]+", " ")).alias("name")
    block = ["genero_cliente", "uf_cliente"]
    who = lake.checkpoint_table(customers.where("nome_cliente IS NOT NULL AND genero_cliente IS NOT NULL AND uf_cliente IS NOT NULL")
                                .select("id_cliente", *block, name), "customer_names")
    names = who.select(*block, "name").distinct()
    near = similar_pairs(names, "name", block).unionByName(
        names.select(*block, F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("edits")))
    one, two = (who.select(F.col("id_cliente").alias(i), *block, F.col("name").alias(n)) for i, n in (("i", "a"), ("j", "b")))
    pairs = near.join(one, [*block, "a"]).join(two, [*block, "b"]).where((F.col("a") != F.col("b")) | (F.col("i") < F.col("j")))
    return pairs.select(F.least("i", "j").alias("id_cliente"), F.greatest("i", "j").alias("id_duplicado"),
                        F.col("edits").cast("int").alias("edits"))
