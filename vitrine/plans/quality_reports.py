"""Quality checks, profiles and inspections of the raw and silver tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import mapping
from vitrine.operators import quality as Q
from vitrine.operators.dependencies import dependencies
from vitrine.operators.drift import monthly_drift
from vitrine.plans import silver
from vitrine.sources import lake, raw


def social_ruleset(id_column: str = "id_social") -> list[Q.Rule]:
    """The 24 declared rules of the social silver table (bounds from a 10,000-post profile)."""
    k = id_column
    return [
        Q.row_count_between(1, 5000, 20000),
        Q.is_complete(2, k),
        Q.stddev_between(3, k, 2742.41, 3031.09),
        Q.uniqueness_above(4, k, 0.95),
        Q.values_at_most(5, k, 9999),
        Q.is_complete(6, "data"),
        Q.is_complete(7, "influencia_autor"),
        Q.stddev_between(8, "influencia_autor", 27434.07, 30321.87),
        Q.values_between(9, "influencia_autor", 124, 100001),
        Q.is_complete(10, "plataforma"),
        Q.values_in(11, "plataforma", ["X (Twitter)", "Facebook", "Instagram", "TikTok"]),
        Q.length_between(12, "plataforma", 5, 12),
        Q.is_complete(13, "produto"),
        Q.length_between(14, "produto", 5, 23),
        Q.is_complete(15, "categoria_produto"),
        Q.values_in(16, "categoria_produto", ["Eletrodomésticos", "Eletrônicos"]),
        Q.length_between(17, "categoria_produto", 10, 17),
        Q.is_complete(18, "avaliacao"),
        Q.values_in(19, "avaliacao", ["5", "4", "3", "2", "1"]),
        Q.values_in(20, "avaliacao", ["5", "4", "3", "2"], threshold=0.94),
        Q.stddev_between(21, "avaliacao", 1.13, 1.24),
        Q.values_at_most(22, "avaliacao", 5),
        Q.is_complete(23, "comentario"),
        Q.length_between(24, "comentario", 37, 81),
    ]


def example_rules(df: DataFrame) -> list[Q.Rule]:
    """The ruleset's example rules: more than ten columns, and 40-80% completeness per column."""
    return [Q.column_count_above(0, 10)] + [Q.completeness_between(i + 1, c, 0.4, 0.8)
                                            for i, c in enumerate(df.columns)]


def social_quality_ruleset(social: DataFrame) -> DataFrame:
    """Outcome of each of the 24 declared rules on the social silver table."""
    return Q.evaluate(social, social_ruleset())


def social_rule_violations(social: DataFrame) -> DataFrame:
    """(id_social, rule_id) for every post breaking a row-level rule of the ruleset."""
    return Q.violations(social, social_ruleset(), "id_social")


def example_rules_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Column count above ten and 40-80% completeness per column, for each table given."""
    parts = []
    for name, df in tables.items():
        res = Q.evaluate(df, example_rules(df))
        parts.append(res.select(F.lit(name).alias("table_name"), "rule_type", "column_name", "metric", "passed"))
    return reduce(DataFrame.unionByName, parts)


def rule_suggestions(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Suggested rules for each table given, from its own statistics.

    The tables' statistics passes are independent Spark jobs, so they are
    submitted together from driver threads and share the cluster.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        frames = list(pool.map(lambda item: Q.suggestion_frame(spark, item[1], item[0]), tables.items()))
    return reduce(DataFrame.unionByName, frames)


def id_uniqueness_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, distinct non-NULL ids, ids on exactly one row, and uniqueness."""
    parts = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(key).agg(F.count("*").alias("n"))
        present = F.col(key).isNotNull()
        parts.append(counts.agg(
            F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("rows"),
            F.count_if(present).alias("distinct_ids"),
            F.count_if(present & (F.col("n") == 1)).alias("single_ids"),
            F.try_divide(F.count_if(present & (F.col("n") == 1)).cast("double"),
                         F.sum(F.when(present, F.col("n"))).cast("double")).alias("uniqueness"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("id_column"),
                 "rows", "distinct_ids", "single_ids", "uniqueness"))
    return reduce(DataFrame.unionByName, parts)


def redelivered_rows(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Ids arriving on more than one row, with their number of copies and of distinct versions.

    Identical copies are merged first (an aggregate over whole rows, combined
    map-side), so even an id with a huge number of copies costs one row per
    version in the second aggregation.
    """
    parts = []
    for name, (df, key) in tables.items():
        versions = df.groupBy(*df.columns).agg(F.count("*").alias("__copies"))
        per_id = versions.groupBy(key).agg(F.sum("__copies").alias("copies"), F.count("*").alias("versions"))
        parts.append(per_id.where(F.col("copies") > 1).select(
            F.lit(name).alias("table_name"), F.col(key).alias("id"), "copies", "versions"))
    return reduce(DataFrame.unionByName, parts)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile rows of every table given, in one aggregation pass per table."""
    return reduce(DataFrame.unionByName, [Q.profile(df, name) for name, df in tables.items()])


# Raw source of each sales silver column, in silver order.
SALES_SOURCES = [
    ("id_venda", "ID_venda"), ("data", "Ano, Mes, Dia"), ("horario", "Horario"), ("canal_venda", "Canal_venda"),
    ("origem_venda", "Origem_venda"), ("id_produto", "ID_produto"), ("produto", "Produto"),
    ("categoria_produto", "Categoria_produto"), ("preco_unitario", "Preco_unitario"), ("quantidade", "Quantidade"),
    ("metodo_pagamento", "Metodo_pagamento"), ("id_cliente", "ID_cliente"), ("nome_cliente", "Nome_cliente"),
    ("genero_cliente", "Genero_cliente"), ("idade_cliente", "Idade_cliente"), ("cidade_cliente", "Cidade_cliente"),
    ("uf_cliente", "UF_cliente"), ("regiao_cliente", "Regiao_cliente"), ("avaliacao", "Avaliacao"),
]


def sales_fill_null_check(raw_sales: DataFrame, sales_silver: DataFrame) -> DataFrame:
    """NULL counts of each sales column before and after cleaning (one pass over each side)."""
    def raw_null(src: str):
        if "," in src:
            parts = [F.col(p.strip()).isNull() for p in src.split(",")]
            return F.count_if(reduce(lambda a, b: a | b, parts))
        return F.count_if(F.col(src).isNull())

    r = raw_sales.agg(*[raw_null(src).alias(f"r{i}") for i, (_, src) in enumerate(SALES_SOURCES)])
    s = sales_silver.agg(*[F.count_if(F.col(col).isNull()).alias(f"s{i}") for i, (col, _) in enumerate(SALES_SOURCES)])
    none = F.lit(None).cast("bigint")
    r_rows = r.select(F.inline(F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(src).alias("source_column"),
                                                  F.col(f"r{i}").alias("raw_null_count"),
                                                  none.alias("silver_null_count"))
                                         for i, (col, src) in enumerate(SALES_SOURCES)])))
    s_rows = s.select(F.inline(F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(src).alias("source_column"),
                                                  none.alias("raw_null_count"),
                                                  F.col(f"s{i}").alias("silver_null_count"))
                                         for i, (col, src) in enumerate(SALES_SOURCES)])))
    # Two one-row aggregates reshaped to rows and merged by column name (no join).
    return r_rows.unionByName(s_rows).groupBy("column_name", "source_column").agg(
        F.max("raw_null_count").alias("raw_null_count"), F.max("silver_null_count").alias("silver_null_count"))


def mapping_validation(spark: SparkSession, raw_schemas: dict) -> DataFrame:
    """Status of every source column each silver job reads, against the raw tables' schemas."""
    parts = []
    for job in ("sales", "inventory", "social"):
        frame = mapping.validation_frame(spark, raw_schemas[job], silver.RAW_MAPPINGS[job])
        parts.append(frame.select(F.lit(job).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def bronze_tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Rows whose key is among the ``n`` greatest distinct keys, exact repeats shown once, key ascending.

    The greatest keys are taken a few at a time until ``n`` different ones are found, which is one pass over the key
    column unless they are repeated many times.  Their rows are then selected with a filter that reaches the scan.
    """
    keys: list = []
    below = df.select(key).where(F.col(key).isNotNull())
    while len(keys) < n:
        head = below.where(F.col(key) < keys[-1]) if keys else below
        found = sorted({r[0] for r in head.orderBy(F.desc(key)).limit(8 * n).collect()}, reverse=True)
        if not found:
            break
        keys += found[:n - len(keys)]
    return df.where(F.col(key).isin(keys)).distinct().orderBy(F.asc(key), *[F.asc_nulls_first(c) for c in df.columns if c != key])


def preview(df: DataFrame, n: int = 10, key: str | None = None) -> DataFrame:
    """All columns of ``n`` rows; the first ``n`` by ``key`` when a key is given."""
    return (df.orderBy(key) if key else df).limit(n)


def raw_schemas_of(spark: SparkSession, raw_dir: str) -> dict:
    """The stored schemas of the three raw tables, by job name (read from file footers only)."""
    return {job: raw.read_raw(spark, raw_dir, table).schema for job, table in silver.RAW_TABLE_OF.items()}


def inventory_quality_ruleset(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Outcome of the declared rules of the inventory silver table, one row per rule."""
    return Q.evaluate(Q.with_listed(inventory, "produto", products, "Produto", "in_catalogue"), [
        Q.row_count_above(1, 0),
        Q.is_complete(2, "id_estoque"),
        Q.uniqueness_above(3, "id_estoque", 0.95),
        Q.is_complete(4, "id_produto"),
        Q.is_complete(5, "produto"),
        Q.values_listed(6, "produto", "in_catalogue", 0.95),
        Q.is_complete(7, "categoria_produto"),
        Q.values_in(8, "categoria_produto", ["Eletrodomésticos", "Eletrônicos"], threshold=0.95),
        Q.length_between(9, "categoria_produto", 10, 17, threshold=0.95),
        Q.is_complete(10, "data"),
        Q.completeness_at_least(11, "data", 0.95),
        Q.values_at_least(12, "quantidade_em_estoque", 0),
        Q.values_at_least(13, "quantidade_novos_produtos", 0),
        Q.values_at_least(14, "quantidade_vendida", 0),
    ])


def sales_quality_ruleset(sales: DataFrame, products: DataFrame, states: DataFrame) -> DataFrame:
    """Outcome of the declared rules of the sales silver table, one row per rule."""
    checked = Q.with_listed(sales, "produto", products, "Produto", "in_catalogue")
    return Q.evaluate(Q.with_listed(checked, "regiao_cliente", states, "Regiao", "known_region"), [
        Q.row_count_above(1, 0),
        Q.is_complete(2, "id_venda"),
        Q.uniqueness_above(3, "id_venda", 0.95),
        Q.is_complete(4, "data"),
        Q.is_complete(5, "id_produto"),
        Q.is_complete(6, "id_cliente"),
        Q.values_listed(7, "produto", "in_catalogue", 0.95),
        Q.values_in(8, "categoria_produto", ["Eletrodomésticos", "Eletrônicos"], threshold=0.95),
        Q.values_above(9, "preco_unitario", 0),
        Q.values_above(10, "quantidade", 0),
        Q.is_complete(11, "uf_cliente"),
        Q.completeness_at_least(12, "uf_cliente", 0.95),
        Q.values_listed(13, "regiao_cliente", "known_region", 0.95),
        Q.values_in(14, "avaliacao", ["1", "2", "3", "4", "5"]),
        Q.values_in(15, "avaliacao", ["2", "3", "4", "5"], threshold=0.94),
        Q.stddev_between(16, "avaliacao", 1.13, 1.24),
    ])


# Columns of each silver table whose spread is watched.
WATCHED = {"sales_silver": ["preco_unitario", "quantidade", "idade_cliente", "avaliacao"],
           "inventory_silver": ["quantidade_em_estoque", "quantidade_novos_produtos", "quantidade_vendida"],
           "social_silver": ["influencia_autor", "avaliacao"]}


def monthly_drift_alerts(tables: dict[str, DataFrame]) -> DataFrame:
    """Months in which a watched column's values are spread differently than in the month before."""
    return reduce(DataFrame.unionByName, [monthly_drift(tables[name], "data", columns).select(F.lit(name).alias("table_name"), "*")
                                          for name, columns in WATCHED.items()])


def column_dependencies(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns of each table that decide another column in at least 95 % of the rows.

    The tables are stored first: every pair of columns would otherwise repeat the cleaning of both.
    """
    return reduce(DataFrame.unionByName, [dependencies(lake.checkpoint_table(df, name)).select(F.lit(name).alias("table_name"), "*")
                                          for name, df in tables.items()])
