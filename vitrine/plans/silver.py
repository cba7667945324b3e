"""Bronze -> silver cleaning jobs for sales, inventory and social posts.

Each job is a chain of projections (plus broadcast lookups of two small
dimension tables for sales), so it runs as one scan-to-write stage with no
shuffle and keeps every raw row: repeats stay, nothing is filtered.

* sales: date from the Ano/Mes/Dia parts, time of day placed on that date,
  state name recoded to its two-letter code, a missing category filled from
  the product catalogue, 19 typed columns.
* inventory: '_' in product names becomes a space, strict ``yyyy/MM/dd``
  dates, time of day placed on the date, quantities narrowed to int.
* social: the rating is read from the comment's ``Nota N`` marker and the
  marker is removed from the comment, 8 typed columns.

The raw schema is checked against the declared mapping before a job reads
any data, and a job publishes its table atomically (see ``sources.lake``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import cleaning as C
from vitrine.operators import lookups, mapping
from vitrine.operators.mapping import Field
from vitrine.sources import lake, raw

SALES_SILVER = "sales_silver"
INVENTORY_SILVER = "inventory_silver"
SOCIAL_SILVER = "social_silver"

# Silver mappings: (source column after cleaning, its type, silver name, silver type).
SALES_MAPPING = [
    Field("ID_venda", "bigint", "id_venda", "bigint"),
    Field("Data", "date", "data", "date"),
    Field("Horario", "timestamp_ntz", "horario", "timestamp_ntz"),
    Field("Canal_venda", "string", "canal_venda", "string"),
    Field("Origem_venda", "string", "origem_venda", "string"),
    Field("ID_produto", "bigint", "id_produto", "bigint"),
    Field("Produto", "string", "produto", "string"),
    Field("Categoria_produto", "string", "categoria_produto", "string"),
    Field("Preco_unitario", "double", "preco_unitario", "double"),
    Field("Quantidade", "bigint", "quantidade", "int"),
    Field("Metodo_pagamento", "string", "metodo_pagamento", "string"),
    Field("ID_cliente", "bigint", "id_cliente", "bigint"),
    Field("Nome_cliente", "string", "nome_cliente", "string"),
    Field("Genero_cliente", "string", "genero_cliente", "string"),
    Field("Idade_cliente", "bigint", "idade_cliente", "int"),
    Field("Cidade_cliente", "string", "cidade_cliente", "string"),
    Field("UF_cliente", "string", "uf_cliente", "string"),
    Field("Regiao_cliente", "string", "regiao_cliente", "string"),
    Field("Avaliacao", "bigint", "avaliacao", "int"),
]

INVENTORY_MAPPING = [
    Field("ID_estoque", "bigint", "id_estoque", "bigint"),
    Field("ID_produto", "bigint", "id_produto", "bigint"),
    Field("Produto", "string", "produto", "string"),
    Field("Categoria_produto", "string", "categoria_produto", "string"),
    Field("Data", "date", "data", "date"),
    Field("Horario", "timestamp_ntz", "horario", "timestamp_ntz"),
    Field("Quantidade_em_estoque", "bigint", "quantidade_em_estoque", "int"),
    Field("Quantidade_novos_produtos", "bigint", "quantidade_novos_produtos", "int"),
    Field("Quantidade_vendida", "bigint", "quantidade_vendida", "int"),
]


def social_mapping(id_column: str = "id_social") -> list[Field]:
    """Social mapping; the key's silver name is a parameter (``id_social`` by default)."""
    return [
        Field("ID_social", "bigint", id_column, "bigint"),
        Field("Data", "date", "data", "date"),
        Field("Influencia_autor", "bigint", "influencia_autor", "int"),
        Field("Plataforma", "string", "plataforma", "string"),
        Field("Nome_produto", "string", "produto", "string"),
        Field("Categoria_produto", "string", "categoria_produto", "string"),
        Field("Avaliacao", "int", "avaliacao", "int"),
        Field("Comentario", "string", "comentario", "string"),
    ]


SOCIAL_MAPPING = social_mapping()

# What each job needs from its raw table: every raw column with its declared type.
RAW_MAPPINGS = {
    "sales": mapping.mapping_from_schema(raw.SALES_RAW_SCHEMA),
    "inventory": mapping.mapping_from_schema(raw.INVENTORY_RAW_SCHEMA),
    "social": mapping.mapping_from_schema(raw.SOCIAL_RAW_SCHEMA),
}
RAW_TABLE_OF = {"sales": raw.SALES_RAW, "inventory": raw.INVENTORY_RAW, "social": raw.SOCIAL_RAW}


# --------------------------------------------------------------------------- transforms

def clean_sales(bronze: DataFrame, states: DataFrame, products: DataFrame) -> DataFrame:
    """Sales bronze -> silver (lazy; one row per raw row).

    Two broadcast lookups add the state code and the catalogue category; one
    projection then builds the date, the timestamp and the 19 typed columns.
    """
    mapping.check(bronze.schema, RAW_MAPPINGS["sales"])
    df = lookups.attach(bronze, "UF_cliente", states, key="Nome_estado", value="UF", out="__uf")
    df = lookups.attach(df, "Produto", products, key="Produto", value="Categoria_produto", out="__category")
    data = C.date_from_parts("Ano", "Mes", "Dia")
    return mapping.conform(df, SALES_MAPPING, derived={
        "Data": data,
        "Horario": C.timestamp_on_date("Horario", data),
        "UF_cliente": F.col("__uf"),
        "Categoria_produto": F.coalesce(F.col("Categoria_produto"), F.col("__category")),
    })


def clean_inventory(bronze: DataFrame) -> DataFrame:
    """Inventory bronze -> silver (lazy; one row per raw row)."""
    mapping.check(bronze.schema, RAW_MAPPINGS["inventory"])
    data = C.parse_date_pattern("Data", "yyyy/MM/dd")
    return mapping.conform(bronze, INVENTORY_MAPPING, derived={
        "Produto": C.normalize_separators("Produto"),
        "Data": data,
        "Horario": C.timestamp_on_date("Horario", data),
    })


def clean_social(bronze: DataFrame, id_column: str = "id_social") -> DataFrame:
    """Social bronze -> silver (lazy; one row per raw row).

    The rating is read from the original comment before the marker is removed.
    """
    mapping.check(bronze.schema, RAW_MAPPINGS["social"])
    return mapping.conform(bronze, social_mapping(id_column), derived={
        "Data": C.iso_date("Data"),
        "Avaliacao": C.extract_rating("Comentario"),
        "Comentario": C.strip_rating("Comentario"),
    })


# --------------------------------------------------------------------------- frames from a raw folder

def sales_frame(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned sales from a raw folder (lazy)."""
    return clean_sales(raw.read_raw(spark, raw_dir, raw.SALES_RAW),
                       raw.read_raw(spark, raw_dir, raw.STATES),
                       raw.read_raw(spark, raw_dir, raw.PRODUCTS))


def inventory_frame(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned inventory readings from a raw folder (lazy)."""
    return clean_inventory(raw.read_raw(spark, raw_dir, raw.INVENTORY_RAW))


def social_frame(spark: SparkSession, raw_dir: str, id_column: str = "id_social") -> DataFrame:
    """Cleaned social posts from a raw folder (lazy)."""
    return clean_social(raw.read_raw(spark, raw_dir, raw.SOCIAL_RAW), id_column)


FRAMES = {"sales": sales_frame, "inventory": inventory_frame, "social": social_frame}
SILVER_NAMES = {"sales": SALES_SILVER, "inventory": INVENTORY_SILVER, "social": SOCIAL_SILVER}


# --------------------------------------------------------------------------- jobs

def run_job(spark: SparkSession, which: str, raw_dir: str, table: str | None = None,
            path: str | None = None, job_name: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Run one silver job: check the mapping, clean, publish, and return the published table."""
    table = table or SILVER_NAMES[which]
    path = path or lake.default_table_path(spark, "silver", table)
    spark.sparkContext.setJobDescription(job_name or f"{which} silver job")
    try:
        raw_df = raw.read_raw(spark, raw_dir, RAW_TABLE_OF[which])
        mapping.check(raw_df.schema, RAW_MAPPINGS[which])
        return lake.publish(FRAMES[which](spark, raw_dir), table, path, mode=mode)
    finally:
        spark.sparkContext.setJobDescription(None)


def run_catalog_job(spark: SparkSession, which: str, source: str, states: DataFrame, products: DataFrame,
                    table: str | None = None, path: str | None = None) -> DataFrame:
    """Run one silver job on the catalog table ``source`` instead of a raw file, and return the published table.

    ``states`` and ``products`` are the lookups of the sales job; the other jobs do not read them.
    """
    table = table or SILVER_NAMES[which]
    bronze = spark.table(source)
    cleaned = {"sales": lambda: clean_sales(bronze, states, products), "inventory": lambda: clean_inventory(bronze),
               "social": lambda: clean_social(bronze)}[which]()
    return lake.publish(cleaned, table, path or lake.default_table_path(spark, "silver", table))


def run_job_with_checks(spark: SparkSession, which: str, raw_dir: str, rules, table: str | None = None,
                        path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run one silver job and evaluate quality ``rules`` in the same pass as its write.

    Returns ``(published_table, outcomes)``.  The rules' aggregate metrics are
    observed while the table is written, so the checks cost no extra scan of
    the raw data; uniqueness rules group the written table's key column.
    """
    from vitrine.operators import quality
    table = table or SILVER_NAMES[which]
    path = path or lake.default_table_path(spark, "silver", table)
    raw_df = raw.read_raw(spark, raw_dir, RAW_TABLE_OF[which])
    mapping.check(raw_df.schema, RAW_MAPPINGS[which])
    observed, finish = quality.observe(FRAMES[which](spark, raw_dir), rules, name=f"{table}_quality")
    published = lake.publish(observed, table, path)
    return published, finish(published)


def run_sales_job(spark: SparkSession, raw_dir: str, job_name: str = "sales_silver", **kw) -> DataFrame:
    """Publish ``sales_silver``; ``job_name`` labels the Spark jobs it runs."""
    return run_job(spark, "sales", raw_dir, job_name=job_name, **kw)


def run_inventory_job(spark: SparkSession, raw_dir: str, job_name: str = "inventory_silver", **kw) -> DataFrame:
    """Publish ``inventory_silver``; ``job_name`` labels the Spark jobs it runs."""
    return run_job(spark, "inventory", raw_dir, job_name=job_name, **kw)


def run_social_job(spark: SparkSession, raw_dir: str, job_name: str = "social_silver", **kw) -> DataFrame:
    """Publish ``social_silver``; ``job_name`` labels the Spark jobs it runs."""
    return run_job(spark, "social", raw_dir, job_name=job_name, **kw)
