"""Raw (bronze) tables: names, declared schemas and readers.

The raw files are read with Spark's Parquet reader, so filters and column
selections made later reach the scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.types import struct

SALES_RAW = "vendas_bronze"
INVENTORY_RAW = "estoques_bronze"
SOCIAL_RAW = "redes_sociais_bronze"
PRODUCTS = "produtos"
STATES = "estados"
CATEGORY_PERIODS = "catalogo_vigencia"


def _schema(spec: str) -> T.StructType:
    return struct(spec)


# Declared schemas of the three raw tables, in column order.
SALES_RAW_SCHEMA = _schema(
    "ID_venda BIGINT, Dia BIGINT, Mes BIGINT, Ano BIGINT, Horario STRING, Canal_venda STRING, "
    "Origem_venda STRING, ID_produto BIGINT, Produto STRING, Categoria_produto STRING, "
    "Preco_unitario DOUBLE, Quantidade BIGINT, Metodo_pagamento STRING, ID_cliente BIGINT, "
    "Nome_cliente STRING, Genero_cliente STRING, Idade_cliente BIGINT, Cidade_cliente STRING, "
    "UF_cliente STRING, Regiao_cliente STRING, Avaliacao BIGINT")

INVENTORY_RAW_SCHEMA = _schema(
    "ID_estoque BIGINT, ID_produto BIGINT, Produto STRING, Categoria_produto STRING, Data STRING, "
    "Horario STRING, Quantidade_em_estoque BIGINT, Quantidade_novos_produtos BIGINT, "
    "Quantidade_vendida BIGINT")

SOCIAL_RAW_SCHEMA = _schema(
    "ID_social BIGINT, Data STRING, Influencia_autor BIGINT, Plataforma STRING, Nome_produto STRING, "
    "Categoria_produto STRING, Comentario STRING")

PRODUCTS_SCHEMA = _schema("ID_produto BIGINT, Produto STRING, Categoria_produto STRING")
STATES_SCHEMA = _schema("UF STRING, Nome_estado STRING, Regiao STRING")

RAW_SCHEMAS = {
    SALES_RAW: SALES_RAW_SCHEMA,
    INVENTORY_RAW: INVENTORY_RAW_SCHEMA,
    SOCIAL_RAW: SOCIAL_RAW_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    STATES: STATES_SCHEMA,
}

# Id column of each raw table.
RAW_KEYS = {SALES_RAW: "ID_venda", INVENTORY_RAW: "ID_estoque", SOCIAL_RAW: "ID_social"}


def table_path(raw_dir: str, name: str) -> str:
    """Location of a raw table inside a folder of raw Parquet files."""
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet by path with its embedded schema."""
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table from a folder of raw Parquet files, schema as stored."""
    return read_parquet(spark, table_path(raw_dir, name))
