"""Each cleaning, storage and checking step on its own, applied to the raw tables.

The silver jobs chain these steps; running one alone shows what it does to
the whole raw table, and lets a data team inspect or re-run a single step.
All functions take (spark, raw_dir) and return a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import cleaning as C
from vitrine.operators import lookups, mapping
from vitrine.operators import quality as Q
from vitrine.operators import aggregates
from vitrine.operators.aggregates import average_by
from vitrine.plans import quality_reports, silver
from vitrine.sources import lake, raw

SOCIAL_RULES = {r.rule_id: r for r in quality_reports.social_ruleset()}


def _sales_raw(spark, d):
    return raw.read_raw(spark, d, raw.SALES_RAW)


def _inventory_raw(spark, d):
    return raw.read_raw(spark, d, raw.INVENTORY_RAW)


def _social_raw(spark, d):
    return raw.read_raw(spark, d, raw.SOCIAL_RAW)


# ------------------------------------------------------------------ sources and sinks

def scan_parquet(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw social table as stored, read by path with its embedded schema."""
    return raw.read_parquet(spark, raw.table_path(raw_dir, raw.SOCIAL_RAW))


def scan_catalog_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw sales table read back by name from the catalog after it is landed."""
    from vitrine.plans import storage_jobs
    storage_jobs.ingest_bronze(spark, raw_dir)
    return spark.table("sales_bronze")


def sink_parquet(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned social posts written as Snappy Parquet to a new folder and read back."""
    df = silver.social_frame(spark, raw_dir)
    target = f"{lake.lake_root(spark)}/exports/social_silver_{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(target)
    return spark.read.parquet(target)


def sink_catalog_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned social posts published as catalog table social_silver and read back by name."""
    silver.run_social_job(spark, raw_dir)
    return spark.table(silver.SOCIAL_SILVER)


# ------------------------------------------------------------------ projections and casts

def derive_column(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sales with a sale date column derived from the year, month and day parts."""
    return _sales_raw(spark, raw_dir).withColumns({"Data": C.date_from_parts("Ano", "Mes", "Dia")})


def drop_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sales with the derived date and without the three date parts."""
    return derive_column(spark, raw_dir).drop("Dia", "Mes", "Ano")


def apply_mapping(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw inventory conformed to the declared mapping: selected, ordered, renamed, retyped."""
    identity = [mapping.Field(f.source, f.source_type, f.target, f.target_type)
                for f in silver.INVENTORY_MAPPING if f.source not in ("Data", "Horario")]
    return mapping.conform(_inventory_raw(spark, raw_dir), identity)


def cast_long_to_int(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales quantities, ages and ratings narrowed to int (values outside int become NULL)."""
    s = _sales_raw(spark, raw_dir)
    return s.select("ID_venda", C.narrow_int("Quantidade").alias("quantidade"),
                    C.narrow_int("Idade_cliente").alias("idade_cliente"), C.narrow_int("Avaliacao").alias("avaliacao"))


def cast_string_to_int(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rating text taken from each comment, as an int (empty text becomes NULL)."""
    s = _social_raw(spark, raw_dir)
    text = F.regexp_extract("Comentario", C.RATING_EXTRACT_PATTERN, 1)
    return s.select("ID_social", text.alias("rating_text"), text.try_cast("int").alias("avaliacao"))


def cast_string_to_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Social post dates read as ISO dates, beside the raw text."""
    s = _social_raw(spark, raw_dir)
    return s.select("ID_social", F.col("Data").alias("raw_date"), C.iso_date("Data").alias("data"))


def cast_string_to_timestamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales times of day turned into timestamps on the sale date, beside the raw text."""
    s = _sales_raw(spark, raw_dir)
    data = C.date_from_parts("Ano", "Mes", "Dia")
    return s.select("ID_venda", F.col("Horario").alias("raw_time"), data.alias("data"), C.timestamp_on_date("Horario", data).alias("horario"))


# ------------------------------------------------------------------ string, date and math functions

def concat_with_separator(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Year, month and day of each sale joined with '-', NULL parts skipped."""
    s = _sales_raw(spark, raw_dir)
    return s.select("ID_venda", C.concat_with_separator("-", "Ano", "Mes", "Dia").alias("date_text"))


def date_from_parts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sale dates built from the year, month and day parts."""
    s = _sales_raw(spark, raw_dir)
    return s.select("ID_venda", "Ano", "Mes", "Dia", C.date_from_parts("Ano", "Mes", "Dia").alias("data"))


def parse_date_pattern(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inventory dates read with the strict yyyy/MM/dd pattern, beside the raw text."""
    s = _inventory_raw(spark, raw_dir)
    return s.select("ID_estoque", F.col("Data").alias("raw_date"), C.parse_date_pattern("Data").alias("data"))


def normalize_separators(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inventory product names with every '_' replaced by a space, beside the raw names."""
    s = _inventory_raw(spark, raw_dir)
    return s.select("ID_estoque", F.col("Produto").alias("raw_product"), C.normalize_separators("Produto").alias("produto"))


def extract_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rating digit of each comment's first marker."""
    s = _social_raw(spark, raw_dir)
    return s.select("ID_social", C.extract_rating("Comentario").alias("avaliacao"))


def strip_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each comment without its rating markers."""
    s = _social_raw(spark, raw_dir)
    return s.select("ID_social", C.strip_rating("Comentario").alias("comentario"))


def round_to_scale(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean rating per product rounded half away from zero to two decimals."""
    p = silver.social_frame(spark, raw_dir)
    return p.groupBy("produto").agg(C.round_to_scale(F.avg("avaliacao"), 2).alias("media"))


# ------------------------------------------------------------------ lookups

def recode_by_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales customer states recoded from full names to two-letter codes."""
    s = _sales_raw(spark, raw_dir).select("ID_venda", F.col("UF_cliente").alias("raw_state"),
                                          F.col("UF_cliente").alias("state_code"))
    states = raw.read_raw(spark, raw_dir, raw.STATES)
    return lookups.recode(s, "state_code", states, key="Nome_estado", value="UF")


def fill_from_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales categories with the missing ones filled from the product catalogue."""
    s = _sales_raw(spark, raw_dir).select("ID_venda", "Produto", F.col("Categoria_produto").alias("raw_category"),
                                          F.col("Categoria_produto").alias("filled_category"))
    products = raw.read_raw(spark, raw_dir, raw.PRODUCTS)
    return lookups.fill_missing(s, "filled_category", by="Produto", lookup=products, key="Produto",
                                value="Categoria_produto")


# ------------------------------------------------------------------ aggregation, order, preview

def group_average(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unrounded mean rating per platform (NULL platform is a group)."""
    return average_by(silver.social_frame(spark, raw_dir), "plataforma", "avaliacao", "media_produtos")


def profile_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Position, type, non-NULL count and row count of every cleaned social column."""
    return Q.profile(silver.social_frame(spark, raw_dir), silver.SOCIAL_SILVER)


def order_by(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products by number of posts, most first, ties by name."""
    p = silver.social_frame(spark, raw_dir).groupBy("produto").agg(F.count("*").alias("posts"))
    return aggregates.order_by(p, "posts", "produto", descending=True)


def preview_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten cleaned social posts with the smallest ids."""
    return quality_reports.preview(silver.social_frame(spark, raw_dir), 10, key="id_social")


def tail_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw social posts with the five greatest ids."""
    return quality_reports.bronze_tail(_social_raw(spark, raw_dir), "ID_social")


# ------------------------------------------------------------------ quality rules, one type at a time

def _rules(spark, raw_dir, *ids) -> DataFrame:
    return Q.evaluate(silver.social_frame(spark, raw_dir), [SOCIAL_RULES[i] for i in ids])


def dq_row_count(spark, raw_dir):
    """Rule 1 of the social ruleset: the row count lies in the declared range."""
    return _rules(spark, raw_dir, 1)


def dq_is_complete(spark, raw_dir):
    """The social ruleset's completeness rules: each listed column has no NULL."""
    return _rules(spark, raw_dir, 2, 6, 7, 10, 13, 15, 18, 23)


def dq_standard_deviation(spark, raw_dir):
    """The social ruleset's spread rules: population standard deviation in a range."""
    return _rules(spark, raw_dir, 3, 8, 21)


def dq_uniqueness(spark, raw_dir):
    """The social ruleset's uniqueness rule on the post id."""
    return _rules(spark, raw_dir, 4)


def dq_values_compare(spark, raw_dir):
    """The social ruleset's upper-bound rules on the post id and the rating."""
    return _rules(spark, raw_dir, 5, 22)


def dq_values_between(spark, raw_dir):
    """The social ruleset's range rule on author reach (ends excluded)."""
    return _rules(spark, raw_dir, 9)


def dq_values_in_set(spark, raw_dir):
    """The social ruleset's value-set rules on platform, category and rating."""
    return _rules(spark, raw_dir, 11, 16, 19)


def dq_values_threshold(spark, raw_dir):
    """The social ruleset's thresholded value-set rule on the rating."""
    return _rules(spark, raw_dir, 20)


def dq_column_length(spark, raw_dir):
    """The social ruleset's text-length rules (characters, ends excluded)."""
    return _rules(spark, raw_dir, 12, 14, 17, 24)


def dq_completeness(spark, raw_dir):
    """The example completeness rule (non-NULL share strictly between 0.4 and 0.8) on every social column."""
    df = silver.social_frame(spark, raw_dir)
    return Q.evaluate(df, [Q.completeness_between(i + 1, c, 0.4, 0.8) for i, c in enumerate(df.columns)])


def dq_column_count(spark, raw_dir):
    """The example column-count rule (more than ten columns) on the social silver table."""
    return Q.evaluate(silver.social_frame(spark, raw_dir), [Q.column_count_above(1, 10)])


def dq_ruleset(spark, raw_dir):
    """All 24 rules of the social ruleset evaluated together, one outcome row each."""
    return quality_reports.social_quality_ruleset(silver.social_frame(spark, raw_dir))


def dq_suggest_rules(spark, raw_dir):
    """Rules with bounds derived from the social silver table's own statistics."""
    return quality_reports.rule_suggestions(spark, {silver.SOCIAL_SILVER: silver.social_frame(spark, raw_dir)})
