"""Structured Streaming versions of the cleaning jobs and live reports.

Raw files landing in a folder are read as a stream with the declared raw
schema (never inferred).  Each query keeps its progress and state in a
checkpoint folder next to its output, so a stopped query resumes where it
stopped: the file source remembers which files it has read, the file sink
commits each micro-batch exactly once through its metadata log, and stateful
operators (de-duplication, aggregation) restore their state.

Sinks:

* append-only results (cleaned rows, de-duplicated rows, alerts) go to a
  Parquet file sink registered in the catalog;
* continuously updated aggregates run in complete mode and each micro-batch
  publishes the whole (small) result as a new table version.

Stateful de-duplication without a watermark keeps every key seen, because a
copy may arrive however late; on a large cluster run these
queries with the RocksDB state store provider so that state lives on disk.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.cleaning import revenue
from vitrine.plans import silver
from vitrine.sources import lake, raw


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_dir`` with a declared schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def stream_home(spark: SparkSession, name: str, landing_dir: str, output: DataFrame | None = None) -> str:
    """Output and checkpoint folder of one stream.

    Stable for the same name, landing folder and output schema, so a restart
    resumes; a query whose output schema changed starts a fresh home instead of
    resuming from an incompatible checkpoint.
    """
    key = landing_dir.rstrip("/") + ("|" + output.schema.json() if output is not None else "")
    tag = hashlib.sha1(key.encode()).hexdigest()[:10]
    return f"{lake.lake_root(spark)}/streams/{name}_{tag}"


def _register_path(spark: SparkSession, table: str, path: str, schema: T.StructType) -> DataFrame:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _run(writer, stop_after: int | None):
    """Start a query that consumes the available input; with ``stop_after``, stop it after that many
    committed micro-batches (a stop partway through, as when a job is interrupted)."""
    q = writer.trigger(availableNow=True).start()
    if stop_after is None:
        q.awaitTermination()
    else:
        while q.isActive and len(q.recentProgress) < stop_after:
            q.awaitTermination(0.05)
        q.stop()
    if q.exception():
        raise q.exception()


def run_append(df: DataFrame, table: str, home: str, stop_after: int | None = None) -> DataFrame:
    """Run an append-mode stream into a Parquet file sink until the available input is consumed."""
    spark = df.sparkSession
    data, ckpt = f"{home}/data", f"{home}/_checkpoint"
    writer = df.writeStream.format("parquet").option("path", data).option("checkpointLocation", ckpt) \
        .outputMode("append")
    _run(writer, stop_after)
    return _register_path(spark, table, data, df.schema)


def run_complete(df: DataFrame, table: str, home: str, stop_after: int | None = None) -> DataFrame:
    """Run a complete-mode aggregate; every micro-batch publishes the full result as a table version."""
    spark = df.sparkSession
    path = f"{home}/table"

    def publish(batch: DataFrame, batch_id: int) -> None:
        lake.publish(batch, table, path)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", f"{home}/_checkpoint") \
        .foreachBatch(publish)
    _run(writer, stop_after)
    # Read back this stream's newest published version (the micro-batches published it through the
    # stream's own session, possibly in an earlier process).
    versions = sorted(_list_versions(spark, path))
    if not versions:
        return spark.createDataFrame([], df.schema)
    latest = versions[-1]
    if lake.table_location(spark, table) != latest:
        return _register_path(spark, table, latest, spark.read.parquet(latest).schema)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders whose write finished."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    folders = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("v")]
    return [f.toString() for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]


# --------------------------------------------------------------------------- stream definitions

def social_cleaned(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw posts cleaned as the social silver job cleans them."""
    src = read_landing(spark, landing_dir, raw.SOCIAL_RAW_SCHEMA, file_glob, max_files_per_trigger)
    return silver.clean_social(src)


def sales_cleaned(spark: SparkSession, landing_dir: str, states: DataFrame, products: DataFrame,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw sales cleaned as the sales silver job cleans them (lookups joined as static tables)."""
    src = read_landing(spark, landing_dir, raw.SALES_RAW_SCHEMA, file_glob, max_files_per_trigger)
    return silver.clean_sales(src, states, products)


def inventory_cleaned(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw readings cleaned as the inventory silver job cleans them."""
    src = read_landing(spark, landing_dir, raw.INVENTORY_RAW_SCHEMA, file_glob, max_files_per_trigger)
    return silver.clean_inventory(src)


def dedup_posts(cleaned: DataFrame) -> DataFrame:
    """Keep the first arrival of each post id; later copies are dropped however late."""
    return cleaned.dropDuplicates(["id_social"])


def platform_rating(cleaned: DataFrame) -> DataFrame:
    """Running per-platform posts, rated posts and unrounded mean rating."""
    return cleaned.groupBy("plataforma").agg(F.count("*").alias("posts"), F.count("avaliacao").alias("rated"),
                                             F.avg("avaliacao").alias("mean_rating"))


def daily_revenue(cleaned_sales: DataFrame) -> DataFrame:
    """Revenue and sales per sale date, counting each sale id once (late rows included)."""
    once = cleaned_sales.select("id_venda", "data", "preco_unitario", "quantidade").dropDuplicates(["id_venda"])
    return once.where(F.col("data").isNotNull()).groupBy("data").agg(
        F.count("*").alias("sales_count"), F.sum(revenue()).alias("revenue"))


ALERT_COLUMNS = ["id_estoque", "id_produto", "produto", "data", "horario", "quantidade_em_estoque"]


def stockout_alerts(cleaned_inventory: DataFrame) -> DataFrame:
    """One alert per distinct cleaned reading at or below zero stock."""
    out = cleaned_inventory.where(F.col("quantidade_em_estoque") <= 0)
    return out.dropDuplicates(cleaned_inventory.columns).select(*ALERT_COLUMNS)

