"""Jobs that land, publish, append to and merge into catalog tables.

Merges on plain Parquet are copy-on-write: the merged table is written as a
new version folder and the catalog entry is switched to it only when the
write has finished, so a merge that stops partway leaves the table as it was
and re-applying a batch yields the same table.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators import mapping
from vitrine.operators.aggregates import last_by, one_per_key
from vitrine.operators.changes import differing_hashes
from vitrine.plans import inventory_reports, sales_reports, silver
from vitrine.sources import lake, raw

BRONZE_NAMES = {raw.SALES_RAW: "sales_bronze", raw.INVENTORY_RAW: "inventory_bronze", raw.SOCIAL_RAW: "social_bronze"}
_STOPPED = "run stopped on purpose"


def ingest_bronze(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Land the three raw tables unchanged, register them, and report what was landed.

    The schema of each catalog table is the one discovered in the files.
    Rerunning publishes a fresh copy, so counts never double.
    """
    root = root or f"{lake.lake_root(spark)}/bronze"

    def land(item):
        source, name = item
        table = lake.publish(raw.read_raw(spark, raw_dir, source), name, f"{root}/{name}")
        return table.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(table.columns)).cast("int").alias("column_count"), "row_count")

    # The three copies are independent jobs on different tables: submit them together.
    with ThreadPoolExecutor(max_workers=len(BRONZE_NAMES)) as pool:
        rows = list(pool.map(land, BRONZE_NAMES.items()))
    return reduce(DataFrame.unionByName, rows)


def partitioned_sales_silver(spark: SparkSession, raw_dir: str, table: str = "sales_silver_by_month",
                             path: str | None = None) -> DataFrame:
    """Publish sales silver partitioned by year and month of the sale date; rows per partition.

    Readers that filter on ``ano`` and ``mes`` read only the matching folders.
    """
    path = path or lake.default_table_path(spark, "silver", table)
    df = silver.sales_frame(spark, raw_dir).withColumns(
        {"ano": F.year("data").cast("int"), "mes": F.month("data").cast("int")})
    published = lake.publish(df, table, path, partition_by=["ano", "mes"])
    return published.groupBy("ano", "mes").agg(F.count("*").alias("row_count"))


def social_silver_wider_append(spark: SparkSession, raw_dir: str, table: str = "social_silver_appended",
                               path: str | None = None, split_date: str = "2024-01-01") -> DataFrame:
    """Publish posts before ``split_date`` (or undated), then append later posts with a new column."""
    path = path or lake.default_table_path(spark, "silver", table)
    social = silver.social_frame(spark, raw_dir)
    early = social.where(F.col("data").isNull() | (F.col("data") < F.lit(split_date).cast("date")))
    late = social.where(F.col("data") >= F.lit(split_date).cast("date")) \
                 .withColumn("comprimento_comentario", F.length("comentario").cast("int"))
    lake.publish(early, table, path)
    return lake.append(late, table)


def silver_restart_recovery(spark: SparkSession, raw_dir: str, interrupt: bool = True) -> DataFrame:
    """Rerun the three silver jobs after a stopped run and check every raw row is published once.

    The stopped run has written some of its files when a late task fails, so
    the catalog keeps the previous version.
    """
    def recover(which: str) -> DataFrame:
        silver.run_job(spark, which, raw_dir)
        if interrupt:
            _stopped_run(spark, which, raw_dir)
        published = silver.run_job(spark, which, raw_dir)
        expected = silver.FRAMES[which](spark, raw_dir)
        raw_df = raw.read_raw(spark, raw_dir, silver.RAW_TABLE_OF[which])
        return _compare(silver.SILVER_NAMES[which], published, expected, raw_df)

    # The three tables are independent: their runs are submitted together.
    with ThreadPoolExecutor(max_workers=3) as pool:
        report = list(pool.map(recover, ("sales", "inventory", "social")))
    return reduce(DataFrame.unionByName, report)


def _stopped_run(spark: SparkSession, which: str, raw_dir: str) -> str:
    """Write a new version whose last task fails after others have written their files; its folder."""
    name = silver.SILVER_NAMES[which]
    location = lake._new_version(lake.default_table_path(spark, "silver", name))
    # With more tasks than run at once, the last one starts when others are done.
    tasks = 2 * spark.sparkContext.defaultParallelism + 1
    stop = F.when(F.spark_partition_id() == tasks - 1, F.raise_error(F.lit(_STOPPED)).cast("boolean")).otherwise(True)
    # Version 2 of the commit algorithm leaves the files of finished tasks in place, as a killed run would.
    writer = (silver.FRAMES[which](spark, raw_dir).repartition(tasks).where(stop).write.mode("errorifexists")
              .option("mapreduce.fileoutputcommitter.algorithm.version", "2"))
    try:
        writer.parquet(location)
    except Exception as error:
        if _STOPPED not in str(error):
            raise
    return location


def _compare(name: str, published: DataFrame, expected: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Row counts and multiset equality of a published table against its defined output."""
    diff = differing_hashes(published.select(*expected.columns), expected)
    differing = diff.agg(F.count("*").alias("__d"))
    counts = published.agg(F.count("*").alias("row_count"))
    raw_counts = raw_df.agg(F.count("*").alias("raw_row_count"))
    parts = counts.select(F.lit(name).alias("table_name"), "row_count", F.lit(None).cast("bigint").alias("raw_row_count"),
                          F.lit(None).cast("bigint").alias("__d")) \
        .unionByName(raw_counts.select(F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("row_count"),
                                       "raw_row_count", F.lit(None).cast("bigint").alias("__d"))) \
        .unionByName(differing.select(F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("row_count"),
                                      F.lit(None).cast("bigint").alias("raw_row_count"), "__d"))
    return parts.groupBy("table_name").agg(F.max("row_count").alias("row_count"),
                                           F.max("raw_row_count").alias("raw_row_count"),
                                           (F.max("__d") == 0).alias("same_rows"))


# ------------------------------------------------------------------ merges

def merge_by_key(spark: SparkSession, table: str, path: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into ``table`` by ``key``: new keys are inserted, existing keys replaced.

    The batch is first reduced to one row per key.  The merged result is
    published as a new version (copy-on-write), so the merge is atomic and
    applying the same batch twice changes nothing.
    """
    b = one_per_key(batch, key)
    if not lake.table_exists(spark, table):
        return lake.publish(b, table, path)
    current = spark.table(table)
    kept = current.join(b.select(key), key, "left_anti")
    merged = kept.unionByName(b.select(*current.columns))
    return lake.publish(merged, table, path)


def sale_month() -> dict:
    """Partition columns of merged sales: year and month of the sale date, 0 when the date is unknown."""
    return {"__ano": F.coalesce(F.year("data"), F.lit(0)), "__mes": F.coalesce(F.month("data"), F.lit(0))}


def _view_properties(spark: SparkSession, name: str) -> dict[str, str]:
    if not lake.table_exists(spark, name):
        return {}
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _view_version(spark: SparkSession, name: str) -> str | None:
    """The version table a merged view currently reads."""
    return _view_properties(spark, name).get("vitrine.version_table")


def _view_locations(spark: SparkSession, name: str) -> dict[tuple, str]:
    """Folder of every partition of the version a merged view reads, kept in the view's properties."""
    raw_json = _view_properties(spark, name).get("vitrine.partition_locations")
    return {tuple(int(v) for v in k.split("/")): loc for k, loc in json.loads(raw_json).items()} if raw_json else {}


def merge_by_key_partitioned(spark: SparkSession, name: str, path: str, batch: DataFrame, key: str,
                             partitions: dict) -> DataFrame:
    """Merge ``batch`` into view ``name`` by ``key``, rewriting only the partitions it touches.

    The data lives in version tables partitioned by ``partitions`` (column ->
    expression over the data).  A merge finds the touched partitions: those
    that receive batch rows and those that now hold one of the batch's keys (a
    semi-join reading only the key and partition columns).  Only those
    partitions are rewritten, into a new version folder; the new version table
    reuses the previous version's folders for every other partition.  Readers
    go through the view, which one catalog statement switches to the new
    version, so a merge that stops partway leaves the view on the old version,
    and re-applying a batch rewrites the same partitions with the same rows.
    The view's properties record the version table and every partition folder.
    """
    parts = list(partitions)
    # The batch is read several times below, so it is computed once and stored.
    b = lake.checkpoint_table(one_per_key(batch, key).withColumns(partitions), "merge_batch")
    current = _view_version(spark, name)
    if current is None:
        kept: dict[tuple, str] = {}
        rows = b
    else:
        cur = spark.table(current)
        holding = cur.select(key, *parts).join(b.select(key), key, "left_semi").select(*parts)
        # The touched partitions are a small set (at most the number of partitions).
        touched = {tuple(r) for r in holding.union(b.select(*parts)).distinct().collect()}
        code = F.concat_ws("/", *[F.col(p).cast("string") for p in parts])
        old_rows = cur.where(code.isin(["/".join(str(v) for v in t) for t in touched])) \
                      .join(b.select(key), key, "left_anti")
        rows = old_rows.select(*b.columns).unionByName(b)
        kept = {k: v for k, v in _view_locations(spark, name).items() if k not in touched}
    return publish_partitions(spark, name, path, rows, parts, kept)


def publish_partitions(spark: SparkSession, name: str, path: str, rows: DataFrame, parts: list[str],
                       kept: dict[tuple, str], properties: dict[str, str] | None = None) -> DataFrame:
    """Switch view ``name`` to a new version made of the partitions in ``rows`` and the folders in ``kept``.

    Partition columns are whole numbers and do not show in the view; ``properties`` are stored with it.
    """
    version = lake._new_version(path)
    version_table = f"{name}_v{version.rsplit('/v', 1)[1].split('_')[0]}"
    data_cols = [c for c in rows.columns if c not in parts]
    # Rebalance by the partition columns: few files per partition, and adaptive execution splits a large one.
    rows = rows.hint("rebalance", *parts)
    rows.write.mode("errorifexists").option("compression", "snappy").partitionBy(*parts).parquet(version)
    schema = rows.schema
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in parts)
    pcols = ", ".join(f"`{p}` {schema[p].dataType.simpleString()}" for p in parts)
    spark.sql(f"CREATE TABLE {version_table} ({cols}, {pcols}) USING parquet PARTITIONED BY ({', '.join(parts)}) "
              f"LOCATION '{version}'")
    spark.catalog.recoverPartitions(version_table)
    written = {}
    for row in spark.sql(f"SHOW PARTITIONS {version_table}").collect():
        spec = dict(kv.split("=", 1) for kv in row[0].split("/"))
        written[tuple(int(spec[p]) for p in parts)] = version + "/" + row[0]
    if kept:
        specs = " ".join("PARTITION (" + ", ".join(f"{p}={v}" for p, v in zip(parts, values)) + f") LOCATION '{loc}'"
                         for values, loc in kept.items())
        spark.sql(f"ALTER TABLE {version_table} ADD {specs}")
    locations = {"/".join(str(v) for v in k): loc for k, loc in {**kept, **written}.items()}
    return _switch_view(spark, name, version_table, data_cols, json.dumps(locations), properties)


def _switch_view(spark: SparkSession, name: str, version_table: str, columns: list[str],
                 locations: str = "{}", properties: dict[str, str] | None = None) -> DataFrame:
    """Point view ``name`` at ``columns`` of a version table by one catalog statement."""
    if lake.table_exists(spark, name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")  # published as a plain table before; a view cannot replace it in one step
    quoted = locations.replace("'", "\\'")
    select = ", ".join(f"`{c}`" for c in columns)
    more = "".join(f", '{k}' = '{v}'" for k, v in (properties or {}).items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('vitrine.version_table' = '{version_table}', "
              f"'vitrine.partition_locations' = '{quoted}'{more}) AS SELECT {select} FROM {version_table}")
    return spark.table(name)


def sales_silver_upsert(spark: SparkSession, raw_dir: str, table: str = "sales_silver_merged",
                        path: str | None = None, repeat_year: int | None = None) -> DataFrame:
    """Merge raw sales into a silver table year by year (NULL year last), one year applied twice.

    The merged table is partitioned by sale month, so a yearly batch rewrites
    only the months it touches (see ``merge_by_key_partitioned``).  The batches
    are merged under a working name; readers of ``table`` see the old rows until
    all of them are in, also if the run is stopped.
    """
    path = path or lake.default_table_path(spark, "silver", table)
    working = f"{table}_{uuid.uuid4().hex[:8]}"
    bronze = raw.read_raw(spark, raw_dir, raw.SALES_RAW)
    mapping.check(bronze.schema, silver.RAW_MAPPINGS["sales"])
    states = raw.read_raw(spark, raw_dir, raw.STATES)
    products = raw.read_raw(spark, raw_dir, raw.PRODUCTS)
    # The batch boundaries are the distinct years: a handful of values.
    years = sorted(r[0] for r in bronze.select("Ano").where(F.col("Ano").isNotNull()).distinct().collect())
    batches = [F.col("Ano") == y for y in years] + [F.col("Ano").isNull()]
    order = list(range(len(batches)))
    again = years.index(repeat_year) if repeat_year in years else 0
    order.insert(again + 1, again)
    for i in order:
        cleaned = silver.clean_sales(bronze.where(batches[i]), states, products)
        merge_by_key_partitioned(spark, working, path, cleaned, "id_venda", sale_month())
    made = _view_properties(spark, working)
    merged = _switch_view(spark, table, made["vitrine.version_table"], spark.table(working).columns,
                          made["vitrine.partition_locations"])
    spark.sql(f"DROP VIEW {working}")
    return merged


def merge_latest(spark: SparkSession, table: str, path: str, batch: DataFrame, products: DataFrame) -> DataFrame:
    """Merge inventory readings into a current-stock table, keeping each product's later reading.

    The table keeps the reading's id, which decides between readings of the same time.
    """
    fresh = inventory_reports.latest_readings(batch, products)
    if not lake.table_exists(spark, table):
        return lake.publish(fresh, table, path)
    current = spark.table(table)
    both = current.unionByName(fresh.select(*current.columns))
    merged = last_by(both, ["id_produto"], ["data", "horario", "id_estoque", "quantidade_em_estoque"],
                     [c for c in current.columns if c != "id_produto"])
    return lake.publish(merged.select(*current.columns), table, path)


def latest_stock_upsert(spark: SparkSession, raw_dir: str, table: str = "latest_stock",
                        path: str | None = None) -> DataFrame:
    """Keep a current-stock table up to date by merging yearly inventory batches, newest year first.

    ``table`` is a view that is switched once, after the last batch, so a stopped run leaves it as it was.
    """
    path = path or lake.default_table_path(spark, "silver", table)
    working = f"{table}_{uuid.uuid4().hex[:8]}"
    inv = silver.inventory_frame(spark, raw_dir).where(F.col("data").isNotNull())
    products = raw.read_raw(spark, raw_dir, raw.PRODUCTS)
    years = sorted((r[0] for r in inv.select(F.year("data")).distinct().collect()), reverse=True)
    for y in years:
        merge_latest(spark, working, path, inv.where(F.year("data") == y), products)
    if not years:
        merge_latest(spark, working, path, inv, products)
    return _switch_view(spark, table, working, [c for c in spark.table(working).columns if c != "id_estoque"])


def sales_quarantine(spark: SparkSession, raw_dir: str, usable_table: str = "sales_usable",
                     quarantine_table: str = "sales_quarantine") -> DataFrame:
    """Split cleaned sales into usable and quarantined tables; return the quarantined ids and reasons.

    Both tables come from one pass: the tagged sales are written once,
    partitioned by whether they are held back, and each table is registered on
    its own partition folder (the usable table without the reasons column).
    """
    products = raw.read_raw(spark, raw_dir, raw.PRODUCTS)
    tagged = sales_reports.quarantine_reasons(silver.sales_frame(spark, raw_dir), products)
    columns = [c for c in tagged.columns if c != "reasons"]
    location = lake._new_version(lake.default_table_path(spark, "silver", "sales_split"))
    tagged.withColumn("held", F.size("reasons") > 0).hint("rebalance", "held") \
          .write.mode("errorifexists").option("compression", "snappy").partitionBy("held").parquet(location)
    usable_schema = T.StructType([tagged.schema[c] for c in columns])
    lake.register(spark, usable_table, f"{location}/held=false", usable_schema)
    held = lake.register(spark, quarantine_table, f"{location}/held=true", tagged.schema)
    return held.select("id_venda", "reasons")
