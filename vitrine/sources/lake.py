"""Publishing tables: Snappy Parquet folders registered in the session catalog.

Each overwrite writes a complete new version folder under the table's path and
only then points the catalog entry at it.  Readers of the catalog therefore see
either the previous version or the new one, never a half-written table, and a
job that stops partway leaves the published table as it was.  A rerun writes a
new version and replaces the old one, so rows are never duplicated.

Appends add files to the current version and may widen the schema with new
columns (``ALTER TABLE ... ADD COLUMNS`` first); changing the type of an
existing column is refused before anything is written.
"""

from __future__ import annotations

import re
import time
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class SchemaConflict(ValueError):
    """An append would change the type of an existing column."""


def lake_root(spark: SparkSession) -> str:
    """Root folder of published tables: the session's shared warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, as the session names it in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return d.rstrip("/")


def default_table_path(spark: SparkSession, layer: str, name: str) -> str:
    """Folder of a published table: ``<warehouse>/<layer>/<name>``."""
    return f"{lake_root(spark)}/{layer}/{name}"


def _check_name(name: str) -> None:
    if not _NAME.match(name):
        raise ValueError(f"table name {name!r} must be letters, digits and '_' only")


def _new_version(path: str) -> str:
    """A new version folder; names sort in the order versions were started."""
    return f"{path.rstrip('/')}/v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog has a table of this name."""
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Current folder of a catalog table, or None."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register(spark: SparkSession, name: str, location: str, schema: T.StructType) -> DataFrame:
    """Point catalog table ``name`` at ``location`` and return it.

    A table of the same columns is moved with one metadata change, so readers always find it.  Only where the columns
    change is it created anew.
    """
    if table_exists(spark, name) and not _is_view(spark, name) and \
            spark.table(name).schema.simpleString() == schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        _drop(spark, name)
        spark.sql(f"CREATE TABLE {name} ({_columns(schema)}) USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType == "VIEW"


def _drop(spark: SparkSession, name: str) -> None:
    """Take a name out of the catalog; its files stay."""
    if table_exists(spark, name):
        spark.sql(f"DROP {'VIEW' if _is_view(spark, name) else 'TABLE'} {name}")


def _register_partitioned(spark: SparkSession, name: str, location: str, schema: T.StructType,
                          partition_by: Sequence[str]) -> None:
    """Publish a partitioned version as a table of its own, and switch view ``name`` to it by one statement.

    Partition entries keep their folders, so a partitioned table cannot be moved as a whole; behind a view readers find
    the old version or the new one, also when the columns change.
    """
    version = f"{name}_v{location.rsplit('/v', 1)[1].split('_')[0]}"
    spark.sql(f"CREATE TABLE {version} ({_columns(schema)}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) "
              f"LOCATION '{location}'")
    spark.catalog.recoverPartitions(version)
    if table_exists(spark, name) and not _is_view(spark, name):
        _drop(spark, name)  # published as a plain table before; a view cannot replace it in one step
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")


def publish(df: DataFrame, name: str, path: str, mode: str = "overwrite",
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Snappy Parquet under ``path`` and register it as catalog table ``name``.

    ``overwrite`` (the default) publishes a new version atomically; ``append``
    adds rows to the current version (see ``append``).  Returns the table as
    read back from the catalog.
    """
    _check_name(name)
    spark = df.sparkSession
    if mode == "append" and table_exists(spark, name):
        return append(df, name)
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    location = _new_version(path)
    if partition_by:
        # Few files per partition; adaptive execution still splits a partition that is too large for one task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    data_cols = [f for f in df.schema.fields if f.name not in partition_by]
    part_cols = [df.schema[c] for c in partition_by]
    schema = T.StructType(data_cols + part_cols)
    if not partition_by:
        return register(spark, name, location, schema)
    _register_partitioned(spark, name, location, schema, partition_by)
    return spark.table(name)


def check_append_schema(existing: T.StructType, incoming: T.StructType) -> list[T.StructField]:
    """Columns of ``incoming`` new to ``existing``; raise on a type change of a shared column."""
    old = {f.name: f.dataType for f in existing.fields}
    conflicts = [f"{f.name}: {old[f.name].simpleString()} -> {f.dataType.simpleString()}"
                 for f in incoming.fields if f.name in old and old[f.name] != f.dataType]
    if conflicts:
        raise SchemaConflict("type change refused: " + "; ".join(conflicts))
    return [f for f in incoming.fields if f.name not in old]


def append(df: DataFrame, name: str) -> DataFrame:
    """Append rows to a published table, widening its schema with new columns first.

    Existing rows are not rewritten; they read the new columns as NULL.
    """
    spark = df.sparkSession
    existing = spark.table(name)
    new_cols = check_append_schema(existing.schema, df.schema)
    if new_cols:
        spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({spec})")
    target = spark.table(name).schema
    # Table columns the batch lacks are written as NULL; insertInto matches by position.
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in target.fields]
    df.select(*cols).write.mode("append").option("compression", "snappy").insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def checkpoint_table(df: DataFrame, label: str) -> DataFrame:
    """Cut a long lineage by writing ``df`` under the shared checkpoint folder and reading it back.

    Used between stages whose recomputation would be expensive after an
    executor loss.  The folder is new for every call.
    """
    spark = df.sparkSession
    location = f"{checkpoint_root(spark)}/vitrine/{label}_{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)
