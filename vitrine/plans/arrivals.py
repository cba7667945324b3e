"""Landing delivered files into a bronze table, reading only what is new or changed.

A delivery is a folder of Parquet files (or folders of part files, as Spark writes them).  The bronze table remembers
for every delivered file its size, its time of change and a checksum of its rows.  A file whose size and time are as
before is not opened.  Of the others the rows are summed up, so a file that was only delivered again counts as
unchanged.  Each file's rows are a partition of their own behind the table: landing writes the partitions of new and
changed files, reuses the folders of all others, and switches the table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import storage_jobs
from vitrine.sources import lake

NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"
_FILES = "vitrine.files"  # view property: folder of the table that remembers the files
_PART = "__file"
_REMEMBERED = "file string, number int, n_parts bigint, bytes bigint, modified timestamp, row_count bigint, checksum string"


def _file_name(path: Column, folder: str) -> Column:
    """Name of the delivered file that a path below ``folder`` belongs to."""
    return F.split_part(F.split_part(path, F.lit(folder.rstrip("/") + "/"), F.lit(-1)), F.lit("/"), F.lit(1))


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Size and latest time of change of every delivered file, from the folder's listing alone."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return (listed.select(_file_name(F.col("path"), folder).alias("file"), "length", "modificationTime")
            .groupBy("file").agg(F.count("*").alias("n_parts"), F.sum("length").alias("bytes"),
                                 F.max("modificationTime").alias("modified")))


def remembered_files(spark: SparkSession, table: str) -> DataFrame:
    """What the bronze table knows of the files it was landed from."""
    folder = storage_jobs._view_properties(spark, table).get(_FILES)
    return spark.read.schema(_REMEMBERED).parquet(folder) if folder else spark.createDataFrame([], _REMEMBERED)


def _rows_of(spark: SparkSession, folder: str, files: list[str]) -> DataFrame:
    """Rows of some delivered files with the file's name in ``__name``."""
    rows = spark.read.parquet(*[f"{folder.rstrip('/')}/{f}" for f in files])
    return rows.select("*", _file_name(F.col("_metadata.file_path"), folder).alias("__name"))


def _checksums(rows: DataFrame) -> DataFrame:
    """Rows per file and a checksum that does not depend on their order, but on how often each occurs."""
    columns = [F.col(f"`{c}`") for c in rows.columns if c != "__name"]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return rows.groupBy(F.col("__name").alias("file")).agg(F.count("*").alias("row_count"), F.concat_ws("/", *sums).alias("checksum"))


def land_changed(spark: SparkSession, folder: str, table: str, path: str) -> DataFrame:
    """Bring ``table`` up to date with the files in ``folder``; returns (file, action, row_count) per delivered file.

    Rows of a changed file replace those it had before.  Files that are no longer delivered keep their rows.  A stopped
    run leaves the table and what it remembers as they were.  Only the list of files is gathered, never their rows.
    """
    before = {r.file: r for r in remembered_files(spark, table).collect()}
    now = {r.file: r for r in delivered_files(spark, folder).collect()}
    stat = lambda r: (r.n_parts, r.bytes, r.modified)
    touched = sorted(f for f, r in now.items() if f not in before or stat(r) != stat(before[f]))
    found = {r.file: r for r in _checksums(_rows_of(spark, folder, touched)).collect()} if touched else {}
    sums = {f: (found[f].row_count, found[f].checksum) if f in found else (0, "") for f in touched}
    action = {f: NEW if f not in before else UNCHANGED for f in now}
    action |= {f: CHANGED for f in touched if f in before and sums[f] != (before[f].row_count, before[f].checksum)}
    numbers = {f: r.number for f, r in before.items()}
    for f in touched:
        numbers.setdefault(f, max(numbers.values(), default=0) + 1)
    known = {f: (f, numbers[f], *stat(r), *(sums[f] if f in sums else (before[f].row_count, before[f].checksum)))
             for f, r in now.items()}
    known |= {f: tuple(r) for f, r in before.items() if f not in now}
    if touched:
        memory = lake._new_version(f"{path}_files")
        spark.createDataFrame(list(known.values()), _REMEMBERED).coalesce(1).write.parquet(memory)
        land = [f for f in touched if action[f] != UNCHANGED]
        if land:
            number = spark.createDataFrame([(f, numbers[f]) for f in land], f"__name string, {_PART} int")
            rows = _rows_of(spark, folder, land).join(F.broadcast(number), "__name").drop("__name")  # one row per file
            kept = {k: v for k, v in storage_jobs._view_locations(spark, table).items() if k[0] not in {numbers[f] for f in land}}
            storage_jobs.publish_partitions(spark, table, path, rows, [_PART], kept, {_FILES: memory})
        else:
            spark.sql(f"ALTER VIEW {table} SET TBLPROPERTIES ('{_FILES}' = '{memory}')")
    return spark.createDataFrame([(f, action[f], known[f][5]) for f in sorted(now)], "file string, action string, row_count bigint")
