"""Jobs between catalog tables: refreshes, published reports, version changes, landing of changed files, drift."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows
from vitrine import jobs, oracles
from vitrine.operators.changes import apply_changes, differing_hashes, row_changes
from vitrine.operators.drift import monthly_drift
from vitrine.plans import arrivals, lake_jobs, star_schema
from vitrine.sources import lake


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_lake_refresh_reads_tables_by_name_and_changes_nothing_when_repeated(spark, sf0001, monkeypatch):
    first = rows_of(jobs.retail_lake_refresh(spark, sf0001))
    assert first and rows_of(jobs.retail_lake_refresh(spark, sf0001)) == first
    outcomes = spark.table(lake_jobs.QUALITY_OUTCOMES)
    assert {r[0] for r in outcomes.select("table_name").distinct().collect()} == {"sales_silver", "inventory_silver", "social_silver"}
    files = spark.table("sales_bronze").inputFiles()
    from vitrine.plans import silver
    source = spark.table("sales_bronze")
    monkeypatch.setattr(type(spark), "read", property(lambda s: pytest.fail("a silver job read a file")))
    assert files and silver.clean_social(spark.table("social_bronze")).columns and source.columns
    built = silver.run_catalog_job(spark, "inventory", "inventory_bronze", None, None, table="inventory_by_name")
    assert built.count() == spark.table("inventory_bronze").count()


def test_published_reports_equal_their_definitions(spark, sf001):
    got = jobs.published_reports_refresh(spark, sf001).collect()
    for name, key in lake_jobs.REPORT_KEYS.items():
        columns, rows = duckdb_rows(sf001, oracles.sql(name))
        at = columns.index(key)
        want = [(None if r[at] is None else str(r[at]), c, None if v is None else float(v)) for r in rows
                for c, v in zip(columns, r) if c != key and c not in ("produto", "data", "horario")]
        assert not diff([(r.item, r.measure, r.value) for r in got if r.report == name], want)
        assert spark.table(name).count() == len(rows)


def test_changes_lead_from_one_version_to_the_next(spark):
    rng = random.Random(1)
    draw = lambda n: [(rng.choice([None, 1, 2]), rng.choice([None, "", "a"]), rng.choice([None, 0.5])) for _ in range(n)]
    old, new = (spark.createDataFrame(draw(n), "k int, `a b` string, x double") for n in (60, 45))
    changes = row_changes(old, new)
    assert rows_of(apply_changes(old, changes)) == rows_of(new)
    assert row_changes(old, old).isEmpty() and row_changes(old.where("false"), old.where("false")).isEmpty()
    assert changes.where("copies < 1").isEmpty()


def test_only_new_and_changed_files_are_landed(spark, tmp_path):
    folder, path = str(tmp_path / "in"), str(tmp_path / "out")
    write = lambda name, ids: spark.createDataFrame([(i, f"v{i}") for i in ids], "id int, v string") \
        .write.mode("overwrite").parquet(f"{folder}/{name}")
    land = lambda: {r.file: (r.action, r.row_count) for r in arrivals.land_changed(spark, folder, "landed_t", path).collect()}
    write("a.parquet", [1, 2, 2])
    write("b.parquet", [3])
    assert land() == {"a.parquet": ("new", 3), "b.parquet": ("new", 1)}
    kept = [f for f in spark.table("landed_t").inputFiles()]
    write("b.parquet", [3, 4])
    write("c.parquet", [])
    assert land() == {"a.parquet": ("unchanged", 3), "b.parquet": ("changed", 2), "c.parquet": ("new", 0)}
    assert sorted(r.id for r in spark.table("landed_t").collect()) == [1, 2, 2, 3, 4]
    assert spark.table("landed_t").columns == ["id", "v"] and set(kept) & set(spark.table("landed_t").inputFiles())
    write("a.parquet", [2, 1, 2])  # delivered again with the same rows
    write("b.parquet", [3, 3])     # same number of rows, other rows
    assert land() == {"a.parquet": ("unchanged", 3), "b.parquet": ("changed", 2), "c.parquet": ("unchanged", 0)}
    for part in os.scandir(f"{folder}/a.parquet"):  # an unchanged file is not opened: what it holds does not matter
        if part.name.endswith(".parquet"):
            stat = os.stat(part.path)
            with open(part.path, "r+b") as f:
                f.write(b"no parquet")
            os.utime(part.path, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    assert land()["a.parquet"] == ("unchanged", 3)


def test_drift_is_found_and_equal_months_are_quiet(spark):
    rng = random.Random(7)
    rows = [(dt.date(2024, m, 1 + k % 28), rng.gauss(2.0 if m == 4 else 0.0, 1.0), 5) for m in (1, 2, 3, 4) for k in range(400)]
    rows += [(None, 9.0, 5), (dt.date(2024, 7, 1), 1.0, None)]
    found = monthly_drift(spark.createDataFrame(rows, "day date, x double, same int"), "day", ["x", "same"]).collect()
    assert {(r.column_name, r.mes.month) for r in found if r.drifted} == {("x", 4)}
    assert len(found) == 6 and all(r.distance == 0 for r in found if r.column_name == "same")


def test_dimension_keys_stay_when_members_are_added(spark):
    members = spark.createDataFrame([(k, f"n{k}") for k in (5, 3, 9)], "code int, name string")
    keys = lambda df: {r.code: r.chave for r in df.collect()}
    first = keys(star_schema.publish_dimension(members, "code", "dim_test"))
    assert sorted(first.values()) == [0, 1, 2, 3] and first[None] == 0
    more = members.union(spark.createDataFrame([(1, "new"), (None, "lost")], members.schema))
    second = keys(star_schema.publish_dimension(more, "code", "dim_test"))
    assert {k: second[k] for k in first} == first and second[1] == 4 and len(second) == 5


def test_readers_always_find_a_partitioned_table(spark, tmp_path, monkeypatch):
    rows = lambda *more: spark.range(6).selectExpr("id", "CAST(id % 3 AS int) AS part", *more)
    lake.publish(rows(), "parted_t", str(tmp_path), partition_by=["part"])
    monkeypatch.setattr(lake, "_drop", lambda *_: pytest.fail("the table was taken away"))
    again = lake.publish(rows("'x' AS extra"), "parted_t", str(tmp_path), partition_by=["part"])
    assert again.columns == ["id", "extra", "part"] and again.count() == 6
    assert all("part=1" in f for f in again.where("part = 1").inputFiles())


def test_versions_are_compared_by_hashes_that_count_nulls(spark):
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c")]
    old = spark.createDataFrame(rows, "x string, y string")
    assert differing_hashes(old, spark.createDataFrame(rows[::-1], old.schema)).isEmpty()
    assert differing_hashes(old, spark.createDataFrame([rows[0], rows[0], *rows[2:]], old.schema).where("true")).count() == 2
    assert differing_hashes(old, old.distinct()).count() == 1
