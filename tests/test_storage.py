"""Publishing, appending, partitioning and merging catalog tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import silver, storage_jobs
from vitrine.sources import lake


def test_publish_rerun_replaces_and_stopped_run_keeps_previous(spark, tmp_path):
    path = str(tmp_path / "t")
    lake.publish(spark.range(10), "pub_t", path)
    lake.publish(spark.range(10), "pub_t", path)
    assert spark.table("pub_t").count() == 10
    first = lake.table_location(spark, "pub_t")
    broken = spark.range(10).withColumn("x", F.raise_error(F.lit("stop")))
    with pytest.raises(Exception):
        lake.publish(broken, "pub_t", path)
    assert lake.table_location(spark, "pub_t") == first
    assert spark.table("pub_t").count() == 10


def test_append_widens_and_refuses_type_change(spark, tmp_path):
    path = str(tmp_path / "w")
    lake.publish(spark.createDataFrame([(1, "a")], "k long, v string"), "wide_t", path)
    lake.append(spark.createDataFrame([(2, "b", 5)], "k long, v string, n int"), "wide_t")
    rows = sorted(spark.table("wide_t").collect())
    assert spark.table("wide_t").columns == ["k", "v", "n"] and rows == [(1, "a", None), (2, "b", 5)]
    before = spark.table("wide_t").inputFiles()
    with pytest.raises(lake.SchemaConflict):
        lake.append(spark.createDataFrame([(3, 1)], "k long, v int"), "wide_t")
    assert sorted(spark.table("wide_t").inputFiles()) == sorted(before)


def test_silver_job_rerun_never_duplicates(spark, sf0001):
    a = jobs.social_silver(spark, sf0001).count()
    b = jobs.social_silver(spark, sf0001).count()
    assert a == b == spark.read.parquet(f"{sf0001}/redes_sociais_bronze.parquet").count()


def test_mapping_problem_stops_job_before_writing(spark, tmp_path):
    bad = tmp_path / "raw"
    bad.mkdir()
    df = spark.createDataFrame([(1, "x")], "ID_social long, Data string")
    df.write.parquet(str(bad / "redes_sociais_bronze.parquet"))
    target = str(tmp_path / "silver")
    with pytest.raises(Exception):
        silver.run_social_job(spark, str(bad), table="never_written", path=target)
    assert not (tmp_path / "silver").exists()


def test_partitioned_table_prunes_partitions(spark, sf0001):
    counts = jobs.partitioned_sales_silver(spark, sf0001).collect()
    raw_rows = spark.read.parquet(f"{sf0001}/vendas_bronze.parquet").count()
    assert sum(r.row_count for r in counts) == raw_rows
    t = spark.table("sales_silver_by_month")
    one = t.where("ano = 2023 AND mes = 11")
    files = one.inputFiles()
    assert files and all("ano=2023/mes=11" in f for f in files)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionfilters" in plan.lower() or "ano" in plan


def test_merge_by_key_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "m")
    spark.sql("DROP TABLE IF EXISTS merge_t")
    storage_jobs.merge_by_key(spark, "merge_t", path, spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), "k")
    batch = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], "k long, v string")
    storage_jobs.merge_by_key(spark, "merge_t", path, batch, "k")
    storage_jobs.merge_by_key(spark, "merge_t", path, batch, "k")
    assert sorted(spark.table("merge_t").collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_stopped_run_leaves_a_part_of_its_files(spark, sf0001):
    location = storage_jobs._stopped_run(spark, "sales", sf0001)
    names = os.listdir(location.removeprefix("file:"))
    assert "_SUCCESS" not in names
    assert 0 < spark.read.parquet(location).count() < silver.FRAMES["sales"](spark, sf0001).count()


def test_restart_recovery_report(spark, sf0001):
    rows = jobs.silver_restart_recovery(spark, sf0001).collect()
    assert len(rows) == 3
    assert all(r.row_count == r.raw_row_count and r.same_rows for r in rows)


def test_quarantine_splits_all_sales(spark, sf0001):
    held = jobs.sales_quarantine(spark, sf0001)
    usable = spark.table("sales_usable")
    total = silver.sales_frame(spark, sf0001).select("id_venda").distinct().count()
    assert held.count() + usable.count() == total
    assert held.where(F.size("reasons") == 0).count() == 0


def _sales_rows(spark, rows):
    # Made-up sales for the test: (id, date, quantity).
    return spark.createDataFrame(rows, "id_venda long, data date, quantidade int")


def test_partitioned_merge_rewrites_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "pm")
    spark.sql("DROP VIEW IF EXISTS pm_view")
    parts = storage_jobs.sale_month()
    first = _sales_rows(spark, [(1, dt.date(2023, 1, 5), 1), (2, dt.date(2023, 2, 5), 2), (3, None, 3)])
    storage_jobs.merge_by_key_partitioned(spark, "pm_view", path, first, "id_venda", parts)
    before = storage_jobs._view_locations(spark, "pm_view")
    # id 1 moves to March; id 4 is new in February; id 3 (no date) is untouched
    batch = _sales_rows(spark, [(1, dt.date(2023, 3, 1), 10), (4, dt.date(2023, 2, 9), 4), (4, dt.date(2023, 2, 9), 4)])
    storage_jobs.merge_by_key_partitioned(spark, "pm_view", path, batch, "id_venda", parts)
    storage_jobs.merge_by_key_partitioned(spark, "pm_view", path, batch, "id_venda", parts)
    got = sorted(tuple(r) for r in spark.table("pm_view").collect())
    assert got == [(1, dt.date(2023, 3, 1), 10), (2, dt.date(2023, 2, 5), 2), (3, None, 3), (4, dt.date(2023, 2, 9), 4)]
    assert spark.table("pm_view").columns == ["id_venda", "data", "quantidade"]
    after = storage_jobs._view_locations(spark, "pm_view")
    assert after[(0, 0)] == before[(0, 0)]          # untouched partition keeps its folder
    assert (2023, 1) not in after                    # emptied partition disappears
    assert after[(2023, 2)] != before[(2023, 2)]


def test_stopped_partitioned_merge_leaves_view_as_before(spark, tmp_path):
    path = str(tmp_path / "pm2")
    spark.sql("DROP VIEW IF EXISTS pm2_view")
    parts = storage_jobs.sale_month()
    storage_jobs.merge_by_key_partitioned(spark, "pm2_view", path, _sales_rows(spark, [(1, dt.date(2023, 1, 5), 1)]),
                                          "id_venda", parts)
    version = storage_jobs._view_version(spark, "pm2_view")
    broken = _sales_rows(spark, [(1, dt.date(2023, 1, 5), 7)]).withColumn("quantidade", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception):
        storage_jobs.merge_by_key_partitioned(spark, "pm2_view", path, broken, "id_venda", parts)
    assert storage_jobs._view_version(spark, "pm2_view") == version
    assert [tuple(r) for r in spark.table("pm2_view").collect()] == [(1, dt.date(2023, 1, 5), 1)]


@pytest.mark.parametrize("job, step", [("sales_silver_upsert", "merge_by_key_partitioned"),
                                       ("latest_stock_upsert", "merge_latest")])
def test_a_merge_stopped_in_its_second_batch_leaves_the_old_table(spark, sf0001, tmp_path, monkeypatch, job, step):
    run, merge, calls = getattr(storage_jobs, job), getattr(storage_jobs, step), []
    before = sorted(map(str, run(spark, sf0001, f"stopped_{job}", str(tmp_path)).collect()))

    def stopping(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return merge(*args)

    monkeypatch.setattr(storage_jobs, step, stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        run(spark, sf0001, f"stopped_{job}", str(tmp_path))
    assert before and sorted(map(str, spark.table(f"stopped_{job}").collect())) == before


def test_the_higher_reading_id_wins_at_equal_times(spark, tmp_path):
    products = spark.createDataFrame([(1, "Lamp")], "ID_produto long, Produto string")
    for reading, stock in ((9, 3), (4, 8)):
        batch = spark.createDataFrame([(reading, 1, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 8), stock, 0, 0)],
                                      "id_estoque long, id_produto long, data date, horario timestamp, "
                                      "quantidade_em_estoque long, quantidade_novos_produtos long, "
                                      "quantidade_vendida long")
        found = storage_jobs.merge_latest(spark, "stock_ties", str(tmp_path), batch, products)
    assert [(r.id_estoque, r.quantidade_em_estoque) for r in found.collect()] == [(9, 3)]


def test_published_tables_are_compared_without_joining_whole_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, t string")
    same, fewer = (storage_jobs._compare("made", t, rows, rows) for t in (rows, rows.distinct()))
    assert "FullOuter" not in same._jdf.queryExecution().executedPlan().toString()
    assert same.first().same_rows and not fewer.first().same_rows
