"""Streaming jobs: results after stops and restarts equal the batch definitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows
from vitrine import oracles
from vitrine.plans import silver
from vitrine.sources import raw
from vitrine.streaming import jobs as streams
from vitrine.streaming import stock


def land_in_parts(spark, raw_dir, table, landing, parts=3, redeliver=True):
    """Split a raw table into several files in ``landing``; optionally land one part twice."""
    df = raw.read_raw(spark, raw_dir, table)
    for i in range(parts):
        piece = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i)
        piece.coalesce(1).write.mode("overwrite").parquet(f"{landing}/part{i}")
    if redeliver:
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == 0).coalesce(1) \
          .write.mode("overwrite").parquet(f"{landing}/again")
    return df


def test_social_stream_resumes_without_loss_or_repeat(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_parts(spark, sf0001, raw.SOCIAL_RAW, landing, redeliver=False)
    home = str(tmp_path / "home")
    src = f"{landing}/*"
    streams.run_append(streams.social_cleaned(spark, src, max_files_per_trigger=1), "social_stream_t", home, stop_after=1)
    partial = spark.table("social_stream_t").count()
    out = streams.run_append(streams.social_cleaned(spark, src, max_files_per_trigger=1), "social_stream_t", home)
    out = streams.run_append(streams.social_cleaned(spark, src, max_files_per_trigger=1), "social_stream_t", home)
    expected = silver.social_frame(spark, sf0001).collect()
    assert 0 < partial <= len(expected)
    assert not diff([tuple(r) for r in out.collect()], [tuple(r) for r in expected])


def test_dedup_stream_keeps_each_id_once_across_restarts(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_parts(spark, sf0001, raw.SOCIAL_RAW, landing)
    home = str(tmp_path / "home")
    src = f"{landing}/*"
    streams.run_append(streams.dedup_posts(streams.social_cleaned(spark, src, max_files_per_trigger=2)),
                       "dedup_t", home, stop_after=1)
    out = streams.run_append(streams.dedup_posts(streams.social_cleaned(spark, src, max_files_per_trigger=1)),
                             "dedup_t", home)
    expected = silver.social_frame(spark, sf0001).distinct().collect()
    got = out.collect()
    assert len({r.id_social for r in got}) == len(got)
    assert not diff([tuple(r) for r in got], [tuple(r) for r in expected])


def test_platform_rating_stream_equals_batch(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_parts(spark, sf0001, raw.SOCIAL_RAW, landing, redeliver=False)
    home = str(tmp_path / "home")
    src = f"{landing}/*"
    streams.run_complete(streams.platform_rating(streams.social_cleaned(spark, src, max_files_per_trigger=1)),
                         "platform_live_t", home, stop_after=1)
    out = streams.run_complete(streams.platform_rating(streams.social_cleaned(spark, src, max_files_per_trigger=1)),
                               "platform_live_t", home)
    expected = streams.platform_rating(silver.social_frame(spark, sf0001)).collect()
    assert not diff([tuple(r) for r in out.collect()], [tuple(r) for r in expected])


def test_daily_revenue_stream_counts_redeliveries_once(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_parts(spark, sf0001, raw.SALES_RAW, landing)
    states, products = raw.read_raw(spark, sf0001, raw.STATES), raw.read_raw(spark, sf0001, raw.PRODUCTS)
    home = str(tmp_path / "home")
    src = f"{landing}/*"
    streams.run_complete(streams.daily_revenue(streams.sales_cleaned(spark, src, states, products, max_files_per_trigger=1)),
                         "daily_rev_t", home, stop_after=1)
    out = streams.run_complete(streams.daily_revenue(streams.sales_cleaned(spark, src, states, products,
                                                                           max_files_per_trigger=1)), "daily_rev_t", home)
    expected = streams.daily_revenue(silver.sales_frame(spark, sf0001)).collect()
    assert not diff([tuple(r) for r in out.collect()], [tuple(r) for r in expected])


def test_stockout_alerts_once(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_parts(spark, sf0001, raw.INVENTORY_RAW, landing)
    home = str(tmp_path / "home")
    src = f"{landing}/*"
    streams.run_append(streams.stockout_alerts(streams.inventory_cleaned(spark, src, max_files_per_trigger=1)),
                       "alerts_t", home, stop_after=1)
    out = streams.run_append(streams.stockout_alerts(streams.inventory_cleaned(spark, src, max_files_per_trigger=1)),
                             "alerts_t", home)
    inv = silver.inventory_frame(spark, sf0001)
    expected = inv.where("quantidade_em_estoque <= 0").distinct().select(*streams.ALERT_COLUMNS).collect()
    assert not diff([tuple(r) for r in out.collect()], [tuple(r) for r in expected])


def test_streams_read_tables_of_several_part_files(spark, sf0001, tmp_path):
    from vitrine import jobs
    table = spark.read.parquet(f"{sf0001}/redes_sociais_bronze.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "redes_sociais_bronze.parquet"))
    assert jobs.social_silver_stream(spark, str(tmp_path)).count() == table.count()
    assert jobs.social_silver_stream(spark, sf0001).count() == table.count()


def test_live_stock_after_a_stop_late_rows_and_redeliveries(spark, sf0001, tmp_path):
    places = {t: str(tmp_path / t) for t in (raw.SALES_RAW, raw.INVENTORY_RAW)}
    for table, landing in places.items():
        land_in_parts(spark, sf0001, table, landing)
    lookups = [raw.read_raw(spark, sf0001, t) for t in (raw.STATES, raw.PRODUCTS)]

    def run(stop_after=None):
        sales = streams.sales_cleaned(spark, f"{places[raw.SALES_RAW]}/*", *lookups, max_files_per_trigger=1)
        inventory = streams.inventory_cleaned(spark, f"{places[raw.INVENTORY_RAW]}/*", max_files_per_trigger=1)
        return stock.run_live_stock(sales, inventory, "live_stock_t", str(tmp_path / "home"), stop_after)

    run(stop_after=1)
    run()
    _, expected = duckdb_rows(sf0001, oracles.sql("live_stock_stream"))
    assert expected and not diff([tuple(r) for r in run().collect()], expected)
