"""Sketch- and sample-based estimates stay within their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import silver


def test_distinct_customers_within_five_percent(spark, sf001):
    est = {r.uf_cliente: (r.customers_estimate, r.sales_rows) for r in jobs.approx_customers_by_state(spark, sf001).collect()}
    s = silver.sales_frame(spark, sf001).where("id_cliente IS NOT NULL")
    exact = {r.uf_cliente: (r.c, r.n) for r in s.groupBy("uf_cliente").agg(F.count_distinct("id_cliente").alias("c"),
                                                                              F.count("*").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, (c, n) in exact.items():
        assert abs(est[k][0] - c) <= 0.05 * c and est[k][1] == n


def _rank_ok(values: pd.Series, v, q, n):
    share = (values <= v).mean()
    return abs(share - q) <= max(0.01, 1.0 / n) + 1e-12


def test_price_quantiles_rank_error(spark, sf001):
    got = jobs.approx_price_quantiles(spark, sf001).collect()
    s = silver.sales_frame(spark, sf001).select("id_venda", "categoria_produto", "preco_unitario").dropDuplicates(["id_venda"]) \
        .where("preco_unitario IS NOT NULL").toPandas()
    for r in got:
        grp = s[s.categoria_produto.isna()] if r.categoria_produto is None else s[s.categoria_produto == r.categoria_produto]
        vals = grp.preco_unitario
        assert r.n == len(vals) and r.p50 <= r.p90 <= r.p99
        for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, v, q, len(vals))


def test_reach_percentiles_rank_error(spark, sf001):
    got = jobs.approx_reach_percentiles(spark, sf001).collect()
    p = silver.social_frame(spark, sf001).select("id_social", "plataforma", "influencia_autor").dropDuplicates(["id_social"]) \
        .where("influencia_autor IS NOT NULL").toPandas()
    for r in got:
        grp = p[p.plataforma.isna()] if r.plataforma is None else p[p.plataforma == r.plataforma]
        assert r.n == len(grp) and r.p50 <= r.p95
        assert _rank_ok(grp.influencia_autor, r.p50, 0.5, len(grp))
        assert _rank_ok(grp.influencia_autor, r.p95, 0.95, len(grp))


def test_top_products_report_set(spark, sf001):
    got = {r.produto: r.posts_estimate for r in jobs.approx_top_products_by_posts(spark, sf001).collect()}
    p = silver.social_frame(spark, sf001).where("produto IS NOT NULL")
    n = p.count()
    exact = {r.produto: r["count"] for r in p.groupBy("produto").count().collect()}
    for name, c in exact.items():
        if c >= 0.05 * n:
            assert name in got
        if c < 0.04 * n:
            assert name not in got
    for name, e in got.items():
        assert abs(e - exact[name]) <= 0.01 * n
