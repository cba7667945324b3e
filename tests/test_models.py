"""Learned reports: held-out accuracy, brute-force checks on small built tables."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd

from vitrine import jobs
from vitrine.plans import cross_reports, silver

SALES_COLS = "id_venda long, id_cliente long, id_produto long, data date, preco_unitario double, quantidade int, avaliacao int"


def test_segments_cover_every_customer_once(spark, sf0001):
    seg = jobs.customer_segments(spark, sf0001).collect()
    ids = [r.id_cliente for r in seg]
    assert len(ids) == len(set(ids))
    n = silver.sales_frame(spark, sf0001).where("id_cliente IS NOT NULL").select("id_cliente").distinct().count()
    assert len(ids) == n and {r.segment for r in seg} <= set(range(4))


def test_recommendations_are_unbought(spark, sf0001):
    recs = jobs.product_recommendations(spark, sf0001).collect()
    bought = {(r.id_cliente, r.id_produto) for r in silver.sales_frame(spark, sf0001)
              .select("id_cliente", "id_produto").where("id_cliente IS NOT NULL AND id_produto IS NOT NULL").collect()}
    assert recs and all((r.id_cliente, r.id_produto) not in bought for r in recs)
    per = {}
    for r in recs:
        per.setdefault(r.id_cliente, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in per.values())


def test_pair_affinity_brute_force(spark):
    # A made-up purchase table with a heavy customer and repeated rows.
    rows = [(1, c, p) for c, p in [(10, 1), (10, 2), (10, 3), (11, 1), (11, 2), (12, 2), (12, 3), (12, 3), (13, 4)]]
    rows += [(1, 99, p) for p in range(1, 6)] * 3
    rows += [(1, None, 1), (1, 14, None)]
    df = spark.createDataFrame(rows, "id_venda long, id_cliente long, id_produto long")
    got = [(r.rank, r.product_a, r.product_b, r.customers) for r in
           cross_reports.product_pair_affinity(df).collect()]
    sets = {}
    for _, c, p in rows:
        if c is not None and p is not None:
            sets.setdefault(c, set()).add(p)
    counts = {}
    for s in sets.values():
        for a, b in itertools.combinations(sorted(s), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert got == [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(expected)]


def test_pair_affinity_with_a_large_catalogue(spark):
    # Made-up purchases: 20,000 products, of which three are bought together by many customers.
    often = spark.range(500).selectExpr("id AS id_cliente", "explode(array(7L, 8L, 9L)) AS id_produto")
    rarely = spark.range(60_000).selectExpr("id % 3000 AS id_cliente", "id * 7919 % 20000 AS id_produto")
    rows = cross_reports.product_pair_affinity(often.unionByName(rarely), k=3).collect()
    assert [(r.product_a, r.product_b) for r in rows] == [(7, 8), (7, 9), (8, 9)] and all(r.customers >= 500 for r in rows)
