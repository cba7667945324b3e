"""Row order of ordered reports, and invariants of the cleaning jobs."""

from __future__ import annotations

import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators.aggregates import last_by, top_k
from vitrine.plans import sales_reports, silver, social_reports, star_schema, steps
from vitrine.sources import raw

SILVER_SCHEMAS = {
    "sales": "id_venda:bigint,data:date,horario:timestamp_ntz,canal_venda:string,origem_venda:string,"
             "id_produto:bigint,produto:string,categoria_produto:string,preco_unitario:double,quantidade:int,"
             "metodo_pagamento:string,id_cliente:bigint,nome_cliente:string,genero_cliente:string,idade_cliente:int,"
             "cidade_cliente:string,uf_cliente:string,regiao_cliente:string,avaliacao:int",
    "inventory": "id_estoque:bigint,id_produto:bigint,produto:string,categoria_produto:string,data:date,"
                 "horario:timestamp_ntz,quantidade_em_estoque:int,quantidade_novos_produtos:int,quantidade_vendida:int",
    "social": "id_social:bigint,data:date,influencia_autor:int,plataforma:string,produto:string,"
              "categoria_produto:string,avaliacao:int,comentario:string",
}


def test_silver_schemas_and_row_counts(spark, odd):
    for which, expected in SILVER_SCHEMAS.items():
        df = silver.FRAMES[which](spark, odd)
        assert df.schema.simpleString() == f"struct<{expected}>"
        assert df.count() == raw.read_raw(spark, odd, silver.RAW_TABLE_OF[which]).count()


def test_category_fill_never_changes_a_value(spark, odd):
    df = steps.fill_from_lookup(spark, odd)
    assert df.count() == raw.read_raw(spark, odd, raw.SALES_RAW).count()
    assert df.where("raw_category IS NOT NULL AND NOT (filled_category <=> raw_category)").count() == 0
    assert df.where("raw_category IS NULL AND filled_category IS NOT NULL").count() > 0


def test_flagship_order(spark):
    # Ratings made up for the test: ties, a NULL platform and a platform without ratings.
    rows = [(1, "B", 4), (2, "A", 4), (3, None, 5), (4, "C", None), (5, "D", 1)]
    df = spark.createDataFrame(rows, "id_social long, plataforma string, avaliacao int")
    got = [(r.plataforma, r.media_produtos) for r in social_reports.rating_by_platform(df).collect()]
    assert got == [("D", 1.0), ("A", 4.0), ("B", 4.0), (None, 5.0), ("C", None)]


def test_tails_are_ordered_and_complete(spark, odd):
    for name, key in [("sales_bronze_tail", "ID_venda"), ("inventory_bronze_tail", "ID_estoque"),
                      ("social_bronze_tail", "ID_social")]:
        rows = jobs.JOBS[name](spark, odd).collect()
        ids = [r[key] for r in rows]
        assert ids == sorted(ids) and len(set(ids)) == 5
        table = {"sales_bronze_tail": raw.SALES_RAW, "inventory_bronze_tail": raw.INVENTORY_RAW,
                 "social_bronze_tail": raw.SOCIAL_RAW}[name]
        top = [r[0] for r in raw.read_raw(spark, odd, table).select(key).distinct().orderBy(F.desc(key)).limit(5).collect()]
        assert set(ids) == set(top)


def test_top_k_ranks_and_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 9, 9, 1, 7, 9])], "k int, v int")
    got = [(r.rank, r.k) for r in top_k(df, 4, [F.desc("v"), F.asc("k")]).collect()]
    assert got == [(1, 1), (2, 2), (3, 5), (4, 4)]


def test_last_by_puts_null_first(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 2, 3), (1, 2, None), (2, None, 7)], "g int, t int, v int")
    got = sorted((r.g, r.v) for r in last_by(df, ["g"], ["t", "v"], ["v"]).collect())
    assert got == [(1, 3), (2, 7)]


def test_order_by_step_is_sorted(spark, sf0001):
    rows = steps.order_by(spark, sf0001).collect()
    keys = [(-r.posts, r.produto is None, r.produto or "") for r in rows]
    assert keys == sorted(keys)


def test_preview_rows_belong_to_the_table(spark, odd):
    preview = jobs.social_silver_preview(spark, odd).collect()
    assert len(preview) == 10
    table = [tuple(r) for r in spark.table("social_silver").collect()]
    counts = {}
    for r in table:
        counts[r] = counts.get(r, 0) + 1
    for r in preview:
        counts[tuple(r)] = counts.get(tuple(r), 0) - 1
    assert all(v >= 0 for v in counts.values())


def test_word_counts_cut_words_after_composing_characters(spark):
    # Made-up comments: a decomposed "not equal" sign is no word, a decomposed letter is one.
    rows = [(1, "a =\u0338 b cafe\u0301"), (2, "Caf\u00e9 caf\u00e9")]
    found = {r.word: (r.occurrences, r.posts) for r in social_reports.comment_word_counts(
        spark.createDataFrame(rows, "id_social bigint, comentario string")).collect()}
    assert found == {"a": (1, 1), "b": (1, 1), "caf\u00e9": (3, 2)}


def test_state_names_are_trimmed_of_any_white_space(spark):
    sales = spark.createDataFrame([("S\u00e3o Paulo\t",), ("\u00a0sp\n",)], "UF_cliente string")
    states = spark.createDataFrame([("SP", "S\u00e3o Paulo")], "UF string, Nome_estado string")
    assert [r.suggested_uf for r in sales_reports.unmapped_state_values(sales, states).collect()] == ["SP", "SP"]


def _made_up_sales(spark):
    """120 made-up sales of 13 customers (and none), some without a state or a date; every fifth is delivered twice."""
    rows = spark.range(120).selectExpr(
        "id AS id_venda", "IF(id % 11 = 0, NULL, date_add(DATE'2024-01-30', int(id % 3))) AS data", "concat('c', id % 2) AS categoria_produto",
        "IF(id % 7 = 0, NULL, concat('u', id % 3)) AS uf_cliente", "concat('v', id % 2) AS canal_venda", "nullif(id % 14, 13) AS id_cliente",
        "double(id % 5) AS preco_unitario", "int(2) AS quantidade", "concat('n', int(id / 50)) AS nome_cliente", "'g' AS genero_cliente",
        "int(id % 14) AS idade_cliente", "'t' AS cidade_cliente", "'r' AS regiao_cliente")
    return rows.unionByName(rows.where("id_venda % 5 = 0"))


def _parts_of(df, key):
    """Numbers of parts that a plan splits its rows into by ``key``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [int(n) for n in re.findall(rf"RepartitionByExpression \[{key}#\d+L?\], (\d+)", plan)]


def test_dashboard_cube_is_counted_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(sales_reports, "SALES_PER_PART", 4, raising=False)
    silver_sales = _made_up_sales(spark)
    cube = sales_reports.sales_dashboard_cube(silver_sales)
    assert _parts_of(cube, "id_venda") == [36] and _parts_of(cube, "id_cliente") == [144]
    dims = ["mes_venda", "categoria_produto", "uf_cliente", "canal_venda"]
    groups = {}
    for r in silver_sales.distinct().collect():
        values = [r.data and r.data.replace(day=1), r.categoria_produto, r.uf_cliente, r.canal_venda]
        for kept in itertools.product([False, True], repeat=4):
            key = (",".join(itertools.compress(dims, kept)), *[v if k else None for v, k in zip(values, kept)])
            groups.setdefault(key, []).append(r)
    expected = {k: (len(g), len({r.id_cliente for r in g} - {None}), sum(2 * r.preco_unitario for r in g)) for k, g in groups.items()}
    rows = cube.collect()
    assert len(rows) == len(expected) and {tuple(r[:5]): tuple(r[5:]) for r in rows} == expected


def test_customer_master_is_counted_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(sales_reports, "SALES_PER_PART", 4, raising=False)
    silver_sales = _made_up_sales(spark)
    master = sales_reports.customer_master(silver_sales)
    assert _parts_of(master, "id_venda") == [36]
    names = {}
    for r in silver_sales.distinct().where("id_cliente IS NOT NULL").collect():
        names.setdefault(r.id_cliente, Counter())[r.nome_cliente] += 1
    best = {c: min(n, key=lambda name: (-n[name], name)) for c, n in names.items()}
    rows = master.collect()
    assert len(rows) == 13 and {r.id_cliente: r.nome_cliente for r in rows} == best
    assert all("nome_cliente" in r.conflicting and "idade_cliente" not in r.conflicting for r in rows)


def test_star_schema_facts_are_written_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(sales_reports, "SALES_PER_PART", 4, raising=False)
    _made_up_sales(spark).withColumn("id_produto", F.col("id_venda") % 4).createOrReplaceTempView("star_sales")
    products = spark.createDataFrame([(i, f"p{i}", "c") for i in range(3)], "ID_produto long, Produto string, Categoria_produto string")
    rows = star_schema.sales_star_schema(spark, products, "star_sales").collect()
    assert sorted(r.id_venda for r in rows) == list(range(120))
    assert all(r.id_produto == (r.id_venda % 4 if r.id_venda % 4 < 3 else None) for r in rows)
    assert len(spark.table("fato_vendas").inputFiles()) > 20
