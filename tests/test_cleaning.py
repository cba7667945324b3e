"""Edge cases of the column cleaning functions and the lookup operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions import cleaning as C
from vitrine.operators import lookups, mapping
from vitrine.operators.mapping import Field


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_from_parts(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [(2023, 5, 7), (2023, 2, 30), (None, 5, 7), (2023, None, 25), (2023, 5, None), (2023, None, 7),
                (2023, None, None), (2023, 13, 1)]
        got = one(spark, C.date_from_parts("y", "m", "d"), "y long, m long, d long", rows)
        assert got == [dt.date(2023, 5, 7), None, None, None, dt.date(2023, 5, 1), dt.date(2023, 7, 1),
                       dt.date(2023, 1, 1), None]
        strict = one(spark, C.date_from_parts("y", "m", "d", strict=True), "y long, m long, d long", rows)
        assert strict == [dt.date(2023, 5, 7), None, None, None, None, None, None, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_date_pattern(spark):
    rows = [("2023/01/05",), ("2023/1/5",), ("2023/02/30",), ("2023-01-05",), ("sem data",), (None,), ("2023/13/01",),
            ("05/01/2023",)]
    got = one(spark, C.parse_date_pattern("t"), "t string", rows)
    assert got == [dt.date(2023, 1, 5), None, None, None, None, None, None, None]


def test_iso_date(spark):
    rows = [("2023-01-05",), ("2023-01-05 12:00:00",), ("2023/01/05",), ("05/01/2023",), ("",), (None,),
            ("2023-02-30",)]
    got = one(spark, C.iso_date("t"), "t string", rows)
    assert got == [dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None, None, None, None]


def test_timestamp_on_date(spark):
    d = dt.date(2023, 5, 7)
    rows = [("14:30:05", d), ("2020-01-02 03:04:05", d), ("2020-01-02 03:04:05", None), ("25:00:00", d),
            ("14:30:05", None), ("24:00:00", d), ("9:05", d), ("10:61", d), ("meio-dia", d), ("", d), (None, d),
            ("10:30:60", d)]
    got = one(spark, C.timestamp_on_date("h", "d"), "h string, d date", rows)
    assert got == [dt.datetime(2023, 5, 7, 14, 30, 5), dt.datetime(2020, 1, 2, 3, 4, 5),
                   dt.datetime(2020, 1, 2, 3, 4, 5), None, None, None, dt.datetime(2023, 5, 7, 9, 5), None, None,
                   None, None, None]


def test_normalize_separators(spark):
    assert one(spark, C.normalize_separators("t"), "t string", [("a__b_",), ("Air_fryer_4L",), (None,)]) == \
        ["a  b ", "Air fryer 4L", None]


# Comments below are made up for the test.
RATING_CASES = [
    ("Bom. Nota 4", 4, "Bom."),
    ("Bom. Nota 0", 0, "Bom."),
    ("Bom. Nota 10", 1, "Bom.0"),
    ("Bom. Nota 4.5", 4, "Bom..5"),
    ("Nota 3 bom", 3, "Nota 3 bom"),
    ("A Nota 2 e Nota 5", 2, "A e"),
    ("Bom. nota 4", None, "Bom. nota 4"),
    ("Sem valor", None, "Sem valor"),
    ("Bom. Nota: 4", None, "Bom. Nota: 4"),
    (None, None, None),
]


def test_rating_extract_and_strip(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in RATING_CASES], "c string")
    got = df.select(C.extract_rating("c").alias("r"), C.strip_rating("c").alias("s")).collect()
    assert [(r.r, r.s) for r in got] == [(r, s) for _, r, s in RATING_CASES]


def test_narrow_int(spark):
    got = one(spark, C.narrow_int("v"), "v long", [(3000000000,), (-5,), (0,), (None,), (2147483647,)])
    assert got == [None, -5, 0, None, 2147483647]


def test_round_half_up(spark):
    got = one(spark, C.round_to_scale("v"), "v double", [(3.675,), (2.5,), (1.005,), (-1.005,)])
    assert got == [3.68, 2.5, 1.01, -1.01]


def test_recode_is_exact_and_keeps_rows(spark):
    states = spark.createDataFrame([("SP", "São Paulo"), ("MG", "Minas Gerais")], "UF string, Nome_estado string")
    df = spark.createDataFrame([(1, "São Paulo"), (2, "Sao Paulo"), (3, "são paulo"), (4, "SP"), (5, None),
                                (6, "São Paulo")], "id int, uf string")
    out = lookups.recode(df, "uf", states, key="Nome_estado", value="UF")
    assert out.columns == ["id", "uf"]
    assert sorted(out.collect()) == [(1, "SP"), (2, None), (3, None), (4, None), (5, None), (6, "SP")]


def test_recode_with_duplicate_lookup_keys_never_multiplies_rows(spark):
    states = spark.createDataFrame([("SP", "São Paulo"), ("XX", "São Paulo")], "UF string, Nome_estado string")
    df = spark.createDataFrame([(1, "São Paulo")], "id int, uf string")
    assert lookups.recode(df, "uf", states, key="Nome_estado", value="UF").collect() == [(1, "SP")]


def test_fill_missing_only_fills_null(spark):
    cat = spark.createDataFrame([("Tablet", "Eletrônicos")], "Produto string, Categoria_produto string")
    df = spark.createDataFrame([("Tablet", None), ("Tablet", ""), ("Tablet", "Outros"), ("Produto novo", None),
                                (None, None)], "p string, c string")
    out = lookups.fill_missing(df, "c", by="p", lookup=cat, key="Produto", value="Categoria_produto")
    assert out.collect() == [("Tablet", "Eletrônicos"), ("Tablet", ""), ("Tablet", "Outros"),
                             ("Produto novo", None), (None, None)]


def test_lookup_joins_leave_the_strategy_to_spark(spark, tmp_path):
    spark.range(5).selectExpr("id AS k", "id * 2 AS v").write.parquet(str(tmp_path / "lookup"))
    lookup = spark.read.parquet(str(tmp_path / "lookup"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plans, results = [], []
    try:
        for limit in ("10m", "-1"):  # a lookup below and one above the size that Spark broadcasts
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            out = lookups.recode(spark.range(8).select(F.col("id").alias("c")), "c", lookup, "k", "v")
            results.append(sorted(r.c if r.c is not None else -1 for r in out.collect()))
            plans.append("BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans == [True, False] and results[0] == results[1] == [-1, -1, -1, 0, 2, 4, 6, 8]


def test_mapping_validation_and_conform(spark):
    df = spark.createDataFrame([(1, "a", 3000000000)], "A long, B string, C long")
    fields = [Field("A", "bigint", "a", "bigint"), Field("C", "bigint", "c", "int"), Field("D", "string", "d", "string"),
              Field("B", "bigint", "b", "bigint")]
    status = mapping.validate(df.schema, fields)
    assert [s[3] for s in status] == ["ok", "ok", "missing", "type_mismatch"]
    with pytest.raises(mapping.MappingError):
        mapping.conform(df, fields)
    out = mapping.conform(df, fields[:2])
    assert out.columns == ["a", "c"] and out.collect() == [(1, None)]
    with pytest.raises(mapping.MappingError):
        mapping.conform(df, [Field("A", "bigint", "x", "bigint"), Field("B", "string", "x", "string")])
