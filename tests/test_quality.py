"""Quality rules: metrics, pass/fail semantics, violations, profiles and suggestions."""

from __future__ import annotations

import math

from vitrine import jobs
from vitrine.operators import quality as Q
from vitrine.plans import quality_reports, silver


def outcomes(df):
    return {r.rule_id: (r.metric, r.passed) for r in df.collect()}


def test_each_rule_type_passes_and_fails(spark):
    df = spark.createDataFrame([(1, "Facebook", 124), (3, "TikTok", 125), (3, "X (Twitter)", 100001), (None, None, None)],
                               "k int, p string, v int")
    rules = [
        Q.row_count_between(1, 3, 5), Q.row_count_between(2, 4, 10),
        Q.is_complete(3, "k"), Q.completeness_between(4, "k", 0.5, 0.8),
        Q.stddev_between(5, "k", 0.9, 1.0), Q.stddev_between(6, "k", 0.95, 2.0),
        Q.uniqueness_above(7, "k", 0.3), Q.uniqueness_above(8, "k", 0.5),
        Q.values_at_most(9, "k", 3), Q.values_between(10, "v", 124, 100001),
        Q.values_in(11, "p", ["Facebook", "TikTok", "X (Twitter)"]),
        Q.values_in(12, "p", ["Facebook", "TikTok", "X (Twitter)"], threshold=0.75),
        Q.length_between(13, "p", 5, 12), Q.column_count_above(14, 2), Q.column_count_above(15, 3),
    ]
    got = outcomes(Q.evaluate(df, rules))
    assert got[1] == (4.0, True) and got[2] == (4.0, False)
    assert got[3] == (0.75, False) and got[4] == (0.75, True)
    sd = math.sqrt(((1 - 7 / 3) ** 2 + 2 * (3 - 7 / 3) ** 2) / 3)   # population form
    assert math.isclose(got[5][0], sd) and got[5][1] is True and got[6][1] is False
    assert math.isclose(got[7][0], 1 / 3) and got[7][1] is True and got[8][1] is False
    assert got[9] == (0.75, False)            # NULL fails and stays in the denominator
    assert got[10] == (0.25, False)           # both ends excluded
    assert got[11] == (0.75, False) and got[12] == (0.75, True)
    assert got[13] == (0.75, False)
    assert got[14] == (3.0, True) and got[15] == (3.0, False)


def test_empty_table_metrics_are_null_and_fail(spark):
    df = spark.createDataFrame([], "k int")
    got = outcomes(Q.evaluate(df, [Q.is_complete(1, "k"), Q.uniqueness_above(2, "k", 0.1),
                                   Q.stddev_between(3, "k", 0, 1), Q.row_count_between(4, -1, 1)]))
    assert got[1] == (None, False) and got[2] == (None, False) and got[3] == (None, False)
    assert got[4] == (0.0, True)


def test_uniqueness_metric(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "k int")
    assert outcomes(Q.evaluate(df, [Q.uniqueness_above(1, "k", 0)]))[1][0] == 0.5


def test_values_threshold_boundary(spark):
    df = spark.createDataFrame([(2 if i < 94 else 1,) for i in range(100)], "a int")
    got = outcomes(Q.evaluate(df, [Q.values_in(1, "a", ["5", "4", "3", "2"], threshold=0.94)]))
    assert got[1] == (0.94, True)


def test_unknown_column_raises(spark):
    df = spark.createDataFrame([(1,)], "k int")
    try:
        Q.evaluate(df, [Q.is_complete(1, "nope")])
    except ValueError:
        return
    raise AssertionError("unknown column accepted")


def test_social_ruleset_on_samples(spark, sf001, sf0001):
    clean = outcomes(jobs.social_quality_ruleset(spark, sf001))
    assert len(clean) == 24
    small = outcomes(jobs.social_quality_ruleset(spark, sf0001))
    assert small[1][1] is False                 # too few rows for the declared range
    assert any(not ok for _, ok in clean.values())   # the dirty sample breaks some rules


def test_violations_match_row_rules(spark):
    df = spark.createDataFrame([(1, "Facebook"), (1, "Facebook"), (2, "facebook"), (None, None)], "k int, p string")
    rules = [Q.is_complete(1, "k"), Q.values_in(2, "p", ["Facebook"]), Q.row_count_between(3, 0, 1)]
    got = sorted(Q.violations(df, rules, "k").collect(), key=lambda r: (r.k is None, r.k or 0, r.rule_id))
    assert [(r.k, r.rule_id) for r in got] == [(2, 2), (None, 1), (None, 2)]


def test_profile(spark):
    df = spark.createDataFrame([(1, ""), (None, "a")], "a long, b string")
    rows = Q.profile(df, "t").collect()
    assert [(r.position, r.column_name, r.data_type, r.non_null_count, r.row_count) for r in rows] == \
        [(1, "a", "bigint", 1, 2), (2, "b", "string", 2, 2)]


def test_suggested_rules_pass_on_complete_columns(spark, sf001):
    social = silver.social_frame(spark, sf001)
    rows = Q.suggest(social)
    types = {r[0] for r in rows}
    assert {"RowCount", "StandardDeviation", "ColumnValues", "ColumnLength", "ColumnValuesIn"} <= types
    complete = {r[1] for r in rows if r[0] == "IsComplete"}
    checked = [r for r in rows if r[1] is None or r[1] in complete]
    res = Q.evaluate(social, Q.rules_from_suggestions(checked)).collect()
    assert all(r.passed for r in res), [r for r in res if not r.passed]


def test_example_rules_check_shape(spark, sf001):
    rows = jobs.example_rules_check(spark, sf001).collect()
    counts = {r.table_name: r for r in rows if r.rule_type == "ColumnCount"}
    assert counts["sales_silver"].metric == 19 and counts["sales_silver"].passed
    assert counts["social_silver"].metric == 8 and not counts["social_silver"].passed
    assert len(rows) == 3 + 19 + 9 + 8


def test_mapping_validation_flags_changes(spark):
    schemas = {"sales": silver.raw.SALES_RAW_SCHEMA, "inventory": silver.raw.INVENTORY_RAW_SCHEMA,
               "social": silver.raw.SOCIAL_RAW_SCHEMA}
    ok = quality_reports.mapping_validation(spark, schemas).collect()
    assert len(ok) == 37 and all(r.status == "ok" for r in ok)
    from pyspark.sql import types as T
    broken = T.StructType([f if f.name != "Quantidade" else T.StructField("Quantidade", T.StringType())
                           for f in silver.raw.SALES_RAW_SCHEMA.fields if f.name != "Mes"])
    rows = {r.source_column: r.status for r in quality_reports.mapping_validation(
        spark, {**schemas, "sales": broken}).collect() if r.table_name == "sales"}
    assert rows["Mes"] == "missing" and rows["Quantidade"] == "type_mismatch"


def test_column_profile_laws(spark, odd):
    rows = jobs.column_profile(spark, odd).collect()
    assert all(r.non_null_count <= r.row_count for r in rows)
    by_table = {r.table_name: r.row_count for r in rows}
    assert by_table["sales_bronze"] == by_table["sales_silver"]
    assert by_table["inventory_bronze"] == by_table["inventory_silver"]
    assert by_table["social_bronze"] == by_table["social_silver"]


def test_rules_observed_during_the_write_match_a_separate_evaluation(spark, odd):
    published, outcomes = silver.run_job_with_checks(spark, "social", odd, quality_reports.social_ruleset(),
                                                     table="social_checked")
    separate = Q.evaluate(silver.social_frame(spark, odd), quality_reports.social_ruleset()).collect()
    got = outcomes.collect()
    assert [(r.rule_id, r.passed) for r in got] == [(r.rule_id, r.passed) for r in separate]
    for a, b in zip(got, separate):
        assert (a.metric is None and b.metric is None) or math.isclose(a.metric, b.metric, rel_tol=1e-9)
    assert published.count() == silver.social_frame(spark, odd).count()
