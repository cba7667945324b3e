"""Declarative data-quality rules evaluated with Spark aggregates.

A rule is a metric over a table plus a condition on it.  ``evaluate`` computes
the metrics of all rules in one aggregation pass (uniqueness, which needs a
grouping, takes one extra pass per column) and returns one outcome row per
rule: ``(rule_id, rule_type, column_name, metric, passed)``.

Semantics:

* ranges are exclusive at both ends; lengths are in characters;
* value sets compare the value's text form; NULL fails every value or length
  predicate and stays in the denominator; an empty string is complete;
* standard deviation is the population form;
* uniqueness is (values occurring exactly once) / (non-NULL rows);
* without a threshold every row must pass (share == 1); ``passed`` tests the
  unrounded metric, and an undefined (NULL) metric fails.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.types import struct

RESULT_SCHEMA = struct("rule_id INT, rule_type STRING, column_name STRING, metric DOUBLE, passed BOOLEAN")
SUGGESTION_SCHEMA = struct("rule_type STRING, column_name STRING, lower DOUBLE, upper DOUBLE, "
                           "value_set ARRAY<STRING>")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_type: str
    column: str | None = None
    op: str = ""                 # 'between', '>', '>=', '<=', 'in', '==1'
    lower: float | None = None
    upper: float | None = None
    values: tuple[str, ...] | None = None
    threshold: float | None = None
    extra: dict = field(default_factory=dict, compare=False)

    # ---- row-level predicate (None for whole-table rules)
    def row_predicate(self) -> Column | None:
        c = F.col(self.column) if self.column else None
        if self.rule_type == "IsComplete":
            return c.isNotNull()
        if self.rule_type == "ColumnValues":
            if self.op == "<=":
                return c <= F.lit(self.upper)
            if self.op == "between":
                return (c > F.lit(self.lower)) & (c < F.lit(self.upper))
            if self.op == ">":
                return c > F.lit(self.lower)
            if self.op == ">=":
                return c >= F.lit(self.lower)
            if self.op == "listed":
                return F.col(self.extra["flag"])
            if self.op == "in":
                return c.cast("string").isin(list(self.values))
        if self.rule_type == "ColumnLength":
            n = F.length(c)
            return (n > F.lit(self.lower)) & (n < F.lit(self.upper))
        return None

    @property
    def whole_table(self) -> bool:
        return self.rule_type in ("RowCount", "StandardDeviation", "Uniqueness", "ColumnCount", "Completeness") \
            or (self.rule_type == "ColumnValues" and self.threshold is not None)


# ---------------------------------------------------------------- constructors

def row_count_between(rule_id: int, lower: float, upper: float) -> Rule:
    """Row count strictly between ``lower`` and ``upper``."""
    return Rule(rule_id, "RowCount", None, "between", lower, upper)


def is_complete(rule_id: int, column: str) -> Rule:
    """Column without NULL (every row passes)."""
    return Rule(rule_id, "IsComplete", column, "==1")


def completeness_between(rule_id: int, column: str, lower: float, upper: float) -> Rule:
    """Share of non-NULL rows strictly between ``lower`` and ``upper``."""
    return Rule(rule_id, "Completeness", column, "between", lower, upper)


def stddev_between(rule_id: int, column: str, lower: float, upper: float) -> Rule:
    """Population standard deviation strictly between ``lower`` and ``upper``."""
    return Rule(rule_id, "StandardDeviation", column, "between", lower, upper)


def uniqueness_above(rule_id: int, column: str, threshold: float) -> Rule:
    """Share of values occurring once among non-NULL rows above ``threshold``."""
    return Rule(rule_id, "Uniqueness", column, ">", lower=threshold)


def values_at_most(rule_id: int, column: str, upper: float) -> Rule:
    """Every value at most ``upper`` (NULL fails)."""
    return Rule(rule_id, "ColumnValues", column, "<=", upper=upper)


def values_between(rule_id: int, column: str, lower: float, upper: float) -> Rule:
    """Every value strictly between ``lower`` and ``upper`` (NULL fails)."""
    return Rule(rule_id, "ColumnValues", column, "between", lower, upper)


def values_in(rule_id: int, column: str, values: Sequence[str], threshold: float | None = None) -> Rule:
    """Every value's text in ``values``; with ``threshold``, at least that share of rows."""
    return Rule(rule_id, "ColumnValues", column, "in", values=tuple(str(v) for v in values), threshold=threshold)


def values_above(rule_id: int, column: str, lower: float) -> Rule:
    """Every value above ``lower`` (NULL fails)."""
    return Rule(rule_id, "ColumnValues", column, ">", lower=lower)


def values_at_least(rule_id: int, column: str, lower: float) -> Rule:
    """Every value at least ``lower`` (NULL fails)."""
    return Rule(rule_id, "ColumnValues", column, ">=", lower=lower)


def values_listed(rule_id: int, column: str, flag: str, threshold: float) -> Rule:
    """At least a ``threshold`` share of rows whose value is in a lookup table; see ``with_listed`` for ``flag``."""
    return Rule(rule_id, "ColumnValues", column, "listed", threshold=threshold, extra={"flag": flag})


def with_listed(df: DataFrame, column: str, lookup: DataFrame, lookup_column: str, flag: str) -> DataFrame:
    """Add the boolean column ``flag``: whether the value of ``column`` occurs in the lookup table's column."""
    known = (lookup.select(F.col(lookup_column).alias("__known")).where(F.col("__known").isNotNull()).distinct())
    joined = df.join(known, F.col(column) == F.col("__known"), "left")
    return joined.withColumn(flag, F.col("__known").isNotNull()).drop("__known")


def row_count_above(rule_id: int, lower: float) -> Rule:
    """More than ``lower`` rows."""
    return Rule(rule_id, "RowCount", None, ">", lower)


def completeness_at_least(rule_id: int, column: str, threshold: float) -> Rule:
    """Share of non-NULL rows at least ``threshold``."""
    return Rule(rule_id, "Completeness", column, ">=", threshold=threshold)


def length_between(rule_id: int, column: str, lower: float, upper: float, threshold: float | None = None) -> Rule:
    """Every text length, in characters, strictly between ``lower`` and ``upper`` (NULL fails); with ``threshold``,
    at least that share of rows."""
    return Rule(rule_id, "ColumnLength", column, "between", lower, upper, threshold=threshold)


def column_count_above(rule_id: int, k: int) -> Rule:
    """More than ``k`` columns."""
    return Rule(rule_id, "ColumnCount", None, ">", lower=k)


# ---------------------------------------------------------------- evaluation

def _share(pred: Column) -> Column:
    return F.try_divide(F.count_if(F.coalesce(pred, F.lit(False))).cast("double"), F.count(F.lit(1)).cast("double"))


def _metric(rule: Rule, df: DataFrame) -> Column:
    t = rule.rule_type
    if t == "RowCount":
        return F.count(F.lit(1)).cast("double")
    if t == "ColumnCount":
        return F.lit(float(len(df.columns)))
    if t == "StandardDeviation":
        return F.stddev_pop(F.col(rule.column).cast("double"))
    if t == "Completeness":
        return _share(F.col(rule.column).isNotNull())
    pred = rule.row_predicate()
    if pred is None:
        raise ValueError(f"rule {rule.rule_id}: unsupported rule type {t}")
    return _share(pred)


def _passed(rule: Rule, m: Column) -> Column:
    if rule.op == ">" and rule.rule_type == "RowCount":
        p = m > F.lit(rule.lower)
    elif rule.rule_type in ("RowCount", "StandardDeviation", "Completeness") and rule.threshold is None:
        p = (m > F.lit(rule.lower)) & (m < F.lit(rule.upper))
    elif rule.rule_type in ("ColumnCount", "Uniqueness"):
        p = m > F.lit(rule.lower)
    elif rule.threshold is not None:
        p = m >= F.lit(rule.threshold)
    else:
        p = m == F.lit(1.0)
    return F.coalesce(p, F.lit(False))


def _check_columns(df: DataFrame, rules: Sequence[Rule]) -> None:
    missing = sorted({r.column for r in rules if r.column and r.column not in df.columns})
    if missing:
        raise ValueError(f"unknown columns in rules: {missing}")


def uniqueness_metric(df: DataFrame, column: str) -> DataFrame:
    """One row: (values occurring exactly once) / (non-NULL rows); NULL when there are none."""
    counts = df.select(column).where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    return counts.agg(F.try_divide(F.count_if(F.col("n") == 1).cast("double"),
                                   F.sum("n").cast("double")).alias("metric"))


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Outcome of every rule on ``df``, one row per rule."""
    _check_columns(df, rules)
    plain = [r for r in rules if r.rule_type != "Uniqueness"]
    parts = []
    if plain:
        metrics = df.agg(*[_metric(r, df).alias(f"m{i}") for i, r in enumerate(plain)])
        rows = F.array(*[F.struct(F.lit(r.rule_id).cast("int").alias("rule_id"),
                                  F.lit(r.rule_type).alias("rule_type"),
                                  F.lit(r.column).cast("string").alias("column_name"),
                                  F.col(f"m{i}").cast("double").alias("metric"),
                                  _passed(r, F.col(f"m{i}")).alias("passed"))
                         for i, r in enumerate(plain)])
        parts.append(metrics.select(F.inline(rows)))
    for r in rules:
        if r.rule_type == "Uniqueness":
            m = uniqueness_metric(df, r.column)
            parts.append(m.select(F.lit(r.rule_id).cast("int").alias("rule_id"), F.lit(r.rule_type).alias("rule_type"),
                                  F.lit(r.column).cast("string").alias("column_name"), F.col("metric"),
                                  _passed(r, F.col("metric")).alias("passed")))
    out = reduce(DataFrame.unionByName, parts)
    return out.orderBy("rule_id")


def _outcome_rows(metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One outcome row per rule from a one-row frame holding metric ``m<i>`` for rule i."""
    rows = F.array(*[F.struct(F.lit(r.rule_id).cast("int").alias("rule_id"), F.lit(r.rule_type).alias("rule_type"),
                              F.lit(r.column).cast("string").alias("column_name"),
                              F.col(f"m{i}").cast("double").alias("metric"),
                              _passed(r, F.col(f"m{i}")).alias("passed"))
                     for i, r in enumerate(rules)])
    return metrics.select(F.inline(rows))


def observe(df: DataFrame, rules: Sequence[Rule], name: str = "quality"):
    """Attach the rules' metrics to ``df`` so they are computed by whatever action runs it (a write).

    Returns ``(observed_df, finish)``; after the action, ``finish()`` gives the
    outcome rows.  Whole-table metrics come from the same pass as the write;
    uniqueness rules run their own grouping afterwards on ``uniqueness_source``
    (pass the written table, so only its id column is read again).
    """
    from pyspark.sql import Observation
    _check_columns(df, rules)
    counted = [r for r in rules if r.rule_type not in ("Uniqueness", "ColumnCount")]
    obs = Observation(name)
    observed = df.observe(obs, *[_metric(r, df).alias(f"m{i}") for i, r in enumerate(counted)]) if counted else df
    n_columns = float(len(df.columns))

    def finish(uniqueness_source: DataFrame) -> DataFrame:
        spark = uniqueness_source.sparkSession
        parts = []
        if counted:
            values = obs.get
            metrics = spark.createDataFrame([tuple(float(values[f"m{i}"]) if values[f"m{i}"] is not None else None
                                                   for i in range(len(counted)))],
                                            ", ".join(f"m{i} double" for i in range(len(counted))))
            parts.append(_outcome_rows(metrics, counted))
        others = [r for r in rules if r.rule_type == "ColumnCount"]
        if others:
            one = spark.createDataFrame([tuple(n_columns for _ in others)], ", ".join(f"m{i} double" for i in range(len(others))))
            parts.append(_outcome_rows(one, others))
        for r in rules:
            if r.rule_type == "Uniqueness":
                m = uniqueness_metric(uniqueness_source, r.column)
                parts.append(m.select(F.lit(r.rule_id).cast("int").alias("rule_id"), F.lit(r.rule_type).alias("rule_type"),
                                      F.lit(r.column).cast("string").alias("column_name"), F.col("metric"),
                                      _passed(r, F.col("metric")).alias("passed")))
        return reduce(DataFrame.unionByName, parts).orderBy("rule_id")

    return observed, finish


def violations(df: DataFrame, rules: Sequence[Rule], key: str) -> DataFrame:
    """(key, rule_id) for every row breaking a row-level rule, one row per distinct pair.

    For a thresholded value-set rule a row violates when its value is outside the set.
    """
    _check_columns(df, rules)
    checks = []
    for r in rules:
        if r.rule_type == "ColumnValues" and r.threshold is not None:
            pred = F.col(r.column).cast("string").isin(list(r.values))
        elif r.whole_table:
            continue
        else:
            pred = r.row_predicate()
        checks.append(F.when(~F.coalesce(pred, F.lit(False)), F.lit(r.rule_id)))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    exploded = df.select(key, F.explode(broken).alias("rule_id"))
    return exploded.select(key, F.col("rule_id").cast("int").alias("rule_id")).distinct()


# ---------------------------------------------------------------- profiling

def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: 1-based position, name, Spark type, non-NULL count and row count (one pass)."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}")
                                                         for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"n{i}").alias("non_null_count"))
                     for i, f in enumerate(df.schema.fields)])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(rows), F.col("__rows").alias("row_count")) \
                 .select("table_name", "position", "column_name", "data_type", "non_null_count", "row_count")


# ---------------------------------------------------------------- suggestions

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType)
_INTEGRAL = (T.IntegerType, T.LongType)
VALUE_SET_LIMIT = 10


def _round_half_up(x: float, scale: int = 2) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def suggest(df: DataFrame) -> list[tuple]:
    """Rules derived from the table's own statistics, as (rule_type, column, lower, upper, value_set).

    Statistics come from one aggregation pass; value sets are gathered only for
    columns whose estimated cardinality is small, and uniqueness is confirmed
    exactly only for columns whose estimate says every value may differ.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"nn{i}"), F.approx_count_distinct(c, 0.05).alias(f"nd{i}")]
        if isinstance(f.dataType, _NUMERIC):
            aggs += [F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}"),
                     F.stddev_pop(c.cast("double")).alias(f"sd{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs += [F.min(F.length(c)).alias(f"ll{i}"), F.max(F.length(c)).alias(f"lh{i}")]
    st = df.agg(*aggs).collect()[0].asDict()
    n = st["__n"]
    out: list[tuple] = [("RowCount", None, n / 2, 2.0 * n, None)]
    set_cols, unique_cols = [], []
    for i, f in enumerate(fields):
        nn, nd = st[f"nn{i}"], st[f"nd{i}"]
        if nn == n:
            out.append(("IsComplete", f.name, None, None, None))
        if isinstance(f.dataType, _NUMERIC) and nn > 0:
            sd = st[f"sd{i}"]
            lo, hi = _round_half_up(sd * 0.95), _round_half_up(sd * 1.05)
            if lo < sd < hi:
                out.append(("StandardDeviation", f.name, lo, hi, None))
            out.append(("ColumnValues", f.name, st[f"lo{i}"] - 1, st[f"hi{i}"] + 1, None))
        if isinstance(f.dataType, T.StringType) and nn > 0:
            out.append(("ColumnLength", f.name, float(st[f"ll{i}"] - 1), float(st[f"lh{i}"] + 1), None))
        if isinstance(f.dataType, (T.StringType, *_INTEGRAL)) and nn > 0 and nd <= 2 * VALUE_SET_LIMIT:
            set_cols.append(f.name)
        # The estimate only gates the exact check; 0.5 leaves ten standard errors of margin.
        if nn == n and n > 0 and nd >= 0.5 * nn:
            unique_cols.append(f.name)
    checked = sorted(set(set_cols) | set(unique_cols))
    if checked:
        # One pass for every checked column: value counts per (column, value), then per column the
        # number of distinct values, the largest count and, for low-cardinality columns only, the values.
        pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("string").alias("v"))
                                              for c in checked])).alias("p")) \
                  .select("p.c", "p.v").where(F.col("v").isNotNull())
        counts = pairs.groupBy("c", "v").agg(F.count("*").alias("n"))
        wanted = F.col("c").isin(set_cols) if set_cols else F.lit(False)
        per_col = counts.groupBy("c").agg(F.count("*").alias("distinct"), F.max("n").alias("top"),
                                          F.array_sort(F.collect_list(F.when(wanted, F.col("v")))).alias("vs"))
        for r in per_col.collect():
            if r["c"] in set_cols and 1 <= r["distinct"] <= VALUE_SET_LIMIT:
                out.append(("ColumnValuesIn", r["c"], None, None, list(r["vs"])))
            if r["c"] in unique_cols and r["top"] == 1:
                out.append(("Uniqueness", r["c"], 0.95, None, None))
    return out


def suggestion_frame(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """``suggest`` as a DataFrame with the table name in the first column."""
    rows = [(table_name, *r) for r in suggest(df)]
    schema = T.StructType([T.StructField("table_name", T.StringType()), *SUGGESTION_SCHEMA.fields])
    return spark.createDataFrame(rows, schema)


def rules_from_suggestions(rows: Sequence[tuple]) -> list[Rule]:
    """Turn suggestion rows (without table name) back into rules, to check they pass."""
    rules = []
    for i, (t, c, lo, hi, vs) in enumerate(rows, start=1):
        if t == "RowCount":
            rules.append(row_count_between(i, lo, hi))
        elif t == "IsComplete":
            rules.append(is_complete(i, c))
        elif t == "StandardDeviation":
            rules.append(stddev_between(i, c, lo, hi))
        elif t == "ColumnValues":
            rules.append(values_between(i, c, lo, hi))
        elif t == "ColumnLength":
            rules.append(length_between(i, c, lo, hi))
        elif t == "ColumnValuesIn":
            rules.append(values_in(i, c, vs))
        elif t == "Uniqueness":
            rules.append(uniqueness_above(i, c, lo))
    return rules
