"""Column dependencies, near-equal names and running metrics against plain versions of the same definitions."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators.similar_text import similar_pairs
from vitrine.plans import silver


def plain_dependencies(columns, rows):
    out = set()
    for i, j in permutations(range(len(columns)), 2):
        both = [(str(r[i]), str(r[j])) for r in rows if r[i] is not None and r[j] is not None]
        counts = defaultdict(Counter)
        for a, b in both:
            counts[a][b] += 1
        broken = len(both) - sum(max(c.values()) for c in counts.values())
        if both and 20 * broken <= len(both) and len(both) >= 2 * len(counts) and len({b for _, b in both}) > 1:
            out.add((columns[i], columns[j], len(both), broken))
    return out


def test_column_dependencies_read_tables_cleaned_once(spark, sf0001):
    assert not [f for f in jobs.column_dependencies(spark, sf0001).inputFiles() if "_bronze" in f]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_pairs_equal_all_pairs(spark):
    rng, alphabet = random.Random(5), "abé 漢"
    texts = {"", "a", "ab"}
    for length in (3, 8, 39, 41, 43, 90):
        for _ in range(5):
            base = [rng.choice(alphabet) for _ in range(length)]
            for n in (0, 1, 2, 2, 3):
                text = list(base)
                for _ in range(n):
                    at = rng.randrange(len(text))
                    text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
                texts.add("".join(text))
    rows = [(t, k) for t in texts for k in ("m", "f") if k == "m" or len(t) % 2]
    found = similar_pairs(spark.createDataFrame(rows, "name string, kind string"), "name", ["kind"]).collect()
    want = {(k, min(a, b, key=str.encode), max(a, b, key=str.encode), edits(a, b)) for (a, k), (b, m) in combinations(rows, 2)
            if k == m and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    assert len(found) == len(want) and {(r.kind, r.a, r.b, r.edits) for r in found} == want


def test_forms_of_texts_are_never_broadcast(spark):
    names = spark.range(50).select(F.lit("m").alias("kind"), F.concat(F.lit("some name "), "id").alias("name"))
    plan = similar_pairs(names, "name", ["kind"])._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "form#" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)


def test_duplicate_customers(spark, sf0001):
    found = jobs.duplicate_customers(spark, sf0001).collect()
    keys = [(r.id_cliente, r.id_duplicado) for r in found]
    assert len(set(keys)) == len(keys) and all(a < b for a, b in keys) and all(0 <= r.edits <= 2 for r in found)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_running_metrics_stay_close_to_exact_ones(spark, sample):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    found = {r.column_name: r for r in jobs.incremental_quality_metrics(spark, folder).collect()}
    sales = silver.sales_frame(spark, folder).cache()
    assert set(found) == set(sales.columns)
    exact = sales.agg(*[F.count(c).alias(f"n_{c}") for c in sales.columns], *[F.count_distinct(c).alias(f"d_{c}") for c in sales.columns]).first()
    for c, t in sales.dtypes:
        r = found[c]
        assert (r.row_count, r.non_null_count) == (sales.count(), exact[f"n_{c}"])
        assert abs(r.distinct_values - exact[f"d_{c}"]) <= max(1, 0.05 * exact[f"d_{c}"])
        if t in ("int", "bigint", "double"):
            below, upto = sales.agg(F.avg((F.col(c) < r.median).cast("int")), F.avg((F.col(c) <= r.median).cast("int"))).first()
            assert below <= 0.51 and upto >= 0.49
        else:
            assert r.median is None
    sales.unpersist()
