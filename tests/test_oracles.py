"""Every report with a DuckDB statement must return the same rows from Spark.

Checked on the sf0.01 sample and on the small sample with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duckdb_rows
from vitrine import jobs, oracles


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", oracles.names())
def test_report_matches_sql(spark, name, sample):
    raw_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    cols, expected = duckdb_rows(raw_dir, oracles.sql(name))
    df = jobs.JOBS[name](spark, raw_dir)
    assert df.columns == cols, f"columns: spark {df.columns} duckdb {cols}"
    got = [tuple(r) for r in df.collect()]
    problems = diff(got, expected)
    assert not problems, "\n".join(problems)
