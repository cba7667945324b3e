"""The results of single steps can be stored as they are."""

from __future__ import annotations

import pytest

from vitrine.plans import steps


@pytest.mark.parametrize("name", ["cast_string_to_date", "cast_string_to_timestamp", "normalize_separators", "parse_date_pattern"])
def test_step_results_can_be_written(spark, sf0001, tmp_path, name):
    # Spark's writers refuse columns whose names differ only in case.
    result = getattr(steps, name)(spark, sf0001)
    result.write.parquet(f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == result.count()
