"""Building a Spark session for the command-line jobs.

Library functions never change the settings of a session they are given; only
a session built here gets these defaults.  On a cluster, pass the master and
the shared checkpoint folder through the usual ``spark-submit`` settings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
}


def build(app_name: str = "vitrine", master: str | None = None,
          extra: dict[str, str] | None = None) -> SparkSession:
    """A session with this package's defaults (adaptive execution, UTC, Snappy, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
