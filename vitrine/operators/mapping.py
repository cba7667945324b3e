"""Declared column mappings: validate a schema, then select, order, rename and cast.

A mapping is an ordered list of ``Field(source, source_type, target,
target_type)``.  ``validate`` reports every entry's status against a schema
(``ok``, ``missing`` or ``type_mismatch``) without touching data, and
``conform`` raises before any work is done when an entry is not ``ok``; on
success it is a single ``select`` of ``try_cast`` expressions, so a value that
does not fit the target type becomes NULL instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.types import struct


@dataclass(frozen=True)
class Field:
    source: str
    source_type: str
    target: str
    target_type: str


class MappingError(ValueError):
    """A mapping does not fit the schema it is applied to."""


MAPPING_STATUS_SCHEMA = struct(
    "source_column STRING, expected_type STRING, found_type STRING, status STRING")


def type_name(dt: T.DataType) -> str:
    """Spark's SQL name of a type (bigint, int, double, string, date, timestamp_ntz, ...)."""
    return dt.simpleString()


def mapping_from_schema(schema: T.StructType) -> list[Field]:
    """An identity mapping over every column of a schema."""
    return [Field(f.name, type_name(f.dataType), f.name, type_name(f.dataType)) for f in schema.fields]


def validate(schema: T.StructType, mapping: Sequence[Field]) -> list[tuple[str, str, str | None, str]]:
    """Status of each mapping entry against ``schema``: (source, expected, found, status).

    Names match exactly (case and accents included); extra columns are ignored.
    """
    found = {f.name: type_name(f.dataType) for f in schema.fields}
    out = []
    for fld in mapping:
        got = found.get(fld.source)
        if got is None:
            status = "missing"
        elif got != fld.source_type:
            status = "type_mismatch"
        else:
            status = "ok"
        out.append((fld.source, fld.source_type, got, status))
    return out


def validation_frame(spark: SparkSession, schema: T.StructType, mapping: Sequence[Field]) -> DataFrame:
    """``validate`` as a DataFrame (the mapping is metadata, never data)."""
    return spark.createDataFrame(validate(schema, mapping), MAPPING_STATUS_SCHEMA)


def check(schema: T.StructType, mapping: Sequence[Field]) -> None:
    """Raise ``MappingError`` if any entry is not ``ok`` or two entries share a target."""
    bad = [r for r in validate(schema, mapping) if r[3] != "ok"]
    targets = [f.target for f in mapping]
    dups = sorted({t for t in targets if targets.count(t) > 1})
    if bad or dups:
        parts = [f"{s}: {st} (expected {e}, found {g})" for s, e, g, st in bad]
        if dups:
            parts.append(f"duplicate targets {dups}")
        raise MappingError("; ".join(parts))


def conform(df: DataFrame, mapping: Iterable[Field], derived: dict | None = None) -> DataFrame:
    """Keep the mapped columns in mapping order, renamed and cast to their target types.

    ``derived`` maps a source name to the expression that computes it, for
    sources produced in this same projection (they are not looked up in the
    schema); every other source must exist with its declared type.
    """
    mapping = list(mapping)
    derived = derived or {}
    check(df.schema, [f for f in mapping if f.source not in derived])
    targets = [f.target for f in mapping]
    if len(set(targets)) != len(targets):
        raise MappingError(f"duplicate targets in {targets}")
    cols = []
    for fld in mapping:
        c = derived.get(fld.source, F.col(fld.source))
        if fld.source_type != fld.target_type:
            c = c.try_cast(fld.target_type)
        cols.append(c.alias(fld.target))
    return df.select(*cols)
