"""Building schemas from short ``name TYPE, ...`` specifications without a running session."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType, "long": T.LongType, "int": T.IntegerType, "integer": T.IntegerType,
    "double": T.DoubleType, "string": T.StringType, "date": T.DateType, "boolean": T.BooleanType,
    "timestamp_ntz": T.TimestampNTZType, "timestamp": T.TimestampType,
}


def data_type(name: str) -> T.DataType:
    """Spark type for a simple type name (``bigint``, ``string``, ``array<string>``, ...)."""
    name = name.strip().lower()
    if name.startswith("array<") and name.endswith(">"):
        return T.ArrayType(data_type(name[6:-1]))
    return _TYPES[name]()


def struct(spec: str) -> T.StructType:
    """``"a BIGINT, b STRING"`` -> StructType (flat columns and arrays of simple types)."""
    fields = []
    for part in spec.split(","):
        name, typ = part.strip().split(None, 1)
        fields.append(T.StructField(name.strip("`"), data_type(typ), True))
    return T.StructType(fields)
