"""Text helpers: Unicode normalisation and word extraction.

Spark SQL has no Unicode normalisation function, so NFC runs in a vectorised
pandas UDF (Arrow batches, no per-row round trip to the JVM).  Everything else
is a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import kernels

# A word: a maximal run of Unicode letters, combining marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


# NFC runs in a vectorised pandas UDF: Spark SQL has no Unicode normalisation function.
nfc = F.pandas_udf(kernels.nfc_series, T.StringType())


def folded(text: Column | str) -> Column:
    """NFC form, then full Unicode lower case: the comparison form of a text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(nfc(c))


def words(text: Column | str) -> Column:
    """Array of the words of a text, in order."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)
