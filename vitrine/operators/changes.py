"""Row changes between two versions of a table, compared as multisets of whole rows.

Tables may repeat rows and need no key: a row that occurs n times in the old version and m times in the new one was
removed n - m times or added m - n times.  NULLs compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REMOVED, ADDED = "removed", "added"


def _counted(df: DataFrame, columns: list[str], copies: Column) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in columns], copies.alias("copies"))


def _summed(parts: DataFrame, columns: list[str]) -> DataFrame:
    """Copies of every distinct row; equal rows are merged before the shuffle."""
    return parts.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.sum("copies").alias("copies"))


def _hash(columns: list[str], seed: int) -> Column:
    """Hash of a whole row; NULLs count, although Spark's hash functions skip them."""
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])


def differing_hashes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Hashes (128 bits in ``h1`` and ``h2``) of the rows that differ in number; only hashes are shuffled."""
    columns = old.columns
    both = [df.select(_hash(columns, 1).alias("h1"), _hash(columns, 2).alias("h2"), F.lit(n).cast("bigint").alias("copies"))
            for df, n in ((new, 1), (old, -1))]
    return both[0].unionAll(both[1]).groupBy("h1", "h2").agg(F.sum("copies").alias("copies")).where("copies != 0").select("h1", "h2")


def _flagged(df: DataFrame, columns: list[str], h1: DataFrame) -> DataFrame:
    """``df`` with ``__met``: false only for rows whose hash is surely not among ``h1``.

    The hashes are kept as marks in 2**26 bits, which every task gets as at most 2**20 numbers whatever the tables' size.
    """
    slot = F.pmod(F.col("h1"), F.lit(1 << 26))
    bit = F.expr("shiftleft(1L, CAST(pmod(__slot, 64) AS INT))")
    word = F.floor(F.col("__slot") / 64)
    marks = h1.select(slot.alias("__slot")).groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__marks"))
    placed = df.withColumn("h1", _hash(columns, 1)).withColumn("__slot", slot).withColumn("__word", word)
    return (placed.join(F.broadcast(marks), "__word", "left")
            .withColumn("__met", F.coalesce(F.col("__marks").bitwiseAND(bit) != 0, F.lit(False)))
            .drop("h1", "__slot", "__word", "__marks"))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows that differ in number, with ``change`` (removed or added) and ``copies`` (by how many).

    Both tables must have the same columns, none of them named ``change`` or ``copies``.  Equal tables give no rows.
    Hashes of the rows are compared first, so that rows equal in both versions are hardly ever shuffled whole.
    """
    columns = old.columns
    both = _counted(new, columns, F.lit(1).cast("bigint")).unionAll(_counted(old, columns, F.lit(-1).cast("bigint")))
    met = _flagged(both, columns, differing_hashes(old, new)).where("__met").drop("__met")
    differing = _summed(met, columns).where("copies != 0")
    return differing.withColumn("change", F.when(F.col("copies") > 0, ADDED).otherwise(REMOVED)) \
                    .withColumn("copies", F.abs("copies"))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version: ``old`` without the removed and with the added copies; rows without a change stay where they are."""
    columns = old.columns
    signed = F.when(F.col("change") == ADDED, F.col("copies")).otherwise(-F.col("copies"))
    rows = _flagged(old, columns, changes.select(_hash(columns, 1).alias("h1")))
    met = _counted(rows.where("__met"), columns, F.lit(1).cast("bigint"))
    total = _summed(met.unionAll(_counted(changes, columns, signed)), columns)
    kept = total.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
    chosen = [F.col(f"`{c}`") for c in columns]
    return rows.where("NOT __met").select(*chosen).unionAll(kept.select(*chosen))
