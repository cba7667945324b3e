"""Pairs of short texts that are at most two edits apart, found without comparing all pairs.

Two texts within two edits become equal when at most two characters are deleted from each.  So every text is filed
under all forms of itself with up to two characters deleted, and only texts that share a form are compared.  A long
text has too many such forms; long ones are cut into three pieces instead, one of which must occur unchanged in the
other text at nearly the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
SHORT = 40  # longest text whose deletion forms are listed (about 800 forms)


def _deletion_forms(text: Column) -> Column:
    """Hashes of ``text`` with none, one or two characters deleted (positions count from 1; 0 deletes nothing)."""
    def without(i: Column) -> Column:
        return F.transform(F.sequence(i, F.length(text)), lambda j: F.xxhash64(F.concat(
            F.substring(text, F.lit(1), F.greatest(i - 1, F.lit(0))),
            F.when(j > i, F.substring(text, i + 1, j - i - 1)).otherwise(F.lit("")),
            F.substring(text, F.greatest(i, j) + 1, F.length(text)))))
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.length(text)), without)))


def _piece(text: Column, length: Column, k: int, shift: Column) -> Column:
    """Hash of piece ``k`` of three that a text of ``length`` characters has, read from ``text`` moved by ``shift``."""
    start, stop = F.floor(length * k / 3).cast("int"), F.floor(length * (k + 1) / 3).cast("int")
    at = start + shift + 1
    return F.when(at >= 1, F.xxhash64(F.lit(k), length, F.substring(text, at, stop - start)))


def _pieces(text: Column) -> Column:
    """The three pieces of a text itself."""
    return F.array(*[_piece(text, F.length(text), k, F.lit(0)) for k in range(3)])


def _probes(text: Column) -> Column:
    """All pieces that an equally long or shorter text within reach may share with this one."""
    found = [_piece(text, F.length(text) - less, k, F.lit(shift)) for less in range(MAX_EDITS + 1) for k in range(3)
             for shift in range(-MAX_EDITS, MAX_EDITS + 1)]
    return F.array_distinct(F.array_compact(F.array(*found)))


def _meeting(one: DataFrame, two: DataFrame) -> DataFrame:
    """Pairs of different text numbers filed under the same form.

    A text has over a hundred forms, which size estimates do not know of: both sides are always shuffled, never
    broadcast.
    """
    met = one.alias("x").join(two.alias("y").hint("merge"), F.col("x.form") == F.col("y.form"))
    return (met.where("x.number != y.number")
            .select(F.least("x.number", "y.number").alias("one"), F.greatest("x.number", "y.number").alias("two")).distinct())


def similar_pairs(texts: DataFrame, text: str, block: list[str]) -> DataFrame:
    """Pairs (a, b, edits) of different texts with a < b, equal ``block`` columns and at most two edits between them.

    ``texts`` holds each text once per block.  An edit inserts, deletes or replaces one character.  The search itself
    moves only hashes of the forms and of the texts; the texts are looked up for the pairs it finds.
    """
    t, number = F.col(text), F.xxhash64(*block, text).alias("number")

    def filed(rows: DataFrame, forms: Column) -> DataFrame:
        return (rows.select(*block, number, F.explode(forms).alias("form"))
                .select("number", F.xxhash64(*block, "form").alias("form")))

    short, long = texts.where(F.length(t) <= SHORT + MAX_EDITS), texts.where(F.length(t) > SHORT)
    forms = filed(short, _deletion_forms(t))
    found = _meeting(forms, forms).unionByName(_meeting(filed(long, _pieces(t)), filed(long, _probes(t)))).distinct()
    one, two = (texts.select(number.alias(n), *[F.col(c).alias(f"{n}_{c}") for c in block], t.alias(f"{n}_text")) for n in ("one", "two"))
    pairs = found.join(one, "one").join(two, "two")
    for c in block:
        pairs = pairs.where(F.col(f"one_{c}") == F.col(f"two_{c}"))
    return (pairs.select(*[F.col(f"one_{c}").alias(c) for c in block], F.least("one_text", "two_text").alias("a"),
                         F.greatest("one_text", "two_text").alias("b"))
            .withColumn("edits", F.levenshtein("a", "b", MAX_EDITS)).where("edits >= 0"))
