"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its word shingles, sketched by the minima of ``MINIMA`` hash functions.  Bands of whole
minima propose candidates; of the minima themselves only the lowest two bits are kept, packed into five 64-bit
words, and the similarity of two documents is estimated from the number of equal bit pairs, corrected for pairs that
are equal by chance.  Candidates that pass the estimate are confirmed on their full shingle sets.

Groups of copies can be very large, so no step lists the pairs of a group.  Texts with equal shingle sets are one
class from the start.  Every class is first compared with one other, the one it most often shares a band bucket with
among the smallest of its buckets; that joins nearly all real groups.  Where a bucket still holds several groups,
everything outside its largest group is compared with the whole bucket, in blocks, so that no link between two groups
is missed.  These comparisons use a second, finer signature: the shingle hashes are dealt into ``BINS`` bins and one
bit of each bin's minimum is kept, so that few pairs besides the real links are left for the full sets.
"""

from __future__ import annotations

import hashlib
import sys
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import runs
from vitrine.llm.components import connected_components
from vitrine.llm.word_hashes import hashed_words, scramble
from vitrine.sources.lake import checkpoint_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 5      # two documents of similarity 0.8 share no band with probability 3e-6
MINIMA = BANDS * ROWS
SLACK = 0.18             # more than four standard deviations of the two-bit estimate at 0.8
BINS = 2048              # bins of the fine signature
FINE_SLACK = 0.065       # almost five standard deviations of the fine estimate at 0.8
BLOCK = 256              # sketches that one row of the second comparison carries, about
SHARE = 16               # blocks of a large bucket that one task compares with all others
_PAIRS_AT_ONCE = 4096
_SHINGLES_AT_ONCE = 2048
_random = np.random.default_rng(20_24)
_FACTORS = _random.integers(0, 1 << 31, MINIMA, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)[:, None]


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles; a shorter text is one shingle as a whole."""
    words = hashed_words(text)[0] if text else np.zeros(0, dtype=np.uint64)
    if not len(words):
        return words
    span = min(size, len(words))
    count = len(words) - span + 1
    mixed = np.full(count, span, dtype=np.uint64)
    for k in range(span):
        mixed = scramble(mixed * np.uint64(0x2545F4914F6CDD1D) + words[k:k + count])
    return np.unique(mixed)


def sketch(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed two-bit minima of a non-empty shingle set."""
    low = (found >> np.uint64(32)).astype(np.uint32)[None, :]
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for lo in range(0, low.shape[1], _SHINGLES_AT_ONCE):
        np.minimum(least, (low[:, lo:lo + _SHINGLES_AT_ONCE] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = scramble(keys * np.uint64(0x2545F4914F6CDD1D) + row)
    bits = (scramble(least.astype(np.uint64)) & np.uint64(3)).reshape(-1, 32)
    packed = (bits << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=1, dtype=np.uint64)
    return keys.view(np.int64), packed.view(np.int64)


def fine_signature(found: np.ndarray) -> bytes:
    """One bit per bin for whether it holds a shingle hash, then one for the lowest bit of its scrambled minimum."""
    bins = (found >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # the hashes are sorted, so each bin starts with its minimum
    planes = np.zeros((2, BINS), dtype=np.uint8)
    planes[0, bins[first]] = 1
    planes[1, bins[first]] = scramble(found[first]) & np.uint64(1)
    return np.packbits(planes, axis=1).tobytes()


def fine_estimate(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Similarity of signatures (pairs x 2 x words): equal minima, less those equal by chance, among the bins in use."""
    both, either = one[:, 0] & two[:, 0], one[:, 0] | two[:, 0]
    equal = both & ~(one[:, 1] ^ two[:, 1])
    n_equal, n_both, n_either = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (equal, both, either))
    return (2 * n_equal - n_both) / np.maximum(n_either, 1)


def _estimate(a: Column, b: Column) -> Column:
    """Similarity from packed two-bit minima: the share of equal pairs, less the quarter that agrees by chance."""
    differing = F.lit(0)
    for k in range(MINIMA // 32):
        x = a[k].bitwiseXOR(b[k])
        pairs = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(pairs)
    return (F.lit(1.0) - differing / MINIMA - 0.25) / 0.75


def _alike(n: Column, m: Column, a: Column, b: Column, similarity: float) -> Column:
    """Whether two sketches can belong to linked documents: sizes close enough, then the estimate."""
    return (F.least(n, m) >= similarity * F.greatest(n, m)) & (_estimate(a, b) >= similarity - SLACK)


def with_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least ``similarity`` (a whole
    number of percent); ``component_id`` is the smallest id that links lead to, and the document with that id is
    kept.  Texts that are NULL or have no words have an empty set and are linked with nothing.  Rows without an id
    take no part: their component is NULL and they are kept.  Rows that repeat an id are one document, linked when
    any of its texts is, and share its ``kept``.  Other columns of ``docs`` are not read.
    """
    sketched = checkpoint_table(_sketches(docs, doc_id, text, words), "sketches")
    usable = sketched.where(F.col("id").isNotNull() & (F.col("n") > 0))
    classes = checkpoint_table(
        usable.groupBy("fingerprint").agg(F.min("id").alias("rep"), F.first("n").alias("n"),
                                          F.first("bits").alias("bits"), F.first("keys").alias("keys")), "classes")
    sketches = classes.select("rep", "n", "bits", "keys")
    members = classes.select("rep", F.explode("keys").alias("key"))
    pivots = members.groupBy("key").agg(F.min("rep").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    stars = (members.join(pivots, "key").where("rep != pivot").groupBy("rep", "pivot").agg(F.count("*").alias("shared"))
             .groupBy("rep").agg(F.max_by("pivot", F.struct("shared", -F.col("pivot"))).alias("pivot"))
             .select(F.col("pivot").alias("a"), F.col("rep").alias("b")))
    in_buckets = members.join(pivots, "key").select("rep").distinct()
    texts = docs.select(F.col(f"`{doc_id}`").alias("rep"), F.col(f"`{text}`").alias("text"))
    # Whole texts are moved once; those that share a bucket are kept, as full shingle sets.
    full = checkpoint_table(_shingle_sets(texts.join(in_buckets.hint("merge"), "rep", "left_semi"), words)
                            .where(F.octet_length("found") > 0), "shingles")
    links = _confirmed(_estimated(stars, sketches, similarity), full, similarity)
    groups = connected_components(links.unionByName(_same_id(usable, classes)))
    more = _confirmed(checkpoint_table(_across_groups(members, pivots, sketches, full, groups, similarity),
                                       "across"), full, similarity)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                  .unionByName(more))
    of_class = (classes.select("fingerprint", "rep")
                .join(groups, F.col("rep") == F.col("node"), "left")
                .select("fingerprint", F.coalesce("component", "rep").alias("component")))
    found = sketched.select("id", "n", F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("fingerprint"))
                            .alias("fingerprint")).join(of_class, "fingerprint", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))


def _sketches(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """id, shingle count n, fingerprint of the shingle set, packed bits and band keys."""


    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _small_runs(batches):
            rows = []
            for t in texts:
                found = shingles(t, words)
                keys, bits = sketch(found) if len(found) else (None, None)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), bits, keys))
            n, fingerprint, bits, keys = zip(*rows)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(fingerprint, pa.binary()),
                                              pa.array(bits, longs), pa.array(keys, longs)],
                                             ["id", "n", "fingerprint", "bits", "keys"])

    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(sketched, f"id {rows.schema['id'].dataType.simpleString()}, n bigint, fingerprint binary, "
                                     "bits array<bigint>, keys array<bigint>")


def _small_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts in runs of about a megabyte, so that neither side of the task holds a whole batch's results."""
    for batch in batches:
        at = 0
        for run in runs(batch.column(1)):
            yield batch.column(0).slice(at, len(run)), run.cast(pa.large_string()).to_pylist()
            at += len(run)


def _same_id(usable: DataFrame, classes: DataFrame) -> DataFrame:
    """Links from each id that has several different texts to the classes of those texts."""
    several = (usable.groupBy("id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
               .where("low != high").select("id"))
    return (usable.join(several, "id").join(classes.select("fingerprint", "rep"), "fingerprint")
            .select(F.col("id").alias("a"), F.col("rep").alias("b")))


def _estimated(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose packed minima look similar enough."""
    one, two = (sketches.select(F.col("rep").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}"))
                for c in ("a", "b"))
    return (pairs.join(one, "a").join(two, "b")
            .where(_alike(F.col("n_a"), F.col("n_b"), F.col("bits_a"), F.col("bits_b"), similarity)).select("a", "b"))


def _shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Packed shingle sets and their fine signatures for ``texts`` (rep, text)."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for reps, run in _small_runs(batches):
            sets = [shingles(t, words) for t in run]
            yield pa.RecordBatch.from_arrays([reps, pa.array([s.tobytes() for s in sets], pa.binary()),
                                              pa.array([fine_signature(s) for s in sets], pa.binary())],
                                             ["rep", "found", "fine"])

    return texts.mapInArrow(packed, f"rep {texts.schema['rep'].dataType.simpleString()}, found binary, fine binary")


def _confirmed(pairs: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    @F.pandas_udf("boolean")
    def linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for first, second in batches:
            out = []
            for a, b in zip(first, second):
                both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
                shared = np.count_nonzero(both[1:] == both[:-1])
                out.append(100 * shared >= percent * (len(both) - shared))
            yield pd.Series(out, dtype=bool)

    one, two = (full.select(F.col("rep").alias(c), F.col("found").alias(f"found_{c}")) for c in ("a", "b"))
    return checkpoint_table(pairs.join(two, "b").join(one, "a").where(linked("found_a", "found_b"))
                            .select("a", "b").distinct(), "links")


def _across_groups(members: DataFrame, pivots: DataFrame, sketches: DataFrame, signatures: DataFrame,
                   groups: DataFrame, similarity: float) -> DataFrame:
    """Similar-looking pairs (a, b) that share a bucket but not yet a group.

    The bucket's sketches, and once more those outside its largest group, are packed into blocks; every block of the
    one kind is compared with every block of the other, which covers all pairs of different groups.  A pair is named
    once, in the first band bucket that it shares.
    """
    grouped = (sketches.join(groups, F.col("rep") == F.col("node"), "left")
               .select("rep", "n", "bits", "keys", F.coalesce("component", "rep").alias("grp")))
    held = members.join(pivots.select("key"), "key").join(grouped.select("rep", "grp"), "rep")
    sizes = held.groupBy("key", "grp").agg(F.count("*").alias("size"))
    mixed = (sizes.groupBy("key").agg(F.max(F.struct("size", "grp"))["grp"].alias("largest"),
                                      F.count("*").alias("n_groups"), F.sum("size").alias("total"),
                                      F.max("size").alias("most"))
             .where("n_groups > 1").select("key", "largest", "total", (F.col("total") - F.col("most")).alias("outside")))
    inside = checkpoint_table(held.join(mixed, "key").select("key", "rep", "grp", "largest", "total", "outside"),
                              "mixed")
    full = (inside.join(grouped.select("rep", "n", "bits", "keys"), "rep").join(signatures.select("rep", "fine"), "rep")
            .withColumn("shares", F.ceil(F.col("total") / (BLOCK * SHARE))))
    every = (_blocks(full.withColumn("size", F.col("total")), "x")
             .withColumn("share", F.pmod(F.col("part"), F.col("shares"))))
    # A large bucket is shared out: each share of its blocks meets a copy of all the others in a task of its own.
    outer = (_blocks(full.where("grp != largest").withColumn("size", F.col("outside")), "y")
             .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))))

    @F.pandas_udf("struct<a: array<bigint>, b: array<bigint>>")
    def matches(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            found = [_matching(key, largest, block[:len(_SKETCH)], block[len(_SKETCH):], similarity)
                     for key, largest, *block in zip(*columns)]
            yield pd.DataFrame(found, columns=["a", "b"])

    pairs = every.join(outer, ["key", "largest", "share"]).select(
        matches("key", "largest", *[f"{side}.{c}" for side in "xy" for c in _SKETCH]).alias("m"))
    return (pairs.select(F.explode(F.arrays_zip("m.a", "m.b")).alias("p"))
            .select(F.least("p.a", "p.b").alias("a"), F.greatest("p.a", "p.b").alias("b")))


_SKETCH = ("rep", "grp", "n", "fine", "bits", "keys")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Sketches of each bucket (``key``, holding ``size`` rows) packed into blocks of about ``BLOCK`` rows."""
    part = F.pmod(F.xxhash64("rep"), F.ceil(F.col("size") / BLOCK)).alias("part")
    packed = rows.groupBy("key", "largest", "shares", part).agg(F.collect_list(F.struct(*_SKETCH)).alias("all"))
    columns = [F.flatten(f"all.{c}") if c in ("bits", "keys") else F.col(f"all.{c}") for c in _SKETCH]
    return packed.select("key", "largest", "shares", "part", F.struct(*[x.alias(c) for x, c in zip(columns, _SKETCH)]).alias(name))


def _matching(key: int, largest: int, one: tuple, two: tuple, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pairs of two blocks of bucket ``key`` that are in different groups and look similar enough.

    Pairs whose first shared bucket is another are named there.  Two documents outside the ``largest`` group meet in
    both orders, and only the one that starts with the smaller id counts.
    """
    (rep, grp, n, fine, bits, keys), (rep2, grp2, n2, fine2, bits2, keys2) = one, two
    words = MINIMA // 32
    x = np.bitwise_xor(np.reshape(bits, (-1, 1, words)), np.reshape(bits2, (1, -1, words))).view(np.uint64)
    x = (x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)
    estimate = (0.75 - np.bitwise_count(x).sum(axis=2, dtype=np.int64) / MINIMA) / 0.75
    close = np.minimum.outer(n, n2) >= similarity * np.maximum.outer(n, n2)
    i, j = np.nonzero((estimate >= similarity - SLACK) & close & np.not_equal.outer(grp, grp2))
    fine, fine2 = (np.frombuffer(b"".join(f), np.uint64).reshape(-1, 2, BINS // 64) for f in (fine, fine2))
    near = np.zeros(len(i), dtype=bool)
    for lo in range(0, len(i), _PAIRS_AT_ONCE):
        part = slice(lo, lo + _PAIRS_AT_ONCE)
        near[part] = fine_estimate(fine[i[part]], fine2[j[part]]) >= similarity - FINE_SLACK
    near &= (grp[i] == largest) | (rep[i] < rep2[j])
    i, j = i[near], j[near]
    shared = np.reshape(keys, (-1, BANDS))[i] == np.reshape(keys2, (-1, BANDS))[j]
    here = np.reshape(keys, (-1, BANDS))[i, shared.argmax(axis=1)] == key
    return rep[i[here]], rep2[j[here]]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
