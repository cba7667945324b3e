"""Near-duplicate documents by SimHash fingerprints, joined with themselves through a binary trie.

A fingerprint has 64 bits; each is the majority of that bit among the hashes of the text's word shingles.  Documents
are linked when their fingerprints differ in at most ``MAX_BITS`` bits, and links make groups.

Equal fingerprints are one class from the start.  To share out the work, the 64 bits are cut into a few more parts
than bits may differ, so that two linked fingerprints agree in at least some of the parts: every choice of agreeing
parts makes one table, whose rows meet where those parts are equal.  Each such bucket is one binary trie.  The join
walks down pairs of its nodes together, adds up the bits in which they differ, and drops a pair once that is more than
allowed.  Node pairs whose fingerprints already are one group are dropped too, so a dense group of near copies never
costs all its pairs, and a bucket names at most one link per fingerprint.  Buckets too large for one task are dealt
into blocks, and every two blocks are joined in a task of their own.
"""

from __future__ import annotations

import re
import sys
from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrine.llm.batches import runs
from vitrine.llm.components import connected_components
from vitrine.sources.lake import checkpoint_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 1 << 14         # fingerprints of one bucket that a task joins with as many others, at most about
_TEXT_AT_ONCE = 1 << 18  # bytes
_ROWS_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20
_WHITE = re.compile(rb"[ \t-\r]")


def fingerprint(raw: bytes, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all ``words``-word shingles, repeats counted.

    ASCII letters count in lower case.  A text of fewer words is one shingle; without words the result is zero.
    """
    ones, total, held, at = np.zeros(64, dtype=np.int64), 0, [], 0
    while at < len(raw):
        cut = _WHITE.search(raw, at + _TEXT_AT_ONCE)  # parts end between words; the last words go on into the next part
        stop = cut.start() if cut else len(raw)
        held += raw[at:stop].lower().split()
        at = stop
        count = len(held) - words + 1
        if count > 0:
            hashes = np.fromiter((xxh64_intdigest(b" ".join(held[k:k + words]), SEED) for k in range(count)), "<u8", count)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += count
            held = held[count:]
    if not total:
        return xxh64_intdigest(b" ".join(held), SEED) if held else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``code`` (the fingerprint's bits as a signed number) of every row."""

    @F.arrow_udf("bigint")
    def code(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, words) for run in runs(texts) for t in run.to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return docs.select(F.col(f"`{doc_id}`").alias("id"), code(F.col(f"`{text}`")).alias("code"))


def _merged(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Group numbers after the links (i, j); a group's number is its smallest member."""
    while len(i):
        one, two = group[i], group[j]
        apart = one != two
        i, j, one, two = i[apart], j[apart], one[apart], two[apart]
        parent = np.arange(len(group))
        np.minimum.at(parent, np.maximum(one, two), np.minimum(one, two))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        group = parent[group]
    return group


def trie_groups(codes: np.ndarray, starts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Groups of linked fingerprints within each bucket: for every position the smallest position of its group.

    ``codes`` are unsigned and sorted within buckets; ``starts`` are the buckets' first positions.  A trie node is a
    range of positions that agree in the bits read so far, so a node's children need only the place where its next bit
    turns to one.
    """
    n = len(codes)
    position = np.arange(n)
    near = np.zeros(n, dtype=bool)
    near[1:] = np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits
    near[starts] = False
    group = np.maximum.accumulate(np.where(near, 0, position))  # neighbours in the trie that are linked anyway
    ends = np.append(starts[1:], n)
    waiting = [(0, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        lo, hi, lo2, hi2, differ = pairs
        single = (hi - lo == 1) & (hi2 - lo2 == 1)
        i, j = lo[single], lo2[single]
        linked = np.bitwise_count(codes[i] ^ codes[j]) <= max_bits
        group = _merged(group, i[linked], j[linked])
        borders = np.cumsum(np.diff(group, prepend=group[:1]) != 0)
        joined = ((group[lo] == group[lo2]) & (borders[lo] == borders[hi - 1]) & (borders[lo2] == borders[hi2 - 1]))
        lo, hi, lo2, hi2, differ = pairs[:, ~single & ~joined]
        if depth == 64 or not len(lo):
            continue
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        mid, mid2 = hi - (ones[hi] - ones[lo]), hi2 - (ones[hi2] - ones[lo2])
        two = lo != lo2  # a node paired with itself has only one pair of unequal children
        below = np.hstack([np.stack([lo, mid, lo2, mid2, differ]), np.stack([mid, hi, mid2, hi2, differ]),
                           np.stack([lo, mid, mid2, hi2, differ + 1]),
                           np.stack([mid, hi, lo2, mid2, differ + 1])[:, two]])
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        waiting.append((depth + 1, below[:, keep]))
    return group


def _masks(parts: int, max_bits: int) -> list[int]:
    """One mask per choice of agreeing parts, as signed numbers."""
    edges = [64 * k // parts for k in range(parts + 1)]
    each = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(each, parts - max_bits)]


def _tables(n: int, max_bits: int, block: int) -> list[int]:
    """Masks of the fewest tables whose buckets hold at most about ``block`` of ``n`` evenly spread fingerprints."""
    parts = max_bits + 1
    while parts < 2 * max_bits and n >> (64 * (parts - max_bits) // parts) > block:
        parts += 1
    return _masks(parts, max_bits)


def _units(code: Column, size: Column, block: int) -> Column:
    """Numbers of the tasks a fingerprint takes part in: one, or one per other block of a large bucket."""
    blocks = F.ceil(size / block)
    own = F.pmod(F.xxhash64(code), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: k != own)
    return F.when(blocks > 1, F.transform(others, lambda k: F.least(k, own) * blocks + F.greatest(k, own))).otherwise(
        F.array(F.lit(0).cast("long")))


def links(classes: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between the ``rep`` of distinct fingerprints ``code`` that connect all that are near enough.

    Not every near pair is named, but the groups that the links make are those of all near pairs.
    """
    masks = _tables(classes.count(), max_bits, block)
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("code").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                     for k, m in enumerate(masks)])
    keyed = classes.select("rep", "code", F.explode(keys).alias("k")).select("rep", "code", "k.*")
    large = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where(F.col("size") > block)
    dealt = (keyed.join(large, ["mask", "key"], "left")
             .withColumn("unit", F.explode(_units(F.col("code"), F.coalesce("size", F.lit(1)), block)))
             .select("mask", "key", "unit", "code", "rep"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            if sum(x.shape[1] for x in held) < _ROWS_AT_ONCE:
                continue
            rows = np.hstack(held)
            last = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0))  # the last bucket may go on
            cut = last[-1] + 1 if len(last) else 0
            held = [rows[:, cut:]]
            yield found(rows[:, :cut])
        if held:
            yield found(np.hstack(held))

    def found(rows: np.ndarray) -> pa.RecordBatch:
        bucket = np.cumsum((np.diff(rows[:3], axis=1, prepend=rows[:3, :1]) != 0).any(axis=0))
        codes = rows[3].view(np.uint64)
        order = np.lexsort((codes, bucket))
        group = trie_groups(codes[order], np.flatnonzero(np.diff(bucket, prepend=-1)), max_bits)
        rep = rows[4][order]
        under = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays([pa.array(rep[group[under]]), pa.array(rep[under])], ["a", "b"])

    return (dealt.withColumn("mask", F.col("mask").cast("long")).repartition("mask", "key", "unit")
            .sortWithinPartitions("mask", "key", "unit").mapInArrow(joined, "a bigint, b bigint").distinct())


def with_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links between fingerprints of at most ``max_bits`` differing bits lead
    to, the row's own included.  NULL texts and texts without words have the fingerprint zero and are linked like any
    other.  Rows that repeat an id are told apart by their texts.  Rows without an id take no part and have no
    component.  Ids must be whole numbers.  Other columns of ``docs`` are not read.
    """
    coded = checkpoint_table(with_fingerprint(docs, doc_id, text, words), "fingerprints")
    classes = checkpoint_table(coded.where("id IS NOT NULL").groupBy("code")
                               .agg(F.min("id").cast("long").alias("rep")), "classes")
    # One id can stand for several of its own texts, so classes are linked by number and named by their smallest id.
    groups = connected_components(checkpoint_table(links(classes.select("code", F.col("code").alias("rep")), max_bits),
                                                   "near"))
    grouped = (classes.join(groups, F.col("code") == F.col("node"), "left")
               .select("code", "rep", F.coalesce("component", "code").alias("component")))
    names = grouped.groupBy("component").agg(F.min("rep").alias("component_id"))
    named = grouped.join(names, "component").select("code", "component_id")
    found = coded.join(named, "code", "left")
    return found.select(F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
