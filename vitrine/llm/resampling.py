"""Drawing the documents that look most like a target corpus.

Every run of up to ``words`` words is a feature, hashed into buckets.  A bucket's gain says how much more often the
target uses it than the corpus does; a document weighs the mean gain of its features, gets random noise by its id, and
the highest sums are drawn.  Adding Gumbel noise and taking the highest is drawing without replacement with
probabilities that follow the weights.

Words are found for many texts at once: a batch's texts are joined with a sentinel between them, one pass of a regular
expression finds all words, and their places among the documents' offsets tell which runs stay inside one document.
"""

from __future__ import annotations

import re
import sys
from itertools import chain
from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import runs
from vitrine.sources.lake import checkpoint_table

BUCKETS = 10_000
SENTINEL = b"\n"  # no character of a word
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def features(texts: list[bytes], words: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and document number of every run of 1 to ``words`` words (joined by a space), and words per document.

    Upper-case ASCII letters count as lower case; words are runs of ASCII letters, digits and all other characters
    outside ASCII.
    """
    joined = SENTINEL.join(texts).lower()
    offsets = np.cumsum([0] + [len(t) + len(SENTINEL) for t in texts[:-1]])
    found = np.fromiter(chain.from_iterable((m.start(), m.end(), crc32(m[0])) for m in WORD.finditer(joined)),
                        dtype=np.int64).reshape(-1, 3)
    doc = np.searchsorted(offsets, found[:, 0], side="right") - 1
    sums, docs, run = [found[:, 2]], [doc], found[:, 2]
    for more in range(1, words):
        longer = zip(run[:-1].tolist(), found[more:, 0].tolist(), found[more:, 1].tolist())
        run = np.fromiter((crc32(joined[lo:hi], crc32(b" ", before)) for before, lo, hi in longer), dtype=np.int64)
        inside = doc[:len(run)] == doc[more:]  # no run may cross from one document into the next
        sums.append(run[inside])
        docs.append(doc[:len(run)][inside])
    return np.concatenate(sums), np.concatenate(docs), np.bincount(doc, minlength=len(texts))


def bucket_counts(docs: DataFrame, text: str = "text", words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends at most one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for run in runs(batch.column(0)):
                total += np.bincount(features(run.to_pylist(), words)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.col(f"`{text}`")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, dtype=np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        out[r.bucket] = r.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its share in the target over its share in the corpus, floored.

    Every bucket counts one feature more than it has, so empty ones have a gain too.
    """
    corpus, target = corpus.astype(float), target.astype(float)
    share = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, doc_id: str = "doc_id", text: str = "text",
             words: int = 1) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain (none: 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), dtype=np.int64)]
        for run in runs(texts):
            sums, doc, n_words = features(run.to_pylist(), words)
            n = np.bincount(doc, minlength=len(run))
            total = np.bincount(doc, weights=shared.value[sums % len(shared.value)], minlength=len(run))
            parts.append(np.stack([n_words, n, total.astype(np.int64) // np.maximum(n, 1)]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.hstack(parts)], ["n_words", "n_features", "weight"])

    return docs.select(F.col(f"`{doc_id}`").alias("id"), weigh(F.col(f"`{text}`")).alias("w")).select("id", "w.*")


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel value that depends only on the seed and the id, floored."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0 ** 32)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, words: int = 1,
             buckets: int = BUCKETS, seed: int = 2024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rank the ``percent`` of the documents to draw so that they resemble ``target`` (a column of the same name).

    One row per row of ``docs``: the id, ``n_features``, ``weight``, ``score`` (weight and noise) and ``rank``: 1, 2,
    3 ... by falling score and then rising id, NULL for documents that are not drawn.  Documents of fewer than
    ``min_words`` words are never drawn, nor are those without an id, whose score is NULL.  NULL texts have no words.
    Rows that repeat an id are drawn on their own, next to each other.  Other columns of ``docs`` are not read.
    """
    gain = gains(bucket_counts(docs, text, words, buckets), bucket_counts(target, text, words, buckets))
    scored = checkpoint_table(weighted(docs, gain, doc_id, text, words)
                              .withColumn("score", F.col("weight") + noise(F.col("id"), seed)), "weighted")
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    # Scores are whole numbers within some ten thousands, whatever the number of documents, so this table is small.
    steps = checkpoint_table(scored.where(able).groupBy("score").agg(F.count("*").alias("n")), "scores")
    draw = percent * (steps.agg(F.sum("n")).first()[0] or 0) // 100
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    reached = (steps.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"))
               .where(F.col("above") < draw))
    held = scored.join(F.broadcast(reached), "score", "left").withColumn("above", F.when(able, F.col("above")))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = held.where("above IS NOT NULL").withColumn("rank", place)
    return (ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
            .unionByName(held.where("above IS NULL").withColumn("rank", F.lit(None).cast("long")))
            .select(F.col("id").alias(doc_id), "n_features", "weight", "score", "rank"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
