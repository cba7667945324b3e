"""Toxicity scores from a subsequence string kernel with Nyström landmarks and a linear support vector machine.

The kernel compares two strings by the subsequences of four characters they share, each weighted down for every
character skipped inside it, so an insult still matches its own landmark when characters are inserted into it.
A sentence is read through windows of ``WINDOW`` characters and scored by its worst window; a document by its worst
sentence, so length does not dilute or pile up evidence.

Training works on a bounded sample of labelled documents: words that tell toxic from clean documents become the
landmarks; each document then contributes its worst windows, the machine is fitted on them, and a second pass mines
the windows that the fitted machine finds worst (labels belong to documents, so the sentences that earned them have
to be found).  Because the decision value is a weighted sum of kernel values, the trained machine folds into one
table of subsequence weights, and scoring a text costs a fixed number of table look-ups per character.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.lake import checkpoint_table

SAMPLE_DOCS = 6_000     # labelled documents per class that training reads at most (in expectation)
LANDMARKS = 224         # words that tell toxic from clean
BACKGROUND = 32         # frequent words that do not
WINDOW = 24             # characters a window spans
REACH = 6               # characters between the first and the last of a subsequence, at most
DECAY = 0.6             # weight of one skipped character
TABLE_BITS = 20         # subsequences are hashed into 2^20 weights
WINDOWS_PER_DOC = 3     # worst windows a document gives to training
CHARS_AT_ONCE = 1 << 16
_GAPS = [(a, b, c) for c in range(3, REACH + 1) for b in range(2, c) for a in range(1, b)]
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each gap pattern: table slots of the subsequences starting at every character, and their weight.

    ``codes`` must end with ``REACH`` padding characters.
    """
    n = len(codes) - REACH
    first, second, third, fourth = (codes * m for m in _MIX)
    for a, b, c in _GAPS:
        mixed = first[:n] + second[a:a + n]
        mixed += third[b:b + n]
        mixed += fourth[c:c + n]
        mixed ^= mixed >> np.uint32(15)
        mixed *= _MIX[1]
        yield mixed >> np.uint32(32 - TABLE_BITS), DECAY ** (c - 3)


def _codes(text: str) -> np.ndarray:
    padded = text.lower() + "\x00" * REACH
    return np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def window_scores(text: str, table: np.ndarray) -> np.ndarray:
    """Kernel decision value of the window starting at each character (without the machine's offset)."""
    codes = _codes(text)
    local = np.zeros(len(codes) - REACH, dtype=np.float32)
    for lo in range(0, len(local), CHARS_AT_ONCE):
        part = local[lo:lo + CHARS_AT_ONCE]
        for slots, weight in subsequences(codes[lo:lo + len(part) + REACH]):
            part += table[slots] * np.float32(weight)
    total = np.concatenate([[0.0], np.cumsum(local, dtype=np.float64)])
    ends = np.minimum(np.arange(len(local)) + WINDOW - REACH, len(local))
    return total[ends] - total[:-1]


def features(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string number, slot, weight) of every subsequence of every string, ordered by string."""
    parts = [_codes(s) for s in strings]
    codes = np.concatenate([*parts, np.zeros(REACH, dtype=np.uint32)])
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    inside = codes != 0
    rows, slots, weights = [], [], []
    for (_, _, c), (found, weight) in zip(_GAPS, subsequences(codes)):
        at = np.flatnonzero(inside[:len(found)] & inside[c:c + len(found)])  # the padding separates the strings
        rows.append(owner[at])
        slots.append(found[at].astype(np.int64))
        weights.append(np.full(len(at), weight, dtype=np.float32))
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return row[order], np.concatenate(slots)[order], np.concatenate(weights)[order]


def kernel(strings: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of each string with each landmark; landmarks are scaled to unit length."""
    row, slot, weight = features(landmarks)
    used, position = np.unique(slot, return_inverse=True)
    basis = np.zeros((len(used), len(landmarks)), dtype=np.float32)
    np.add.at(basis, (position, row), weight)
    basis /= np.maximum(np.sqrt((basis ** 2).sum(axis=0)), 1e-6)
    out = np.zeros((len(strings), len(landmarks)), dtype=np.float32)
    for lo in range(0, len(strings), 200):  # keeps the gathered rows small
        row, slot, weight = features(strings[lo:lo + 200])
        at = np.minimum(np.searchsorted(used, slot), len(used) - 1)
        hit = np.flatnonzero(used[at] == slot)
        starts = np.flatnonzero(np.diff(row[hit], prepend=-1))
        if len(hit):
            out[lo + row[hit][starts]] = np.add.reduceat(basis[at[hit]] * weight[hit, None], starts, axis=0)
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps; the last weight is the offset.

    Both classes weigh the same in total.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    sign = np.where(y > 0, 1.0, -1.0)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y <= 0).sum(), 1))
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = sign * (x @ w) < 1
        xs, cs = x[inside], share[inside]
        new = np.linalg.solve(ridge + (xs * cs[:, None]).T @ xs, (xs * cs[:, None]).T @ sign[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


@dataclass
class Model:
    """Subsequence weights, and the scale and offset that turn a document's worst window into a probability."""
    table: np.ndarray
    scale: float
    offset: float

    def worst(self, text: str | None) -> float:
        return float(window_scores(text, self.table).max(initial=0.0)) if text else 0.0

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * worst + self.offset, -40, 40)))


def _word_table(landmarks: list[str], weights: np.ndarray) -> np.ndarray:
    """One weight per subsequence: the landmarks' own subsequences, scaled to unit length and weighted."""
    row, slot, weight = features(landmarks)
    used, position = np.unique(slot, return_inverse=True)
    per = np.zeros((len(landmarks), len(used)), dtype=np.float32)
    np.add.at(per, (row, position), weight)
    unit = np.maximum(np.sqrt((per ** 2).sum(axis=1)), 1e-6)
    table = np.zeros(1 << TABLE_BITS, dtype=np.float32)
    table[used] = (weights / unit) @ per
    return table


def _fit_probability(worst: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and offset of a logistic curve through the documents' worst windows."""
    mean, spread = worst.mean(), max(worst.std(), 1e-6)
    x = np.stack([(worst - mean) / spread, np.ones(len(worst))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (y - p) - 1e-3 * w)
    return float(w[0] / spread), float(w[1] - w[0] * mean / spread)


def _words(text: Column) -> Column:
    """Distinct lower-case words of 3 to 40 characters, without punctuation around them."""
    words = F.split(F.lower(text), r"[^\p{L}\p{M}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w).between(3, 40)))


def _landmarks(sample: DataFrame, toxic_docs: int, clean_docs: int) -> tuple[list[str], list[str]]:
    """Words over-represented in toxic documents, and frequent words of clean ones; both lists are bounded."""
    counts = (sample.select("toxic", F.explode(_words(F.col("text"))).alias("word"))
              .groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")))
    clean = F.col("n") - F.col("t")
    lift = F.log((F.col("t") + 0.5) / (toxic_docs + 1.0)) - F.log((clean + 0.5) / (clean_docs + 1.0))
    telling = (counts.where((F.col("t") >= 2) & (lift > 1.0))
               .orderBy((F.col("t") * lift).desc(), "word").limit(LANDMARKS))
    common = counts.orderBy(clean.desc(), "word").limit(BACKGROUND)
    return [r.word for r in telling.collect()], [r.word for r in common.collect()]


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_DOCS, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Texts and labels (text, toxic 0/1) of at most ``per_class`` documents of each class, stored for repeated reading.

    The documents are chosen on ids alone, by a hash, among those that have a label in ``labels`` (the same id column,
    toxic); only the texts of the chosen ones are moved.  A document labelled twice is toxic if either label says so.
    """
    known = (labels.where(F.col("toxic").isNotNull()).groupBy(F.col(f"`{doc_id}`").alias("id"))
             .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
             .join(docs.select(F.col(f"`{doc_id}`").alias("id")), "id", "left_semi"))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    ids = checkpoint_table(chosen[0].unionByName(chosen[1]), "labelled_ids")
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    # Never more than twice ``per_class`` ids, so every task can hold them.
    return checkpoint_table(texts.join(F.broadcast(ids), "id").select("text", "toxic"), "labelled_texts")


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit the model on ``labelled`` (columns text, toxic 0/1).

    At most about ``sample_docs`` documents of each class are used, chosen by a hash of their text, so the cost of
    training does not grow with the table.  NULL texts and labels are left out.  Without documents of both classes
    there is nothing to tell apart: every text then gets the same score, 1 if all labels are toxic, else 0.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull()).select(
        "text", (F.col("toxic") > 0).cast("int").alias("toxic"))
    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_docs or not clean_docs:
        return Model(np.zeros(1 << TABLE_BITS, dtype=np.float32), 0.0, 40.0 if toxic_docs else -40.0)
    share = F.when(F.col("toxic") == 1, min(1.0, sample_docs / toxic_docs)).otherwise(min(1.0, sample_docs / clean_docs))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    telling, common = _landmarks(sample, min(toxic_docs, sample_docs), min(clean_docs, sample_docs))
    if not telling:
        return Model(np.zeros(1 << TABLE_BITS, dtype=np.float32), 0.0, float(np.log(toxic_docs / clean_docs)))
    landmarks = telling + common
    gram = kernel(landmarks, landmarks).astype(np.float64)
    scale = np.sqrt(np.maximum(np.diag(gram), 1e-6))
    values, vectors = np.linalg.eigh((gram / scale[:, None] + (gram / scale[:, None]).T) / 2)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-2 * values.max()))
    table = _word_table(landmarks, np.array([1.0] * len(telling) + [0.0] * len(common)))
    for _ in range(2):
        mined = _worst_windows(sample, table).collect()
        strings = [w for r in mined for w in r.windows]
        owner = np.array([k for k, r in enumerate(mined) for _ in r.windows])
        y = np.array([r.toxic for r in mined])[owner]
        first = np.diff(owner, prepend=-1) > 0
        use = first | (y == 0)  # of a toxic document only the worst window must be toxic
        x = kernel([s for s, u in zip(strings, use) if u], landmarks) @ whiten
        w = fit_svm(x, y[use])
        table = _word_table(landmarks, whiten @ w[:-1])
    final = _worst_windows(sample, table).select("toxic", "worst").toPandas()
    return Model(table, *_fit_probability(final["worst"].to_numpy(float), final["toxic"].to_numpy(float)))


def _worst_windows(sample: DataFrame, table: np.ndarray) -> DataFrame:
    """Per document: toxic, the worst window's value, and its ``WINDOWS_PER_DOC`` worst separate windows."""
    shared = sample.sparkSession.sparkContext.broadcast(table)

    def mine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            worst, windows = [], []
            for text in batch["text"]:
                scores = window_scores(text, shared.value) if text else np.zeros(1)
                worst.append(float(scores.max(initial=0.0)))
                own = []
                for _ in range(WINDOWS_PER_DOC):
                    at = int(scores.argmax())
                    if scores[at] == -np.inf:
                        break
                    own.append(text.lower()[at:at + WINDOW] if text else "")
                    scores[max(0, at - WINDOW):at + WINDOW] = -np.inf
                windows.append(own)
            yield pd.DataFrame({"toxic": batch["toxic"], "worst": worst, "windows": windows})

    return sample.mapInPandas(mine, "toxic int, worst double, windows array<string>")


def with_score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity``: the probability that a document is toxic, from its whole text.

    NULL and empty texts get the score of a text without any evidence.  Rows never interact, so repeated rows and
    empty tables need no special case; an existing ``toxicity`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            worst = np.array([shared.value.worst(t) for t in texts], dtype=float)
            yield pd.Series(shared.value.probability(worst))

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "toxicity"]
    return docs.select(*kept, score(F.col(f"`{text}`")).alias("toxicity"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
