"""Finding benchmark items inside documents by the CGK embedding and bit-sampling hashes.

The embedding walks along a text and, at each step, moves on to the next word or stays, as random bits of the current
word decide.  Two texts that differ by a few edits fall back into step after each edit, so a small edit distance
becomes a small Hamming distance between their walks.  Hash tables then sample a few steps of the walk: windows that
agree on a sample are candidates.  Windows grow with the item, and two walks with several samples each are repeated
from every word of every document and from words all over every item.  That finds about 99 of 100 items with as many
edits as allowed.

Samples say little about items of few different words.  Those are also cut into one piece more than the edits allowed:
one piece is then left as it was, and every place that holds a piece is a candidate too.  Each candidate is verified by
the exact edit distance, in words, between the whole item and the text around the hit.
"""

from __future__ import annotations

import itertools
import re
import sys
from typing import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.word_hashes import hashed_words, scramble

WALKS = 2
REACHES = (16, 32, 64)  # steps of a window; an item takes the greatest that is no more than its words
TABLES = 12             # samples per walk and reach
SAMPLED = 5             # steps in one sample; they lie closer at the start, where fewer edits have come between
DISTINCT = 4            # different words a sample of an item must hold; fewer would match common phrases
STARTS = 24             # windows of an item, spread over all of it
MAX_EDITS = 0.25        # edits allowed, as a share of the item's words
FEW_WORDS = 16          # items with fewer different words are also searched by pieces
PIECE = 8               # words of a piece that are compared at most
ITEMS_AT_ONCE = 5_000   # benchmark items in one index; more are searched in further passes
WORDS_AT_ONCE = 1 << 20
PORTION = 1 << 20       # candidates worked on at once
_STRIP = 1 << 14
_BLOCK = 64             # words of a document whose presence is noted together
_PRESENCE_BITS = 24
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Characters of scripts written without spaces: each counts as a word.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff])")
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1 << 63, size=SAMPLED).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLES = {(walk, reach): [[0, *(int(reach * ((k + _rng.random()) / SAMPLED) ** 2) for k in range(1, SAMPLED))]
                            for _ in range(TABLES)] for walk in range(WALKS) for reach in REACHES}


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the words of a text."""
    if text and not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", text)
    return hashed_words(text or "")[0]


def piece_keys(words: np.ndarray, size: int) -> np.ndarray:
    """Key of the ``size`` words from each word on; there is none where fewer are left."""
    count = max(len(words) - size + 1, 0)
    key = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        key = key * _MIX + words[k:k + count]
    return key


def sampled_keys(words: np.ndarray, reaches: Iterable[int],
                 starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For every table its reach, the key of the window from each start on, and the places of the sampled words."""
    for walk in range(WALKS):
        coins = scramble(words + np.uint64(walk + 1))
        coins[-1:] = 0  # the walk stays at the last word
        at, places = starts, []
        for step in range(max(reaches, default=0)):
            places.append(at)
            at = at + ((coins.take(at) >> np.uint64(step)) & np.uint64(1)).view(np.int64)
        for reach in reaches:
            terms = {}  # samples share many of their steps
            for steps in _SAMPLES[walk, reach]:
                for k, step in enumerate(steps):
                    if (k, step) not in terms:
                        terms[k, step] = words.take(places[step]) * _FACTORS[k]
                key = terms[0, steps[0]] + terms[1, steps[1]]
                for k in range(2, SAMPLED):
                    key += terms[k, steps[k]]
                yield reach, key, [places[step] for step in steps]


class Index:
    """Keys of the samples of benchmark items, and of the pieces of items with few different words."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float = MAX_EDITS, pieces: bool = True):
        split = [(item_id, words) for item_id, text in items if len(words := words_of(text))]
        self.ids, self.words = [i for i, _ in split], [w for _, w in split]
        self.lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        self.allowed = (max_edits * self.lengths).astype(np.int64)
        self.ends = np.cumsum(self.lengths)
        self.all_words = np.concatenate([np.zeros(0, dtype=np.uint64), *self.words])
        self.reaches, self.sizes = [], set()
        found = [(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)),
                 *self._samples(), *(self._pieces() if pieces else ())]
        self._store(*map(np.concatenate, zip(*found)))
        self.bits = max(20, len(self.keys).bit_length() + 4)
        self.filters = np.zeros((2, 1 << self.bits), dtype=bool)  # by the keys' first and by their last bits
        self.filters[0, self.keys >> np.uint64(64 - self.bits)] = True
        self.vocabulary = np.zeros(1 << self.bits, dtype=bool)
        self.vocabulary[self.all_words >> np.uint64(64 - self.bits)] = True
        self.filters[1, self.keys & np.uint64((1 << self.bits) - 1)] = True

    def _store(self, keys: np.ndarray, numbers: np.ndarray, places: np.ndarray) -> None:
        """Sort the keys and give those that lead to the same items one common group.

        Items that open alike share all keys of their opening; a document with it then meets one group, not every item
        once per key.  ``shifts`` is how far a key lies behind the place its group's entries start from.
        """
        order = np.argsort(keys, kind="stable")
        self.keys, first, counts = np.unique(keys[order], return_index=True, return_counts=True)
        numbers, places = numbers[order], places[order]
        self.shifts = np.minimum.reduceat(places, first) if len(first) else first
        places = places - np.repeat(self.shifts, counts)
        entry = scramble(numbers.astype(np.uint64) * _MIX + places.astype(np.uint64))
        _, member, self.groups = np.unique(np.add.reduceat(entry, first) if len(first) else entry,
                                           return_index=True, return_inverse=True)
        self.counts = counts[member]
        self.firsts = np.cumsum(self.counts) - self.counts
        kept = np.repeat(first[member] - self.firsts, self.counts) + np.arange(self.counts.sum())
        self.numbers, self.places = numbers[kept], places[kept]

    def _samples(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Keys of all items' windows with their item and place; all items are walked along as one text."""
        number = np.repeat(np.arange(len(self.words)), self.lengths)
        place = np.arange(len(self.all_words)) - (self.ends - self.lengths)[number]
        reach_of = np.array(REACHES)[np.maximum(np.searchsorted(REACHES, self.lengths, "right") - 1, 0)]
        starts = place % np.maximum(self.lengths // STARTS, 1)[number] == 0
        self.reaches = [r for r in REACHES if (reach_of == r).any()]
        for reach, key, steps in sampled_keys(self.all_words, self.reaches, np.arange(len(self.all_words))):
            sample = np.sort(self.all_words[np.stack(steps)], axis=0)
            telling = (np.diff(sample, axis=0) != 0).sum(axis=0) + 1 >= DISTINCT
            inside = (steps[-1] < self.ends[number]) & (np.arange(len(key)) + len(steps) <= self.ends[number])
            at = np.flatnonzero(starts & telling & inside & (reach_of[number] == reach))
            yield key[at], number[at], place[at]

    def _pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Keys of the pieces of items with few different words."""
        for number, words in enumerate(self.words):
            if len(words) >= FEW_WORDS and len(np.unique(words)) >= FEW_WORDS:
                continue
            parts = min(int(self.allowed[number]) + 1, len(words))
            bounds = np.arange(parts + 1) * len(words) // parts
            for low, high in zip(bounds, bounds[1:]):
                size = min(int(high - low), PIECE)
                self.sizes.add(size)
                yield piece_keys(words[low:low + size], size), np.array([number]), np.array([low])

    def _likely(self, number: np.ndarray, place: np.ndarray, present: np.ndarray, last: int) -> np.ndarray:
        """Whether enough words of each item occur in the blocks around a place; long items are not looked at."""
        missing = np.zeros(len(number), dtype=np.int64)
        size, spare = self.lengths[number], self.allowed[number]
        low, high = (np.clip(x, 0, last) // _BLOCK for x in (place - spare, place + size + spare))
        open_ = np.flatnonzero(size <= _BLOCK)
        for k in range(_BLOCK):
            open_ = open_[(size[open_] > k) & (missing[open_] <= spare[open_])]
            if not len(open_):
                break
            word = self.all_words[(self.ends - self.lengths)[number[open_]] + k]
            there = np.zeros(len(open_), dtype=bool)
            for step in range(3):
                there |= present[_presence(word, np.minimum(low[open_] + step, high[open_]))]
            missing[open_] += ~there
        return missing <= spare

    def candidates(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Distinct (item number, word at which the item would begin) for a run of document words.

        They come in bounded portions, each in order, so items that open alike cannot fill the memory.
        """
        present = np.zeros(1 << _PRESENCE_BITS, dtype=bool)
        present[_presence(words, np.arange(len(words)) // _BLOCK)] = True
        overlap, held, count = max([PIECE, *self.reaches]), [], 0
        for lo in range(0, len(words), _STRIP):
            strip, met = words[lo:lo + _STRIP + overlap], []
            # Every sample and piece holds the first word of its window, so only words of the benchmark begin one.
            starts = np.flatnonzero(self.vocabulary.take((strip[:_STRIP] >> np.uint64(64 - self.bits)).view(np.int64)))
            sampled = (key for _, key, _ in sampled_keys(strip, self.reaches, starts))
            pieces = (piece_keys(strip, n)[starts[starts <= len(strip) - n]] for n in self.sizes)
            for key in itertools.chain(sampled, pieces):
                at = np.flatnonzero(self.filters[0].take((key >> np.uint64(64 - self.bits)).view(np.int64), mode="wrap"))
                at = at[self.filters[1].take((key[at] & np.uint64((1 << self.bits) - 1)).view(np.int64))]
                known = np.searchsorted(self.keys, key[at])
                fits = np.flatnonzero(self.keys.take(known, mode="clip") == key[at]) if len(at) else at
                met.append(_packed(self.groups[known[fits]], lo + starts[at[fits]] - self.shifts[known[fits]]))
            group, begin = _unpacked(met).T
            times = self.counts[group]
            for part in np.split(np.arange(len(group)), np.flatnonzero(np.diff(np.cumsum(times) // PORTION)) + 1):
                size = times[part]
                entry = np.arange(size.sum()) + np.repeat(self.firsts[group[part]] - np.cumsum(size) + size, size)
                number, place = self.numbers[entry], np.repeat(begin[part], size) - self.places[entry]
                likely = self._likely(number, place, present, len(words) - 1)
                held.append(_packed(number[likely], place[likely]))
                count += len(held[-1])
                if count >= PORTION:
                    yield _unpacked(held)
                    held, count = [], 0
        if count:
            yield _unpacked(held)


def _presence(word: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Where the presence of a word in a block of the document is noted."""
    return scramble(word + block.astype(np.uint64) * _MIX) >> np.uint64(64 - _PRESENCE_BITS)


def _packed(number: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (number.astype(np.int64) << 32) + place + (1 << 31)


def _unpacked(held: list[np.ndarray]) -> np.ndarray:
    """Distinct (number, place) in order."""
    packed = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *held]))
    return np.stack([packed >> 32, (packed & 0xFFFFFFFF) - (1 << 31)], axis=1)


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """Least edit distance in words between ``item`` and any stretch of ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for k, word in enumerate(item):
        new = np.empty_like(row)
        new[0] = k + 1
        new[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def find_items(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text: str = "text", max_edits: float = MAX_EDITS) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``n_edits`` and ``n_words`` of the item.

    An item is found where some stretch of the document turns into it by edits of at most ``max_edits`` of its
    words (letter case and white space do not matter).  NULL or empty texts hold nothing.  An item of a few words is
    found wherever they are used; ``n_words`` tells such items.  Each character of a script without spaces counts as a
    word.  Repeated items are each reported; repeated document rows give one row.
    Only the named columns are read.  The benchmark is searched in indexes of at most about ``ITEMS_AT_ONCE`` items,
    so what is shipped to the executors stays bounded however long the benchmark is.
    """
    items = benchmark.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{text}`").alias("text")).where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    types = f"`{doc_id}` {dict(documents.dtypes)[doc_id]}, `{item_id}` {dict(benchmark.dtypes)[item_id]}"
    docs = documents.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    out = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        index = documents.sparkSession.sparkContext.broadcast(Index([(r.item, r.text) for r in rows], max_edits))
        part = docs.mapInPandas(_searcher(index, doc_id, item_id, max_edits), f"{types}, n_edits int, n_words int")
        out = part if out is None else out.unionByName(part)
    return out.groupBy(f"`{doc_id}`", f"`{item_id}`").agg(F.min("n_edits").alias("n_edits"),
                                                          F.first("n_words").alias("n_words"))


def _searcher(index, doc_id: str, item_id: str, max_edits: float):
    def search(ids: list, parts: list[np.ndarray]) -> pd.DataFrame:
        """Items found in some documents, whose words are searched as one run."""
        own, rows = index.value, {}
        ends = np.cumsum([len(p) for p in parts])
        words = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
        for hits in own.candidates(words):
            sizes = own.lengths[hits[:, 0]]
            docs = np.searchsorted(ends, np.clip(np.maximum(hits[:, 1], 0) + sizes // 2, 0, len(words) - 1), side="right")
            # Hits of one item that lie close together in a document are verified at once.
            apart = (np.diff(hits[:, 0]) != 0) | (np.diff(docs) != 0) | (np.diff(hits[:, 1]) > np.maximum(max_edits * sizes[1:], 1))
            firsts = np.flatnonzero(np.concatenate([[True], apart]))
            for first, last in zip(firsts, [*(firsts[1:] - 1), len(hits) - 1]):
                number, doc = int(hits[first, 0]), int(docs[first])
                item = own.words[number]
                allowed = int(max_edits * len(item))
                low, high = ends[doc] - len(parts[doc]), ends[doc]
                if (known := rows.get((doc, number))) is not None and known[2] == 0:
                    continue
                around = words[max(low, hits[first, 1] - allowed):max(low, min(high, hits[last, 1] + len(item) + allowed))]
                if (~np.isin(item, around)).sum() > allowed:
                    continue  # each word that is missing costs an edit
                found = edits(item, around)
                if found <= allowed and (known is None or found < known[2]):
                    rows[doc, number] = (ids[doc], own.ids[number], found, len(item))
        return pd.DataFrame(list(rows.values()), columns=[doc_id, item_id, "n_edits", "n_words"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, parts, held = [], [], 0
        for batch in batches:
            for i, t in zip(batch["id"], batch["text"]):
                ids.append(i)
                parts.append(words_of(t))
                held += len(parts[-1])
                if held >= WORDS_AT_ONCE:
                    yield search(ids, parts)
                    ids, parts, held = [], [], 0
        if ids:
            yield search(ids, parts)

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
