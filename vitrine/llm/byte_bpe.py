"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: two neighbouring encodings join into the encoding of the concatenated bytes.  A long
piece is therefore cut in halves, the halves are encoded on their own, and each join re-encodes a window around the
cut that grows until the tokens outside it are settled.

Why a settled join is exact: lowest-rank-first merging only ever joins neighbours, and within a stretch of the
bytes it picks the same merges as it would on that stretch alone, until a merge crosses the stretch's edge.  So if
every two neighbouring tokens stay apart when their bytes are encoded on their own, no merge crosses any boundary
and the whole sequence is the encoding.  A join checks this for the two boundaries it creates; all others were
already settled.
"""

from __future__ import annotations

import base64
import heapq
import sys
from itertools import islice
from typing import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The public split pattern of the rank files; white space is the Unicode White_Space property.
SPLIT_PATTERN = (r"'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\p{White_Space}\p{L}\p{N}]+)"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LEAF_BYTES = 48            # pieces up to this length are merged directly
CACHED_PIECES = 1_000_000  # encoded pieces remembered by one Python worker
MATCHES_AT_ONCE = 100_000  # pieces of one text held in memory at a time
TOKEN_TYPE = "<u4"         # token ids are stored as little-endian unsigned 32-bit integers


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeCodec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values()) + 1
        self.token_bytes = [b""] * self.none
        self.id_bytes = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.split = regex.compile(SPLIT_PATTERN)  # compiled patterns pickle as their source
        self.packed: dict[str, bytes] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """Tokens of ``piece`` by merging the neighbours of lowest rank, leftmost first."""
        if len(piece) > LEAF_BYTES:
            return self._merge_long(piece)
        rank, none = self.ranks.get, self.none
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def _merge_long(self, piece: bytes) -> list[bytes]:
        """The same for long windows, with a heap of candidate pairs instead of a scan per merge."""
        n = len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n:
                stop = end[end[i]]
                if (r := self.ranks.get(piece[i:stop])) is not None:
                    heapq.heappush(heap, (r, i, stop))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, stop = heapq.heappop(heap)
            mid = end[i]
            if mid == 0 or mid >= n or end[mid] != stop:
                continue  # one of the two tokens has changed since
            end[i], end[mid] = stop, 0  # a token of end 0 was merged into its left neighbour
            if stop < n:
                before[stop] = i
            offer(i)
            offer(before[i])
        out, i = [], 0
        while i < n:
            out.append(piece[i:end[i]])
            i = end[i]
        return out

    def stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether two neighbouring tokens are settled: encoding their bytes gives the same two tokens."""
        known = self.apart.get((a, b))
        if known is None:
            if len(self.apart) >= CACHED_PIECES:
                self.apart.clear()
            known = self.apart[a, b] = self.merge(a + b) == [a, b]
        return known

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Encoding of the concatenated bytes of two encodings."""
        k = 2
        while True:
            window = self.merge(b"".join(left[-k:] + right[:k]))
            if ((k >= len(left) or self.stay_apart(left[-k - 1], window[0]))
                    and (k >= len(right) or self.stay_apart(window[-1], right[k]))):
                return left[:-k] + window + right[k:]
            k *= 2

    def tokens(self, piece: bytes) -> list[bytes]:
        """Tokens of one piece: halves are encoded recursively and joined."""
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        half = len(piece) // 2
        return self.join(self.tokens(piece[:half]), self.tokens(piece[half:]))

    def pack(self, piece: str) -> bytes:
        """Packed token ids of one piece; a piece that is itself a token stays whole."""
        raw = piece.encode("utf-8")
        ids = self.id_bytes.get(raw) or b"".join([self.id_bytes[token] for token in self.tokens(raw)])
        if len(raw) <= LEAF_BYTES:
            if len(self.packed) >= CACHED_PIECES:
                self.packed.clear()
            self.packed[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed token ids of a whole text; pieces of the split pattern are encoded separately."""
        if len(text) <= MATCHES_AT_ONCE:
            known, pack = self.packed.get, self.pack
            return b"".join([known(p) or pack(p) for p in self.split.findall(text)])
        matches, out = self.split.finditer(text), []
        while block := [self.packed.get(m[0]) or self.pack(m[0]) for m in islice(matches, MATCHES_AT_ONCE)]:
            out.append(b"".join(block))
        return b"".join(out)

    def decode(self, packed: bytes) -> bytes:
        """Bytes of a packed id sequence, concatenated up the tree of halves."""
        if len(packed) <= 4 * MATCHES_AT_ONCE:
            table = self.token_bytes
            return b"".join([table[i] for i in np.frombuffer(packed, dtype=TOKEN_TYPE).tolist()])
        half = len(packed) // 8 * 4
        return self.decode(packed[:half]) + self.decode(packed[half:])


def with_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian uint32) and ``decoded`` (the bytes those ids decode to).

    NULL texts count as empty: both columns are then empty binaries.  Rows never interact, so repeated rows,
    ties and an empty table need no special case; existing columns of the two names are replaced.  The ranks
    (a fixed vocabulary file of under a megabyte) are shipped to the executors once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TreeCodec(ranks))

    @F.pandas_udf("struct<token_ids: binary, decoded: binary>")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared.value  # one object per Python worker, so its cache of pieces outlives a task
        for texts in batches:
            ids = [codec.encode(t) if t else b"" for t in texts]
            yield pd.DataFrame({"token_ids": ids, "decoded": [codec.decode(i) for i in ids]})

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("token_ids", "decoded")]
    coded = docs.select(*kept, round_trip(F.col(f"`{text}`")).alias("__coded"))
    return coded.select(*kept, F.col("__coded.token_ids"), F.col("__coded.decoded"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
