"""Fill-in-the-middle training texts: a document cut into prefix, middle and suffix, with the middle moved to the end.

Cuts are drawn in characters but made in UTF-8 bytes.  Only characters of more than one byte make the two differ, so
only those are recorded, with the bytes they add; a search among them converts a position, and where a text is plain
ASCII the conversion is arithmetic alone.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import runs

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class Positions:
    """Positions of UTF-8 text in characters and in bytes, each computed from the other."""

    def __init__(self, raw: np.ndarray):
        self.at = np.flatnonzero(raw >= 0xC0)  # first bytes of the characters that have more than one
        added = 1 + (raw[self.at] >= 0xE0).astype(np.int64) + (raw[self.at] >= 0xF0)
        self.added = np.concatenate([[0], np.cumsum(added)])
        self.at_chars = self.at - self.added[:-1]

    def chars(self, at: np.ndarray) -> np.ndarray:
        """Character positions of byte positions that lie between characters."""
        return at - self.added[np.searchsorted(self.at, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Byte positions of character positions."""
        return at + self.added[np.searchsorted(self.at_chars, at)]


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers per id."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, dtype=">u4").reshape(-1, 4).astype(np.int64)


def _cut(texts: pa.Array, draws: np.ndarray, plain_percent: int, suffix_first_percent: int) -> pa.Array:
    """Infilling form of each text of a run, all positions converted together."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = memoryview(data or b"")[at[0]:at[-1]]
    at = at - at[0]
    places = Positions(np.frombuffer(raw, dtype=np.uint8))
    start = places.chars(at)
    n = np.diff(start)
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    ends = places.bytes(start[:-1, None] + cuts)
    forms, outputs = [], []
    for k, (lo, one, two, hi) in enumerate(np.column_stack([at[:-1], ends, at[1:]]).tolist()):
        text = bytes(raw[lo:hi])
        prefix, middle, suffix = text[:one - lo], text[one - lo:two - lo], text[two - lo:]
        if not text or draws[k, 2] % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            forms.append("plain")
            outputs.append(text)
        elif draws[k, 3] % 100 < suffix_first_percent:
            forms.append("spm")
            outputs.append(b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)))
        else:
            forms.append("psm")
            outputs.append(b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))
    plain = np.array([f == "plain" for f in forms], dtype=bool)
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(forms, pa.string()), pa.array(cuts[:, 0], mask=plain),
         pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def with_infilling(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``infilling``: a struct of n (characters), form, prefix_chars, middle_chars and output.

    Form ``psm`` puts the prefix first and ``spm`` the suffix; the middle is last in both.  ``plain_percent`` of the
    documents stay as they are, and so do empty texts and those that hold a marker themselves.  NULL texts are empty.
    The id and the seed alone decide the draws, so repeated rows get equal results; rows without an id share theirs.
    An existing column ``infilling`` is replaced, all others are kept.
    """

    @F.arrow_udf("struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>")
    def cut(ids: pa.Array, texts: pa.Array) -> pa.Array:
        draws, at, parts = _draws(ids.to_pylist(), seed), 0, []
        for run in runs(texts):
            parts.append(_cut(run, draws[at:at + len(run)], plain_percent, suffix_first_percent))
            at += len(run)
        return pa.concat_arrays(parts) if parts else _cut(pa.array([], pa.large_binary()), draws, 0, 0)

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "infilling"]
    return docs.select(*kept, cut(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("infilling"))


def restored(form: Column, output: Column) -> Column:
    """The original text of an infilling form."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
