"""Arrow batches of texts handed out in small runs, so that a task's memory does not follow the batch size."""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

RUN_BYTES = 1 << 20


def runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[pa.Array]:
    """The texts as UTF-8, NULL as empty, in runs of about ``size`` bytes; only a longer text makes a longer run."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(raw).to_numpy(zero_copy_only=False))
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    for lo, hi in zip(starts, [*starts[1:], len(raw)]):
        yield raw.slice(lo, hi - lo)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
