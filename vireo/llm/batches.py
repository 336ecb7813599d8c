"""Arrow batches of texts, cut into slices that fit in memory and split into words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20
# Rows that Spark hands to a Python worker at once; its own bound of 64 MB is held several times over.
BATCH_BYTES = 4 << 20


def bound_batches(df: DataFrame) -> None:
    """Have the session send texts to Python workers in batches of a few megabytes."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of texts of about ``size`` bytes; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + size
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts, and where each text's words begin, with the total at the end."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    # White space at either end of a text leaves an empty word there.
    real = pc.greater(pc.binary_length(words), 0)
    before = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    offsets = split.offsets.to_numpy()
    return words.filter(real), before[offsets - offsets[0]]


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``start[i]`` to ``start[i] + size[i] - 1`` for every i, one after another."""
    ends = np.cumsum(size)
    return np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts (strings or binary, none null) in a row, and where each begins and how long it is."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    begin = (ends - ends[0]).astype(np.int64)
    return data, begin[:-1], np.diff(begin)
