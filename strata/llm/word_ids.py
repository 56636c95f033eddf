"""Texts as sequences of word numbers, many texts at a time.

Words are runs of bytes other than space and tab to carriage return.  Equal
words of a block get equal numbers, so comparing numbers compares whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

# Texts are handled together up to this size; a longer one is a block of its own.
BLOCK_BYTES = 2_000_000


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """``batch`` in slices of bounded text size, each with its texts; a null is empty."""
    texts = [t or b"" for t in batch[column].cast(pa.binary()).to_pylist()]
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > BLOCK_BYTES:
            yield batch.slice(first, i - first), texts[first:i]
            first, size = i, 0
        size += len(text)
    if texts:
        yield batch.slice(first), texts[first:]


class WordIds:
    """The words of several texts in one sequence of numbers.

    ``words`` holds the words of each text and ``counts`` their number.  In
    ``ids`` every text begins at its ``first`` and is followed by a number that
    occurs nowhere else, so no repetition reaches from one text into the next.
    """

    def __init__(self, texts: list[bytes]):
        self.words = [t.split() for t in texts]
        self.counts = np.fromiter(map(len, self.words), np.int64, len(texts))
        coded = pa.array(chain.from_iterable(self.words), pa.binary()).dictionary_encode()
        ends = np.cumsum(self.counts + 1) - 1
        self.first = ends - self.counts
        self.ids = np.empty(self.counts.sum() + len(texts), np.int32)
        inside = np.ones(len(self.ids), bool)
        inside[ends] = False
        self.ids[inside] = coded.indices.to_numpy()
        self.ids[ends] = len(coded.dictionary) + np.arange(len(texts))
