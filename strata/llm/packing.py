"""Packs token ids into windows of a fixed length with little padding.

Documents are encoded where they lie and packed in blocks of ``BLOCK`` texts.
Each document fills whole windows first; what remains of it, less than a
window, is packed with the remains of the others by multiway differencing
(Karmarkar and Karp): every remainder starts as a partition of its own into as
many windows as needed, and the two partitions with the largest differences
are merged again and again, full windows of one with empty ones of the other,
which leaves nearly equal windows.  If one exceeds the capacity, remainders are
cut into smaller pieces, and then the number of windows rises.

Only the last windows of a block can hold much padding, so padding does not
depend on the amount of data.  Nothing is shuffled.  A null text is empty and
has the end id alone.  Rows with equal ids are packed separately.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import table
from strata.llm.tokenizing import byte_encoder, tokenizer_file

WINDOW, END_ID, BLOCK = 1024, 0, 512
# Pieces of remainders may fill a half of a window, then a quarter, then an eighth;
# each is tried with the least possible number of windows and with this share more.
PARTS, SLACK = (2, 4, 8), 0.01
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


def balanced_windows(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """(window of each length, the longest window) by multiway differencing."""
    if windows == 1:
        return np.zeros(len(lengths), np.int64), int(lengths.sum())
    # A node is a set of lengths in one window; merges join two nodes under a new one.
    parts, merges, nodes = [], [], len(lengths)
    for i, n in enumerate(lengths):
        parts.append((-int(n), i, np.array([n]), np.array([i])))
    heapq.heapify(parts)
    while len(parts) > 1:
        _, tie, a, left = heapq.heappop(parts)
        _, _, b, right = heapq.heappop(parts)
        # Both are ordered from full to empty and lack the empty windows at their ends.
        shared = max(0, len(a) + len(b) - windows)
        keep_a, keep_b = len(a) - shared, len(b) - shared
        new = np.arange(nodes, nodes + shared)
        nodes += shared
        merges.append((new, left[keep_a:], right[keep_b:][::-1]))
        sums = np.concatenate([a[:keep_a], b[:keep_b], a[keep_a:] + b[keep_b:][::-1]])
        names = np.concatenate([left[:keep_a], right[:keep_b], new])
        order = np.argsort(-sums, kind="stable")
        sums, names = sums[order], names[order]
        least = sums[-1] if len(sums) == windows else 0
        heapq.heappush(parts, (-int(sums[0] - least), tie, sums, names))
    _, _, sums, names = parts[0]
    window = np.zeros(nodes, np.int64)
    window[names] = np.arange(len(names))
    for new, left, right in reversed(merges):
        window[left] = window[right] = window[new]
    return window[: len(lengths)], int(sums[0])


def pack_remainders(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Places ``lengths``, each below ``capacity``, into windows.

    Returns for each piece its length's index, its size and its window, and the
    number of windows.
    """
    least = math.ceil(lengths.sum() / capacity)
    for parts in PARTS:
        most = max(1, capacity // parts)
        cuts = -(-lengths // most)
        owner = np.repeat(np.arange(len(lengths)), cuts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        size = lengths[owner] // cuts[owner] + (nth < lengths[owner] % cuts[owner])
        for windows in (least, least + math.ceil(least * SLACK)):
            window, longest = balanced_windows(size, windows)
            if longest <= capacity:
                return owner, size, window, windows
    while longest > capacity:
        windows += 1
        window, longest = balanced_windows(size, windows)
    return owner, size, window, windows


def _pack_block(doc_ids: list, ids: list[np.ndarray], capacity: int, first: int, with_ids: bool):
    """(record batch of pieces, sequences used)"""
    totals = np.array([len(x) for x in ids])
    whole, rest = totals // capacity, totals % capacity
    doc = np.repeat(np.arange(len(ids)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    size, sequence, offset = np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64)
    used, tails = len(doc), np.flatnonzero(rest)
    if len(tails):
        owner, part, window, windows = pack_remainders(rest[tails], capacity)
        before = np.cumsum(part) - part
        within = before - np.repeat(before[np.searchsorted(owner, np.arange(len(tails)))], np.bincount(owner))
        order = np.argsort(window, kind="stable")
        owner, part, window, within = owner[order], part[order], window[order], within[order]
        filled = np.cumsum(part) - part
        opens = np.searchsorted(window, window)
        doc = np.concatenate([doc, tails[owner]])
        start = np.concatenate([start, whole[tails[owner]] * capacity + within])
        size = np.concatenate([size, part])
        sequence = np.concatenate([sequence, used + window])
        offset = np.concatenate([offset, filled - filled[opens]])
        used += windows
    pieces = [ids[d][s : s + n] for d, s, n in zip(doc.tolist(), start.tolist(), size.tolist())]
    values = pa.array(pieces if with_ids else [None] * len(pieces), pa.list_(pa.int32()))
    columns = [
        pa.array([doc_ids[d] for d in doc.tolist()], pa.int64()), pa.array(start), pa.array(size),
        pa.array([zlib.crc32(p) for p in pieces], pa.int64()), pa.array(totals[doc]), pa.array(first + sequence),
        pa.array(offset), values,
    ]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([c.cast(pa.int64()) if c.type != values.type else c for c in columns], names), used


def pack_documents(
    docs: DataFrame, contents: str, capacity: int = WINDOW, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text), each id of each text in exactly one.

    ``contents`` is a byte-level BPE tokenizer file; ``end_id`` follows every
    document.  A piece has its document, its start there, length, checksum and
    ids (null unless ``with_ids``), and its sequence and offset there.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, used = byte_encoder(contents), TaskContext.get().partitionId() << 40
        end = np.array([end_id], "<u4")
        for whole in batches:
            for batch in (whole.slice(i, BLOCK) for i in range(0, len(whole), BLOCK)):
                ids = [np.concatenate([encode(t or "").astype("<u4"), end]) for t in batch["text"].to_pylist()]
                pieces, n = _pack_block(batch["doc_id"].to_pylist(), ids, capacity, used, with_ids)
                used += n
                yield pieces

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(pack, SCHEMA)


def packed_document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    contents = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return pack_documents(table(spark, data_dir, "documents"), contents, with_ids=False).drop("ids")
