"""Finds stretches of text that repeat one sequence of words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, for the smallest such period; it holds at least ``REPEATS`` periods and
``LEAST_WORDS`` words, and no neighbouring word extends it.

Every run of period q holds two equal words q apart at some multiple of
(REPEATS - 1) * q, so for all q together a number of places in proportion to
n log n is looked at.  From two equal words the run extends as far as the text
agrees with itself q words on, forwards and backwards.  ``Extensions`` gives
these lengths: only the suffixes at places of a difference cover are sorted; a
few words are compared until both places meet the cover, and from there the
least common length between two sorted suffixes is looked up in a table of
minima.

Texts are handled where they lie, a bounded block at a time, and nothing is
shuffled.  A null or empty text has no runs and collapses to an empty text.  A
text may have any length; the memory of a task follows its longest text.  Every
row is handled by itself, so repeated rows and null ids get their own results,
and an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.word_ids import WordIds, text_blocks

REPEATS, LEAST_WORDS = 4, 6
# Any two places are equally far from two numbers of COVER, modulo SPAN.
SPAN, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
# Pairs of places looked at together.
CHUNK = 1 << 20

_covered = np.isin(np.arange(3 * SPAN) % SPAN, COVER)
# Words from places i and j, modulo SPAN, until both are in the cover.
_WAIT = np.array([[(_covered[i : i + SPAN] & _covered[j : j + SPAN]).argmax() for j in range(SPAN)] for i in range(SPAN)])


class Extensions:
    """How many words are equal from two places of a sequence of numbers on."""

    def __init__(self, ids: np.ndarray):
        n = len(ids)
        # Numbers that are all different stop every comparison at the end.
        ends = ids.max(initial=0) + 1 + np.arange(2 * SPAN)
        self.ids = np.concatenate([ids, ends]).astype(np.int32)
        places = (np.arange(n // SPAN + 1)[:, None] * SPAN + COVER).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(self.ids, SPAN)[places]
        # Ranks of the suffixes by their first SPAN words, then by twice as many, until all differ.
        ranks = [np.unique(windows.view(f"V{windows.itemsize * SPAN}").ravel(), return_inverse=True)[1].astype(np.int64)]
        while ranks[-1].max() + 1 < len(places):
            step = len(COVER) << (len(ranks) - 1)
            later = np.zeros(len(places), np.int64)
            later[:-step] = ranks[-1][step:]
            ranks.append(np.unique(ranks[-1] * len(places) + later, return_inverse=True)[1])
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][a] == ranks[level][b]
            common += same * np.int32(SPAN << level)
            a += same * (len(COVER) << level)
            b += same * (len(COVER) << level)
        common += (windows[a] != windows[b]).argmax(axis=1).astype(np.int32)
        # Row k holds the minima of 2^k neighbours.
        self.minima = np.zeros((max(1, len(common).bit_length()), len(common)), np.int32)
        self.minima[0] = common
        for k in range(1, len(self.minima)):
            half, last = 1 << (k - 1), len(common) - (1 << k) + 1
            np.minimum(self.minima[k - 1, :last], self.minima[k - 1, half : half + last], out=self.minima[k, :last])
        self.slot = np.zeros(SPAN, np.int64)
        self.slot[COVER] = np.arange(len(COVER))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from each of ``i`` and its partner in ``j``, another place, on."""
        wait = _WAIT[i % SPAN, j % SPAN]
        out, settled, live = wait.copy(), np.zeros(len(wait), bool), np.arange(len(wait))
        for step in range(SPAN):
            live = live[wait[live] > step]
            if not len(live):
                break
            differ = self.ids[i[live] + step] != self.ids[j[live] + step]
            out[live[differ]], settled[live[differ]] = step, True
            live = live[~differ]
        far = np.flatnonzero(~settled)
        a, b = i[far] + wait[far], j[far] + wait[far]
        a = self.rank[a // SPAN * len(COVER) + self.slot[a % SPAN]]
        b = self.rank[b // SPAN * len(COVER) + self.slot[b % SPAN]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        k = np.frexp((high - low).astype(float))[1] - 1
        out[far] += np.minimum(self.minima[k, low], self.minima[k, high - (1 << k)])
        return out


def find_runs(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run, by start and then period.

    ``longest`` is the most words that a run can have.
    """
    n, periods = len(ids), np.arange(1, longest // REPEATS + 1)
    if not len(periods):
        return periods, periods, periods
    ahead, behind = Extensions(ids), Extensions(ids[::-1])
    places = np.maximum(0, -((periods - n) // ((REPEATS - 1) * periods)))
    found = []
    for part in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(np.cumsum(places) // CHUNK)) + 1):
        period, count = np.repeat(periods[part], places[part]), places[part]
        at = (np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)) * (REPEATS - 1) * period
        same = ids[at] == ids[at + period]
        at, period = at[same], period[same]
        start = at - behind.common(n - at, n - at - period)
        length = at + period + ahead.common(at, at + period) - start
        long = length >= np.maximum(LEAST_WORDS, REPEATS * period)
        found.append(np.stack([start[long], length[long], period[long]]))
    start, length, period = np.concatenate(found, axis=1)
    # A run shows at multiples of its period too; the first one found is the smallest.
    _, first = np.unique(start * (n + 1) + length, return_index=True)
    first = first[np.lexsort((period[first], start[first]))]
    return start[first], length[first], period[first]


RUNS = "array<struct<start:long,length:long,period:long>>"


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_blocks(batch):
            block = WordIds(texts)
            start, length, period = find_runs(block.ids, int(block.counts.max()))
            text = np.searchsorted(block.first, start, "right") - 1
            change = np.zeros(len(block.ids) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change) == 0
            collapsed = [b" ".join(words) for words in block.words]
            for i in np.unique(text).tolist():
                first = block.first[i]
                collapsed[i] = b" ".join(compress(block.words[i], kept[first : first + block.counts[i]].tolist()))
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
            runs = pa.StructArray.from_arrays([start - block.first[text], length, period], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.ListArray.from_arrays(ends.astype(np.int32), runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) to doc_id, ``runs`` (start in words, length and
    period of each, by start and then period) and ``collapsed``: the words of the
    text with each run cut down to its first period, joined by single spaces."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_collapse, f"doc_id long, runs {RUNS}, collapsed string")


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most repetitions (of
    equals the first, then the one of the smallest period), and digests of all
    runs and of the collapsed text."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
