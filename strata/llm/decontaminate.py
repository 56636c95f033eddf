"""Finds passages of benchmark items in documents, also when words were replaced.

Texts are read as words: runs of letters and digits in lower case.  Spaced
seeds look at up to ``SPAN`` consecutive words through masks that ignore some
of the positions, so a place still hashes alike when the ignored words
differ.  The masks are chosen so that every overlap that counts has a place
where one of them meets equal words alone, whichever words were replaced.  The
hashes of all places in documents meet those of the benchmark.
Around each hit the item is laid over the document and compared word
by word: an overlap counts when some ``window`` consecutive words of the item
around the hit hold at least ``min_equal`` equal ones.  What a hit carries is
bounded by ``window``, however long the item or the document is.

The benchmark side is broadcast in slices of at most ``SLICE_WORDS`` words, one
pass over the documents a slice, so its size never decides whether it fits.
Items shorter than ``window`` need coarser masks and get passes of their own.
Documents are never shuffled, only their hits are.

For items shorter than ``window`` all but ``window - min_equal`` of their words
must be equal, and for those with fewer than ``SPAN`` words, or no more than may
be replaced, all of them.  Items with fewer than ``LEAST_WORDS`` words prove
nothing and match nothing, nor do null and empty texts.  Repeated rows are found
each.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import table, without_rows
from strata.workdir import shared_dir

SPAN = 8
LEAST_WORDS = 5
# Masks look at as many words as they can while no more than this many are needed.
MOST_MASKS = 8
WINDOW, MIN_EQUAL = 13, 10
SLICE_WORDS = 100_000


def _word_hashes(text: Column) -> Column:
    """One 32-bit hash a word, in order."""
    words = F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.hash(w))


def seed_masks(length: int, replaced: int) -> list[tuple[int, ...]]:
    """Masks, each the positions it looks at, of which one fits between the
    replaced words wherever ``replaced`` of ``length`` words were replaced."""
    # Of several equal parts, one holds at most its share of the replaced words.
    parts = max(1, length // SPAN)
    length, replaced = length // parts, replaced // parts
    for looked_at in range(min(SPAN, length - replaced), 0, -1):
        left = {frozenset(p) for p in combinations(range(length), replaced)}
        fits = {}
        for rest in combinations(range(1, min(SPAN, length)), looked_at - 1):
            mask = (0, *rest)
            places = [{at + i for i in mask} for at in range(length - mask[-1])]
            fits[mask] = {p for p in left if any(p.isdisjoint(place) for place in places)}
        masks = []
        while left and len(masks) < MOST_MASKS:
            masks.append(max(fits, key=lambda mask: len(fits[mask] & left)))
            left -= fits[masks[-1]]
        if not left:
            return masks
    raise ValueError(f"nothing is left to compare when {replaced} of {length} words are replaced")


def _looked_up(rows: DataFrame, words: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """``rows`` with ``at`` and ``seed``, one row for each mask at each place where it fits."""
    ends = F.size(words) - min(mask[-1] for mask in masks)
    at = rows.select("*", F.explode(F.when(ends > 0, F.sequence(F.lit(0), ends - 1))).alias("at"))
    seeds = [
        F.when(
            F.col("at") + mask[-1] < F.size(words),
            F.xxhash64(F.lit(k), *[F.get(words, F.col("at") + i) for i in mask]),
        )
        for k, mask in enumerate(masks)
    ]
    return at.select("*", F.explode(F.array(*seeds)).alias("seed"))


def _best_window(equal: Column, width: Column) -> Column:
    """The most equal words in any ``width`` consecutive words of an item; equal: 0 or 1 a word."""
    return F.aggregate(
        equal,
        F.array(F.lit(0)),
        lambda sums, e: F.concat(sums, F.array(F.element_at(sums, -1) + e)),
        lambda sums: F.array_max(
            F.transform(F.sequence(width, F.size(sums) - 1), lambda i: F.get(sums, i) - F.get(sums, i - width))
        ),
    )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_equal: int = MIN_EQUAL, slice_words: int = SLICE_WORDS
) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    Returns one row per document, item and offset: doc_id, item_id,
    ``doc_word`` (the word of the document at which the item's first word would
    lie; negative if the document starts inside the item) and ``equal_words``,
    the most equal words in any ``window`` consecutive ones.
    """
    shared_dir(docs.sparkSession)
    size = F.size("item")
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("item")).where(size >= LEAST_WORDS)
    # Items whose masks differ: long ones, short ones, and those that must be whole.
    whole = size < max(min(SPAN, window), window - min_equal + 1)
    kind = F.when(whole, "whole").when(size < window, "short").otherwise("long")
    groups = items.groupBy(kind.alias("kind")).agg(F.sum(size).alias("words"), F.min(size).alias("least")).collect() or [
        {"kind": "long", "words": 0, "least": window}
    ]
    texts = docs.select("doc_id", _word_hashes(F.col("text")).alias("words"))
    found = []
    for group in groups:
        replaced = 0 if group["kind"] == "whole" else window - min_equal
        masks = seed_masks(min(group["least"], window), replaced)
        looked_up = _looked_up(texts, "words", masks)
        # An overlap that holds the hit begins at most this many words before it.
        lead = F.least("at", F.lit(window - 1 - min(mask[-1] for mask in masks)))
        start = F.col("at") - F.col("lead")
        slices = int(group["words"] // slice_words) + 1
        for k in range(slices):
            part = items.where((kind == group["kind"]) & (F.pmod(F.xxhash64("item"), F.lit(slices)) == k))
            seeds = _looked_up(part, "item", masks).select(
                "item_id", "seed", F.col("at").alias("item_at"), lead.alias("lead"),
                F.slice("item", F.col("at") - lead + 1, lead + window).alias("around"),
            )
            hits = looked_up.join(F.broadcast(seeds), "seed").select(
                "doc_id",
                "item_id",
                (F.col("at") - F.col("item_at")).alias("doc_word"),
                "around",
                F.lit(replaced).alias("replaced"),
                F.least(start, F.lit(0)).alias("before"),
                F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("around")).alias("overlap"),
            )
            # Stored, so that the comparison below stays out of the join over all places.
            found.append(hits.checkpoint(eager=True))
    equal = F.transform(
        "around", lambda word, i: F.coalesce((F.get("overlap", i + F.col("before")) == word).cast("int"), F.lit(0))
    )
    width = F.least(F.lit(window), F.size("around"))
    compared = reduce(DataFrame.unionAll, found).select(
        "doc_id", "item_id", "doc_word", _best_window(equal, width).alias("equal"), (width - F.col("replaced")).alias("enough")
    )
    overlaps = compared.groupBy("doc_id", "item_id", "doc_word").agg(
        F.max("equal").alias("equal_words"), F.max("enough").alias("enough")
    )
    return overlaps.where("equal_words >= enough").drop("enough")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_equal: int = MIN_EQUAL) -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``.

    Each row goes or stays by its own text, also if its id is null or repeated.
    """
    row = F.xxhash64("text")
    key = F.struct(F.col("doc_id").alias("gone_id"), row.alias("gone_row"))
    leaks = benchmark_overlaps(docs.select(key.alias("doc_id"), "text"), benchmark, window, min_equal)
    return without_rows(docs, row, leaks.select("doc_id.gone_id", "doc_id.gone_row"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the documents, one row per document, item and place."""
    return benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
