"""Pairs of nearly equal names within groups.

Two names at most ``max_edits`` edits apart agree in at least one segment when
the shorter is cut into ``max_edits + 1`` of them.  For one of these, segment
``i`` (from 0), at most ``i`` edits lie before it and ``max_edits - i`` behind it:
take the first one up to whose end there are no more than ``i`` edits.  So its place
in the longer name is off by no more than ``i`` from the start and ``max_edits - i``
from the end.  Every name offers its own segments and looks for those that names
of its length or slightly less could have there, so an equi-join finds all
candidates and ``levenshtein`` confirms them.

Names are compared once each, however many rows bear them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_text(c: str) -> Column:
    """Lower case, without white space at the ends and with single spaces inside."""
    return F.trim(F.lower(F.regexp_replace(c, r"[ \t\r\n]+", " ")))


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """(first character from 1, size) of segment ``i`` of a name; the last ones are longer."""
    first = lambda k: F.floor(length * k / parts).cast("int")
    return first(i) + 1, first(i + 1) - first(i)


def _own_segments(name: Column, max_edits: int) -> Column:
    size = F.char_length(name)
    found = []
    for i in range(max_edits + 1):
        first, n = _segment(size, i, max_edits + 1)
        found.append(F.struct(size.alias("length"), F.lit(i).alias("part"), F.substring(name, first, n).alias("segment")))
    return F.array(*found)


def _sought_segments(name: Column, max_edits: int) -> Column:
    found = []
    for shorter in range(max_edits + 1):
        size = F.char_length(name) - shorter
        for i in range(max_edits + 1):
            first, n = _segment(size, i, max_edits + 1)
            after = max_edits - i
            for shift in range(max(-i, shorter - after), min(i, shorter + after) + 1):
                inside = (size > 0) & (first + shift >= 1) & (first + shift + n - 1 <= F.char_length(name))
                segment = F.substring(name, first + shift, n)
                found.append(F.when(inside, F.struct(size.alias("length"), F.lit(i).alias("part"), segment.alias("segment"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def close_names(names: DataFrame, group: Sequence[str], max_edits: int = 2) -> DataFrame:
    """Distinct ``names`` (the columns of ``group`` and name, none null or empty) to
    the pairs (..., name_a, name_b, edits) of different names of a group that are
    at most ``max_edits`` apart, each pair once."""
    group = list(group)

    def keyed(segments, mark: str, kept: list[str]) -> DataFrame:
        rows = names.select(*group, "name", F.explode(segments(F.col("name"), max_edits)).alias("s"))
        key = F.xxhash64(*group, "s.length", "s.part", "s.segment").alias("key")
        return rows.select(key, *[F.col(c).alias(f"{c}_{mark}") for c in kept])

    # Most rows are sought segments, so these bear nothing but the name.
    own, sought = keyed(_own_segments, "a", [*group, "name"]), keyed(_sought_segments, "b", ["name"])
    size_a, size_b = F.char_length("name_a"), F.char_length("name_b")
    met = own.join(sought, "key").where((size_a < size_b) | ((size_a == size_b) & (F.col("name_a") < F.col("name_b"))))
    edits = F.levenshtein("name_a", "name_b", max_edits)
    close = met.select(*[F.col(f"{c}_a").alias(c) for c in group], "name_a", "name_b", edits.alias("edits")).where("edits >= 0").distinct()
    # Keys are hashes: names of two groups could meet by chance.
    members = names.select(*group, F.col("name").alias("name_b"))
    return close.join(members, [*group, "name_b"], "left_semi").select(*group, "name_a", "name_b", "edits")
