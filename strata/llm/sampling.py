"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` of ``rows``, equally many of each value of ``label`` as
    far as there are enough; the same rows on every run.

    Rows are drawn by a hash of all their columns, so these should tell rows
    apart: equal ones are drawn together.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    each = size / len(counts)
    rates = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, each / n)])
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(place < rates[F.col(label)])
