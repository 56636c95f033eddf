"""Estimates with bounded error: distinct counts, quantiles, heavy hitters, sampled rates.

Sketches (theta, Greenwald-Khanna) are merged map-side and shuffled as
small binary states, so hot groups never reach a single task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import fill_locations
from strata.schema import LOCATION_COLUMNS

# Binary logarithm of the hashes a distinct-count sketch keeps (error below 1%).
LG_SKETCH_ENTRIES = 14


def approx_distinct_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows and estimated distinct non-null ``value`` per ``key``.

    A theta sketch keeps the smallest hashes it sees, so it counts exactly while
    they all fit and estimates from their spread beyond, in the same pass.
    """
    # Sketches skip empty text, so every value gets a character in front.
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), F.col(value).cast("string")), LG_SKETCH_ENTRIES)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.theta_sketch_estimate(sketch).cast("double").alias(f"est_{value}s")
    )


def approx_place_size_quantiles(df: DataFrame, quantiles: Sequence[float] = (0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Per country: places (exact) and approximate quantiles of place size.

    Place sizes come from a partially aggregated count; the quantiles from a
    Greenwald-Khanna sketch with rank error at most ``1/accuracy`` of the
    places, always returning a size that occurs.
    """
    filled = fill_locations(df.select(*LOCATION_COLUMNS))
    sizes = filled.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("size"))
    q = sizes.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_places"),
        F.percentile_approx("size", list(quantiles), accuracy).alias("q"),
    )
    return q.select(
        "country", "n_places",
        *[F.col("q")[i].cast("bigint").alias(f"p{int(round(p * 100))}") for i, p in enumerate(quantiles)],
    )


def heavy_places(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Places holding at least ``min_share`` of all rows, with their shares.

    Counting rows per place is one map-side-combined aggregate whose output is
    one row per place (small next to the rows), so the shares are exact.  The
    total is a plain row count taken first.
    """
    total = df.count()
    if total == 0:
        return fill_locations(df.select(*LOCATION_COLUMNS)).withColumn("est_share", F.lit(0.0)).limit(0)
    filled = fill_locations(df.select(*LOCATION_COLUMNS))
    counts = filled.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        *LOCATION_COLUMNS, (F.col("n") / F.lit(float(total))).alias("est_share")
    )


def sampled_null_rates(df: DataFrame, columns: Sequence[str], fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Null rate of each column in a Bernoulli sample of the rows (one row per column)."""
    sample = df.select(*columns).sample(withReplacement=False, fraction=fraction, seed=seed)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(columns)]
    stats = sample.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col("_n").alias("sampled_rows"),
            F.when(F.col("_n") > 0, F.col(f"_z{i}") / F.col("_n")).alias("null_rate"),
        )
        for i, c in enumerate(columns)
    ])
    return stats.select(F.inline(rows))

