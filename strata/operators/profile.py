"""Column profiles and contact-field summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import website_host


def column_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows, nulls, minimum and maximum of each column, per ``by`` group.

    One aggregate computes every statistic of every column; ``inline`` turns
    them into one row per column.  Strings compare by UTF-8 bytes and are
    returned whole; other types are returned as their text form.
    """
    aggs, rows = [F.count(F.lit(1)).alias("_n")], []
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"_z{i}"),
            F.min(c).alias(f"_lo{i}"),
            F.max(c).alias(f"_hi{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col("_n").alias("n_rows"),
                F.col(f"_z{i}").alias("n_nulls"),
                F.col(f"_lo{i}").cast("string").alias("min_value"),
                F.col(f"_hi{i}").cast("string").alias("max_value"),
            )
        )
    stats = df.groupBy(*by).agg(*aggs)
    return stats.select(*by, F.inline(F.array(*rows)))


def website_host_counts(df: DataFrame) -> DataFrame:
    """Distinct ids and rows per website host (non-empty URLs, non-null ids)."""
    url = F.col("website_url")
    rows = df.where(url.isNotNull() & (url != "") & F.col("id").isNotNull())
    return rows.groupBy(website_host(url).alias("host")).agg(
        F.count_distinct("id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows")
    )
