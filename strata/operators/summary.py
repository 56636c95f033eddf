"""Counts by location and type (the summary layer) and the reports over it.

All of these are hash aggregates with map-side partial aggregation, so a hot
location (one city can hold a tenth of the rows) is collapsed before the
shuffle.  Top-k answers use ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by one small merge, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import fill_locations
from strata.schema import GOLD_AUDIT, LOAD, LOCATION_COLUMNS, SUMMARY_KEYS, SUMMARY_MEASURE


def _stamp(at):
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def count_by_keys(df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS, alias: str = SUMMARY_MEASURE) -> DataFrame:
    """COUNT(*) per group; NULL keys form their own group, repeats count each time."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def build_gold(silver: DataFrame, at=None) -> DataFrame:
    """Curated rows to stamped per-location, per-type counts."""
    return count_by_keys(silver).withColumn(GOLD_AUDIT, _stamp(at))


def order_keys(keys: Sequence[str]):
    return [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10, rank: str = "rank") -> DataFrame:
    """The k rows with the largest ``measure``; ties by ``keys`` ascending, NULL last.

    ``rank`` numbers the rows from 1.  The window runs over at most k rows.
    """
    ordering = [F.col(measure).desc()] + order_keys(keys)
    top = df.orderBy(*ordering).limit(k)
    w = Window.orderBy(*ordering)
    return top.select(F.row_number().over(w).cast("int").alias(rank), *keys, measure)


def city_totals(df: DataFrame) -> DataFrame:
    """Rows and distinct non-null types per (country, state, city)."""
    filled = fill_locations(df.select(*LOCATION_COLUMNS, "brewery_type"))
    return filled.groupBy(*LOCATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_breweries"),
        F.count_distinct("brewery_type").alias("n_types"),
    )


def top_cities_by_total(df: DataFrame, k: int = 10) -> DataFrame:
    totals = city_totals(df).select(*LOCATION_COLUMNS, "n_breweries")
    return top_k(totals, "n_breweries", LOCATION_COLUMNS, k)


def country_frequency(gold: DataFrame) -> DataFrame:
    """Summary rows (not summed counts) and summed counts per country."""
    return gold.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum(SUMMARY_MEASURE).cast("bigint").alias("n_breweries"),
    )


def distinct_places_per_country(df: DataFrame) -> DataFrame:
    """Distinct city names, distinct (state, city) places and rows per country.

    Two levels of grouping replace two distinct aggregates: first one row per
    (country, state, city) with its row count, then per country.
    """
    filled = fill_locations(df.select(*LOCATION_COLUMNS))
    places = filled.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return places.groupBy("country").agg(
        F.count_distinct("city").alias("n_city_names"),
        F.count(F.lit(1)).alias("n_places"),
        F.sum("n").cast("bigint").alias("n_breweries"),
    )


def summary_rollup(df: DataFrame) -> DataFrame:
    """Totals at the levels all, country, state and city in one table."""
    filled = fill_locations(df.select(*LOCATION_COLUMNS))
    rolled = filled.rollup(*LOCATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_breweries"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 7, "all")
        .when(F.col("_g") == 3, "country")
        .when(F.col("_g") == 1, "state")
        .otherwise("city")
    )
    return rolled.select(level.alias("level"), *LOCATION_COLUMNS, "n_breweries")


def type_mix_by_country(df: DataFrame) -> DataFrame:
    """Rows per (country, type) and their share of the country's rows."""
    filled = fill_locations(df.select("country", "brewery_type"), cols=("country",))
    counts = filled.groupBy("country", "brewery_type").agg(F.count(F.lit(1)).alias("n_breweries"))
    total = F.sum("n_breweries").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("n_breweries") / total)


def summary_by_load(df: DataFrame) -> DataFrame:
    """The summary counts of every load, without validation."""
    filled = fill_locations(df.select(LOAD, *SUMMARY_KEYS))
    return count_by_keys(filled, [LOAD] + SUMMARY_KEYS)


def summary_changes(df: DataFrame, load_a: int, load_b: int) -> DataFrame:
    """Groups whose row counts differ between loads A and B (one aggregate, no join)."""
    both = fill_locations(
        df.where(F.col(LOAD).isin(load_a, load_b)).select(LOAD, *SUMMARY_KEYS)
    )
    counts = both.groupBy(*SUMMARY_KEYS).agg(
        F.count_if(F.col(LOAD) == load_a).alias("count_a"),
        F.count_if(F.col(LOAD) == load_b).alias("count_b"),
    )
    return counts.where(F.col("count_a") != F.col("count_b")).withColumn(
        "delta", F.col("count_b") - F.col("count_a")
    )


def gold_report(gold: DataFrame) -> DataFrame:
    """The report's four answers as rows of (metric, label, value).

    top_group ranks (location, type) rows, not city totals; country frequency
    counts summary rows, not summed counts.  Ties go to the first keys in byte
    order, NULL last.  All four branches read ``gold``, so pass a stored or
    checkpointed summary.
    """
    keys = order_keys(SUMMARY_KEYS)
    top = gold.orderBy(F.col(SUMMARY_MEASURE).desc(), *keys).limit(1).select(
        F.lit("top_group").alias("metric"),
        F.col("city").alias("label"),
        F.col(SUMMARY_MEASURE).cast("bigint").alias("value"),
    )
    freq = gold.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    most = freq.orderBy(F.col("n").desc(), F.col("country").asc_nulls_last()).limit(1)
    least = freq.orderBy(F.col("n").asc(), F.col("country").asc_nulls_last()).limit(1)

    def labelled(frame, metric):
        return frame.select(
            F.lit(metric).alias("metric"), F.col("country").alias("label"), F.col("n").alias("value")
        )

    distinct = gold.agg(F.count_distinct("city").alias("value")).select(
        F.lit("distinct_cities").alias("metric"), F.lit(None).cast("string").alias("label"), "value"
    )
    return (
        top.unionByName(labelled(most, "most_frequent_country"))
        .unionByName(labelled(least, "least_frequent_country"))
        .unionByName(distinct)
    )


def contact_completeness(df: DataFrame) -> DataFrame:
    """Shares of rows per country with a phone, a website and both coordinates."""
    filled = fill_locations(
        df.select("country", "phone", "website_url", "longitude", "latitude"), cols=("country",)
    )

    def present(c):
        return F.col(c).isNotNull() & (F.col(c) != "")

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    return filled.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_breweries"),
        share(present("phone")).alias("with_phone"),
        share(present("website_url")).alias("with_website"),
        share(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).alias("with_coordinates"),
    )
