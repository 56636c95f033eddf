"""Data-quality checks over raw snapshot rows.

The curated layer rejects a load when any id or name is NULL or shorter than
two code points; these operators find, count, quarantine or explain such rows
and the other defects the directory is known to carry.  Each is one scan and,
where it groups, a partially aggregated hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import invalid_key, too_short, uuid_shaped
from strata.schema import LOAD, LOCATION_COLUMNS, MIN_KEY_LENGTH, SOURCE_COLUMNS
from strata.sources.sizing import broadcast_if_small


class QualityError(ValueError):
    """A batch broke a validation rule; nothing was written."""


def invalid_records(df: DataFrame, cols: Sequence[str] = ("id", "name"), min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Rows whose ``cols`` are NULL or shorter than ``min_length`` code points."""
    return df.where(invalid_key(cols, min_length))


def quality_gate(df: DataFrame, cols: Sequence[str] = ("id", "name"), min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Raise before any write when one invalid row exists; otherwise pass every row.

    The check is eager: it stops at the first invalid row found.
    """
    bad = invalid_records(df.select(*cols), cols, min_length)
    if not bad.isEmpty():
        n = bad.count()
        raise QualityError(f"{n} rows have {' or '.join(cols)} NULL or shorter than {min_length} characters")
    return df


def count_invalid(df: DataFrame) -> DataFrame:
    """Rows, invalid rows and pass/fail per load."""
    return (
        df.groupBy(LOAD)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(invalid_key()).alias("n_invalid"))
        .withColumn("passes", F.col("n_invalid") == 0)
    )


def invalid_reasons() -> F.Column:
    """Ascending list of the validation rules a row breaks."""
    def short(c):
        return F.col(c).isNotNull() & too_short(c)

    return F.array_compact(
        F.array(
            F.when(F.col("id").isNull(), F.lit("id_missing")),
            F.when(short("id"), F.lit("id_too_short")),
            F.when(F.col("name").isNull(), F.lit("name_missing")),
            F.when(short("name"), F.lit("name_too_short")),
        )
    )


def quarantine(df: DataFrame) -> DataFrame:
    """Invalid rows with their 16 source columns, load and reasons."""
    return invalid_records(df).select(*SOURCE_COLUMNS, LOAD, invalid_reasons().alias("reasons"))


def duplicate_ids(df: DataFrame) -> DataFrame:
    """(load, id) listed more than once, with its number of distinct payloads.

    A keys-only hash aggregate finds the repeated (load, id) first; only their
    rows (a small share of the table) are then grouped by whole payload and by
    id to count distinct versions.  The repeated keys are broadcast when a
    size check allows, so the other rows are dropped without a shuffle.
    NULL payload fields group together.
    """
    rows = df.where(F.col("id").isNotNull()).select(LOAD, *SOURCE_COLUMNS)
    repeated = rows.groupBy(LOAD, "id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(LOAD, "id")
    dup_rows = rows.join(broadcast_if_small(repeated, materialize=True), [LOAD, "id"], "left_semi")
    versions = dup_rows.groupBy(LOAD, *SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy(LOAD, "id").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )


def coordinate_problems() -> F.Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.array_compact(
        F.array(
            F.when(lat.isNull() != lon.isNull(), F.lit("half_missing")),
            F.when(lat.isNotNull() & ~lat.between(-90.0, 90.0), F.lit("latitude_out_of_range")),
            F.when(lon.isNotNull() & ~lon.between(-180.0, 180.0), F.lit("longitude_out_of_range")),
        )
    )


def coordinate_check(df: DataFrame) -> DataFrame:
    """Rows whose coordinates are impossible or only half present."""
    out = df.select(LOAD, "id", "longitude", "latitude", coordinate_problems().alias("problems"))
    return out.where(F.size("problems") > 0)


def type_conformance(df: DataFrame, type_codes: Sequence[str]) -> DataFrame:
    """Rows per (load, type) whose type is NULL or not a documented code."""
    t = F.col("brewery_type")
    return (
        df.where(t.isNull() | ~t.isin(*type_codes))
        .groupBy(LOAD, "brewery_type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def id_format_check(df: DataFrame) -> DataFrame:
    i = F.col("id")
    return df.groupBy(LOAD).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(i.isNull()).alias("n_null_id"),
        F.count_if(i.isNotNull() & ~uuid_shaped(i)).alias("n_malformed"),
    )


def state_mismatch(df: DataFrame) -> DataFrame:
    s, p = F.col("state"), F.col("state_province")
    kind = (
        F.when(s.isNull() & p.isNotNull(), "state_missing")
        .when(p.isNull() & s.isNotNull(), "province_missing")
        .when(s.isNotNull() & p.isNotNull() & (s != p), "differs")
    )
    return (
        df.select(LOAD, kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy(LOAD, "kind")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


_WS = "[ \\t\\r\\n]"


def location_gaps(df: DataFrame) -> DataFrame:
    """Missing, empty, blank and padded location values per load and column.

    One aggregate computes all counters for the three columns; ``inline``
    then turns them into one row per column.
    """
    aggs, structs = [], []
    for c in LOCATION_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v == "").alias(f"{c}__empty"),
            F.count_if(v.rlike(f"^{_WS}+\\z")).alias(f"{c}__blank"),
            F.count_if(
                v.rlike(f"[^ \\t\\r\\n]") & (v.rlike(f"^{_WS}") | v.rlike(f"{_WS}\\z"))
            ).alias(f"{c}__padded"),
        ]
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__empty").alias("n_empty"),
                F.col(f"{c}__blank").alias("n_blank"),
                F.col(f"{c}__padded").alias("n_padded"),
                (F.col(f"{c}__null") + F.col(f"{c}__empty")).alias("filled"),
            )
        )
    per_load = df.groupBy(LOAD).agg(*aggs)
    return per_load.select(LOAD, F.inline(F.array(*structs)))
