"""Audit and data-quality jobs over every stored load of the raw snapshot table.

They answer operational questions (is a load valid, how late were its rows,
what does each column hold) without writing anything.  ``*_SQL`` constants
state the same results in plain SQL for the tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import fill_locations, invalid_key
from strata.operators import quality as Q
from strata.operators.profile import column_stats as _column_stats
from strata.operators.profile import website_host_counts as _website_host_counts
from strata.operators.summary import summary_by_load
from strata.schema import LOAD, RAW_COLUMNS, SOURCE_COLUMNS
from strata.sources.sizing import broadcast_if_small
from strata.sources.tables import brewery_loads, brewery_types, feed_responses, load_ids, load_log, rows_of_load


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, in any load, that would make the curated-layer validation fail."""
    return Q.invalid_records(brewery_loads(spark, data_dir))


def count_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rows per load and whether the load would pass validation."""
    return Q.count_invalid(brewery_loads(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed more than once in a load, and how many distinct payloads they carry."""
    return Q.duplicate_ids(brewery_loads(spark, data_dir))


def coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with impossible or half-present coordinates."""
    return Q.coordinate_check(brewery_loads(spark, data_dir))


def type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load whose brewery type is not a documented type code."""
    codes_df = brewery_types(spark, data_dir).select("type_code")
    codes = [r[0] for r in codes_df.collect()]
    return Q.type_conformance(brewery_loads(spark, data_dir), codes)


def id_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and malformed (not UUID-shaped) ids per load."""
    return Q.id_format_check(brewery_loads(spark, data_dir))


def state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load whose state and state_province disagree."""
    return Q.state_mismatch(brewery_loads(spark, data_dir))


def location_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty, blank and padded location values per load and column."""
    return Q.location_gaps(brewery_loads(spark, data_dir))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, minimum and maximum of every source column of every load.

    Each load has an aggregate of its own, without keys: least and greatest texts
    per key would need all rows sorted.  The load filters reach the scan.
    """
    rows = brewery_loads(spark, data_dir)
    profile = lambda i: _column_stats(rows.where(F.col(LOAD) == F.lit(i)), SOURCE_COLUMNS).select(F.lit(i).cast("bigint").alias(LOAD), "*")
    loads = [profile(i) for i in load_ids(rows)]
    return reduce(DataFrame.unionAll, loads) if loads else _column_stats(rows, SOURCE_COLUMNS, by=(LOAD,))


def website_host_counts(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Distinct ids and rows per website host in one load."""
    return _website_host_counts(rows_of_load(brewery_loads(spark, data_dir), load_id))


def _log_by_load(spark, data_dir) -> DataFrame:
    """One row per load of the fetch log: commit time, attempts, and the start
    of the next load's first attempt."""
    log = load_log(spark, data_dir)
    per_load = log.groupBy(LOAD).agg(
        F.max(F.when(F.col("outcome") == "stored", F.col("ended_at"))).alias("committed_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.min_by("started_at", "attempt").alias("first_started_at"),
    )
    # One row per load: a global window over this small table is cheap.
    w = Window.orderBy(LOAD)
    return per_load.withColumn("next_started_at", F.lead("first_started_at").over(w))


def _late_stats(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Per load: rows, distinct ids, late rows and their delays."""
    log = broadcast_if_small(log)
    joined = raw.select(LOAD, "id", "line_created_at").join(log, LOAD, "left")
    late = F.col("committed_at").isNotNull() & (F.col("line_created_at") > F.col("committed_at"))
    return joined.groupBy(LOAD).agg(
        F.first("committed_at").alias("committed_at"),
        F.first("attempts").alias("attempts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.col("line_created_at"))).alias("last_late_at"),
        F.count_if(late & (F.col("line_created_at") > F.col("next_started_at"))).alias("after_next_load"),
    )


def late_rows_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each load written after the load was committed, and how late."""
    stats = _late_stats(brewery_loads(spark, data_dir), _log_by_load(spark, data_dir))
    delay = F.floor(
        (F.unix_micros("last_late_at") - F.unix_micros("committed_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return stats.select(
        LOAD, "committed_at", "late_rows", delay.alias("max_delay_seconds"), "after_next_load"
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per stored load: commit time, attempts, rows, ids, late rows."""
    stats = _late_stats(brewery_loads(spark, data_dir), _log_by_load(spark, data_dir))
    return stats.select(
        LOAD, "committed_at", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "n_rows", "n_ids", "late_rows",
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the newest stored load, all 19 columns."""
    return rows_of_load(brewery_loads(spark, data_dir))


def snapshot_as_of(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """The raw snapshot table as it was at load ``load_id`` (default: the first).

    A load that is not stored is an error, not an empty result.
    """
    df = brewery_loads(spark, data_dir)
    if load_id is None:
        ids = load_ids(df)
        if not ids:
            raise ValueError("the snapshot table holds no load")
        load_id = ids[0]
    rows = df.where(F.col(LOAD) == F.lit(load_id))
    if rows.select(LOAD).isEmpty():
        raise ValueError(f"load {load_id} is not stored")
    return rows


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: raw rows, validation, curated rows, summary groups and total.

    Every layer is counted on its own, each with its own scan, so that the
    comparison can find a layer that loses or repeats rows.
    """
    raw = brewery_loads(spark, data_dir)
    raw_stats = raw.groupBy(LOAD).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(invalid_key()).alias("n_invalid")
    )
    silver = fill_locations(raw.select(LOAD, *SOURCE_COLUMNS))
    gold = summary_by_load(silver)
    gold_stats = gold.groupBy(LOAD).agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.sum("brewery_count").cast("bigint").alias("summary_total"),
    )
    curated_stats = silver.groupBy(LOAD).agg(F.count(F.lit(1)).alias("curated_rows"))
    joined = raw_stats.join(curated_stats, LOAD, "left").join(gold_stats, LOAD, "left")
    passes = F.col("n_invalid") == 0

    def only_passing(c):
        return F.when(passes, F.col(c))

    return joined.select(
        LOAD,
        "raw_rows",
        passes.alias("passes"),
        only_passing("curated_rows").alias("curated_rows"),
        only_passing("summary_rows").alias("summary_rows"),
        only_passing("summary_total").alias("summary_total"),
        F.when(
            passes,
            (F.col("raw_rows") == F.col("curated_rows")) & (F.col("curated_rows") == F.col("summary_total")),
        ).alias("balanced"),
    )


# --- Reference SQL over the stored tables -------------------------------------

_INVALID = "(id IS NULL OR length(id) <= 1 OR name IS NULL OR length(name) <= 1)"
_RAW = ", ".join(RAW_COLUMNS)

INVALID_RECORDS_SQL = f"SELECT {_RAW} FROM brewery_loads WHERE {_INVALID}"

COUNT_INVALID_SQL = f"""
SELECT load_id, count(*) AS n_rows, count(*) FILTER (WHERE {_INVALID}) AS n_invalid,
       count(*) FILTER (WHERE {_INVALID}) = 0 AS passes
FROM brewery_loads GROUP BY 1
"""

DUPLICATE_IDS_SQL = f"""
SELECT load_id, id, count(*) AS n_rows,
       count(DISTINCT ({", ".join(SOURCE_COLUMNS)})) AS n_versions
FROM brewery_loads WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

COORDINATE_CHECK_SQL = """
WITH p AS (
  SELECT load_id, id, longitude, latitude,
    list_filter([
      CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'half_missing' END,
      CASE WHEN latitude IS NOT NULL AND NOT (latitude BETWEEN -90 AND 90) THEN 'latitude_out_of_range' END,
      CASE WHEN longitude IS NOT NULL AND NOT (longitude BETWEEN -180 AND 180) THEN 'longitude_out_of_range' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM brewery_loads)
SELECT * FROM p WHERE len(problems) > 0
"""

TYPE_CONFORMANCE_SQL = """
SELECT load_id, brewery_type, count(*) AS n_rows FROM brewery_loads
WHERE brewery_type IS NULL OR brewery_type NOT IN (SELECT type_code FROM brewery_types)
GROUP BY 1, 2
"""

ID_FORMAT_CHECK_SQL = """
SELECT load_id, count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null_id,
  count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(id,
    '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS n_malformed
FROM brewery_loads GROUP BY 1
"""

STATE_MISMATCH_SQL = """
WITH k AS (
  SELECT load_id, CASE
    WHEN state IS NULL AND state_province IS NOT NULL THEN 'state_missing'
    WHEN state_province IS NULL AND state IS NOT NULL THEN 'province_missing'
    WHEN state <> state_province THEN 'differs' END AS kind
  FROM brewery_loads)
SELECT load_id, kind, count(*) AS n_rows FROM k WHERE kind IS NOT NULL GROUP BY 1, 2
"""


def _gaps(c: str) -> str:
    ws = "[ \\t\\r\\n]"
    return f"""
  SELECT load_id, '{c}' AS "column",
    count(*) FILTER (WHERE {c} IS NULL) AS n_null,
    count(*) FILTER (WHERE {c} = '') AS n_empty,
    count(*) FILTER (WHERE regexp_full_match({c}, '{ws}+')) AS n_blank,
    count(*) FILTER (WHERE regexp_matches({c}, '[^ \\t\\r\\n]')
       AND (regexp_matches({c}, '^{ws}') OR regexp_matches({c}, '{ws}$'))) AS n_padded,
    count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS filled
  FROM brewery_loads GROUP BY 1"""


LOCATION_GAPS_SQL = " UNION ALL ".join(_gaps(c) for c in ("country", "state", "city"))

_LOG = """
  SELECT load_id,
    max(ended_at) FILTER (WHERE outcome = 'stored') AS committed_at,
    count(*) AS attempts,
    arg_min(started_at, attempt) AS first_started_at
  FROM load_log GROUP BY 1"""

_LOG_NEXT = f"""
  SELECT *, lead(first_started_at) OVER (ORDER BY load_id) AS next_started_at FROM ({_LOG})"""

LATE_ROWS_BY_LOAD_SQL = f"""
WITH l AS ({_LOG_NEXT}),
r AS (SELECT b.load_id, b.line_created_at, l.committed_at, l.next_started_at,
        (l.committed_at IS NOT NULL AND b.line_created_at > l.committed_at) AS late
      FROM brewery_loads b LEFT JOIN l USING (load_id))
SELECT load_id, any_value(committed_at) AS committed_at,
  count(*) FILTER (WHERE late) AS late_rows,
  CAST(floor(date_diff('microsecond', any_value(committed_at),
        max(line_created_at) FILTER (WHERE late)) / 1000000) AS BIGINT) AS max_delay_seconds,
  count(*) FILTER (WHERE late AND line_created_at > next_started_at) AS after_next_load
FROM r GROUP BY 1
"""

SNAPSHOT_HISTORY_SQL = f"""
WITH l AS ({_LOG})
SELECT b.load_id, any_value(l.committed_at) AS committed_at,
  CAST(coalesce(any_value(l.attempts), 0) AS BIGINT) AS attempts,
  count(*) AS n_rows, count(DISTINCT b.id) AS n_ids,
  count(*) FILTER (WHERE l.committed_at IS NOT NULL AND b.line_created_at > l.committed_at) AS late_rows
FROM brewery_loads b LEFT JOIN l USING (load_id) GROUP BY 1
"""

LATEST_SNAPSHOT_SQL = f"SELECT {_RAW} FROM brewery_loads WHERE load_id = (SELECT max(load_id) FROM brewery_loads)"

SNAPSHOT_AS_OF_SQL = f"SELECT {_RAW} FROM brewery_loads WHERE load_id = (SELECT min(load_id) FROM brewery_loads)"

COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""
  SELECT load_id, '{c}' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_nulls,
    CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value
  FROM brewery_loads GROUP BY 1"""
    for c in SOURCE_COLUMNS
)

WEBSITE_HOST_COUNTS_SQL = """
WITH r AS (
  SELECT id, regexp_extract(website_url, '^(?:.*?://)?([^/?#:]*)', 1) AS raw_host
  FROM brewery_loads
  WHERE load_id = (SELECT max(load_id) FROM brewery_loads)
    AND website_url IS NOT NULL AND website_url <> '' AND id IS NOT NULL)
SELECT regexp_replace(lower(raw_host), '^www\\.', '') AS host, count(DISTINCT id) AS n_ids, count(*) AS n_rows
FROM r GROUP BY 1
"""

LAYER_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT load_id, count(*) AS raw_rows, count(*) FILTER (WHERE {_INVALID}) = 0 AS passes
  FROM brewery_loads GROUP BY 1),
g AS (
  SELECT load_id, count(*) AS summary_rows, CAST(sum(n) AS BIGINT) AS summary_total FROM (
    SELECT load_id, count(*) AS n FROM brewery_loads
    GROUP BY load_id,
      CASE WHEN country IS NULL OR country = '' THEN 'unknown' ELSE country END,
      CASE WHEN state IS NULL OR state = '' THEN 'unknown' ELSE state END,
      CASE WHEN city IS NULL OR city = '' THEN 'unknown' ELSE city END,
      brewery_type) GROUP BY 1)
SELECT load_id, raw_rows, passes,
  CASE WHEN passes THEN raw_rows END AS curated_rows,
  CASE WHEN passes THEN summary_rows END AS summary_rows,
  CASE WHEN passes THEN summary_total END AS summary_total,
  CASE WHEN passes THEN raw_rows = summary_total END AS balanced
FROM s JOIN g USING (load_id)
"""


def load_fetch_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of the fetch log: attempts, failed attempts, start of the first
    attempt, commit time, seconds from start to commit, responses fetched and
    rows stored."""
    log = load_log(spark, data_dir)
    per_load = log.groupBy(LOAD).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "failed").alias("failed_attempts"),
        F.min("started_at").alias("first_started_at"),
        F.max(F.when(F.col("outcome") == "stored", F.col("ended_at"))).alias("committed_at"),
    )
    responses = feed_responses(spark, data_dir).groupBy(LOAD).agg(F.count(F.lit(1)).alias("responses"))
    stored = brewery_loads(spark, data_dir).groupBy(LOAD).agg(F.count(F.lit(1)).alias("stored_rows"))
    j = per_load.join(responses, LOAD, "left").join(stored, LOAD, "left")
    seconds = F.floor((F.unix_micros("committed_at") - F.unix_micros("first_started_at")) / F.lit(1_000_000))
    return j.select(
        LOAD, "attempts", "failed_attempts", "first_started_at", "committed_at",
        seconds.cast("bigint").alias("seconds_to_commit"),
        F.coalesce("responses", F.lit(0)).alias("responses"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
    )


LOAD_FETCH_TIMELINE_SQL = """
WITH l AS (SELECT load_id, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'failed') AS failed_attempts,
             min(started_at) AS first_started_at, max(ended_at) FILTER (WHERE outcome = 'stored') AS committed_at
           FROM load_log GROUP BY 1),
f AS (SELECT load_id, count(*) AS responses FROM feed_responses GROUP BY 1),
b AS (SELECT load_id, count(*) AS stored_rows FROM brewery_loads GROUP BY 1)
SELECT l.load_id, attempts, failed_attempts, first_started_at, committed_at,
  CAST(floor(date_diff('microsecond', first_started_at, committed_at) / 1000000) AS BIGINT) AS seconds_to_commit,
  coalesce(f.responses, 0) AS responses, coalesce(b.stored_rows, 0) AS stored_rows
FROM l LEFT JOIN f USING (load_id) LEFT JOIN b USING (load_id)
"""
