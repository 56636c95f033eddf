"""Ingests fetched loads only if they are whole.

A fetch that broke off, or that met an empty page too early, looks like a smaller
directory.  Here every state of a load is judged before it may become a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.refresh import ingest_load
from strata.schema import ATTEMPT_KEYS, LOAD, PAGE_KEYS
from strata.sources import feed as FD
from strata.sources.sizing import broadcast_if_small
from strata.sources.tables import brewery_loads, declared_fields, feed_responses, load_ids
from strata.workdir import new_work_dir, shared_dir

MOST_MISSING = 0.1


def first_received(responses: DataFrame) -> DataFrame:
    """The first response of every page, by ``fetched_at`` and then ``response_id``."""
    first = responses.groupBy(*PAGE_KEYS).agg(F.min(F.struct("fetched_at", "response_id")).alias("first"))
    return responses.join(first.select("first.response_id").hint("shuffle_hash"), "response_id", "left_semi")


def _read_attempts(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per attempt its records and whether it is incomplete, and the ids on its kept pages."""
    ids = F.transform(FD.page_records(F.col("body")), lambda record: F.get_json_object(record, "$.id"))
    # Bodies are read once; only ids go on.
    read = pages.select(
        *PAGE_KEYS, FD.is_end_page().alias("is_end"), (F.col("status") != 200).alias("failed"), ids.alias("ids")
    ).checkpoint(eager=True)
    end = F.min(F.when(F.col("is_end"), F.struct("page", "failed"))).alias("end")
    ends = read.groupBy(*ATTEMPT_KEYS).agg(end)
    kept = read.join(broadcast_if_small(ends), ATTEMPT_KEYS).where("end is null or page < end.page")
    counts = kept.groupBy(*ATTEMPT_KEYS).agg(
        F.count_if(F.col("page") > 0).alias("kept"),
        F.count_if(F.col("ids").isNull()).alias("unreadable"),
        F.sum(F.when(F.col("ids").isNotNull(), F.size("ids"))).alias("records"),
    )
    whole = ~F.col("end.failed") & (F.coalesce("kept", F.lit(0)) == F.col("end.page") - 1) & (F.coalesce("unreadable", F.lit(0)) == 0)
    attempts = ends.join(counts, ATTEMPT_KEYS, "left").select(
        *ATTEMPT_KEYS, F.coalesce("records", F.lit(0)).alias("records"), (~F.coalesce(whole, F.lit(False))).alias("incomplete")
    )
    return attempts, kept.select(*ATTEMPT_KEYS, "ids")


def judge_loads(pages: DataFrame, raw: DataFrame, most_missing: float = MOST_MISSING) -> DataFrame:
    """Whether each load could be ingested as it stood after each of its attempts.

    ``pages`` holds one response per page.  After an attempt, every shard counts with
    its highest attempt so far.  A shard is incomplete if it doesn't end on an empty
    page, lacks a page before that, or has one that is no JSON array.
    ``missing_ids`` are ids of the last load of ``raw`` before it (``base_load``) that no record has.
    A load is accepted with some records, no incomplete shard and at most
    ``most_missing`` of the earlier ids missing.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    attempts, ids = _read_attempts(pages)
    attempts = attempts.checkpoint(eager=True)
    following = F.lead("attempt").over(Window.partitionBy("shard_id", LOAD).orderBy("attempt"))
    states = attempts.select(LOAD, F.col("attempt").alias("state")).distinct()
    # One row per state and shard: the attempt that the shard then stood at.
    stood = attempts.withColumn("following", following).join(states, LOAD).where(
        "attempt <= state and (following is null or state < following)"
    ).drop("following")
    judged = stood.groupBy(LOAD, "state").agg(
        F.sum("records").alias("records"), F.count_if("incomplete").alias("incomplete_shards")
    )

    stored = load_ids(raw)
    bases = [(load, max(i for i in stored if i < load)) for load in load_ids(attempts) if stored and stored[0] < load]
    bases = F.broadcast(spark.createDataFrame(bases, "load_id bigint, base_load bigint"))
    earlier = raw.where("id is not null").select(F.col(LOAD).alias("base_load"), "id").distinct().join(bases, "base_load")
    totals = earlier.groupBy(LOAD).agg(F.count(F.lit(1)).alias("ids"))
    listed = ids.join(broadcast_if_small(stood.select(*ATTEMPT_KEYS, "state")), ATTEMPT_KEYS)
    listed = listed.select(LOAD, "state", F.explode("ids").alias("id")).distinct()
    found = listed.join(earlier.select(LOAD, "id"), [LOAD, "id"], "left_semi").groupBy(LOAD, "state").agg(F.count(F.lit(1)).alias("found"))

    known = F.coalesce("ids", F.lit(0))
    missing = F.when(F.col("base_load").isNotNull(), known - F.coalesce("found", F.lit(0)))
    share = F.when(known > 0, F.col("missing_ids") / known)
    accepted = (F.col("records") > 0) & (F.col("incomplete_shards") == 0) & F.coalesce(F.col("missing_share") <= most_missing, F.lit(True))
    result = judged.join(bases, LOAD, "left").join(totals, LOAD, "left").join(found, [LOAD, "state"], "left")
    result = result.withColumn("missing_ids", missing).withColumn("missing_share", share).withColumn("accepted", accepted)
    return result.select(
        LOAD, F.col("state").alias("attempt"), "records", "incomplete_shards", "base_load", "missing_ids", "missing_share", "accepted"
    )


def ingest_whole_loads(
    responses: DataFrame, raw: DataFrame, declared: DataFrame, bronze: str, most_missing: float = MOST_MISSING, at=None
) -> DataFrame:
    """Judge all fetched loads and store the latest accepted state of each as a raw snapshot.

    Loads are stored in ascending order by ``ingest_load``, which leaves earlier
    versions readable and stores nothing twice.  A load that was never accepted
    stores nothing.  Returns the judgements.
    """
    pages = first_received(responses)
    judged = judge_loads(pages, raw, most_missing).checkpoint(eager=True)
    latest = judged.where("accepted").groupBy(LOAD).agg(F.max("attempt").alias("attempt")).orderBy(LOAD).collect()
    for load_id, attempt in latest:
        ingest_load(pages.where(F.col("attempt") <= attempt), declared, load_id, bronze, at=at)
    return judged


def guarded_ingest(spark: SparkSession, data_dir: str, root: str | None = None, most_missing: float = MOST_MISSING) -> DataFrame:
    """Ingest fetched loads only if they are whole, so that a broken fetch never replaces the current data."""
    root = root.rstrip("/") if root else new_work_dir(spark, "guarded-ingest")
    return ingest_whole_loads(
        feed_responses(spark, data_dir), brewery_loads(spark, data_dir), declared_fields(spark, data_dir), f"{root}/bronze", most_missing
    )


GUARDED_INGEST_SQL = f"""
WITH p AS (
  SELECT shard_id, load_id, attempt, page, status, body,
    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
  FROM feed_responses QUALIFY row_number() OVER (PARTITION BY shard_id, load_id, attempt, page ORDER BY fetched_at, response_id) = 1),
e AS (SELECT shard_id, load_id, attempt, min(page) FILTER (WHERE status <> 200 OR n = 0) AS last FROM p GROUP BY 1, 2, 3),
k AS (SELECT p.* FROM p JOIN e USING (shard_id, load_id, attempt) WHERE last IS NULL OR page < last),
a AS (
  SELECT e.shard_id, e.load_id, e.attempt, coalesce(sum(k.n), 0) AS records,
    NOT coalesce(any_value(z.status) = 200 AND count(k.page) = any_value(last) - 1 AND count(k.page) = count(k.n), false) AS incomplete
  FROM e LEFT JOIN k USING (shard_id, load_id, attempt)
  LEFT JOIN p z ON z.shard_id = e.shard_id AND z.load_id = e.load_id AND z.attempt = e.attempt AND z.page = e.last
  GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT load_id, attempt AS state FROM feed_responses),
stood AS (SELECT s.load_id, s.state, a.shard_id, max(a.attempt) AS attempt FROM s JOIN a ON a.load_id = s.load_id AND a.attempt <= s.state GROUP BY 1, 2, 3),
j AS (SELECT load_id, state, CAST(sum(records) AS BIGINT) AS records, count(*) FILTER (WHERE incomplete) AS incomplete_shards
      FROM stood JOIN a USING (shard_id, load_id, attempt) GROUP BY 1, 2),
base AS (SELECT s.load_id, max(b.load_id) AS base_load FROM (SELECT DISTINCT load_id FROM s) s
         JOIN (SELECT DISTINCT load_id FROM brewery_loads) b ON b.load_id < s.load_id GROUP BY 1),
ids AS (SELECT DISTINCT load_id, state, json_extract_string(unnest(json_extract(body, '$[*]')), '$.id') AS id
        FROM stood JOIN k USING (shard_id, load_id, attempt) WHERE n IS NOT NULL),
m AS (SELECT j.load_id, j.state, base_load, count(DISTINCT b.id) AS total,
        count(DISTINCT b.id) FILTER (WHERE b.id NOT IN (SELECT id FROM ids i WHERE i.load_id = j.load_id AND i.state = j.state AND id IS NOT NULL)) AS missing
      FROM j JOIN base USING (load_id) LEFT JOIN brewery_loads b ON b.load_id = base_load GROUP BY 1, 2, 3)
SELECT j.load_id, j.state AS attempt, records, incomplete_shards, base_load, missing AS missing_ids,
  missing / nullif(total, 0) AS missing_share,
  records > 0 AND incomplete_shards = 0 AND coalesce(missing / nullif(total, 0) <= {MOST_MISSING}, true) AS accepted
FROM j LEFT JOIN m USING (load_id, state)
"""
