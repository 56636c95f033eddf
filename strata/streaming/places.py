"""Keeps the curated table current by writing only the places whose records changed.

Two tables under ``root``, both with a version per load::

    rows     the curated rows of places that changed with the load, partitioned by place
    places   every place after the load: the load whose rows it still has (``held_in``),
             how many, a fingerprint of them, and what changed with this load

A place that stays as it was keeps its files.  Storing the version of ``places``
completes a load, so a load that broke off is simply handled again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import fill_locations, invalid_key
from strata.plans.layers import curated_rows
from strata.schema import LOAD, LOCATION_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, SOURCE_COLUMNS
from strata.sources import snapshots as SN
from strata.sources.sizing import broadcast_if_small
from strata.sources.tables import brewery_loads, load_ids
from strata.streaming.sources import run_to_end, stream_table
from strata.workdir import new_work_dir, shared_dir

CHANGES = "load_id bigint, country string, state string, city string, change string, n_rows bigint"
PLACES = "country string, state string, city string, held_in bigint, n_rows bigint, print array<decimal(30,0)>, change string"


def place_prints(curated: DataFrame, keys: Sequence[str] = LOCATION_COLUMNS) -> DataFrame:
    """Per place (or other ``keys``) its rows, invalid ones among them, and a fingerprint.

    The fingerprint holds two sums of 64-bit hashes of the rows, so it depends on
    repeats but not on order, and rows are combined before they are shuffled.
    """
    # Hashes pass over nulls, so where these are is hashed as well.
    values = [x for c in SOURCE_COLUMNS for x in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(k), *values).cast("decimal(20,0)")) for k in (1, 2)]
    return curated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(invalid_key()).alias("invalid"), F.array(*sums).alias("print")
    )


def curated_places(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """The curated table as it was after load ``load_id`` (default: the newest)."""
    held = SN.read_version(spark, f"{root}/places", load_id, LOAD).where("held_in is not null")
    held = held.select(*LOCATION_COLUMNS, F.col("held_in").alias(LOAD))
    if held.isEmpty():
        return spark.createDataFrame([], RAW_SCHEMA).select(*SOURCE_COLUMNS)
    rows = SN.read_all(spark, f"{root}/rows", LOAD)
    return rows.join(broadcast_if_small(held), [*LOCATION_COLUMNS, LOAD], "left_semi").select(*SOURCE_COLUMNS)


def refresh_places(rows: DataFrame, new: DataFrame, load_id: int, root: str) -> None:
    """Bring the curated table to one load, given its rows, all valid, and their ``place_prints``."""
    spark = rows.sparkSession
    curated = curated_rows(rows)
    places = f"{root}/places"
    known = SN.list_versions(spark, places, LOAD)
    old = SN.read_version(spark, places, known[-1], LOAD).where("held_in is not null") if known else spark.createDataFrame([], PLACES)
    old = old.select(*LOCATION_COLUMNS, F.struct("held_in", "print").alias("old"))
    same = F.col("old.print") == F.col("print")
    change = F.when(F.col("old").isNull(), "added").when(F.col("print").isNull(), "removed").when(~same, "rewritten")
    now = new.join(old, LOCATION_COLUMNS, "full").withColumn("change", change).select(
        *LOCATION_COLUMNS,
        F.when(F.col("change").isNull(), F.col("old.held_in")).when(F.col("change") != "removed", F.lit(load_id)).cast("bigint").alias("held_in"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "print", "change",
    ).checkpoint(eager=True)
    changed = now.where("change in ('added', 'rewritten')")
    n_rows = changed.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    # Rows stored by a run that broke off behind this step are the same and stay.
    if n_rows and load_id not in SN.list_versions(spark, f"{root}/rows", LOAD):
        changed = broadcast_if_small(changed.select(*LOCATION_COLUMNS))
        SN.write_version(
            curated.join(changed, LOCATION_COLUMNS, "left_semi").select(*SOURCE_COLUMNS), f"{root}/rows", load_id, LOAD,
            partition_by=LOCATION_COLUMNS, n_rows=n_rows,
        )
    SN.write_version(now, places, load_id, LOAD, skip_empty=False)


def refresh_places_on_new_loads(stream: DataFrame, loads: Callable[[], DataFrame], root: str) -> DataFrame:
    """Handle every new load once, whole and in ascending order, and list the places that changed.

    A micro-batch of ``stream`` may hold a part of a load's files, so it only tells
    that there are new loads; ``loads`` gives the table to read them from.  Loads
    must be published whole; one that comes behind a later load is left out.
    Loads with invalid rows are skipped and recorded in the table ``skipped``.
    """
    places, skipped = f"{root}/places", f"{root}/skipped"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = max(SN.list_versions(spark, places, LOAD) + SN.list_versions(spark, skipped, LOAD), default=None)
        newer = F.lit(True) if last is None else F.col(LOAD) > last
        if batch.where(newer).isEmpty():
            return
        table = loads()
        shared_dir(spark)
        # One pass finds the places of all new loads; rows are read again only for changed places to be written.
        curated = fill_locations(table.where(newer).select(LOAD, *SOURCE_COLUMNS), LOCATION_COLUMNS)
        prints = place_prints(curated, [LOAD, *LOCATION_COLUMNS]).checkpoint(eager=True)
        invalid = dict(prints.groupBy(LOAD).agg(F.sum("invalid")).collect())
        for load_id in load_ids(prints):
            one = F.col(LOAD) == load_id
            if invalid[load_id]:
                SN.write_version(spark.createDataFrame([(invalid[load_id],)], "invalid_rows bigint"), skipped, load_id, LOAD)
            else:
                refresh_places(table.where(one), prints.where(one), load_id, root)

    run_to_end(stream.writeStream.foreachBatch(handle), f"{root}/_checkpoints/places")
    spark = stream.sparkSession
    if not SN.list_versions(spark, places, LOAD):
        return spark.createDataFrame([], CHANGES)
    changes = SN.read_all(spark, places, LOAD).where("change is not null")
    return changes.select(LOAD, *LOCATION_COLUMNS, "change", "n_rows")


def refresh_changed_places(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the curated table current as loads arrive, rewriting only places whose records changed."""
    root = root.rstrip("/") if root else new_work_dir(spark, "places")
    stream = stream_table(spark, f"{data_dir.rstrip('/')}/brewery_loads.parquet", RAW_SCHEMA).select(*RAW_COLUMNS)
    return refresh_places_on_new_loads(stream, lambda: brewery_loads(spark, data_dir), root)


_PLACE = ", ".join(LOCATION_COLUMNS)
_FILLED = ", ".join(f"coalesce(nullif({c}, ''), 'unknown') AS {c}" if c in LOCATION_COLUMNS else c for c in SOURCE_COLUMNS)

# A row counts for its own load and against the next one; a place changed where these don't balance.
REFRESH_CHANGED_PLACES_SQL = f"""
WITH v AS (SELECT load_id, row_number() OVER (ORDER BY load_id) AS pos FROM brewery_loads GROUP BY load_id
           HAVING count(*) FILTER (WHERE id IS NULL OR length(id) <= 1 OR name IS NULL OR length(name) <= 1) = 0),
r AS (SELECT pos, {_FILLED} FROM brewery_loads JOIN v USING (load_id)),
t AS (SELECT *, 1 AS now, 0 AS before FROM r
      UNION ALL SELECT * REPLACE (pos + 1 AS pos), 0, 1 FROM r WHERE pos < (SELECT max(pos) FROM v)),
d AS (SELECT pos, {", ".join(SOURCE_COLUMNS)}, sum(now) AS now, sum(before) AS before FROM t GROUP BY ALL)
SELECT load_id, {_PLACE},
  CASE WHEN sum(before) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed' ELSE 'rewritten' END AS change,
  CAST(sum(now) AS BIGINT) AS n_rows
FROM d JOIN v USING (pos) GROUP BY load_id, {_PLACE} HAVING bool_or(now <> before)
"""
