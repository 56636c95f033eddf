"""Recovers broken ids and names of stored rows from the other loads.

A directory is loaded whole every time, so what one load lost the loads around
it mostly still hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import fill_locations, invalid_key, too_short
from strata.operators.quality import invalid_reasons
from strata.schema import LOAD, LOCATION_COLUMNS, SOURCE_COLUMNS, SOURCE_SCHEMA
from strata.sources import snapshots as SN
from strata.sources.sizing import broadcast_if_small
from strata.sources.tables import brewery_loads
from strata.workdir import new_work_dir, shared_dir


def _known_by(*columns: str) -> Column:
    """What a row is known by in other loads: its values in ``columns``; null equals null."""
    fields = SOURCE_SCHEMA.fields
    return F.struct(*[(F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields])


def repair_keys(df: DataFrame) -> DataFrame:
    """Rows of ``df`` (source columns, load_id) with an invalid id or name, and ``repaired_id``,
    ``repaired_name`` and ``source_load``.

    A missing id comes from rows that agree in all other source columns, a missing
    name from rows with the same id.  Of these rows, whose own id and name must be
    valid, the load closest to the broken row's counts, the earlier of two equally
    close ones.  Nothing is repaired if its rows disagree, if no load has such
    rows, or if id and name are both invalid.  Valid values never change.

    Only rows that can repair something are grouped, by load first, so a value
    held by very many rows costs one row per load.
    """
    shared_dir(df.sparkSession)
    no_id, no_name = too_short("id"), too_short("name")
    by_the_rest, by_id = _known_by(*[c for c in SOURCE_COLUMNS if c != "id"]), _known_by("id")
    known_by = F.when(no_id & ~no_name, by_the_rest).when(no_name & ~no_id, by_id)
    broken = df.where(invalid_key()).select(*SOURCE_COLUMNS, LOAD, known_by.alias("known_by")).checkpoint(eager=True)
    wanted = broken.where(F.col("known_by").isNotNull()).select(LOAD, "known_by").distinct()

    offers = F.array(
        F.struct(by_the_rest.alias("known_by"), F.col("id").alias("value")),
        F.struct(by_id.alias("known_by"), F.col("name").alias("value")),
    )
    donors = df.where(~invalid_key()).select(LOAD, F.inline(offers)).join(
        broadcast_if_small(wanted.select("known_by").distinct()), "known_by", "left_semi"
    )
    per_load = donors.groupBy("known_by", LOAD).agg(F.min("value").alias("value"), F.max("value").alias("other"))
    offer = F.struct(F.col(LOAD).alias("load"), "value", "other").alias("offer")
    both = per_load.select("known_by", LOAD, offer, F.lit(False).alias("wanted"))
    both = both.unionByName(wanted.select("known_by", LOAD, F.lit(None).cast(both.schema["offer"].dataType).alias("offer"), F.lit(True).alias("wanted")))

    # The load itself offers nothing, so both windows end one load away from it.
    closest = lambda order: F.last("offer", ignorenulls=True).over(
        Window.partitionBy("known_by").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    )
    found = both.select("known_by", LOAD, "wanted", closest(F.col(LOAD)).alias("before"), closest(-F.col(LOAD)).alias("after"))
    later = F.col("after.load") - F.col(LOAD) < F.col(LOAD) - F.col("before.load")
    best = F.when(F.col("before").isNull() | later, F.col("after")).otherwise(F.col("before"))
    repairs = found.where("wanted").select("known_by", LOAD, best.alias("best")).where("best.value = best.other")

    value = F.col("best.value")
    return broken.join(broadcast_if_small(repairs), ["known_by", LOAD], "left").select(
        *SOURCE_COLUMNS, LOAD,
        F.when(~no_id, F.col("id")).when(~no_name, value).alias("repaired_id"),
        F.when(~no_name, F.col("name")).when(~no_id, value).alias("repaired_name"),
        F.col("best.load").alias("source_load"),
    )


def store_repaired(raw: DataFrame, root: str) -> DataFrame:
    """Store the curated rows of all loads, valid and repaired, and a quarantine of the rest.

    Both are new versions of tables under ``root``: ``curated`` is partitioned by
    load, ``quarantine`` tells why a row stays out.  ``raw`` is not changed.
    Returns what ``repair_keys`` found.
    """
    repaired = repair_keys(raw).checkpoint(eager=True)
    mended = repaired.withColumns({"id": F.col("repaired_id"), "name": F.col("repaired_name")})
    whole = F.col("source_load").isNotNull()
    curated = raw.where(~invalid_key()).select(*SOURCE_COLUMNS, LOAD).unionByName(mended.where(whole).select(*SOURCE_COLUMNS, LOAD))
    SN.write_version(fill_locations(curated, LOCATION_COLUMNS), f"{root}/curated", partition_by=[LOAD], skip_empty=False)
    rest = repaired.where(~whole).select(*SOURCE_COLUMNS, LOAD, invalid_reasons().alias("reasons"))
    SN.write_version(rest, f"{root}/quarantine", skip_empty=False)
    return repaired


def repair_invalid_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recover missing or broken ids and names from other loads, so that a few bad rows don't block a load."""
    root = root.rstrip("/") if root else new_work_dir(spark, "repair")
    repaired = store_repaired(brewery_loads(spark, data_dir), root)
    return repaired.select(LOAD, "id", "name", "repaired_id", "repaired_name", "source_load")


_REST = " AND ".join(f"d.{c} IS NOT DISTINCT FROM b.{c}" for c in SOURCE_COLUMNS if c != "id")

REPAIR_INVALID_RECORDS_SQL = f"""
WITH r AS (SELECT *, id IS NULL OR length(id) <= 1 AS no_id, name IS NULL OR length(name) <= 1 AS no_name FROM brewery_loads),
b AS (SELECT *, row_number() OVER () AS n FROM r WHERE no_id OR no_name),
d AS (SELECT * FROM r WHERE NOT no_id AND NOT no_name),
found AS (
  SELECT b.n, b.load_id AS own, d.load_id, d.id AS value FROM b JOIN d ON {_REST}
  WHERE b.no_id AND NOT b.no_name AND d.load_id <> b.load_id
  UNION ALL
  SELECT b.n, b.load_id, d.load_id, d.name FROM b JOIN d ON d.id = b.id
  WHERE b.no_name AND NOT b.no_id AND d.load_id <> b.load_id),
best AS (SELECT *, dense_rank() OVER (PARTITION BY n ORDER BY abs(load_id - own), load_id) AS place FROM found),
one AS (SELECT n, min(value) AS value, min(load_id) AS source_load FROM best WHERE place = 1
        GROUP BY n HAVING count(DISTINCT value) = 1)
SELECT load_id, id, name, CASE WHEN NOT no_id THEN id ELSE CASE WHEN NOT no_name THEN value END END AS repaired_id,
  CASE WHEN NOT no_name THEN name ELSE CASE WHEN NOT no_id THEN value END END AS repaired_name, source_load
FROM b LEFT JOIN one USING (n)
"""
