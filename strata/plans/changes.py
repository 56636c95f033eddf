"""Change and history jobs across all stored loads of the raw snapshot table.

Each load is a full snapshot of the directory.  Keyed jobs first reduce each
(load, id) to one row, the latest ``line_updated_at`` and then the first by
the source columns in byte order with NULL last, so repeated and conflicting
copies of an id within a load never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.schema import LOAD, SOURCE_COLUMNS
from strata.sources.tables import brewery_loads, load_ids
from strata.workdir import shared_dir


def reduced_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (load_id, id) with its 16 source columns."""
    return H.one_row_per_key(brewery_loads(spark, data_dir))


def change_feed_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net inserts, deletes and update images by id between consecutive loads."""
    return H.change_feed_keyed(reduced_loads(spark, data_dir), load_ids(brewery_loads(spark, data_dir)))


def change_feed_unkeyed(spark: SparkSession, data_dir: str, load_a: int | None = None, load_b: int | None = None) -> DataFrame:
    """A full reload between loads A and B (default: the two newest) as row changes."""
    df = brewery_loads(spark, data_dir)
    if load_a is None or load_b is None:
        ids = load_ids(df)
        if len(ids) < 2:
            return H.change_feed_unkeyed(df.limit(0), 0, 0)
        load_a, load_b = ids[-2], ids[-1]
    return H.change_feed_unkeyed(df, load_a, load_b)


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, deleted, updated and unchanged ids per pair of consecutive loads."""
    return H.load_change_summary(reduced_loads(spark, data_dir), load_ids(brewery_loads(spark, data_dir)))


def openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries that appeared and vanished per country between consecutive loads."""
    return H.openings_and_closures(reduced_loads(spark, data_dir), load_ids(brewery_loads(spark, data_dir)))


def renamed_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries whose name changed between consecutive loads."""
    return H.renamed_breweries(reduced_loads(spark, data_dir), load_ids(brewery_loads(spark, data_dir)))


def type_change_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of brewery type transitions between consecutive loads."""
    return H.type_change_flows(reduced_loads(spark, data_dir), load_ids(brewery_loads(spark, data_dir)))


def brewery_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last load of every id, its number of loads, gaps, and whether it is listed now."""
    return H.brewery_lifespans(brewery_loads(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest known record of every id ever listed."""
    return H.latest_per_key(brewery_loads(spark, data_dir))


def history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing history rebuilt from all loads (see ``brewery_history_scd2``
    in ``strata.plans.refresh`` for the stored, incremental form)."""
    return H.history_runs(reduced_loads(spark, data_dir), load_ids(brewery_loads(spark, data_dir)))


class ChangeError(RuntimeError):
    """Changes don't lead from one load to the other."""


def net_changes_over_range(
    spark: SparkSession, data_dir: str, load_a: int | None = None, load_b: int | None = None
) -> DataFrame:
    """All that a copy of the directory as of load A needs to become load B (default: the
    first and the newest), one change per id.

    The changes are applied to load A before they are returned; ``ChangeError``
    is raised if that doesn't give load B.
    """
    shared_dir(spark)
    df = brewery_loads(spark, data_dir)
    ids = load_ids(df)
    reduced = reduced_loads(spark, data_dir)
    load_a, load_b = ids[0] if load_a is None and ids else load_a, ids[-1] if load_b is None and ids else load_b
    if len(ids) < 2 or load_a >= load_b:
        return H.net_changes(reduced.limit(0), 0, 0, [])
    changes = H.net_changes(reduced, load_a, load_b, ids).checkpoint(eager=True)
    rows = lambda load: reduced.where(F.col(LOAD) == F.lit(load)).select(*SOURCE_COLUMNS)
    wrong = H.only_in_one(H.apply_changes(rows(load_a), changes), rows(load_b)).first()
    if wrong:
        raise ChangeError(f"the changes from load {load_a} to {load_b} miss id {wrong['id']}")
    return changes


# --- Reference SQL over the stored tables -------------------------------------

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in SOURCE_COLUMNS)
_COLS = ", ".join(SOURCE_COLUMNS)
_VALS = [c for c in SOURCE_COLUMNS if c != "id"]

REDUCED_SQL = f"""
  SELECT load_id, {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id, id
                                 ORDER BY line_updated_at DESC NULLS LAST, {_ORDER}) AS rn
    FROM brewery_loads WHERE id IS NOT NULL) WHERE rn = 1"""

_LOADS = """
  SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS prv, lead(load_id) OVER (ORDER BY load_id) AS nxt
  FROM (SELECT DISTINCT load_id FROM brewery_loads)"""

_PAIRS = f"""
WITH r AS ({REDUCED_SQL}),
lo AS ({_LOADS}),
a AS (SELECT lo.nxt AS to_load, r.* FROM r JOIN lo USING (load_id) WHERE lo.nxt IS NOT NULL),
b AS (SELECT r.load_id AS to_load, r.* FROM r JOIN lo USING (load_id) WHERE lo.prv IS NOT NULL),
p AS (
  SELECT coalesce(a.to_load, b.to_load) AS to_load, coalesce(a.id, b.id) AS id,
         a.id IS NOT NULL AS in_a, b.id IS NOT NULL AS in_b,
         {", ".join(f"a.{c} AS a_{c}, b.{c} AS b_{c}" for c in _VALS)}
  FROM a FULL OUTER JOIN b ON a.to_load = b.to_load AND a.id = b.id),
pp AS (SELECT lo.prv AS from_load, p.* FROM p JOIN lo ON lo.load_id = p.to_load),
q AS (SELECT *, NOT ({" AND ".join(f"a_{c} IS NOT DISTINCT FROM b_{c}" for c in _VALS)}) AS changed FROM pp)"""


def _image(prefix: str, kind: str) -> str:
    return f"SELECT id, {', '.join(f'{prefix}{c} AS {c}' for c in _VALS)}, '{kind}' AS change_type, from_load, to_load FROM q"


CHANGE_FEED_KEYED_SQL = f"""{_PAIRS}
{_image("b_", "insert")} WHERE in_b AND NOT in_a
UNION ALL {_image("a_", "delete")} WHERE in_a AND NOT in_b
UNION ALL {_image("a_", "update_preimage")} WHERE in_a AND in_b AND changed
UNION ALL {_image("b_", "update_postimage")} WHERE in_a AND in_b AND changed
"""

CHANGE_FEED_UNKEYED_SQL = f"""
WITH ab AS (SELECT DISTINCT load_id FROM brewery_loads ORDER BY load_id DESC LIMIT 2)
SELECT {_COLS}, CASE WHEN load_id = (SELECT min(load_id) FROM ab) THEN 'delete' ELSE 'insert' END AS change_type,
       (SELECT max(load_id) FROM ab) AS commit_version
FROM brewery_loads WHERE load_id IN (SELECT load_id FROM ab)
"""

LOAD_CHANGE_SUMMARY_SQL = f"""{_PAIRS}
SELECT from_load, to_load,
  count(*) FILTER (WHERE in_b AND NOT in_a) AS inserted,
  count(*) FILTER (WHERE in_a AND NOT in_b) AS deleted,
  count(*) FILTER (WHERE in_a AND in_b AND changed) AS updated,
  count(*) FILTER (WHERE in_a AND in_b AND NOT changed) AS unchanged
FROM q GROUP BY 1, 2
"""

OPENINGS_AND_CLOSURES_SQL = f"""{_PAIRS}
SELECT from_load, to_load,
  CASE WHEN in_b THEN (CASE WHEN b_country IS NULL OR b_country = '' THEN 'unknown' ELSE b_country END)
       ELSE (CASE WHEN a_country IS NULL OR a_country = '' THEN 'unknown' ELSE a_country END) END AS country,
  count(*) FILTER (WHERE in_b) AS opened, count(*) FILTER (WHERE in_a) AS closed
FROM q WHERE in_a <> in_b GROUP BY 1, 2, 3
"""

RENAMED_BREWERIES_SQL = f"""{_PAIRS}
SELECT to_load, id, a_name AS old_name, b_name AS new_name FROM q
WHERE in_a AND in_b AND a_name IS DISTINCT FROM b_name
"""

TYPE_CHANGE_FLOWS_SQL = f"""{_PAIRS}
SELECT to_load, a_brewery_type AS from_type, b_brewery_type AS to_type, count(*) AS n_ids FROM q
WHERE in_a AND in_b AND a_brewery_type IS DISTINCT FROM b_brewery_type GROUP BY 1, 2, 3
"""

BREWERY_LIFESPANS_SQL = """
WITH lo AS (SELECT load_id, row_number() OVER (ORDER BY load_id) AS pos FROM (SELECT DISTINCT load_id FROM brewery_loads)),
s AS (SELECT id, min(load_id) AS first_load, max(load_id) AS last_load, count(DISTINCT load_id) AS n_loads
      FROM brewery_loads WHERE id IS NOT NULL GROUP BY 1)
SELECT id, first_load, last_load, n_loads,
  n_loads < (SELECT l2.pos - l1.pos + 1 FROM lo l1, lo l2 WHERE l1.load_id = first_load AND l2.load_id = last_load) AS has_gap,
  last_load = (SELECT max(load_id) FROM brewery_loads) AS listed_now
FROM s
"""

LATEST_PER_KEY_SQL = f"""
SELECT {_COLS}, load_id, load_id = (SELECT max(load_id) FROM brewery_loads) AS listed FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_id DESC, line_updated_at DESC NULLS LAST, {_ORDER}) AS rn
  FROM brewery_loads WHERE id IS NOT NULL) WHERE rn = 1
"""

HISTORY_RUNS_SQL = f"""
WITH r AS ({REDUCED_SQL}),
lo AS (SELECT load_id, row_number() OVER (ORDER BY load_id) AS pos, max(load_id) OVER () AS top
       FROM (SELECT DISTINCT load_id FROM brewery_loads)),
x AS (SELECT r.*, lo.pos, lo.top,
        lag(lo.pos) OVER (PARTITION BY id ORDER BY lo.pos) AS prev_pos,
        lag(hash({", ".join(_VALS)})) OVER (PARTITION BY id ORDER BY lo.pos) AS prev_h,
        lag({ "struct_pack(" + ", ".join(f"{c} := {c}" for c in _VALS) + ")" }) OVER (PARTITION BY id ORDER BY lo.pos) AS prev_v
      FROM r JOIN lo USING (load_id)),
y AS (SELECT *, CASE WHEN prev_pos = pos - 1 AND prev_v IS NOT DISTINCT FROM
                  { "struct_pack(" + ", ".join(f"{c} := {c}" for c in _VALS) + ")" } THEN 0 ELSE 1 END AS is_start FROM x),
z AS (SELECT *, sum(is_start) OVER (PARTITION BY id ORDER BY pos) AS run FROM y)
SELECT id, {", ".join(f"first({c} ORDER BY pos) AS {c}" for c in _VALS)},
       min(load_id) AS valid_from_load, max(load_id) AS valid_to_load, max(load_id) = any_value(top) AS is_current
FROM z GROUP BY id, run
"""

BREWERY_HISTORY_SCD2_SQL = HISTORY_RUNS_SQL

NET_CHANGES_OVER_RANGE_SQL = f"""{_PAIRS},
n AS (SELECT id, count(*) AS n_changes, max(to_load) AS last_changed_load FROM q WHERE in_a <> in_b OR changed GROUP BY id),
first_rows AS (SELECT * FROM r WHERE load_id = (SELECT min(load_id) FROM brewery_loads)),
last_rows AS (SELECT * FROM r WHERE load_id = (SELECT max(load_id) FROM brewery_loads))
SELECT id, {", ".join(f"CASE WHEN b.load_id IS NULL THEN a.{c} ELSE b.{c} END AS {c}" for c in _VALS)},
  CASE WHEN a.load_id IS NULL THEN 'insert' WHEN b.load_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  n_changes, last_changed_load
FROM first_rows a FULL OUTER JOIN last_rows b USING (id) JOIN n USING (id)
WHERE a.load_id IS NULL OR b.load_id IS NULL OR NOT ({" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _VALS)})
"""
