"""Change tracking across stored loads, keyed by brewery id.

Every load is a full snapshot.  These operators first reduce each (load, id)
to one row, then pair each load with the next stored one by a single
equi-join on (to_load, id): rows of load ``a`` are keyed by the load that
follows ``a``, rows of load ``b`` by ``b`` itself.  All consecutive pairs are
handled in one shuffle, whatever the number of loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import (
    blank_to,
    latest_first_key,
    nulls_last_key,
    same_values,
)
from strata.schema import LOAD, SOURCE_COLUMNS
from strata.sources.sizing import broadcast_if_small
from strata.sources.tables import latest_load_id, load_ids


def one_row_per_key(
    df: DataFrame,
    keys: Sequence[str] = (LOAD, "id"),
    latest: str | None = "line_updated_at",
    columns: Sequence[str] = SOURCE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the latest ``latest``, then the first by ``columns``
    in byte order with NULL last.  Rows with a NULL ``id`` are ignored, and no
    other key may be NULL.

    Few keys are repeated, so these are found first, by a hash aggregate over the
    keys alone.  All other rows pass as they are, neither shuffled nor sorted; only
    the repeated ones are reduced, as the ``min`` of one struct per key.
    """
    keys, columns = list(keys), list(columns)
    order = {c: part for c, part in zip(columns, nulls_last_key(columns)) if c not in keys}
    kept = [c for c in keep if c not in keys and c not in order]
    rows = df.where(F.col("id").isNotNull())
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    repeated = broadcast_if_small(repeated, materialize=True)
    single = rows.join(repeated, keys, "left_anti").select(*keys, *order, *kept)
    parts = [part.alias(f"c{i}") for i, part in enumerate(order.values())]
    first = [latest_first_key(latest).alias("latest")] if latest else []
    best = F.min(F.struct(*first, *parts, F.struct(F.lit(0).alias("none"), *kept).alias("extra"))).alias("best")
    reduced = rows.join(repeated, keys, "left_semi").groupBy(*keys).agg(best)
    return single.unionByName(reduced.select(
        *keys, *[F.col(f"best.c{i}.v").alias(c) for i, c in enumerate(order)], *[F.col(f"best.extra.{c}").alias(c) for c in kept]
    ))


def _load_rank(ids: list[int]):
    """Map from load id to its position (0-based) among stored loads."""
    if not ids:
        return F.lit(None).cast("map<bigint,int>")
    return F.create_map(*[x for i, a in enumerate(ids) for x in (F.lit(a), F.lit(i))])


def _load_at(ids: list[int], pos):
    """Load id at 0-based position ``pos`` (NULL outside the list)."""
    return F.get(F.array(*[F.lit(a).cast("bigint") for a in ids]).cast("array<bigint>"), pos)


def consecutive_pairs(reduced: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS, ids: list[int] | None = None):
    """Each id's rows in consecutive stored loads ``(from_load, to_load)`` side by side.

    Returns ``(pairs, ids)`` where ``pairs`` has ``to_load``, ``from_load``,
    ``id``, flags ``in_a`` / ``in_b`` and ``a_<col>`` / ``b_<col>`` for each
    column: one row per pair of consecutive loads in which the id occurs in at
    least one.  ``ids`` lists the stored loads; without it, loads that hold no id
    are not seen.  It is computed with one window per id ordered by load (lag and
    lead), not a self-join: after the per-(load, id) reduction an id holds at
    most one row per load, so no window partition grows with the data.
    """
    if ids is None:
        ids = load_ids(reduced)
    vals = [c for c in columns if c != "id"]
    rank = _load_rank(ids)
    w = Window.partitionBy("id").orderBy("pos")
    r = reduced.select("id", rank[F.col(LOAD)].alias("pos"), F.struct(*vals).alias("v"))
    r = r.select(
        "id", "pos", "v",
        F.lag("pos").over(w).alias("prev_pos"),
        F.lag("v").over(w).alias("prev_v"),
        F.lead("pos").over(w).alias("next_pos"),
    )
    last = len(ids) - 1
    null_v = F.lit(None).cast(r.schema["v"].dataType)
    had_prev = F.coalesce(F.col("prev_pos") == F.col("pos") - 1, F.lit(False))
    arrived = F.struct(
        F.col("pos").alias("to_pos"), had_prev.alias("in_a"), F.lit(True).alias("in_b"),
        F.when(had_prev, F.col("prev_v")).otherwise(null_v).alias("a"), F.col("v").alias("b"),
    )
    vanished = F.struct(
        (F.col("pos") + 1).alias("to_pos"), F.lit(True).alias("in_a"), F.lit(False).alias("in_b"),
        F.col("v").alias("a"), null_v.alias("b"),
    )
    gone = (F.col("pos") < last) & F.coalesce(F.col("next_pos") != F.col("pos") + 1, F.lit(True))
    events = F.array_compact(F.array(F.when(F.col("pos") > 0, arrived), F.when(gone, vanished)))
    pairs = r.select("id", F.inline(events))
    pairs = pairs.select(
        _load_at(ids, F.col("to_pos")).alias("to_load"),
        _load_at(ids, F.col("to_pos") - 1).alias("from_load"),
        "id", "in_a", "in_b",
        *[F.col(f"a.{c}").alias(f"a_{c}") for c in vals],
        *[F.col(f"b.{c}").alias(f"b_{c}") for c in vals],
    )
    return pairs, ids


def _changed(columns=SOURCE_COLUMNS):
    return ~same_values([c for c in columns if c != "id"], "a_", "b_")


def change_feed_keyed(reduced: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Inserts, deletes and update pre/post images between consecutive loads."""
    joined, _ = consecutive_pairs(reduced, ids=ids)
    vals = [c for c in SOURCE_COLUMNS if c != "id"]

    def image(prefix, kind):
        return F.struct(
            F.col("id").alias("id"),
            *[F.col(f"{prefix}{c}").alias(c) for c in vals],
            F.lit(kind).alias("change_type"),
        )

    in_a, in_b = F.col("in_a"), F.col("in_b")
    images = (
        F.when(in_a & ~in_b, F.array(image("a_", "delete")))
        .when(~in_a & in_b, F.array(image("b_", "insert")))
        .when(_changed(), F.array(image("a_", "update_preimage"), image("b_", "update_postimage")))
    )
    out = joined.select("from_load", "to_load", F.inline(images))
    return out.select(*SOURCE_COLUMNS, "change_type", "from_load", "to_load")


def load_change_summary(reduced: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Inserted, deleted, updated and unchanged ids per consecutive pair."""
    joined, ids = consecutive_pairs(reduced, ids=ids)
    in_a, in_b = F.col("in_a"), F.col("in_b")
    both = in_a & in_b
    counts = joined.groupBy("from_load", "to_load").agg(
        F.count_if(in_b & ~in_a).alias("inserted"),
        F.count_if(in_a & ~in_b).alias("deleted"),
        F.count_if(both & _changed()).alias("updated"),
        F.count_if(both & ~_changed()).alias("unchanged"),
    )
    # Pairs with no rows on either side still get a row of zeros.
    spark = reduced.sparkSession
    pairs = spark.createDataFrame(list(zip(ids, ids[1:])), "from_load bigint, to_load bigint")
    return pairs.join(counts, ["from_load", "to_load"], "left").fillna(
        0, ["inserted", "deleted", "updated", "unchanged"]
    )


def openings_and_closures(reduced: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Ids that appeared (under their new country) or vanished (under their old one)."""
    joined, _ = consecutive_pairs(reduced, columns=["id", "country"], ids=ids)
    in_a, in_b = F.col("in_a"), F.col("in_b")
    country = F.when(in_b, blank_to("b_country")).otherwise(blank_to("a_country"))
    return (
        joined.where(in_a != in_b)
        .groupBy("from_load", "to_load", country.alias("country"))
        .agg(F.count_if(in_b).alias("opened"), F.count_if(in_a).alias("closed"))
    )


def renamed_breweries(reduced: DataFrame, ids: list[int] | None = None) -> DataFrame:
    joined, _ = consecutive_pairs(reduced, columns=["id", "name"], ids=ids)
    return joined.where(
        F.col("in_a") & F.col("in_b") & ~F.col("a_name").eqNullSafe(F.col("b_name"))
    ).select("to_load", "id", F.col("a_name").alias("old_name"), F.col("b_name").alias("new_name"))


def type_change_flows(reduced: DataFrame, ids: list[int] | None = None) -> DataFrame:
    joined, _ = consecutive_pairs(reduced, columns=["id", "brewery_type"], ids=ids)
    return (
        joined.where(
            F.col("in_a") & F.col("in_b") & ~F.col("a_brewery_type").eqNullSafe(F.col("b_brewery_type"))
        )
        .groupBy("to_load", F.col("a_brewery_type").alias("from_type"), F.col("b_brewery_type").alias("to_type"))
        .agg(F.count(F.lit(1)).alias("n_ids"))
    )


def change_feed_unkeyed(df: DataFrame, load_a: int, load_b: int) -> DataFrame:
    """A full reload as the storage layer records it: all of A deleted, all of B inserted."""
    both = df.where(F.col(LOAD).isin(load_a, load_b))
    kind = F.when(F.col(LOAD) == load_a, "delete").otherwise("insert")
    return both.select(*SOURCE_COLUMNS, kind.alias("change_type"), F.lit(load_b).cast("bigint").alias("commit_version"))


def brewery_lifespans(df: DataFrame) -> DataFrame:
    """First and last load, number of loads and gaps for every id ever listed."""
    ids = load_ids(df)
    rank = _load_rank(ids)
    per_load = df.where(F.col("id").isNotNull()).select("id", LOAD).distinct()
    spans = per_load.groupBy("id").agg(
        F.min(LOAD).alias("first_load"),
        F.max(LOAD).alias("last_load"),
        F.count(F.lit(1)).alias("n_loads"),
    )
    span_loads = rank[F.col("last_load")] - rank[F.col("first_load")] + 1
    return spans.select(
        "id",
        "first_load",
        "last_load",
        "n_loads",
        (F.col("n_loads") < span_loads).alias("has_gap"),
        (F.col("last_load") == F.lit(ids[-1] if ids else None)).alias("listed_now"),
    )


def latest_per_key(df: DataFrame) -> DataFrame:
    """The newest record of every id ever listed, across all loads.

    Order: highest load, then latest update, then first by the source columns
    in byte order, NULL last; ``listed`` tells whether the id is in the newest load.
    """
    top = latest_load_id(df)
    rows, load = df.where(F.col("id").isNotNull()), F.col(LOAD)
    # Most ids are in the newest load; the last loads of the others are found by keys alone.
    gone = rows.groupBy("id").agg(F.max(LOAD).alias(LOAD)).where(load < F.lit(top))
    older = rows.where(load < F.lit(top)).join(broadcast_if_small(gone, materialize=True), ["id", LOAD], "left_semi")
    last = one_row_per_key(rows.where(load == F.lit(top)).unionByName(older))
    return last.select(*SOURCE_COLUMNS, LOAD, (load == F.lit(top)).alias("listed"))


def history_runs(reduced: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Slowly changing history: one row per unbroken run of loads with the same record.

    Within one window per id ordered by load, a run starts where the previous
    stored load did not hold the id or held other values; a running sum of the
    starts numbers the runs, and a grouping by (id, run) — already clustered
    by id, so no new shuffle — gives each run's first and last load.
    """
    if ids is None:
        ids = load_ids(reduced)
    vals = [c for c in SOURCE_COLUMNS if c != "id"]
    rank = _load_rank(ids)
    w = Window.partitionBy("id").orderBy("pos")
    r = reduced.select("id", rank[F.col(LOAD)].alias("pos"), F.struct(*vals).alias("v"))
    same_as_prev = (F.lag("pos").over(w) == F.col("pos") - 1) & F.lag("v").over(w).eqNullSafe(F.col("v"))
    r = r.withColumn("start", F.when(F.coalesce(same_as_prev, F.lit(False)), 0).otherwise(1))
    r = r.withColumn("run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = r.groupBy("id", "run").agg(
        F.min("pos").alias("p0"), F.max("pos").alias("p1"), F.min_by("v", "pos").alias("v")
    )
    return runs.select(
        "id",
        *[F.col(f"v.{c}").alias(c) for c in vals],
        _load_at(ids, F.col("p0")).alias("valid_from_load"),
        _load_at(ids, F.col("p1")).alias("valid_to_load"),
        (F.col("p1") == F.lit(len(ids) - 1)).alias("is_current"),
    )


def net_changes(reduced: DataFrame, load_a: int, load_b: int, ids: list[int] | None = None) -> DataFrame:
    """One change per id that turns the rows of load A into those of load B.

    ``change_type`` is insert, update or delete; the source columns are B's, for a
    delete A's.  ``n_changes`` counts the steps between stored loads at which the
    id changed, ``last_changed_load`` is the later load of the last such step.  An
    id that ends as it began has no row.
    """
    if ids is None:
        ids = load_ids(reduced)
    span = [i for i in ids if load_a <= i <= load_b]
    steps, _ = consecutive_pairs(reduced.where(F.col(LOAD).between(load_a, load_b)), ids=span)
    changed = (F.col("in_a") != F.col("in_b")) | _changed()
    counted = steps.where(changed).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_changes"), F.max("to_load").alias("last_changed_load")
    )
    vals = [c for c in SOURCE_COLUMNS if c != "id"]
    side = lambda load, name: reduced.where(F.col(LOAD) == F.lit(load)).select("id", F.struct(*vals).alias(name))
    both = side(load_a, "a").join(side(load_b, "b"), "id", "full").where(~F.col("a").eqNullSafe(F.col("b")))
    kind = F.when(F.col("a").isNull(), "insert").when(F.col("b").isNull(), "delete").otherwise("update")
    return both.select("id", F.coalesce("b", "a").alias("v"), kind.alias("change_type")).join(counted, "id").select(
        "id", *[f"v.{c}" for c in vals], "change_type", "n_changes", "last_changed_load"
    )


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` (one per id) after ``changes`` from ``net_changes``."""
    kept = rows.select(*SOURCE_COLUMNS).join(changes.select("id"), "id", "left_anti")
    return kept.select(*SOURCE_COLUMNS).unionByName(changes.where("change_type <> 'delete'").select(*SOURCE_COLUMNS))


def only_in_one(a: DataFrame, b: DataFrame) -> DataFrame:
    """The rows, null equal to null, that ``a`` and ``b`` hold in different numbers:
    how many more (``surplus``) and in which (``found_in``)."""
    sides = a.withColumn("surplus", F.lit(1)).unionByName(b.withColumn("surplus", F.lit(-1)))
    rows = sides.groupBy(*a.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")
    return rows.withColumn("found_in", F.when(F.col("surplus") > 0, "first").otherwise("second")).withColumn("surplus", F.abs("surplus"))
