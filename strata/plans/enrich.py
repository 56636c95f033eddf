"""Jobs that match, complete and merge the records of the directory.

Jobs over one load take ``load_id`` (default: the newest).  Unless said
otherwise they first reduce each id of the load to one row: the latest
``line_updated_at``, then the first by the source columns in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import blank_to, valid_coordinates
from strata.operators.graph import linked_components
from strata.operators.history import one_row_per_key
from strata.operators.nearest import nearest_places
from strata.operators.similar import close_names, plain_text
from strata.plans.analytics import breweries_of_load, contact_edges
from strata.schema import LOAD, LOCATION_COLUMNS, SOURCE_COLUMNS
from strata.sources.tables import brewery_loads, latest_load_id, rows_of_load
from strata.workdir import shared_dir

# The columns that hold one value together, and the others apart from the key.
POSITION = ["longitude", "latitude"]
DETAILS = [c for c in SOURCE_COLUMNS if c not in ("id", *POSITION)]


def same_name_pairs(rows: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of ``rows`` (one per id) of one city with nearly equal names.

    Upper case and white space beyond single spaces don't count; rows that lack
    name, city, state or country take no part.
    """
    shared_dir(rows.sparkSession)
    place = [f"p_{c}" for c in LOCATION_COLUMNS]
    plain = rows.select(
        "id", F.col("name").alias("stored"), plain_text("name").alias("name"), *[plain_text(c).alias(f"p_{c}") for c in LOCATION_COLUMNS]
    )
    for c in ["name", *place]:
        plain = plain.where(F.col(c) != "")
    plain = plain.checkpoint(eager=True)
    close = close_names(plain.select(*place, "name").distinct(), place, max_edits)
    repeated = plain.groupBy(*place, "name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    equal = repeated.select(*place, F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("edits"))
    one, other = (
        plain.select(*place, F.col("name").alias(f"name_{m}"), F.struct("id", F.col("stored").alias("name")).alias(m)) for m in "ab"
    )
    pairs = close.unionByName(equal).join(one, [*place, "name_a"]).join(other, [*place, "name_b"])
    pairs = pairs.where((F.col("name_a") != F.col("name_b")) | (F.col("a.id") < F.col("b.id")))
    first, second = F.least("a", "b"), F.greatest("a", "b")  # structs compare by id first
    return pairs.select(first["id"].alias("id_a"), second["id"].alias("id_b"), first["name"].alias("name_a"), second["name"].alias("name_b"), "edits")


def same_brewery_candidates(spark: SparkSession, data_dir: str, load_id: int | None = None, max_edits: int = 2) -> DataFrame:
    """Breweries of a load that are probably listed twice: the same city and nearly the same name."""
    return same_name_pairs(breweries_of_load(spark, data_dir, load_id), max_edits)


def located(rows: DataFrame) -> DataFrame:
    """For ``rows`` (one per id) without a city, the nearest one that has one, and its place."""
    shared_dir(rows.sparkSession)
    known = F.coalesce(F.col("city").rlike(r"[^ \t\r\n]"), F.lit(False))
    rows = rows.select("id", "latitude", "longitude", *LOCATION_COLUMNS, known.alias("known")).checkpoint(eager=True)
    unknown, places = rows.where("not known"), rows.where("known")
    nearest = nearest_places(unknown.where(valid_coordinates()), places.where(valid_coordinates()))
    named = places.select(F.col("id").alias("nearest_id"), *LOCATION_COLUMNS)
    return unknown.select("id").join(nearest, "id", "left").join(named, "nearest_id", "left").select(
        "id", "nearest_id", "distance_km", *LOCATION_COLUMNS
    )


def locate_unknown_cities(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """The likely place of every brewery of a load without a city: that of the nearest
    brewery whose city is known."""
    return located(breweries_of_load(spark, data_dir, load_id))


def known_values(reduced: DataFrame, load_id: int) -> DataFrame:
    """``reduced`` (one row per load and id) to the ids of ``load_id`` with the last
    value that each column ever had, and the names of the columns ``recovered``.

    Longitude and latitude come together, from the last load that has both.
    """
    upto = Window.partitionBy("id").orderBy(LOAD).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), F.struct(*POSITION))
    last = reduced.where(F.col(LOAD) <= load_id).select(
        LOAD, "id", *[F.struct(F.col(c).alias("own"), F.last(c, ignorenulls=True).over(upto).alias("last")).alias(c) for c in DETAILS],
        F.struct(*POSITION).alias("own"), F.last(both, ignorenulls=True).over(upto).alias("last"),
    ).where(F.col(LOAD) == load_id)
    own = lambda c: F.col(f"own.{c}" if c in POSITION else f"{c}.own")
    value = lambda c: F.col("id") if c == "id" else F.col(f"last.{c}" if c in POSITION else f"{c}.last")
    found = [F.when(own(c).isNull() & value(c).isNotNull(), F.lit(c)) for c in SOURCE_COLUMNS if c != "id"]
    return last.select(*[value(c).alias(c) for c in SOURCE_COLUMNS], F.array_compact(F.array(*found)).alias("recovered"))


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brewery of the newest load with the last known value of each column, so that
    details which later loads lost are there again."""
    rows = brewery_loads(spark, data_dir)
    top = latest_load_id(rows)
    return known_values(one_row_per_key(rows), -1 if top is None else top)


def conformed_places(rows: DataFrame) -> DataFrame:
    """Counts ``rows`` by place and type, whatever the case and outer white space of either.

    A missing state takes the state or province.  A place bears its most frequent
    spelling; ``spellings`` counts the ones it is stored with.
    """
    trimmed = lambda c: F.btrim(F.col(c), F.lit(" \t\r\n"))
    state = F.when(F.coalesce(trimmed("state"), F.lit("")) == "", trimmed("state_province")).otherwise(trimmed("state"))
    spelled = {"country": trimmed("country"), "state": state, "city": trimmed("city")}
    counted = rows.groupBy(
        *[blank_to(c).alias(name) for name, c in spelled.items()], F.lower(trimmed("brewery_type")).alias("brewery_type"),
        F.struct(*LOCATION_COLUMNS).alias("stored"),
    ).agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per spelling and type, not per brewery.
    keys = [f"k_{c}" for c in LOCATION_COLUMNS]
    counted = counted.select("*", *[F.lower(c).alias(f"k_{c}") for c in LOCATION_COLUMNS])
    frequent = counted.groupBy(*keys, *LOCATION_COLUMNS).agg(F.sum("n").alias("n")).groupBy(*keys).agg(
        F.min(F.struct(-F.col("n"), *LOCATION_COLUMNS)).alias("best")
    )
    stored = counted.select(*keys, "stored").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("spellings"))
    counts = counted.groupBy(*keys, "brewery_type").agg(F.sum("n").alias("brewery_count"))
    return counts.join(frequent, keys).join(stored, keys).select(
        *[F.col(f"best.{c}") for c in LOCATION_COLUMNS], "brewery_type", "brewery_count", "spellings"
    )


def conformed_place_summary(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Breweries of a load per place and type, with all spellings of a place in one row."""
    return conformed_places(rows_of_load(brewery_loads(spark, data_dir), load_id))


def merged_records(rows: DataFrame, max_edits: int = 2) -> DataFrame:
    """One record per brewery from ``rows`` (one per id), and the ``ids`` it is listed under.

    Ids are one brewery when names and city nearly agree and a phone number or
    website host is shared, also through others.  The id with the most details
    gives the record, the next ones what it lacks.
    """
    shared_dir(rows.sparkSession)
    rows = rows.select(*SOURCE_COLUMNS).checkpoint(eager=True)
    contacts = contact_edges(rows).groupBy("id").agg(F.collect_set("key").alias("keys"))
    pairs = same_name_pairs(rows, max_edits).select("id_a", "id_b")
    # Contacts are looked up for the few close pairs; no contact is ever joined with itself.
    one, other = (contacts.select(F.col("id").alias(f"id_{m}"), F.col("keys").alias(f"keys_{m}")) for m in "ab")
    both = pairs.join(one, "id_a").join(other, "id_b").where(F.arrays_overlap("keys_a", "keys_b"))
    links = both.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    groups = linked_components(links).select("id", "component")
    # Few breweries are listed more than once; all others pass as they are.
    groups = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct()).withColumnRenamed("component", "brewery")
    several, alone = rows.join(groups, "id"), rows.join(groups, "id", "left_anti")
    details = sum((F.col(c).isNotNull().cast("int") for c in SOURCE_COLUMNS), F.lit(0))
    position = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), F.struct(*POSITION))
    rank = F.struct(-details, "id")
    first = lambda value: F.min_by(value, F.when(value.isNotNull(), rank))
    merged = several.groupBy("brewery").agg(
        F.min_by("id", rank).alias("id"), *[first(F.col(c)).alias(c) for c in DETAILS], first(position).alias("position"),
        F.sort_array(F.collect_list("id")).alias("ids"),
    )
    pair = lambda c: F.when(position.isNotNull(), F.col(c)).alias(c)
    return merged.select(*[f"position.{c}" if c in POSITION else c for c in SOURCE_COLUMNS], "ids").unionByName(
        alone.select(*[pair(c) if c in POSITION else F.col(c) for c in SOURCE_COLUMNS], F.array("id").alias("ids"))
    )


def golden_records(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """One master record per brewery of a load, merged from all ids it is listed under."""
    return merged_records(breweries_of_load(spark, data_dir, load_id))


# --- Reference SQL over the stored tables -------------------------------------

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in SOURCE_COLUMNS)
_LATEST = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_updated_at DESC NULLS LAST, {_ORDER}) AS rn
    FROM brewery_loads WHERE id IS NOT NULL AND load_id = (SELECT max(load_id) FROM brewery_loads)) WHERE rn = 1"""

LOCATE_UNKNOWN_CITIES_SQL = f"""
WITH r AS (SELECT *, coalesce(regexp_matches(city, '[^ \\t\\r\\n]'), false) AS known, radians(latitude) AS la, radians(longitude) AS lo,
             latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS ok FROM ({_LATEST})),
d AS (SELECT a.id, b.id AS nearest_id, b.country, b.state, b.city,
        2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
          + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS distance_km
      FROM r a JOIN r b ON NOT a.known AND b.known AND a.ok AND b.ok),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY nearest_id) AS rn
      FROM (SELECT *, min(distance_km) OVER (PARTITION BY id) AS least FROM d) WHERE distance_km <= least + 1e-6)
SELECT r.id, nearest_id, distance_km, n.country, n.state, n.city FROM r LEFT JOIN n ON r.id = n.id AND n.rn = 1 WHERE NOT r.known
"""

LAST_KNOWN_VALUES_SQL = f"""
WITH r AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id, id ORDER BY line_updated_at DESC NULLS LAST, {_ORDER}) AS rn
    FROM brewery_loads WHERE id IS NOT NULL) WHERE rn = 1),
k AS (SELECT id, max(load_id) AS load_id,
        {", ".join(f"arg_max({c}, load_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in DETAILS)},
        {", ".join(f"arg_max({c}, load_id) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS {c}" for c in POSITION)}
      FROM r GROUP BY id)
SELECT {", ".join(f"k.{c}" for c in SOURCE_COLUMNS)},
  list_filter([{", ".join(f"CASE WHEN r.{c} IS NULL AND k.{c} IS NOT NULL THEN '{c}' END" for c in SOURCE_COLUMNS if c != "id")}],
              lambda x: x IS NOT NULL) AS recovered
FROM k JOIN r ON r.id = k.id AND r.load_id = k.load_id WHERE k.load_id = (SELECT max(load_id) FROM brewery_loads)
"""

_TRIM = lambda c: f"trim({c}, ' ' || chr(9) || chr(10) || chr(13))"

CONFORMED_PLACE_SUMMARY_SQL = f"""
WITH t AS (SELECT {_TRIM("country")} AS co, {_TRIM("state")} AS st, {_TRIM("state_province")} AS sp, {_TRIM("city")} AS ci,
             lower({_TRIM("brewery_type")}) AS brewery_type, struct_pack(a := country, b := state, c := city) AS stored
           FROM brewery_loads WHERE load_id = (SELECT max(load_id) FROM brewery_loads)),
s AS (SELECT coalesce(nullif(co, ''), 'unknown') AS country, coalesce(nullif(st, ''), nullif(sp, ''), 'unknown') AS state,
        coalesce(nullif(ci, ''), 'unknown') AS city, brewery_type, stored FROM t),
p AS (SELECT lower(country) AS k1, lower(state) AS k2, lower(city) AS k3, count(DISTINCT stored) AS spellings FROM s GROUP BY ALL),
f AS (SELECT lower(country) AS k1, lower(state) AS k2, lower(city) AS k3, country, state, city,
        row_number() OVER (PARTITION BY lower(country), lower(state), lower(city) ORDER BY count(*) DESC, country, state, city) AS rn
      FROM s GROUP BY country, state, city),
g AS (SELECT lower(country) AS k1, lower(state) AS k2, lower(city) AS k3, brewery_type, count(*) AS brewery_count FROM s GROUP BY ALL)
SELECT f.country, f.state, f.city, g.brewery_type, brewery_count, spellings
FROM g JOIN p USING (k1, k2, k3) JOIN f USING (k1, k2, k3) WHERE rn = 1
"""
