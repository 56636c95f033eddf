"""Analytics jobs: estimates, geography, contact clusters and type prediction.

Jobs over one load take ``load_id`` (default: the newest).  Jobs that work per
brewery first reduce each id of the load to one row: the latest
``line_updated_at``, then the first by the source columns in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import phone_key, website_host
from strata.operators import estimates as E
from strata.operators import geo as G
from strata.operators.classify import train_and_predict
from strata.operators.graph import connected_components
from strata.operators.history import one_row_per_key
from strata.schema import LOAD, SOURCE_COLUMNS
from strata.sources.tables import brewery_loads, brewery_types, rows_of_load
from strata.workdir import shared_dir


def _rows(spark, data_dir, load_id):
    return rows_of_load(brewery_loads(spark, data_dir), load_id)


def breweries_of_load(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """One row per non-null id of a load with its 16 source columns."""
    return one_row_per_key(_rows(spark, data_dir, load_id)).drop(LOAD)


def approx_distinct_ids_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct ids of every stored load (exact for small loads)."""
    return E.approx_distinct_by(brewery_loads(spark, data_dir), LOAD, "id")


def approx_city_size_quantiles(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Per country: places, and approximate median and 90th percentile of place size."""
    return E.approx_place_size_quantiles(_rows(spark, data_dir, load_id))


def approx_heavy_hitter_cities(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Places holding at least one percent of all stored rows, with their shares."""
    return E.heavy_places(brewery_loads(spark, data_dir), min_share)


def sampled_null_rates(
    spark: SparkSession, data_dir: str, load_id: int | None = None, fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """Null rate of each source column, estimated from a random sample of a load."""
    return E.sampled_null_rates(_rows(spark, data_dir, load_id), SOURCE_COLUMNS, fraction, seed)


def impute_coordinates(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Every brewery of a load with valid coordinates, filling bad ones from its place."""
    return G.impute_coordinates(breweries_of_load(spark, data_dir, load_id))


def nearby_breweries(spark: SparkSession, data_dir: str, load_id: int | None = None, max_km: float = 0.2) -> DataFrame:
    """Pairs of breweries of a load within ``max_km`` of each other."""
    return G.nearby_pairs(breweries_of_load(spark, data_dir, load_id), max_km)


def geo_kmeans_clusters(spark: SparkSession, data_dir: str, load_id: int | None = None, k: int = 8) -> DataFrame:
    """Regional clusters of the breweries of a load by their coordinates."""
    return G.geo_clusters(breweries_of_load(spark, data_dir, load_id), k=k)


def contact_edges(rows: DataFrame) -> DataFrame:
    """(id, key) links: the phone's digits (7 or more) and the website host."""
    rows = rows.where(F.col("id").isNotNull())
    url = F.col("website_url")
    host = F.when(url.isNotNull() & (url != ""), website_host(url))
    phones = rows.select("id", F.concat(F.lit("phone:"), phone_key("phone")).alias("key"))
    hosts = rows.select("id", F.concat(F.lit("host:"), host).alias("key"))
    return phones.unionByName(hosts).where(F.col("key").isNotNull() & (F.col("key") != "host:"))


def shared_contact_clusters(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Groups of two or more ids linked, directly or through others, by a shared
    phone number or website host."""
    comps = connected_components(contact_edges(_rows(spark, data_dir, load_id)))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        "id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def brewery_type_classifier(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Predict every brewery's type from its name, trained on breweries with a
    documented type; ids ending in 0, 1 or 2 are held out of training."""
    shared_dir(spark)
    rows = breweries_of_load(spark, data_dir, load_id).select("id", "name", "brewery_type").checkpoint(eager=True)
    codes = [r[0] for r in brewery_types(spark, data_dir).select("type_code").collect()]
    labeled_flag = F.coalesce(F.col("brewery_type").isin(*codes), F.lit(False))
    held = labeled_flag & F.substring("id", -1, 1).isin("0", "1", "2")
    labeled = rows.where(labeled_flag).select("id", F.col("brewery_type").alias("label"), held.alias("held"))
    pred = train_and_predict(rows.select("id", "name"), labeled.select("id", "label", "held"), F.col("held"))
    return pred.join(rows.select("id", held.alias("held_out")), "id").select("id", "predicted_type", "held_out")


# --- Reference SQL over the stored tables -------------------------------------

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in SOURCE_COLUMNS)
_LATEST_IDS = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_updated_at DESC NULLS LAST, {_ORDER}) AS rn
    FROM brewery_loads WHERE id IS NOT NULL AND load_id = (SELECT max(load_id) FROM brewery_loads)) WHERE rn = 1"""


def _f(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'unknown' ELSE {c} END"


_OK = "(longitude IS NOT NULL AND latitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"

APPROX_HEAVY_HITTER_CITIES_SQL = f"""
SELECT {_f("country")} AS country, {_f("state")} AS state, {_f("city")} AS city,
       count(*) / (SELECT count(*) FROM brewery_loads) AS est_share
FROM brewery_loads GROUP BY 1, 2, 3
HAVING count(*) >= 0.01 * (SELECT count(*) FROM brewery_loads)
"""

IMPUTE_COORDINATES_SQL = f"""
WITH r AS (SELECT id, longitude, latitude, {_f("country")} AS c, {_f("state")} AS s, {_f("city")} AS t, {_OK} AS ok
           FROM ({_LATEST_IDS})),
m AS (SELECT c, s, t, avg(longitude) AS m_lon, avg(latitude) AS m_lat FROM r WHERE ok GROUP BY 1, 2, 3)
SELECT id, CASE WHEN ok THEN longitude ELSE m_lon END AS longitude,
       CASE WHEN ok THEN latitude ELSE m_lat END AS latitude, NOT ok AS imputed
FROM r LEFT JOIN m USING (c, s, t)
"""

NEARBY_BREWERIES_SQL = f"""
WITH p AS (SELECT id, radians(latitude) AS la, radians(longitude) AS lo FROM ({_LATEST_IDS}) WHERE {_OK}),
d AS (SELECT a.id AS id_a, b.id AS id_b,
        2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
          + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS distance_km
      FROM p a JOIN p b ON a.id < b.id AND abs(a.la - b.la) < 0.0001)
SELECT * FROM d WHERE distance_km <= 0.2
"""
