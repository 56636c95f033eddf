"""Geography: coordinate repair, nearby pairs and regional clusters.

Nearby pairs use a grid join in 3-D: each point becomes a unit vector scaled
to the earth's radius and falls in one cube of side ``d``.  Two points within
great-circle distance ``d`` have a chord no longer than ``d``, so they lie in
the same or adjacent cubes.  One side is expanded to its own cube and the 13
neighbours that come after it in lexicographic order (each pair of touching
cubes is then met once) and equi-joined with the other on the cube key; the
exact haversine test keeps the true pairs.  There are no poles or date-line
seams, and only candidates in touching cubes are ever compared.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import EARTH_RADIUS_KM, blank_to, haversine_km, valid_coordinates
from strata.schema import LOCATION_COLUMNS
from strata.sources.sizing import broadcast_if_small


def impute_coordinates(rows: DataFrame) -> DataFrame:
    """Keep valid coordinates; replace missing or impossible ones by the mean of the
    valid positions of the same (country, state, city), NULL when it has none.

    ``rows`` holds one row per id.  The per-place means are a small aggregate,
    joined back by place (broadcast when its size allows).
    """
    place = [blank_to(c).alias(c) for c in LOCATION_COLUMNS]
    r = rows.select("id", "longitude", "latitude", *place, valid_coordinates().alias("ok"))
    means = r.where("ok").groupBy(*LOCATION_COLUMNS).agg(
        F.avg("longitude").alias("m_lon"), F.avg("latitude").alias("m_lat")
    )
    j = r.join(broadcast_if_small(means, materialize=True), LOCATION_COLUMNS, "left")
    return j.select(
        "id",
        F.when(F.col("ok"), F.col("longitude")).otherwise(F.col("m_lon")).alias("longitude"),
        F.when(F.col("ok"), F.col("latitude")).otherwise(F.col("m_lat")).alias("latitude"),
        (~F.col("ok")).alias("imputed"),
    )


def _xyz(lat: str = "latitude", lon: str = "longitude"):
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)


def nearby_pairs(rows: DataFrame, max_km: float = 0.2) -> DataFrame:
    """Pairs of distinct ids (``id_a < id_b``) within ``max_km`` great-circle distance.

    ``rows`` holds one row per id with ``latitude`` and ``longitude``; rows
    without valid coordinates take no part.
    """
    pts = rows.where(valid_coordinates()).select("id", "latitude", "longitude")
    x, y, z = _xyz()
    cell = F.lit(float(max_km))
    pts = pts.select(
        "id", "latitude", "longitude",
        F.floor(x / cell).alias("cx"), F.floor(y / cell).alias("cy"), F.floor(z / cell).alias("cz"),
    )
    half = [o for o in itertools.product((-1, 0, 1), repeat=3) if o >= (0, 0, 0)]
    offsets = F.array(*[
        F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"), F.lit((a, b, c) == (0, 0, 0)).alias("same"))
        for a, b, c in half
    ])
    probe = pts.select(
        F.col("id").alias("id_p"), F.col("latitude").alias("lat_p"), F.col("longitude").alias("lon_p"),
        F.inline(F.transform(offsets, lambda o: F.struct(
            (F.col("cx") + o["dx"]).alias("cx"), (F.col("cy") + o["dy"]).alias("cy"), (F.col("cz") + o["dz"]).alias("cz"),
            o["same"].alias("same"),
        ))),
    )
    build = pts.select(
        F.col("id").alias("id_q"), F.col("latitude").alias("lat_q"), F.col("longitude").alias("lon_q"), "cx", "cy", "cz"
    )
    cand = probe.join(build, ["cx", "cy", "cz"]).where(~F.col("same") | (F.col("id_p") < F.col("id_q")))
    dist = haversine_km("lat_p", "lon_p", "lat_q", "lon_q")
    return cand.where(F.col("id_p") != F.col("id_q")).select(
        F.least("id_p", "id_q").alias("id_a"), F.greatest("id_p", "id_q").alias("id_b"), dist.alias("distance_km")
    ).where(F.col("distance_km") <= F.lit(max_km))


def geo_clusters(rows: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Group ids with valid coordinates into ``k`` regional clusters (k-means on
    points of the sphere in 3-D, so distances wrap around the date line).
    Without such ids there are no clusters.

    Returns id, coordinates, cluster, the cluster centre (as latitude and
    longitude) and the great-circle distance to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = rows.where(valid_coordinates()).select("id", "latitude", "longitude")
    x, y, z = _xyz()
    pts = pts.select("*", (x / EARTH_RADIUS_KM).alias("x"), (y / EARTH_RADIUS_KM).alias("y"), (z / EARTH_RADIUS_KM).alias("z"))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    if pts.isEmpty():
        return pts.selectExpr(
            "id", "longitude", "latitude", "0 as cluster", "0d as centre_longitude", "0d as centre_latitude", "0d as distance_km"
        )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(feats)
    spark = rows.sparkSession
    centres = []
    for i, c in enumerate(model.clusterCenters()):
        cx, cy, cz = (float(v) for v in c)
        norm = math.sqrt(cx * cx + cy * cy + cz * cz) or 1.0
        centres.append((i, math.degrees(math.asin(cz / norm)), math.degrees(math.atan2(cy, cx))))
    centre_df = spark.createDataFrame(centres, "cluster int, centre_latitude double, centre_longitude double")
    out = model.transform(feats).select("id", "latitude", "longitude", F.col("cluster").cast("int"))
    out = out.join(F.broadcast(centre_df), "cluster")
    return out.select(
        "id", "longitude", "latitude", "cluster", "centre_longitude", "centre_latitude",
        haversine_km("latitude", "longitude", "centre_latitude", "centre_longitude").alias("distance_km"),
    )
