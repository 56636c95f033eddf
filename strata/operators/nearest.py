"""The nearest of many places on the globe, at any distance.

Places are points of a sphere in space, so there are no seams at the poles or
the date line.  Space is cut into nested cubes.  From the largest on, every
searching point looks at the inhabited cubes inside those it still considers,
and keeps the ones that may hold a nearer place than the nearest one known so
far.  A handful of cubes is left for each point, down to cubes of some 50 m,
and only the places in these are measured.  The work grows with the number of
points and places, however crowded or remote they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import EARTH_RADIUS_KM, haversine_km
from strata.workdir import shared_dir

# Cells a side of the finest grid, as a power of two, and their size.
BITS = 21
CELL_KM = 2.001 * EARTH_RADIUS_KM / (1 << BITS)
# Sides of the cubes of each step, in cells, as powers of two.
STEPS = range(BITS - 2, 2, -2)
# Places this much farther than the nearest count as equally near.
TIE_KM = 1e-6


def _on_sphere() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [EARTH_RADIUS_KM * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _cell() -> Column:
    """The cell of a point: three indices in one number."""
    x, y, z = (F.floor((c + 1.0005 * EARTH_RADIUS_KM) / CELL_KM) for c in _on_sphere())
    return F.shiftleft(x, 2 * BITS).bitwiseOR(F.shiftleft(y, BITS)).bitwiseOR(z)


def _index(cell: Column, axis: int) -> Column:
    return F.shiftright(cell, (2 - axis) * BITS).bitwiseAND((1 << BITS) - 1)


def _cube(cell: Column, size: int) -> Column:
    """The first cell of the cube of 2^size cells a side around a cell."""
    side = ((1 << BITS) - 1) >> size << size
    return cell.bitwiseAND(side << 2 * BITS | side << BITS | side)


def _distance(cube: Column, size: int) -> Column:
    """Straight distance in km from (x, y, z) to the nearest point of a cube."""
    def off(axis: int, c: str) -> Column:
        low = _index(cube, axis) * CELL_KM - 1.0005 * EARTH_RADIUS_KM
        return F.greatest(low - F.col(c), F.col(c) - low - CELL_KM * (1 << size), F.lit(0.0))

    return F.sqrt(reduce(Column.__add__, [F.pow(off(axis, c), 2) for axis, c in enumerate("xyz")]))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``points`` (id, latitude, longitude) to (id, nearest_id, distance_km): the
    nearest of ``places`` (id, latitude, longitude), of equally near ones the first id.

    Coordinates must be valid.  Without places the result is empty.
    """
    shared_dir(points.sparkSession)
    places = places.select("id", "latitude", "longitude", _cell().alias("cell"))
    cells = places.select("cell").distinct().checkpoint(eager=True)
    x, y, z = _on_sphere()
    left = points.select("id", "latitude", "longitude", x.alias("x"), y.alias("y"), z.alias("z"), F.lit(0).cast("long").alias("cube"))
    for size in STEPS:
        inside = cells.groupBy(_cube(F.col("cell"), min(size + 2, BITS)).alias("cube"), _cube(F.col("cell"), size).alias("inner")).agg(
            F.min("cell").alias("some")
        )
        if size == STEPS[0]:
            inside = F.broadcast(inside)  # at most 64 rows
        # A place in a cell is no farther than the cell and its diagonal.
        known = F.min(_distance(F.col("some"), 0) + CELL_KM * 1.8).over(Window.partitionBy("id"))
        seen = left.join(inside, "cube").withColumn("known", known)
        left = seen.where(_distance(F.col("inner"), size) <= F.col("known") + 2 * TIE_KM).select(
            "id", "latitude", "longitude", "x", "y", "z", F.col("inner").alias("cube")
        )
    left = left.checkpoint(eager=True)
    near = places.withColumn("cube", _cube(F.col("cell"), STEPS[-1])).join(left.select("cube").distinct(), "cube", "left_semi")
    # Of places at one spot the first id stands for all.
    near = near.groupBy("cube", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).agg(F.min("id").alias("nearest_id"))
    measured = left.join(near, "cube").select("id", "nearest_id", haversine_km("latitude", "longitude", "lat", "lon").alias("distance_km"))
    least = F.min("distance_km").over(Window.partitionBy("id"))
    tied = measured.withColumn("least", least).where(F.col("distance_km") <= F.col("least") + TIE_KM)
    best = tied.groupBy("id").agg(F.min(F.struct("nearest_id", "distance_km")).alias("best"))
    return best.select("id", "best.*")
