"""Nearest neighbours among places on the globe."""

from __future__ import annotations

from itertools import product
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from venuerec.operators.ranking import top_k_per_group
from venuerec.session import materialize

EARTH_KM = 6371.0
FIRST_RADIUS_KM = 0.5
RADIUS_GROWTH = 4


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    half_chord = (F.pow(F.sin((b - a) / 2), 2)
                  + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _cell(side_km: float) -> list[Column]:
    """The cube of a grid through the globe in which a point lies; poles and date line are places like others."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(axis * EARTH_KM / side_km).cast("int").alias(name) for name, axis in zip(("cx", "cy", "cz"), axes)]


def nearest_places(places: DataFrame, k: int) -> DataFrame:
    """For each row, the ``k`` nearest others: (business_id, rank, nearby_id, distance_km).

    Ties go to the smaller id.  Rows with coordinates out of range are ignored.

    Rows at the same point share one search, in which that point needs only its
    k + 1 smallest ids.  A search looks through the grid cells around its point.  If it
    finds too few places within one cell's side, it goes on in a coarser grid, so that
    each search reads about as many places as it needs, however remote its point is.
    """
    rows = places.select("business_id", "latitude", "longitude").where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    listed = materialize(top_k_per_group(rows, ["latitude", "longitude"], [F.asc("business_id")], k + 1), "places")
    waiting = listed.select("latitude", "longitude").distinct()
    around = F.explode(F.array(*(F.struct(*(F.lit(d).alias(n) for n, d in zip("xyz", step)))
                                 for step in product((-1, 0, 1), repeat=3))))
    point, found, radius = ["latitude", "longitude"], None, FIRST_RADIUS_KM
    while True:
        last = radius >= pi * EARTH_KM
        side = radius * 1.000001  # a margin for rounding
        searched = (waiting.select(*point, *_cell(side)).withColumn("step", around)
                    .select(*point, *((F.col(f"c{axis}") + F.col(f"step.{axis}")).alias(f"c{axis}") for axis in "xyz")))
        targets = listed.select(F.col("business_id").alias("nearby_id"), F.col("latitude").alias("nearby_latitude"),
                                F.col("longitude").alias("nearby_longitude"), *_cell(side))
        distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("nearby_latitude"), F.col("nearby_longitude"))
        near = (searched.join(targets, ["cx", "cy", "cz"]).select(*point, "nearby_id", distance.alias("distance_km"))
                .where(F.lit(last) | (F.col("distance_km") <= radius)))
        nearest = top_k_per_group(near, point, [F.asc("distance_km"), F.asc("nearby_id")], k + 1)
        complete = F.lit(last) | (F.count("*").over(W.partitionBy(*point)) > k)
        nearest = materialize(nearest.withColumn("complete", complete), "nearest")
        done = nearest.where("complete").drop("complete")
        found = done if found is None else found.unionByName(done)
        if last:
            break
        waiting = materialize(waiting.join(done.select(*point).distinct(), point, "left_anti"), "waiting-places")
        if waiting.isEmpty():
            break
        radius *= RADIUS_GROWTH
    others = rows.join(found, point).where("business_id != nearby_id")
    ranked = top_k_per_group(others, ["business_id"], [F.asc("distance_km"), F.asc("nearby_id")], k, "rank")
    return ranked.select("business_id", "rank", "nearby_id", "distance_km")
