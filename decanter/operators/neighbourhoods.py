"""Stores near other stores, found through a grid in space.

Places are points on a sphere, and the grid is one of cubes: it has no poles and no date
line. Whatever is at most a cube's side away lies in the cube of a place or in one next to
it, so places only meet those of 27 cubes. A place that has no neighbour there looks again
in cubes four times as large, and so on. Places that are still alone lie far apart from
each other, so few of them search any one region, however crowded it is.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import stored

EARTH_KM = 6371.0
WIDER = 4

# A little more than the distance sought, so that rounding loses no neighbour.
MARGIN = 1.001


def store_places(sales: DataFrame) -> DataFrame:
    """Each store's spend and its latest valid coordinates, null if it never had any."""
    lat, lon = (F.col(c).try_cast("double") for c in ("latitude", "longitude"))
    valid = lat.between(-90, 90) & lon.between(-180, 180)
    return (
        sales.where("store_number is not null")
        .groupBy("store_number", F.when(valid, lat).alias("lat"), F.when(valid, lon).alias("lon"))
        .agg(F.max("sales_date").alias("last"), F.sum("sales_usd").alias("spend"))
        .groupBy("store_number").agg(
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(20,2)").alias("spend"),
            F.min(F.when(F.col("lat").isNotNull(), F.struct(
                F.coalesce(-F.unix_date("last"), F.lit(2**31 - 1)).alias("age"), "lat", "lon"))).alias("place"),
        )
        .select("store_number", "spend", "place.lat", "place.lon")
    )


def _cubes(side: float) -> list:
    """The cube of a place, by the numbers of its side along three axes."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(EARTH_KM * value / side).alias(axis) for axis, value in axes.items()]


def _neighbours(searching: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Other places up to ``km`` away, and some beyond, with their distance."""
    side = km * MARGIN
    around = F.array(*[F.struct(*[F.lit(i).alias(a) for a, i in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)])
    cubes = searching.select("lat", "lon", *_cubes(side)).withColumn("step", F.explode(around)).select(
        "lat", "lon", *[(F.col(a) + F.col(f"step.{a}")).alias(a) for a in "xyz"]
    )
    others = places.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "stores", "spend", *_cubes(side))
    lat, lon, other_lat, other_lon = map(F.radians, ("lat", "lon", "other_lat", "other_lon"))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return (
        cubes.join(others, ["x", "y", "z"]).where("lat != other_lat or lon != other_lon")
        .withColumn("km", 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))
    )


def store_neighbourhoods(sales: DataFrame, km: float = 5.0) -> DataFrame:
    """Other stores within ``km`` of each store, their spend, and the nearest one.

    A store's place is that of its latest row with valid coordinates; ties go to the
    smallest latitude, then longitude. Stores without one are left out. Distances are
    along a sphere. Stores at one and the same place count as one in the search.
    """
    stores = stored(store_places(sales).where("lat is not null"), "stores")
    places = stored(
        stores.groupBy("lat", "lon").agg(F.count("*").alias("stores"), F.sum("spend").alias("spend")), "places"
    )
    inside = F.col("km") <= km
    found = stored(
        _neighbours(places, places, km).groupBy("lat", "lon").agg(
            F.sum(F.when(inside, F.col("stores"))).alias("near"),
            F.sum(F.when(inside, F.col("spend"))).alias("near_spend"),
            F.min(F.when(inside, F.col("km"))).alias("nearest"),
        ),
        "neighbours",
    )
    nearest, reach = found.where("nearest is not null").select("lat", "lon", "nearest"), km
    while reach < 4 * EARTH_KM:
        alone = stored(places.where("stores = 1").join(nearest, ["lat", "lon"], "left_anti"), "places-alone")
        if alone.isEmpty():
            break
        reach *= WIDER
        wider = _neighbours(alone, places, reach).groupBy("lat", "lon").agg(F.min("km").alias("nearest"))
        # Beyond the reach another place may be nearer.
        nearest = nearest.unionByName(stored(wider.where(F.col("nearest") <= reach), "nearest"))
    return (
        stores.join(places.withColumnsRenamed({"stores": "here", "spend": "spend_here"}), ["lat", "lon"])
        .join(found.drop("nearest"), ["lat", "lon"], "left").join(nearest, ["lat", "lon"], "left")
        .select(
            "store_number", "spend",
            (F.col("here") - 1 + F.coalesce("near", F.lit(0))).alias("nearby_stores"),
            (F.col("spend_here") - F.col("spend") + F.coalesce("near_spend", F.lit(0))).cast("decimal(22,2)").alias("nearby_spend"),
            F.when(F.col("here") > 1, F.lit(0.0)).otherwise(F.col("nearest")).alias("nearest_km"),
        )
    )
