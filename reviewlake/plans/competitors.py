"""Closest competitors: outlets of other brands that share a category.

Outlets lie in cubes of a grid through the globe, once for each size of cube, so neither the poles nor the date line
need special care. For each outlet and category the smallest cube is taken that holds ``k`` outlets of other brands
beside it. The ``k`` closest of all are no farther than the ``k`` closest in that cube. So only cubes within that reach are
searched, and only competitors within it are kept. An outlet with fewer competitors meets them all in the whole globe.

Two things keep crowded places cheap. Of the outlets at one exact position only those that can be among the
``k`` closest of anyone are compared. And in each cube the outlets of its commonest brand are kept apart from the
others, so that the outlets of a chain aren't compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.relational import top_k_per_group

EARTH_KM = 6371.0
#: Sizes of cubes: the whole globe, then half the length each time, down to about 100 m.
LEVELS = 18
#: Bits of a cube's number for its place along one axis; one more than the most cubes, so that neighbours fit.
_BITS = 18
_PLACE = ["category", "latitude", "longitude"]


def located(business: DataFrame) -> DataFrame:
    """Outlets with a position; (0, 0) stands for an unknown one."""
    known = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return business.select("business_id", "name", "latitude", "longitude").where(
        known & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))


def km_between(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance by the haversine formula, which stays exact for close points."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _axes() -> tuple[Column, ...]:
    """Place of a position on a globe of radius 1 along each axis."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def _along(place: Column, level: Column) -> Column:
    """How manieth cube of this level along an axis holds a place on it."""
    return F.floor((place + 1) / 2 * F.pow(F.lit(2.0), level)) + 1


def _number(level: Column, along: list[Column]) -> Column:
    number = level.cast("long")
    for place in along:
        number = number * (1 << _BITS) + place
    return number


def _cube(level: Column) -> Column:
    """Number of the cube of this level that a position lies in."""
    return _number(level, [_along(axis, level) for axis in _axes()])


def _in_all_cubes(outlets: DataFrame) -> DataFrame:
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    return outlets.select("*", levels.alias("level")).withColumn("cube", _cube(F.col("level")))


def nearest_competitors(business: DataFrame, category_edges: DataFrame, k: int = 3) -> DataFrame:
    """(business_id, rank, competitor_id, km): the ``k`` closest outlets of another name with a category in common."""
    outlets = located(business).join(category_edges, "business_id")
    # Whoever looks, one brand is left out. So two times k rows with at most k of each brand always suffice.
    of_brand = top_k_per_group(outlets, [*_PLACE, "name"], [F.asc("business_id")], k)
    rivals = _in_all_cubes(top_k_per_group(of_brand, _PLACE, [F.asc("business_id")], 2 * k).drop("rank"))

    by_brand = rivals.groupBy("category", "cube", "name").agg(F.count(F.lit(1)).alias("n"))
    cubes = by_brand.groupBy("category", "cube").agg(
        F.sum("n").alias("total"), F.max(F.struct("n", "name"))["name"].alias("commonest"))
    # The finest cube in which each outlet has k others; the globe where there is none.
    here = _in_all_cubes(outlets).join(cubes.select("category", "cube", "total"), ["category", "cube"]).join(
        by_brand, ["category", "cube", "name"], "left")
    enough = F.when(F.col("total") - F.coalesce("n", F.lit(0)) >= k, F.col("level"))
    seekers = here.groupBy("business_id", "name", *_PLACE).agg(F.max(enough).alias("level"))

    # The k closest within that cube tell how far the k closest of all can be at most.
    own = seekers.where(F.col("level").isNotNull()).withColumn("cube", _cube(F.col("level")))
    reach = top_k_per_group(_met(own, rivals, cubes), ["business_id", "category"], [F.asc("km"), F.asc("competitor_id")], k).groupBy(
        "business_id", "category").agg(F.max("km").alias("reach"))
    near = _met(_within_reach(seekers.drop("level").join(reach, ["business_id", "category"], "left")), rivals, cubes)
    pairs = near.where(F.col("reach").isNull() | (F.col("km") <= F.col("reach"))).groupBy("business_id", "competitor_id").agg(
        F.min("km").alias("km"))
    return top_k_per_group(pairs, ["business_id"], [F.asc("km"), F.asc("competitor_id")], k).select(
        "business_id", "rank", "competitor_id", "km")


def _within_reach(seekers: DataFrame) -> DataFrame:
    """Each seeker with each cube that a place within its reach may lie in; without a reach, all places count.

    The cubes are at least twice as long as the reach, so two along each axis suffice.
    """
    # Straight through the globe, whose radius is 1 here, and a little more for rounding.
    straight = F.coalesce(2 * F.sin(F.col("reach") / (2 * EARTH_KM)), F.lit(2.0)) * (1 + 1e-9) + 1e-12
    level = F.least(F.greatest(F.floor(-F.log2(straight)), F.lit(0)), F.lit(LEVELS - 1)).cast("int")
    around = seekers.withColumn("_straight", straight).withColumn("level", level)
    for n, along in enumerate(_axes()):
        first, last = (_along(along + sign * F.col("_straight"), F.col("level")) for sign in (-1, 1))
        around = around.withColumn(f"_axis{n}", F.explode(F.sequence(first, last)))
    return around.withColumn("cube", _number(F.col("level"), [F.col(f"_axis{n}") for n in range(3)])).drop(
        "_straight", "_axis0", "_axis1", "_axis2")


def _met(seekers: DataFrame, rivals: DataFrame, cubes: DataFrame) -> DataFrame:
    """Each seeker with each rival of another brand in its ``cube``, and the distance ``km``."""
    # Only cubes that hold someone are left; an outlet of a cube's commonest brand looks at its other brands alone.
    sides = F.when(F.col("name") == F.col("commonest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    asked = seekers.join(cubes.select("category", "cube", "commonest"), ["category", "cube"]).withColumn(
        "common", F.explode(sides)).drop("commonest")
    offered = rivals.join(cubes, ["category", "cube"]).select(
        "category", "cube", (F.col("name") == F.col("commonest")).alias("common"), F.col("business_id").alias("competitor_id"),
        F.col("name").alias("_name"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    km = km_between(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return asked.join(offered, ["category", "cube", "common"]).where(F.col("name") != F.col("_name")).withColumn("km", km)
