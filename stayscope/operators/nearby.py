"""The nearest other hotels of every hotel, by an index of nested cells around the globe.

Places are points on a sphere in space, so the date line and the poles are nothing special. Space
is cut into cubes whose sides double from level to level. A place searches at the finest level
where its own cube holds enough hotels: they bound how far away its nearest ones can be, and the
cubes next to it, one level up, reach that far. So the search ring grows until there are
enough hotels, and a place in a city looks no further than its street.

Both sides of every join grow with the hotels, and their listed cells take far more room than the
small tables they come from. So all joins are merge joins: no side is sent whole to each executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions import decimal_or_null
from stayscope.session import stored

EARTH_METRES = 6_371_000
#: Sides of the cubes are 2 ** level metres. From level 2 on, the next level reaches a metre further
#: than needed, which rounded distances call for; the last one holds the whole globe.
LEVELS = range(2, 25)
#: Levels looked at in one step; places that have found theirs leave before cubes get large.
LEVELS_AT_ONCE = 6


def hotel_places(hotel_sheet: DataFrame) -> DataFrame:
    """(hotel_id, latitude, longitude) of every hotel with a readable place on the globe.

    Where rows of an id disagree, the smallest latitude, then the smallest longitude counts.
    """
    place = F.struct(*[(decimal_or_null(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")])
    rows = hotel_sheet.select(F.col("locationId").alias("hotel_id"), place.alias("place")).where(
        "hotel_id is not null and place.latitude between -90 and 90 and place.longitude between -180 and 180")
    return rows.groupBy("hotel_id").agg(F.min("place").alias("place")).select("hotel_id", "place.*")


def _with_position(places: DataFrame) -> DataFrame:
    """Metres along three axes, counted from a corner that keeps them positive."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return places.withColumns({c: F.floor((v + 1) * EARTH_METRES) for c, v in axes.items()})


def _cell(step: Column | None = None) -> list[Column]:
    """The cube of a position at its row's ``level``, or the one ``step`` cubes further."""
    side = F.pow(F.lit(2.0), F.col("level"))
    return [(F.floor(F.col(c) / side) + (0 if step is None else step[c])).alias(f"cell_{c}") for c in "xyz"]


CELL = ["level", "cell_x", "cell_y", "cell_z"]


def _search_levels(places: DataFrame, candidates: DataFrame, wanted: int) -> DataFrame:
    """``places`` with ``level``: the finest at which their own cell holds ``wanted`` candidates."""
    def in_cells(rows: DataFrame, levels: list[int]) -> DataFrame:
        listed = rows.withColumn("level", F.explode(F.array(*map(F.lit, levels))))
        return listed.select("*", *_cell())

    found, left = None, places
    for first in range(LEVELS.start, LEVELS.stop, LEVELS_AT_ONCE):
        levels = list(range(first, min(first + LEVELS_AT_ONCE, LEVELS.stop)))
        full = in_cells(candidates, levels).groupBy(*CELL).count().where(F.col("count") >= wanted).drop("count")
        here = stored(in_cells(left, levels).join(full.hint("merge"), CELL).groupBy("latitude", "longitude").agg(
            F.min("level").alias("level")), "place-levels")
        found = here if found is None else found.unionByName(here)
        left = left.join(here.hint("merge"), ["latitude", "longitude"], "left_anti")
    # With fewer hotels than wanted anywhere, all there are get compared.
    rest = left.select("latitude", "longitude", F.lit(LEVELS.stop - 1).alias("level"))
    return places.join(found.unionByName(rest).hint("merge"), ["latitude", "longitude"])


def _metres(prefix_a: str, prefix_b: str) -> Column:
    """Great-circle distance in whole metres (haversine, exact for close points too)."""
    lat_a, lat_b = F.radians(f"{prefix_a}latitude"), F.radians(f"{prefix_b}latitude")
    apart = F.radians(f"{prefix_a}longitude") - F.radians(f"{prefix_b}longitude")
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(apart / 2), 2)
    return F.round(2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("long")


def nearby_hotels(hotels: DataFrame, k: int = 5) -> DataFrame:
    """(hotel_id, rank, neighbour_id, distance_m): the ``k`` nearest other hotels of each hotel.

    ``hotels`` has one row per hotel_id with latitude and longitude. Distances are whole metres;
    of equally distant hotels the smaller id comes first. Hotels at the same place search once,
    and of them only the ``k`` + 1 smallest ids can be anyone's neighbours.
    """
    hotels = stored(hotels.select("hotel_id", "latitude", "longitude"), "hotel-places")
    places = stored(_with_position(hotels.select("latitude", "longitude").distinct()), "distinct-places")
    at_place = Window.partitionBy("latitude", "longitude").orderBy("hotel_id")
    candidates = stored(_with_position(hotels.withColumn("n", F.row_number().over(at_place)).where(
        F.col("n") <= k + 1).drop("n")), "neighbour-candidates")
    searching = stored(_search_levels(places, candidates, k + 1), "searching-places")

    steps = F.explode(F.array(*[F.struct(*[F.lit(d).alias(c) for c, d in zip("xyz", (i, j, m), strict=True)])
                                for i in (-1, 0, 1) for j in (-1, 0, 1) for m in (-1, 0, 1)]))
    rings = searching.withColumns({"level": F.col("level") + 1, "step": steps}).select(
        "latitude", "longitude", "level", *_cell(F.col("step")))
    used = [r["level"] + 1 for r in searching.select("level").distinct().collect()]
    offered = candidates.withColumn("level", F.explode(F.array(*map(F.lit, used)) if used else F.array().cast(
        "array<int>"))).select(F.col("hotel_id").alias("neighbour_id"), F.col("latitude").alias("to_latitude"),
                               F.col("longitude").alias("to_longitude"), "level", *_cell())
    nearest = Window.partitionBy("latitude", "longitude").orderBy("distance_m", "neighbour_id")
    around = rings.join(offered.hint("merge"), CELL).select(
        "latitude", "longitude", "neighbour_id", _metres("", "to_").alias("distance_m")).withColumn(
        "place_rank", F.row_number().over(nearest)).where(F.col("place_rank") <= k + 1)
    lists = around.groupBy("latitude", "longitude").agg(F.sort_array(F.collect_list(
        F.struct("place_rank", "neighbour_id", "distance_m"))).alias("around"))
    others = F.slice(F.filter("around", lambda n: n["neighbour_id"] != F.col("hotel_id")), 1, k)
    found = hotels.join(lists.hint("merge"), ["latitude", "longitude"])
    return found.select("hotel_id", F.posexplode(others).alias("at", "near")).select(
        "hotel_id", (F.col("at") + 1).alias("rank"), "near.neighbour_id", "near.distance_m")
