"""Nearest neighbours among places on the earth, exact at any density and without comparing all pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
#: Cells are cubes around the earth's surface with edges of 2**-level earth radii; the smallest are 10 cm wide.
FINEST = 26
#: Digits of a spot's path that name the cells in which spots are put in order: 390 m wide, 100 km wide, and all of the earth.
DEPTHS = (16, 8, 0)
SPOT = ["latitude", "longitude"]
AXES = ["x", "y", "z"]


def _reaches(spots: DataFrame) -> DataFrame:
    """(latitude, longitude, x, y, z, reach): each spot with a distance, in earth radii, within which another one lies.

    A path names a spot's cells from the largest to the smallest, one digit each.  In order of paths, the spots of any cell
    stand together, so one beside a spot shares the smallest cell that it shares with any.  Spots are ordered within small
    cells first; then one spot of each stands for its cell in the next larger ones.
    """
    # Binary digits, read as decimal ones, add up to one digit from 0 to 7 for each level.
    digits = [F.bin(F.floor((F.col(a) + 1) * 2.0**FINEST)).cast("decimal(28,0)") for a in AXES]
    path = F.lpad((digits[0] * 4 + digits[1] * 2 + digits[2]).cast("string"), FINEST + 2, "0")
    here = spots.select(*SPOT, *AXES, path.alias("path"), F.lit(None).cast("double").alias("reach"))
    found = []
    for depth in DEPTHS:
        order = Window.partitionBy(F.substring("path", 1, depth)).orderBy("path", *SPOT)
        beside = [F.sqrt(sum(F.pow(F.col(a) - side(a).over(order), F.lit(2.0)) for a in AXES)) for side in (F.lag, F.lead)]
        ordered = here.withColumns({"near": F.least(*beside), "place": F.row_number().over(order)})
        found.append(ordered.where("reach IS NULL AND near IS NOT NULL").select(*SPOT, *AXES, F.col("near").alias("reach")))
        here = ordered.where("place = 1").select(*SPOT, *AXES, "path", F.coalesce("reach", "near").alias("reach"))
    return reduce(DataFrame.union, found)


def nearest_others(points: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, other, distance_m): each point's nearest other one and the great-circle distance to it.

    ``points`` has unique ``keys`` and a ``latitude`` and ``longitude`` in degrees, not null and in range.  ``other``
    is a struct of keys; points at one spot are at distance 0.  Of equally near points at one other spot the smallest
    counts.  A point without others gets nulls.

    Points are first reduced to spots.  For each, the distance to some other spot nearby bounds the search to at most
    eight cells, of a size that fits this distance.  In a smaller cell the spot stood alone, so few spots search a cell,
    however many spots it holds.
    """
    # One name for each spot: longitudes of -180 and 180 are the same, and a pole has none.
    longitude = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    located = points.select(*keys, F.struct(*keys).alias("own"), "latitude", longitude.alias("longitude"))
    spots = located.groupBy(*SPOT).agg(F.min("own").alias("first"), F.max("own").alias("last"))
    shared = ~F.col("first").eqNullSafe(F.col("last"))

    phi, theta = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    placed = spots.select(*SPOT, "first", *[axis.alias(name) for name, axis in axes.items()])

    # A little more than the distance, for rounding.  Only every second size of cells is used.
    reach = F.col("reach") * (1 + 1e-9) + 1e-12
    level = F.least(2 * F.floor(-F.log2(2 * reach) / 2), F.lit(FINEST))
    asking = _reaches(placed).select("*", reach.alias("within"), level.alias("level"))
    levels = asking.select("level").distinct()

    scale = F.pow(F.lit(2.0), F.col("level"))
    # Cells that share a hash only add spots to compare.
    cell = lambda columns: F.xxhash64("level", *columns).alias("cell")
    cells = placed.join(F.broadcast(levels)).select(*SPOT, "first", cell([F.floor((F.col(a) + 1) * scale) for a in AXES]))
    for a in AXES:
        ends = [F.floor((F.col(a) + 1 + side * F.col("within")) * scale) for side in (-1, 1)]
        asking = asking.withColumn(f"c{a}", F.explode(F.array_distinct(F.array(*ends))))
    asking = asking.select(F.col("latitude").alias("from_latitude"), F.col("longitude").alias("from_longitude"), cell([f"c{a}" for a in AXES]))
    half_sine = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), F.lit(2.0))
    haversine = half_sine("latitude", "from_latitude") + (
        F.cos(F.radians("latitude")) * F.cos(F.radians("from_latitude")) * half_sine("longitude", "from_longitude")
    )
    nearest = (
        asking.join(cells, "cell")
        .where("latitude <> from_latitude OR longitude <> from_longitude")
        .groupBy(F.col("from_latitude").alias("latitude"), F.col("from_longitude").alias("longitude"))
        .agg(F.min(F.struct(haversine.alias("haversine"), "first")).alias("nearest"))
    )
    here = F.when(F.col("own").eqNullSafe(F.col("first")), F.col("last")).otherwise(F.col("first"))
    share = F.when(F.col("nearest.haversine") > 1, 1.0).otherwise(F.col("nearest.haversine"))  # rounding may pass 1
    metres = 2 * EARTH_RADIUS * F.asin(F.sqrt(share))
    return located.join(spots.join(nearest, SPOT, "left"), SPOT).select(
        *keys, F.when(shared, here).otherwise(F.col("nearest.first")).alias("other"), F.when(shared, 0.0).otherwise(metres).alias("distance_m")
    )
