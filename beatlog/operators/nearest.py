"""Nearest-site search and point-site pairs by great-circle distance.

The search divides the map into square cells, in ever finer steps. A cell keeps
the sites that can be among the nearest ones of any point in it: those no
farther from its centre than the k-th nearest, plus the cell's diagonal. Finer
cells choose only from what their parent kept. Each point then meets the few
sites of its own cell through an equality join, so the work for a point hardly
depends on the number of sites, and no point is compared with all of them. The
whole map is one cell as long as it has few sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlog.functions.geo import EARTH_RADIUS_KM, haversine_km
from beatlog.operators.within import in_space
from beatlog.sources.files import stored

# A map with so many sites at most isn't divided.
CELL_SITES = 64

# Cell sides in degrees, each half of one before it or a smaller power of two.
CELL_SIDES = (1.0, 1 / 32)

# An upper bound of a cell's diagonal in km, for a side of one degree.
DIAGONAL_KM = 158.0

# Steps of a km (a hundredth of a millimetre each) within which distances count as equal when sites are compared.
STEPS = 1e8

# Most sites that one array of ``site_pairs`` holds; more sites take several arrays.
MAX_SITES_PER_PASS = 20_000


def usable_sites(stations: DataFrame, key: str = "division", lat: str = "y", lon: str = "x",
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Stations with both coordinates, as ``(key, site_lat, site_lon, *extra)``."""
    return (stations
            .where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .select(F.col(key), F.col(lat).alias("site_lat"), F.col(lon).alias("site_lon"), *extra))


def _site_struct(key: str, extra: tuple[str, ...]) -> Column:
    place = zip("xyz", in_space(F.col("site_lat"), F.col("site_lon")))
    return F.struct(F.col("site_lat").alias("lat"), F.col("site_lon").alias("lon"),
                    F.col(key).alias("key"), *[F.col(e) for e in extra], *[v.alias(f"_{c}") for c, v in place])


def _in_space(points: DataFrame, lat: str, lon: str) -> DataFrame:
    """``points`` with their positions in space, from which ``_square`` takes distances to many sites with few operations."""
    return points.withColumns({f"_{c}": v for c, v in zip("xyz", in_space(F.col(lat), F.col(lon)))})


def _square(site: Column) -> Column:
    """The square of the straight distance through the earth, which grows with the great-circle distance."""
    x, y, z = [(F.col(c) - site[c]) * (F.col(c) - site[c]) for c in ("_x", "_y", "_z")]
    return x + y + z


def _great_circle_km(square: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(square) / (2 * EARTH_RADIUS_KM), F.lit(1.0)))


def _cell(lat: Column, lon: Column, side: float) -> Column:
    return F.struct(F.floor(lat / side).alias("row"), F.floor(lon / side).alias("col"))


def _centre(cell: Column, side: float) -> tuple[Column, Column]:
    return (cell["row"] + 0.5) * side, (cell["col"] + 0.5) * side


def sites_by_cell(points: DataFrame, sites: DataFrame, k: int, lat: str, lon: str, key: str,
                  extra: tuple[str, ...], sides: tuple[float, ...]) -> DataFrame:
    """``(cell, sites)`` for each finest cell that holds points: all sites that are among the ``k`` nearest of any of them."""
    finest = stored(points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
                    .select(_cell(F.col(lat), F.col(lon), sides[-1]).alias("finest")).distinct(), "cells")

    def cells(side: float) -> Column:
        return _cell(*_centre(F.col("finest"), sides[-1]), side)

    # At one degree, the whole earth has 64,800 cells: the array that every site is spread over stays small.
    first = finest.select(cells(sides[0]).alias("cell")).agg(F.collect_set("cell")).scalar()
    near = sites.select(_site_struct(key, extra).alias("site"), F.explode(first).alias("cell"))
    by_distance = (Window.partitionBy("cell").orderBy("km")
                   .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    for parent, side in zip((None, *sides), sides):
        if parent:
            finer = finest.select(cells(parent).alias("cell"), cells(side).alias("child")).distinct()
            near = near.join(finer, "cell").select("site", F.col("child").alias("cell"))
        km = haversine_km(*_centre(F.col("cell"), side), F.col("site.lat"), F.col("site.lon"))
        near = (near.withColumn("km", km).withColumn("kth", F.nth_value("km", k).over(by_distance))
                .where(F.col("kth").isNull() | (F.col("km") <= F.col("kth") + DIAGONAL_KM * side))
                .select("site", "cell"))
    return near.groupBy("cell").agg(F.collect_list("site").alias("sites"))


def _with_sites(points: DataFrame, sites: DataFrame, k: int, lat: str, lon: str, key: str, extra: tuple[str, ...],
                sides: tuple[float, ...]) -> DataFrame:
    """``points`` with the column ``_sites``: all sites that their cell keeps, or NULL without a place."""
    if sites.limit(CELL_SITES + 1).count() <= CELL_SITES:
        return points.withColumn("_sites", sites.agg(F.collect_list(_site_struct(key, extra))).scalar())
    points = stored(points, "points")  # the first of two reads is for the cells that hold points
    found = stored(sites_by_cell(points, sites, k, lat, lon, key, extra, sides), "cell-sites")
    found = found.select(F.col("cell.row").alias("_row"), F.col("cell.col").alias("_col"), F.col("sites").alias("_sites"))
    cell = _cell(F.col(lat), F.col(lon), sides[-1])
    return (points.withColumn("_row", cell["row"]).withColumn("_col", cell["col"])
            .join(found, ["_row", "_col"], "left").drop("_row", "_col"))


def near_sites(points: DataFrame, sites: DataFrame, k: int = 1, lat: str = "lat", lon: str = "lon",
               key: str = "division", sides: tuple[float, ...] = CELL_SIDES) -> DataFrame:
    """Every point, once for each site that can be among its ``k`` nearest, with ``site_key`` and ``km``.

    ``sites`` comes from ``usable_sites``; without sites, each point has one row with NULLs.
    """
    site = F.col("_site")
    return (_with_sites(points, sites, k, lat, lon, key, (), sides).withColumn("_site", F.explode_outer("_sites"))
            .select(*points.columns, site["key"].alias("site_key"),
                    haversine_km(F.col(lat), F.col(lon), site["lat"], site["lon"]).alias("km")))


def nearest_by(points: DataFrame, sites: DataFrame, by: list[str], lat: str = "lat", lon: str = "lon",
               key: str = "division") -> DataFrame:
    """For each group of points with equal ``by``: the nearest site of any of them, as ``(*by, key, km)``.

    Equal distances go to the smaller key. Groups without a place have no row.
    Sites are numbered by key, so that distance and number make one number, whose
    minimum is combined by hashing in every task before the shuffle.
    """
    numbered = sites.select(key).distinct().withColumn("number", F.row_number().over(Window.orderBy(key)))
    placed = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    near = near_sites(placed, sites.join(numbered, key), 1, lat, lon, "number")
    count = F.lit(1 << 22)  # a distance on earth in steps, times this, still fits into 64 bits
    best = (near.groupBy(*by).agg(F.min(F.floor(F.col("km") * STEPS) * count + F.col("site_key")).alias("best"), F.min("km").alias("km"))
            .withColumn("number", F.pmod("best", count)))
    return best.join(numbered, "number").select(*by, key, "km")


def with_nearest_sites(points: DataFrame, sites: DataFrame, k: int, lat: str = "lat", lon: str = "lon",
                       key: str = "division", extra: tuple[str, ...] = (), out: str = "nearest",
                       sides: tuple[float, ...] = CELL_SIDES) -> DataFrame:
    """Add ``out``: the ``k`` nearest sites of each point as an array of ``struct(km, key, *extra)``, nearest first.

    ``sites`` comes from ``usable_sites``. Equal distances go to the smaller
    key (binary order). With fewer than ``k`` sites the array holds them all;
    points with a NULL coordinate, or no site at all, get NULL. For a minimum
    over many points, ``nearest_by`` is faster. Dense sites want finer ``sides``.
    """
    near = F.transform("_sites", lambda s: F.struct(_square(s).alias("square"), s["key"].alias("key"), *[s[e].alias(e) for e in extra]))
    near = F.array(F.array_min(near)) if k == 1 else F.slice(F.sort_array(near), 1, k)
    nearest = F.transform(near, lambda s: F.struct(_great_circle_km(s["square"]).alias("km"), s["key"].alias("key"), *[s[e].alias(e) for e in extra]))
    placed = F.col(lat).isNotNull() & F.col(lon).isNotNull() & (F.size("_sites") > 0)
    return (_in_space(_with_sites(points, sites, k, lat, lon, key, extra, sides), lat, lon)
            .withColumn(out, F.when(placed, nearest)).drop("_sites", "_x", "_y", "_z"))


def with_nearest_site(points: DataFrame, sites: DataFrame, lat: str = "lat", lon: str = "lon",
                      key: str = "division", extra: tuple[str, ...] = (), out: str = "nearest") -> DataFrame:
    """Add ``out = struct(km, key, *extra)`` of the nearest site to each point; see ``with_nearest_sites``."""
    return with_nearest_sites(points, sites, 1, lat, lon, key, extra, out).withColumn(out, F.get(out, 0))


def with_nearest_and_matching_site(points: DataFrame, sites: DataFrame, point_match: str, site_match: str, lat: str = "lat",
                                   lon: str = "lon", key: str = "division") -> DataFrame:
    """Add ``nearest = struct(km, key)``, and ``matching = struct(km)`` of the site whose ``site_match`` equals ``point_match``.

    Of several matching sites, the one with the smallest key counts; without any, ``matching.km`` is NULL. Each point is
    settled by itself, so memory doesn't depend on how many points there are.
    """
    first = F.rank().over(Window.partitionBy(site_match).orderBy(key))
    own = (sites.where(F.col(site_match).isNotNull()).withColumn("_nth", first).where(F.col("_nth") == 1)
           .groupBy(F.col(site_match).alias("_match")).agg(F.collect_set(_site_struct(key, ())).alias("_own")))
    placed = F.col("_own").isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull()
    km = F.when(placed, _great_circle_km(F.array_min(F.transform("_own", _square))))
    both = with_nearest_site(points, sites, lat, lon, key).join(own, F.col(point_match) == F.col("_match"), "left")
    return _in_space(both, lat, lon).withColumn("matching", F.struct(km.alias("km"))).drop("_match", "_own", "_x", "_y", "_z")


def _site_arrays(sites: DataFrame, key: str, extra: tuple[str, ...],
                 max_sites_per_pass: int, n: int | None = None) -> list[Column]:
    """Scalar-subquery arrays of the sites, each at most ``max_sites_per_pass`` long."""
    n = sites.count() if n is None else n
    if n == 0:
        return []
    sites = sites.distinct()  # equal sites always share a bucket
    buckets = 1 if n <= max_sites_per_pass else -(-2 * n // max_sites_per_pass)
    while True:
        if buckets == 1:
            return [sites.agg(F.collect_list(_site_struct(key, extra))).scalar()]
        bucket = F.pmod(F.xxhash64(*sites.columns), F.lit(buckets))
        tagged = sites.withColumn("_bucket", bucket)
        largest = tagged.groupBy("_bucket").count().agg(F.max("count")).first()[0]
        if largest <= max_sites_per_pass:
            return [tagged.where(F.col("_bucket") == b).agg(F.collect_list(_site_struct(key, extra))).scalar()
                    for b in range(buckets)]
        buckets *= 2


def site_pairs(points: DataFrame, sites: DataFrame, lat: str = "lat", lon: str = "lon",
               key: str = "division", distance=None,
               max_sites_per_pass: int = MAX_SITES_PER_PASS) -> DataFrame:
    """Every point paired with every site: the point's columns plus ``key`` and ``km``.

    Output grows as points x sites, which is the purpose; each point expands in
    place, so there is no join and no shuffle. ``distance`` is an optional
    Column function of (lat, lon, site_lat, site_lon); haversine by default.
    """
    distance = distance or haversine_km
    arrays = _site_arrays(sites, key, (), max_sites_per_pass)
    if not arrays:
        return (points.withColumn(key, F.lit(None).cast(sites.schema[key].dataType))
                .withColumn("km", F.lit(None).cast("double")).where(F.lit(False)))
    exploded = []
    for arr in arrays:
        one = (points.withColumn("_site", F.explode(arr))
               .withColumn(key, F.col("_site")["key"])
               .withColumn("km", distance(F.col(lat), F.col(lon),
                                          F.col("_site")["lat"], F.col("_site")["lon"]))
               .drop("_site"))
        exploded.append(one)
    result = exploded[0]
    for more in exploded[1:]:
        result = result.unionByName(more)
    return result


def nearest_per_key(points: DataFrame, group: str, nearest: str = "nearest") -> DataFrame:
    """The smallest ``nearest`` struct per ``group`` value; groups with none are dropped.

    ``min`` skips NULLs and combines map-side, so a hot key (one id on a third
    of the rows) is reduced inside each task before the shuffle. Filtering
    after the aggregate keeps the search expression evaluated once per row.
    """
    return (points.groupBy(group).agg(F.min(nearest).alias(nearest))
            .where(F.col(nearest).isNotNull()))
