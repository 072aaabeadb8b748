"""Zones, lamps and spatial joins.

``zone_rectangles`` parses each site's zone document; ``classify_lamps`` is a
point-in-rectangle range join with precedence and exclusions;
``nearest_lamp`` is an exact nearest-neighbour join built from grid-cell
equi-joins, so no task ever compares an event with every lamp of a site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lightplan.functions.joins import spread_lookup_join

_RECT_MAP = (
    "map<string, struct<tl: struct<lat: double, lon: double>, ll: struct<lat: double, lon: double>,"
    " tr: struct<lat: double, lon: double>, lr: struct<lat: double, lon: double>,"
    " excludes: array<string>>>"
)

UNKNOWN_ZONE = "Unknown"


def zone_rectangles(zone_maps: DataFrame) -> DataFrame:
    """One rectangle row per site and zone, with ``priority`` = position of the key in the document.

    Bounds are ``ll.lat..tl.lat`` and ``tl.lon..tr.lon``; the ``lr`` corner is ignored.
    """
    parsed = zone_maps.select(
        "site_id",
        F.json_object_keys("zones_json").alias("keys"),
        F.from_json("zones_json", _RECT_MAP).alias("rects"),
    )
    exploded = parsed.select(
        "site_id", "rects", F.posexplode("keys").alias("pos", "zone")
    )
    r = F.element_at("rects", F.col("zone"))
    return exploded.select(
        F.col("site_id").cast("bigint").alias("site_id"),
        "zone",
        (F.col("pos") + 1).cast("int").alias("priority"),
        r["ll"]["lat"].alias("lat_min"),
        r["tl"]["lat"].alias("lat_max"),
        r["tl"]["lon"].alias("lon_min"),
        r["tr"]["lon"].alias("lon_max"),
        F.coalesce(r["excludes"], F.array().cast("array<string>")).alias("excludes"),
    )


def select_lamps(lamp_nodes: DataFrame) -> DataFrame:
    """Street lamps are nodes whose type is exactly ``light``; repeated exports stay."""
    return lamp_nodes.filter(F.col("node_type") == "light").select(
        "node_id", "site_id", "ebox_id", "lat", "lon"
    )


def _site_zone_arrays(rects: DataFrame) -> DataFrame:
    """One row per site holding all its rectangles, for a per-row zone decision."""
    return rects.groupBy("site_id").agg(
        F.collect_list(
            F.struct("priority", "zone", "lat_min", "lat_max", "lon_min", "lon_max", "excludes")
        ).alias("_rects")
    )


def _zone_of(lat: Column, lon: Column, rects: Column) -> Column:
    inside = F.filter(
        rects,
        lambda r: (r["lat_min"] <= lat) & (lat <= r["lat_max"])
        & (r["lon_min"] <= lon) & (lon <= r["lon_max"]),
    )
    names = F.transform(inside, lambda r: r["zone"])
    valid = F.filter(
        inside, lambda r: ~F.exists(r["excludes"], lambda e: F.array_contains(names, e))
    )
    best = F.array_max(F.transform(valid, lambda r: F.struct(r["priority"], r["zone"])))
    return F.coalesce(best["zone"], F.lit(UNKNOWN_ZONE))


def with_zone(nodes: DataFrame, zone_maps: DataFrame) -> DataFrame:
    """Adds the ``zone`` each node lies in: edges included, exclusions honoured, highest priority wins.

    The site's rectangles travel as one array per site, and the zone is chosen
    with higher-order functions in one projection. The nodes of a site are
    dealt over many tasks, so a metro with a large share of all lamps is
    classified, and partly counted, in parallel.
    """
    arrays = _site_zone_arrays(zone_rectangles(zone_maps))
    joined = spread_lookup_join(nodes, arrays, on=["site_id"], spread_by="node_id")
    return joined.select(*nodes.columns, _zone_of(F.col("lat"), F.col("lon"), F.col("_rects")).alias("zone"))


def classify_lamps(lamp_nodes: DataFrame, zone_maps: DataFrame) -> DataFrame:
    """Street lamps with the zone each lies in."""
    return with_zone(select_lamps(lamp_nodes), zone_maps)


def active_zones(lamps: DataFrame) -> DataFrame:
    """Distinct (site, zone) pairs that hold at least one lamp, ``Unknown`` included."""
    return lamps.select("site_id", "zone").distinct()


def zone_lamp_counts(lamps: DataFrame) -> DataFrame:
    """Lamp count per (site, zone); copies of a lamp count each time."""
    return lamps.groupBy("site_id", "zone").agg(F.count(F.lit(1)).alias("lamp_count"))


def zone_roster(lamps: DataFrame) -> DataFrame:
    """Per zone, the aligned list of its lamps ordered by node_id, ebox_id, lat, lon, and its count."""
    return lamps.groupBy("site_id", "zone").agg(
        F.count(F.lit(1)).alias("lamp_count"),
        F.array_sort(F.collect_list(F.struct("node_id", "ebox_id", "lat", "lon"))).alias("lamps"),
    )


def zone_point_layer(lamps: DataFrame) -> DataFrame:
    """Per zone, one GeoJSON Feature with a MultiPoint of its lamps' [lon, lat]."""
    zones = active_zones(lamps)
    points = (
        lamps.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("site_id", "zone")
        .agg(F.array_sort(F.collect_list(F.struct("node_id", "lat", "lon"))).alias("pts"))
    )
    j = zones.join(points, ["site_id", "zone"], "left")
    coords = F.transform(
        F.coalesce(F.col("pts"), F.array()),
        lambda p: F.array(p["lon"], p["lat"]),
    )
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.col("zone").alias("zone"), F.size(coords).alias("lamps")).alias("properties"),
            F.struct(F.lit("MultiPoint").alias("type"), coords.alias("coordinates")).alias("geometry"),
        )
    )
    return j.select(
        "site_id", "zone", F.size(coords).cast("bigint").alias("lamp_count"), feature.alias("feature")
    )


# ---------------------------------------------------------------------------
# Exact nearest lamp
# ---------------------------------------------------------------------------

# A site's base grid cell is sized so that a cell of its dense core holds
# about this many lamps; the core is the central band of lamp coordinates, so
# a few lamps exported at 0.0 or far away do not inflate the cells.
_TARGET_LAMPS_PER_CELL = 4.0
_CORE = (0.05, 0.95)
# Places far from any lamp are settled with boxes around lamps: a site is cut into
# this many boxes a side, and each of those into as many again.
_BOXES = 16

PLACE = ["site_id", "lat", "lon"]


def _site_grid(candidates: DataFrame) -> DataFrame:
    """Per site the width of its base cells, and the origin and box sizes of an area three times as wide as its core."""
    lo, hi = _CORE
    stats = candidates.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("llat", [lo, hi], 1000).alias("qlat"),
        F.percentile_approx("llon", [lo, hi], 1000).alias("qlon"),
    )
    dlat = F.greatest(F.col("qlat")[1] - F.col("qlat")[0], F.lit(1e-6))
    dlon = F.greatest(F.col("qlon")[1] - F.col("qlon")[0], F.lit(1e-6))
    core_n = F.greatest(F.col("n") * (hi - lo), F.lit(1.0))
    return stats.select(
        "site_id",
        F.greatest(F.sqrt(dlat * dlon * _TARGET_LAMPS_PER_CELL / core_n), F.lit(1e-6)).alias("cell0"),
        (F.col("qlat")[0] - dlat).alias("south"), (3 * dlat / _BOXES**2).alias("high"),
        (F.col("qlon")[0] - dlon).alias("west"), (3 * dlon / _BOXES**2).alias("wide"),
    )


def _d2(lat, lon, llat, llon) -> Column:
    return (F.col(lat) - F.col(llat)) ** 2 + (F.col(lon) - F.col(llon)) ** 2


def nearest_lamp(points: DataFrame, lamps: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """For each point (``pid``, ``site_id``, ``lat``, ``lon``), its nearest lamp of the same site.

    Distance is Euclidean on raw degrees with no cut-off; a tie goes to the
    lowest node_id. Returns ``pid, node_id, zone`` (NULLs when the point lacks a
    coordinate or its site has no lamp with coordinates). ``found`` may supply the
    lamps of all these places, from ``lamps_of_places``, so they are not searched again.
    """
    if found is None:
        found = lamps_of_places(points, lamps)
    return points.select("pid", *PLACE).join(found, PLACE, "left").select(
        "pid", F.col("b.node_id").alias("node_id"), F.col("b.zone").alias("zone")
    )


def lamps_of_places(points: DataFrame, lamps: DataFrame) -> DataFrame:
    """The nearest lamp ``b`` (``d2``, ``node_id``, ``zone``) of each distinct place (``site_id``, ``lat``, ``lon``) among the points.

    Each place is searched once. Pass 1 is a grid equi-join: a place
    meets the lamps of the 3x3 block of cells around it. Every lamp outside
    that block is at least one cell width ``g`` away, so a best candidate
    strictly closer than ``g`` is the true nearest. The few places left
    (isolated or far away) are settled exactly by ``near_boxes``.
    """
    cand = lamps.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "site_id", "node_id", "zone", F.col("lat").alias("llat"), F.col("lon").alias("llon")
    )
    grid = _site_grid(cand)
    places = points.select(*PLACE).dropna().distinct().join(grid.select("site_id", "cell0"), "site_id")
    lamp_c = spread_lookup_join(cand, grid, on=["site_id"], spread_by="node_id", how="inner")

    g = F.col("cell0")
    lamp_cells = lamp_c.select(
        "site_id", "node_id", "zone", "llat", "llon",
        F.floor(F.col("llat") / g).alias("cy"), F.floor(F.col("llon") / g).alias("cx"),
    )
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probe = (
        places.select("*", F.explode(offsets).alias("_dy"))
        .select("*", F.explode(offsets).alias("_dx"))
        .select(
            *PLACE,
            (F.floor(F.col("lat") / g) + F.col("_dy")).alias("cy"),
            (F.floor(F.col("lon") / g) + F.col("_dx")).alias("cx"),
        )
    )
    first = places.join(_closest(probe.join(lamp_cells, ["site_id", "cy", "cx"])), PLACE, "left")
    sure = F.coalesce(F.col("b.d2") < g * g, F.lit(False))
    boxed = _boxed(lamp_c)
    rest = _closest(near_boxes(first.filter(~sure).select(*PLACE), boxed).join(boxed, ["site_id", "iy", "ix"]))
    return first.filter(sure).select(*PLACE, "b").unionByName(rest)


def _closest(pairs: DataFrame) -> DataFrame:
    """The best lamp ``b`` of each place among those it is paired with."""
    return pairs.withColumn("d2", _d2("lat", "lon", "llat", "llon")).groupBy(*PLACE).agg(
        F.min(F.struct("d2", "node_id", "zone")).alias("b")
    )


def _boxed(lamps: DataFrame) -> DataFrame:
    """Lamps with the small box (``iy``, ``ix``) that they lie in; those outside the area count to the boxes at its edge."""
    def index(value, origin, size):
        return F.least(F.greatest(F.floor((F.col(value) - F.col(origin)) / F.col(size)), F.lit(0)), F.lit(_BOXES**2 - 1))

    return lamps.select(
        "site_id", "node_id", "zone", "llat", "llon",
        index("llat", "south", "high").alias("iy"), index("llon", "west", "wide").alias("ix"),
    )


def near_boxes(places: DataFrame, boxed: DataFrame) -> DataFrame:
    """The small boxes (``iy``, ``ix``) in which the nearest lamp of each place can be.

    A box whose nearest edge is farther than the farthest corner of some other
    box cannot hold the nearest lamp. Large boxes are sifted first, then the
    small ones inside those that are left, so how many boxes a place meets is
    bounded by the grid and does not grow with the lamps.
    """
    small = boxed.groupBy("site_id", "iy", "ix").agg(
        F.min("llat").alias("a0"), F.max("llat").alias("a1"), F.min("llon").alias("o0"), F.max("llon").alias("o1")
    ).withColumns({"ly": F.floor(F.col("iy") / _BOXES), "lx": F.floor(F.col("ix") / _BOXES)})
    large = small.groupBy("site_id", "ly", "lx").agg(
        F.min("a0").alias("a0"), F.max("a1").alias("a1"), F.min("o0").alias("o0"), F.max("o1").alias("o1")
    )
    left = _sift(places.join(large, "site_id")).select(*PLACE, "ly", "lx")
    return _sift(left.join(small, ["site_id", "ly", "lx"])).select(*PLACE, "iy", "ix")


def _sift(pairs: DataFrame) -> DataFrame:
    def gap(at, low, high):
        return F.greatest(F.col(low) - F.col(at), F.col(at) - F.col(high), F.lit(0.0))

    def reach(at, low, high):
        return F.greatest(F.abs(F.col(at) - F.col(low)), F.abs(F.col(at) - F.col(high)))

    least = gap("lat", "a0", "a1") ** 2 + gap("lon", "o0", "o1") ** 2
    most = reach("lat", "a0", "a1") ** 2 + reach("lon", "o0", "o1") ** 2
    return pairs.withColumn("_most", F.min(most).over(Window.partitionBy(*PLACE))).filter(least <= F.col("_most"))
