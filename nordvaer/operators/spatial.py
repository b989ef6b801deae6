"""Spatial operators: station identities, grid cells, neighbours and point merging.

Neighbour searches never pair every point with every other one.  Points are
placed in cubic cells of 3-D space (unit vectors on the sphere), each point is
compared only with the points of its own and the 26 surrounding cells, and
the cell size grows only for the points still unresolved.  Identical
coordinates are collapsed to one entry before any pairing, so a coordinate
repeated many times costs one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordvaer.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector, valid_coordinates
from nordvaer.operators.components import component_labels
from nordvaer.session import ensure_checkpoint_dir

# First cell edge of the neighbour search where points are sparse, as a chord of the unit sphere (~2 km).
BASE_CELL = 2.0 / EARTH_RADIUS_KM
# Locations that the fullest cell may hold at the start of the search.
FULL_CELL = 64
# Factor by which the cell edge grows for the points still unresolved.
CELL_GROWTH = 4.0
# Offsets of the 27 cells around and including a point's own cell.
_NEIGHBOUR_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def snap_offsets(obs: DataFrame) -> DataFrame:
    """Per requested point: readings and the distance to the reported point.

    Also counts the distinct reported points.  One aggregate keyed by the
    requested pair; the distinct count runs on the (pair, reported pair)
    combination inside the same plan.
    """
    rows = obs.filter(F.col("lat_provided").isNotNull() & F.col("lon_provided").isNotNull()
                      & F.col("lat_api").isNotNull() & F.col("lon_api").isNotNull())
    off = haversine_km("lat_provided", "lon_provided", "lat_api", "lon_api")
    return (rows.groupBy("lat_provided", "lon_provided")
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.avg(off).alias("mean_offset_km"),
                     F.max(off).alias("max_offset_km"),
                     F.count_distinct("lat_api", "lon_api").alias("api_points")))


def _named_points(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col("name").isNotNull() & F.col("lat_provided").isNotNull()
                      & F.col("lon_provided").isNotNull())


def names_over_points(obs: DataFrame) -> DataFrame:
    """Names returned for two or more distinct requested points.

    Distinct (name, point) pairs are found first, so the per-name step sees
    one row per pair however many readings a busy name has.
    """
    rows = _named_points(obs)
    per_pair = (rows.groupBy("name", "lat_provided", "lon_provided")
                    .agg(F.count(F.lit(1)).alias("_n")))
    return (per_pair.groupBy("name")
                    .agg(F.count(F.lit(1)).alias("points"), F.sum("_n").alias("readings"))
                    .filter(F.col("points") >= 2))


def points_over_names(obs: DataFrame) -> DataFrame:
    """Requested points that were returned under two or more distinct names."""
    pairs = _named_points(obs).select("lat_provided", "lon_provided", "name").distinct()
    return (pairs.groupBy("lat_provided", "lon_provided")
                 .agg(F.count(F.lit(1)).alias("names"),
                      F.array_sort(F.collect_list("name")).alias("name_list"))
                 .filter(F.col("names") >= 2))


def grid_cells(obs: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Hourly readings, mean temperature and distinct stations per grid cell."""
    rows = obs.filter(F.col("lat_api").isNotNull() & F.col("lon_api").isNotNull()
                      & F.col("Date_LTC").isNotNull() & F.col("Hour_LTC").isNotNull())
    cell_lat = F.floor(F.col("lat_api") / cell_deg).cast("int")
    cell_lon = F.floor(F.col("lon_api") / cell_deg).cast("int")
    t = F.nanvl(F.col("Temperature"), F.lit(None).cast("double"))
    return (rows.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"),
                         "Date_LTC", "Hour_LTC")
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.avg(t).alias("mean_temperature"),
                     F.count_distinct("name").alias("stations")))


# ---------------------------------------------------------------------------
# Neighbour search on the sphere.

def valid_points(points: DataFrame) -> DataFrame:
    return points.filter(valid_coordinates("lat", "lon"))


def distinct_locations(points: DataFrame) -> DataFrame:
    """One row per exact coordinate pair: its smallest id, member count and unit vector."""
    x, y, z = unit_vector("lat", "lon")
    return (valid_points(points)
            .groupBy("lat", "lon")
            .agg(F.min("point_id").alias("loc_id"), F.count(F.lit(1)).alias("_members"))
            .select("loc_id", "lat", "lon", "_members",
                    x.alias("_x"), y.alias("_y"), z.alias("_z")))


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def _with_cells(locs: DataFrame, size: float) -> DataFrame:
    return locs.select("*", _cell(F.col("_x"), size).alias("_cx"),
                       _cell(F.col("_y"), size).alias("_cy"),
                       _cell(F.col("_z"), size).alias("_cz"))


def _candidate_pairs(left: DataFrame, right: DataFrame, size: float) -> DataFrame:
    """Pairs (left, right) whose cells touch; left rows are replicated to 27 cells.

    Only left rows are replicated; right rows keep their own cell, so the
    join is an equi-join on the three cell coordinates.
    """
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a, b, c in _NEIGHBOUR_OFFSETS])
    probe = (_with_cells(left, size)
             .select("loc_id", "lat", "lon", "_x", "_y", "_z",
                     F.explode(offsets).alias("_o"), "_cx", "_cy", "_cz")
             .select("loc_id", "lat", "lon", "_x", "_y", "_z",
                     (F.col("_cx") + F.col("_o.a")).alias("_cx"),
                     (F.col("_cy") + F.col("_o.b")).alias("_cy"),
                     (F.col("_cz") + F.col("_o.c")).alias("_cz")))
    build = _with_cells(right, size).select(
        F.col("loc_id").alias("nb_id"), F.col("lat").alias("nb_lat"), F.col("lon").alias("nb_lon"),
        F.col("_x").alias("nb_x"), F.col("_y").alias("nb_y"), F.col("_z").alias("nb_z"),
        "_cx", "_cy", "_cz")
    chord = F.sqrt(F.pow(F.col("_x") - F.col("nb_x"), 2) + F.pow(F.col("_y") - F.col("nb_y"), 2)
                   + F.pow(F.col("_z") - F.col("nb_z"), 2))
    return (probe.join(build, ["_cx", "_cy", "_cz"])
                 .filter(F.col("loc_id") != F.col("nb_id"))
                 .withColumn("_chord", chord))


def starting_cell(locs: DataFrame, size: float = BASE_CELL) -> float:
    """``size``, made smaller until no cell holds more than ``FULL_CELL`` locations."""
    while size > 1e-9:  # about 6 mm
        fullest = _with_cells(locs, size).groupBy("_cx", "_cy", "_cz").count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= FULL_CELL:
            break
        size /= CELL_GROWTH
    return size


def nearest_locations(locs: DataFrame, base_cell: float = BASE_CELL) -> DataFrame:
    """For each location, the nearest other location (exact), ties to the smaller id.

    At cell edge ``s`` every location within chord distance ``s`` of a point
    lies in its 27-cell neighbourhood.  A point whose best candidate is within
    ``s`` is therefore resolved exactly (ties included); the others move on to
    a cell ``CELL_GROWTH`` times as large.  The loop ends when every point is resolved or the
    cell spans the whole sphere (chord 2), where every point is a candidate of
    every other.  The first cells follow the densest place, and what is left
    for larger cells lies far apart, so the pairs grow with the points and not
    with their square.
    """
    ensure_checkpoint_dir(locs.sparkSession)
    loc_cols = ["loc_id", "lat", "lon", "_x", "_y", "_z"]
    all_locs = locs.select(*loc_cols).checkpoint()
    pending = all_locs
    resolved: DataFrame | None = None
    size = starting_cell(all_locs, base_cell)
    while True:
        final = size >= 2.0
        pairs = _candidate_pairs(pending, all_locs, size)
        dist = haversine_km("lat", "lon", "nb_lat", "nb_lon")
        best = (pairs.groupBy("loc_id")
                     .agg(F.min(F.struct(dist.alias("d"), F.col("nb_id"), F.col("_chord")))
                           .alias("_b")))
        # One checkpointed row per pending location, candidate or not; a
        # small margin keeps rounding in the chord from resolving a point early.
        inside = F.col("_b._chord") <= F.lit(size * (1.0 - 1e-9))
        step = (pending.join(best, "loc_id", "left")
                       .withColumn("_done", F.lit(final) | F.coalesce(inside, F.lit(False)))
                       .checkpoint())
        # A location alone on the sphere has no candidate even then: no row.
        part = (step.filter(F.col("_done") & F.col("_b").isNotNull())
                    .select("loc_id", F.col("_b.nb_id").alias("nb_id"), F.col("_b.d").alias("distance_km")))
        resolved = part if resolved is None else resolved.unionByName(part)
        if final:
            break
        pending = step.filter(~F.col("_done")).select(*loc_cols)
        if pending.isEmpty():
            break
        size = min(2.0, size * CELL_GROWTH)
    return resolved


def nearest_points(points: DataFrame, base_cell: float = BASE_CELL) -> DataFrame:
    """Each valid point's nearest listed point at other coordinates, with distance.

    Ties in distance go to the smallest id; since each location is
    represented by its smallest ``point_id``, that is the smallest id at the
    nearest coordinates.  Points sharing coordinates share the answer.
    """
    locs = distinct_locations(points)
    near = nearest_locations(locs, base_cell)
    members = valid_points(points).select("point_id", "lat", "lon")
    return (members.join(locs.select("loc_id", "lat", "lon"), ["lat", "lon"])
                   .join(near, "loc_id")
                   .select("point_id", F.col("nb_id").alias("neighbour_id"), "distance_km"))


def linked_locations(locs: DataFrame, threshold_km: float) -> DataFrame:
    """Edges that join all locations chained by links of at most ``threshold_km``.

    Cells are so small that their members are all linked: each member gets one
    edge, to the cell's smallest id.  Two cells get one edge if any of their
    members are linked; members are compared only where the two smallest ids
    do not settle it.
    """
    chord = 2.0 * math.sin(min(math.pi, threshold_km / EARTH_RADIUS_KM) / 2.0)
    size = max(chord / math.sqrt(3.0) * (1.0 - 1e-9), 1e-12)
    place = ["_cx", "_cy", "_cz"]
    ensure_checkpoint_dir(locs.sparkSession)
    members = _with_cells(locs, size).select("loc_id", "lat", "lon", F.struct(*place).alias("cell")).checkpoint()
    cells = members.groupBy("cell").agg(F.min(F.struct("loc_id", "lat", "lon")).alias("head")).checkpoint()

    # Linked members are at most two cells apart; each pair of cells is met from one side.
    steps = [(a, b, c) for a in range(-2, 3) for b in range(-2, 3) for c in range(-2, 3) if (a, b, c) > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(v).alias(k) for v, k in zip(step, "abc")]) for step in steps])
    beside = F.struct(*[(F.col(f"cell.{c}") + F.col(f"_o.{o}")).alias(c) for c, o in zip(place, "abc")])
    met = (cells.select("cell", "head", F.explode(offsets).alias("_o"))
                .select(F.col("cell").alias("cell_a"), F.col("head").alias("a"), beside.alias("cell_b"))
                .join(cells.select(F.col("cell").alias("cell_b"), F.col("head").alias("b")), "cell_b"))
    near = haversine_km("a.lat", "a.lon", "b.lat", "b.lon") <= threshold_km
    heads = [F.col("a.loc_id").alias("src"), F.col("b.loc_id").alias("dst")]
    left = members.select(F.col("cell").alias("cell_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    right = members.select(F.col("cell").alias("cell_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    by_members = (met.filter(~near).select("cell_a", "cell_b", *heads).join(left, "cell_a").join(right, "cell_b")
                     .filter(haversine_km("lat_a", "lon_a", "lat_b", "lon_b") <= threshold_km)
                     .select("src", "dst").distinct())
    stars = members.join(cells, "cell").select(F.col("loc_id").alias("src"), F.col("head.loc_id").alias("dst"))
    return met.filter(near).select(*heads).unionByName(by_members).unionByName(stars)


def merge_nearby(points: DataFrame, threshold_km: float = 1.0) -> DataFrame:
    """Groups of valid points chained by links of at most ``threshold_km``.

    Identical coordinates are one location, hence always linked.  A group is
    named by its smallest ``point_id``; ``members`` counts its points.
    """
    locs = distinct_locations(points)
    linked = component_labels(linked_locations(locs, threshold_km))
    comp = (locs.select(F.col("loc_id").alias("id")).join(linked, "id", "left")
                .select("id", F.coalesce("label", "id").alias("label")))
    sizes = (locs.join(comp, locs.loc_id == comp.id)
                 .groupBy("label").agg(F.sum("_members").alias("members")))
    members = valid_points(points).select("point_id", "lat", "lon")
    return (members.join(locs.select("loc_id", "lat", "lon"), ["lat", "lon"])
                   .join(comp, F.col("loc_id") == comp.id)
                   .join(sizes, "label")
                   .select("point_id", F.col("label").alias("group_id"), "members"))
