"""Exact neighbour searches that avoid a cross join, even when locations are densely clustered.

Locations with identical coordinates are deduplicated into one site. Grid resolution adapts to the local density,
so dense areas are searched with small cells and sparse areas with large cells.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators.components import connected_components
from skyledger.operators.skew import skew_aware_join
from skyledger.scratch import materialize

MIN_LINK_M = 20
SMALL_CELL_SITES = 128

# Distances are in whole metres, so a point up to this much farther away can still tie.
_TIE_MARGIN_M = 1.01
_GRID_KEY = ["side", "cell"]
_SPLIT_BITS = 2
_CELL_INDEX_BITS = 21


def find_nearest_neighbours(
    locations: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each location, ranked by ``position``; the lower id wins ties.

    Each site searches for ``k + 1`` candidates, since a location may match itself. For the same reason, only
    the ``k + 1`` locations with the lowest ids at a site can be neighbours of any location.
    """
    num_candidates = k + 1
    points = _build_location_points(locations)
    candidates = materialize(_top_n_per_site(points, ["location_id"], num_candidates))
    candidate_pairs = _find_nearby_candidates(
        candidates, num_candidates, geo.max_chord_length(max_distance_m)
    )
    nearest = materialize(
        _top_n_per_site(candidate_pairs, ["distance_m", "neighbour_id"], num_candidates)
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour_id"] != F.col("location_id")
    )
    return (
        skew_aware_join(points, nearest, ["site"], spread_by="location_id")
        .select("location_id", F.posexplode(F.slice(neighbours, 1, k)))
        .select(
            "location_id",
            (F.col("pos") + 1).alias("position"),
            "col.neighbour_id",
            "col.distance_m",
        )
    )


def group_linked_locations(locations: DataFrame, max_link_m: int) -> DataFrame:
    """Group locations connected by links of at most ``max_link_m`` metres (single-linkage clustering).

    Returns each location's ``group_id`` (the group's lowest id), ``group_size`` and count of direct ``neighbours``.
    Space is partitioned into areas small enough that all locations in one area are linked. The graph of areas
    has a bounded degree, regardless of how many locations they contain.
    """
    if max_link_m < MIN_LINK_M:
        raise ValueError(f"Links must be allowed at least {MIN_LINK_M} metres")
    max_chord = geo.max_chord_length(max_link_m)
    cell_size = 0.999 * max_chord / math.sqrt(3)
    points = _build_location_points(locations)
    sites = materialize(
        points.groupBy("site")
        .agg(
            F.min("point").alias("point"),
            F.count("*").alias("weight"),
            F.min("location_id").alias("lowest_id"),
        )
        .withColumn("area", _encode_cell_id(geo.grid_cell(F.col("point"), cell_size)))
    )
    site_neighbours = materialize(
        _compute_weights_in_radius(sites, max_chord, cell_size)
        .groupBy("site", "area")
        .agg(
            (F.sum("weight") - 1).alias("neighbours"),
            F.collect_set("other_area").alias("other_areas"),
        )
    )
    edges = site_neighbours.select(
        F.col("area").alias("a"), F.explode("other_areas").alias("b")
    ).distinct()
    points_with_area = skew_aware_join(
        points, site_neighbours.drop("other_areas"), ["site"], spread_by="location_id"
    )
    grouped = skew_aware_join(
        points_with_area,
        _group_linked_areas(sites, edges),
        ["area"],
        spread_by="location_id",
    )
    return locations.join(grouped, "location_id", "left").select(
        "location_id",
        F.coalesce("group_id", "location_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
    )


def _build_location_points(locations: DataFrame) -> DataFrame:
    """Return the locations with valid coordinates, each with its ``site`` id and Cartesian ``point``."""
    lat_lon = F.col("latitude"), F.col("longitude")
    return locations.where(geo.is_valid_coordinate(*lat_lon)).select(
        "location_id",
        geo.site_id(*lat_lon).alias("site"),
        geo.to_cartesian(*lat_lon).alias("point"),
    )


def _top_n_per_site(rows: DataFrame, order: list[str], n: int) -> DataFrame:
    """Return the first ``n`` rows per site, ranked in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("site").orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= n)


def _find_nearby_candidates(
    candidates: DataFrame, n: int, max_chord: float
) -> DataFrame:
    """For each site, return a small superset of its ``n`` nearest candidates within ``max_chord``.

    There is one grid per power-of-two cell size. A cell with at least ``n`` candidates bounds the search radius
    of its sites, and each site searches the finest grid whose cell size is at least that radius.
    """
    point, radius = F.col("point"), F.col("radius")
    cell_sizes = F.lit(
        [2.0**level for level in range(1, max(1, math.ceil(math.log2(max_chord))) + 1)]
    )
    gridded = candidates.withColumn("side", F.explode(cell_sizes)).withColumn(
        "cell", geo.grid_cell(point, F.col("side"))
    )
    dense_cells = materialize(
        gridded.groupBy(_GRID_KEY)
        .agg(F.count("*").alias("candidates"), geo.bounding_box(point).alias("box"))
        .where(F.col("candidates") >= n)
    )
    radius_bound = F.min(geo.max_chord_to_box(point, F.col("box"))) + _TIE_MARGIN_M
    probes = (
        skew_aware_join(
            gridded.where(F.col("place") == 1),
            dense_cells,
            _GRID_KEY,
            spread_by="site",
            how="left",
        )
        .groupBy("site", "point")
        .agg(F.least(radius_bound, F.lit(max_chord)).alias("radius"))
        .withColumn(
            "side",
            F.array_min(F.filter(cell_sizes, lambda cell_size: cell_size >= radius)),
        )
        .withColumn(
            "cell",
            F.explode(geo.grid_cells_within_radius(point, radius, F.col("side"))),
        )
    )
    neighbours = gridded.select(
        *_GRID_KEY, F.col("location_id").alias("neighbour_id"), point.alias("other")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode over the grids, so it might broadcast.
    return (
        probes.join(neighbours.hint("merge"), _GRID_KEY)
        .where(geo.chord_length(point, F.col("other")) < radius)
        .select(
            "site",
            "neighbour_id",
            geo.distance_m(point, F.col("other")).alias("distance_m"),
        )
    )


def _compute_weights_in_radius(
    sites: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Return rows whose ``weight`` sums, per ``site`` and ``other_area``, to the location count within ``radius``.

    A cell is counted in full if its bounding box is inside the radius, and pruned if the box is outside it.
    Only boundary cells are expanded: small ones are compared site by site, and dense ones are split into subcells.
    """
    point = F.col("point")
    other_point = F.col("other")
    box = F.col("box")
    output_columns = ("site", "area", "other_area", "weight")
    cell_key = ["cell", "other_area"]
    action = (
        F.when(geo.max_chord_to_box(point, box) < radius, "take")
        .when(F.col("sites") <= SMALL_CELL_SITES, "compare")
        .otherwise("split")
    )
    parent_cells = geo.grid_cells_within_radius(
        point, radius, cell_size * 2**_SPLIT_BITS
    )
    probes = sites.select(
        "site", "area", "point", F.explode(parent_cells).alias("parent")
    )
    results = []
    for depth in count():
        cell = geo.grid_cell(point, cell_size / 2 ** (_SPLIT_BITS * depth))
        members = sites.select(
            cell.alias("cell"),
            F.col("area").alias("other_area"),
            point.alias("other"),
            "weight",
        )
        cells = (
            members.groupBy(cell_key)
            .agg(
                F.sum("weight").alias("weight"),
                F.count("*").alias("sites"),
                geo.bounding_box(other_point).alias("box"),
            )
            .withColumn("parent", _parent_cell(F.col("cell")))
        )
        matches = materialize(
            probes.join(cells.hint("merge"), "parent")
            .where(geo.min_chord_to_box(point, box) < radius)
            .select(*output_columns, "point", "cell", action.alias("step"))
        )
        site_pairs = (
            matches.where(F.col("step") == "compare")
            .drop("weight")
            .join(members.hint("merge"), cell_key)
        )
        results.append(matches.where(F.col("step") == "take").select(*output_columns))
        results.append(
            site_pairs.where(geo.chord_length(point, other_point) < radius).select(
                *output_columns
            )
        )
        probes = matches.where(F.col("step") == "split").select(
            "site", "area", "point", F.col("cell").alias("parent")
        )
        if probes.isEmpty():
            break
    return reduce(DataFrame.unionByName, results)


def _group_linked_areas(sites: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each area's ``group_id`` and ``group_size`` from the connected components of ``edges``."""
    areas = materialize(
        sites.groupBy("area")
        .agg(F.min("lowest_id").alias("lowest_id"), F.sum("weight").alias("weight"))
        .join(
            connected_components(edges).withColumnRenamed("node", "area"),
            "area",
            "left",
        )
        .withColumn("component", F.coalesce("component", "area"))
    )
    groups = materialize(
        areas.groupBy("component").agg(
            F.min("lowest_id").alias("group_id"), F.sum("weight").alias("group_size")
        )
    )
    return skew_aware_join(areas, groups, ["component"], spread_by="area").select(
        "area", "group_id", "group_size"
    )


def _parent_cell(cell: Column) -> Column:
    return F.struct(
        *(F.shiftright(cell[axis], _SPLIT_BITS).alias(axis) for axis in geo.AXES)
    )


def _encode_cell_id(cell: Column) -> Column:
    return reduce(
        lambda acc, index: acc * 2**_CELL_INDEX_BITS + index,
        (cell[axis] for axis in geo.AXES),
    )
