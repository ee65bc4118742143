"""Exact single-linkage clustering of 3D points that avoids all-pairs comparison in dense areas.

Points are bucketed into grid cells small enough that any two points in a cell are within the radius, so only edges
between cells are needed. Nearby cells are first compared by bounding box. If that is inconclusive, sparse boxes are
compared point by point, while dense boxes are subdivided and retested until an edge is found or ruled out.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from tallydeck.operators.components import connected_components, map_to_component
from tallydeck.operators.keyed import union_all
from tallydeck.storage.scratch import materialized

# Two boxes are compared point by point once they have at most this many pairs of points.
MAX_DIRECT_PAIRS = 1024

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
# After this many splits a box is a billionth of a cell wide, the limit of double precision at planetary scale.
_MAX_SPLITS = 15
# The radius spans less than two cells, so a cell's candidate neighbours fall in two blocks along each axis.
_REACH_CELLS = 2
_BLOCK_CELLS = 2 * _REACH_CELLS


def with_cluster(
    points_df: DataFrame, radius: float, direct_pairs: int = MAX_DIRECT_PAIRS
) -> DataFrame:
    """Add a ``cluster`` label shared by points ``(x, y, z)`` transitively linked by distances of at most ``radius``."""
    cell_size = 0.999 * radius / math.sqrt(len(_AXES))
    distinct_df = materialized(points_df.select(*_AXES).distinct(), "spots").withColumn(
        "cell", _grid_index(cell_size)
    )
    components_df = connected_components(
        _find_cell_edges(distinct_df, radius, cell_size, direct_pairs)
    )
    return map_to_component(
        points_df.withColumn("cluster", _grid_index(cell_size)),
        "cluster",
        components_df,
    )


def _find_cell_edges(
    points_df: DataFrame, radius: float, cube_size: float, direct_pairs: int
) -> DataFrame:
    """Return edges ``(a, b)`` between cells that have a pair of points within ``radius`` of each other."""
    maybe_in_range = _is_within_radius(
        radius, "greatest(a.low.{0} - b.high.{0}, b.low.{0} - a.high.{0}, 0)"
    )
    fully_in_range = _is_within_radius(
        radius, "greatest(a.high.{0} - b.low.{0}, b.high.{0} - a.low.{0})"
    )
    edge_dfs = []
    pairs_df = _find_nearby_cell_pairs(_compute_bounding_boxes(points_df, cube_size))
    for depth in range(_MAX_SPLITS + 1):
        pairs_df = materialized(pairs_df.filter(maybe_in_range), "box-pairs")
        compare_directly = expr(f"a.points <= {direct_pairs} / b.points") | lit(
            depth == _MAX_SPLITS
        )
        matches_df = _expand_to_point_pairs(
            pairs_df.filter(~fully_in_range & compare_directly), points_df, cube_size
        ).filter(_is_within_radius(radius, "p.{0} - q.{0}"))
        edge_dfs.append(
            _to_cell_edges(pairs_df.filter(fully_in_range)).union(
                _to_cell_edges(matches_df)
            )
        )
        dense_pairs_df = pairs_df.filter(~fully_in_range & ~compare_directly)
        if dense_pairs_df.isEmpty():
            break
        linked_df = edge_dfs[-1].toDF("linked_a", "linked_b")
        cube_size /= _SPLIT_FACTOR
        pairs_df = _split_box_pairs(
            dense_pairs_df.join(
                linked_df, expr("a.cell = linked_a AND b.cell = linked_b"), "anti"
            ),
            points_df,
            cube_size,
        )
    return union_all(edge_dfs)


def _compute_bounding_boxes(points_df: DataFrame, cube_size: float) -> DataFrame:
    """Return the bounding box of the points in each grid cube as a ``box`` struct."""
    return (
        points_df.groupBy(
            "cell",
            _grid_index(cube_size * _SPLIT_FACTOR).alias("parent"),
            _grid_index(cube_size).alias("cube"),
        )
        .agg(
            count("*").alias("points"),
            struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
            struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
        )
        .selectExpr("struct(*) AS box")
    )


def _find_nearby_cell_pairs(cells_df: DataFrame) -> DataFrame:
    """Return each candidate cell pair once, joining by block. A block has at most 64 cells, regardless of density."""
    left_df = cells_df.selectExpr(
        "box AS a",
        *[f"floor(box.cell.{axis} / {_BLOCK_CELLS}) AS {axis}" for axis in _AXES],
    )
    right_df = cells_df.toDF("b")
    for axis in _AXES:
        first_block = f"floor((b.cell.{axis} - {_REACH_CELLS}) / {_BLOCK_CELLS})"
        right_df = right_df.withColumn(
            axis, expr(f"explode(array({first_block}, {first_block} + 1))")
        )
    return (
        left_df.join(right_df, list(_AXES)).filter("a.cell < b.cell").select("a", "b")
    )


def _split_box_pairs(
    pairs_df: DataFrame, points_df: DataFrame, cube_size: float
) -> DataFrame:
    """Subdivide each pair of boxes into all pairs of their child boxes."""
    child_boxes_df = _compute_bounding_boxes(points_df, cube_size)
    return (
        pairs_df.selectExpr("a.cube AS cube_a", "b.cube AS cube_b")
        .join(child_boxes_df.toDF("a"), expr("cube_a = a.parent"))
        .join(child_boxes_df.toDF("b"), expr("cube_b = b.parent"))
        .select("a", "b")
    )


def _expand_to_point_pairs(
    pairs_df: DataFrame, points_df: DataFrame, cube_size: float
) -> DataFrame:
    """Expand each pair of boxes into all pairs of a point ``p`` in box ``a`` and a point ``q`` in box ``b``."""
    indexed_df = points_df.select(struct(_grid_index(cube_size).alias("cube"), *_AXES))
    return pairs_df.join(indexed_df.toDF("p"), expr("a.cube = p.cube")).join(
        indexed_df.toDF("q"), expr("b.cube = q.cube")
    )


def _to_cell_edges(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.selectExpr("a.cell AS a", "b.cell AS b")


def _grid_index(cube_size: float) -> Column:
    return struct(
        *[expr(f"floor({axis} / {cube_size!r}D) AS {axis}") for axis in _AXES]
    )


def _is_within_radius(radius: float, offset_template: str) -> Column:
    """Check whether a vector, given as a SQL template with ``{0}`` for the axis, is no longer than ``radius``."""
    return expr(
        " + ".join(f"pow({offset_template.format(axis)}, 2)" for axis in _AXES)
        + f" <= {radius**2!r}D"
    )
