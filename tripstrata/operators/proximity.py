"""Single-linkage clustering of 2D points without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.operators.components import connected_components
from tripstrata.operators.joins import join_salted
from tripstrata.sources.scratch import materialize

# Width of the square tiles that partition the initial sweep, as a multiple of the radius.
TILE_WIDTH_IN_RADII = 1800


def cluster_by_proximity(
    points: DataFrame, group_cols: Sequence[str], radius: int
) -> DataFrame:
    """Return the points in clusters of two or more, with ``root`` and ``cluster_size`` added.

    Points must be unique on ``group_cols`` and the integer columns ``x`` and ``y``. Two points in a
    group are linked if both coordinates differ by at most ``radius`` (Chebyshev distance), and a cluster
    is a connected component. ``root`` is the cluster's minimum point, as a struct of all its columns.

    A sweep along ``x`` drops isolated points and contracts simple chains into runs. A grid then finds
    the remaining links between runs, and connected components merges the linked runs.
    """
    candidates = materialize(_find_runs(points, group_cols, radius), "close-points")
    roots = connected_components(_links_between_runs(candidates, group_cols, radius))
    members = candidates.join(
        roots.withColumnRenamed("node", "run"), "run", "left"
    ).select(*points.columns, F.coalesce("root", "run").alias("root"))
    sizes = (
        members.groupBy("root").agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    sizes = materialize(sizes, "cluster-sizes")
    return join_salted(members, sizes, "root", sizes, "x").withColumnRenamed(
        "copies", "cluster_size"
    )


def _find_runs(points: DataFrame, group_cols: Sequence[str], radius: int) -> DataFrame:
    """Return points that may have a link, each labelled with the first point in its run of linked neighbours."""
    tile_width = TILE_WIDTH_IN_RADII * radius
    window = Window.partitionBy(
        _floor_to_grid("x", tile_width), _floor_to_grid("y", tile_width), *group_cols
    ).orderBy("x", "y")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    deltas = {
        "_x_step": F.col("x") - F.lag("x").over(window),
        "_y_step": F.abs(F.col("y") - F.lag("y").over(window)),
        "_next_x_step": F.lead("x").over(window) - F.col("x"),
    }
    near_border = " OR ".join(
        f"pmod({axis} + {radius}, {tile_width}) < {2 * radius}" for axis in "xy"
    )
    point = F.struct(
        "x", "y", *[name for name in points.columns if name not in ("x", "y")]
    )
    starts_run = F.expr(f"_x_step IS NULL OR greatest(_x_step, _y_step) > {radius}")
    return (
        points.withColumns(deltas)
        .filter(f"least(_x_step, _next_x_step) <= {radius} OR {near_border}")
        .withColumn(
            "run",
            F.last(F.when(starts_run, point), ignorenulls=True).over(running_window),
        )
        .drop(*deltas)
    )


def _links_between_runs(
    points: DataFrame, group_cols: Sequence[str], radius: int
) -> DataFrame:
    """Return at most eight edges per point that together connect exactly the linked runs.

    In a grid with cell width ``radius``, all points in a cell are linked. A point links to one in an
    adjacent cell if that point's offset within its cell is no greater along both axes of the direction.
    For each pair of adjacent cells, a running minimum in ``x`` order thus finds a neighbour if one exists.
    """
    directions = F.expr(
        "inline(array(struct(0, 1), struct(1, -1), struct(1, 0), struct(1, 1))) AS (dx, dy)"
    )
    cell_pair_points = (
        points.select("*", directions)
        .selectExpr("*", "explode(array(0, 1)) AS beyond")
        .select(
            *group_cols,
            "run",
            "dx",
            "dy",
            "beyond",
            (_floor_to_grid("x", radius) - F.expr(f"beyond * dx * {radius}L")).alias(
                "cell_x"
            ),
            (_floor_to_grid("y", radius) - F.expr(f"beyond * dy * {radius}L")).alias(
                "cell_y"
            ),
            F.expr(f"dx * pmod(x, {radius}) AS depth_x"),
            F.expr(f"dy * pmod(y, {radius}) AS depth_y"),
        )
    )
    cell_pair_window = Window.partitionBy(
        "cell_x", "cell_y", "dx", "dy", *group_cols
    ).orderBy("depth_x")
    neighbours = {
        "inside": F.expr("min(if(beyond = 0, run, NULL))").over(cell_pair_window),
        "across": F.expr("min(if(beyond = 1, struct(depth_y, run), NULL))").over(
            cell_pair_window
        ),
    }
    return (
        cell_pair_points.withColumns(neighbours)
        .filter("beyond = 0")
        .selectExpr(
            "run AS a",
            "explode(array(inside, if(across.depth_y <= depth_y, across.run, run))) AS b",
        )
    )


def _floor_to_grid(axis: str, width: int) -> Column:
    return F.expr(f"{axis} - pmod({axis}, {width})")
