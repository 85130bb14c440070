"""Distance joins. Coordinates are integers, so threshold comparisons are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crashlens.functions.geometry import squared_length
from crashlens.operators.joins import measure_skew, salted_join

# Cell widths as multiples of the search distance. Wider cells mean less replication but more candidates.
_SPACE_CELL, _TIME_CELL = 3, 16


def proximity_join(
    probes: DataFrame, points: DataFrame, radius: int, seconds: int | None = None
) -> DataFrame:
    """Join each probe to the points at most ``radius`` away and, if given, at most ``seconds`` apart.

    Both inputs need ``x`` and ``y``, plus ``second`` when a time limit is set. The result has the
    probe's columns, the point's columns prefixed with ``other_``, and ``squared_distance``.

    Each point belongs to one grid cell and each probe is replicated to all cells in range, so the
    equi-join matches a pair exactly once. Hot cells are salted. ``points`` is read twice.
    """
    axes = {"x": (radius, _SPACE_CELL), "y": (radius, _SPACE_CELL)}
    if seconds is not None:
        axes["second"] = (seconds, _TIME_CELL)
    points = points.toDF(*(f"other_{column}" for column in points.columns))
    for axis, (max_delta, multiplier) in axes.items():
        width = max(max_delta * multiplier, 1)
        cell_range = f"sequence(({axis} - {max_delta}) DIV {width}, ({axis} + {max_delta}) DIV {width})"
        probes = probes.withColumn(f"_cell_{axis}", expr(f"explode({cell_range})"))
        points = points.withColumn(f"_cell_{axis}", expr(f"other_{axis} DIV {width}"))
    cell_cols = [f"_cell_{axis}" for axis in axes]
    pairs = salted_join(
        points, probes, measure_skew(points, cell_cols, fans_out=True)
    ).drop(*cell_cols)
    if seconds is not None:
        pairs = pairs.filter(f"abs(second - other_second) <= {seconds}")
    squared_distance = squared_length("x - other_x", "y - other_y")
    return pairs.withColumn("squared_distance", expr(squared_distance)).filter(
        f"squared_distance <= {radius * radius}"
    )
