"""Cover the events near each probe with a few grid cells (patches) instead of enumerating them.

A patch is usually one distinct point. In dense areas, joining probes to points would be quadratic,
so the area is recursively subdivided into square cells. A cell fully within a probe's radius
becomes one patch, and only cells crossing the boundary are subdivided further.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from crashlens.functions.geometry import (
    bounding_box,
    min_squared_distance_to_box,
    max_squared_distance_to_box,
)
from crashlens.operators.frames import union_all
from crashlens.operators.joins import measure_skew, salted_join
from crashlens.operators.proximity import proximity_join
from crashlens.runtime import materialize

# A patch is a cell of side 2**level, keyed by its bit-shifted coordinates. Level 0 is a point.
PATCH_KEY = ("level", "patch_x", "patch_y")
_SQUARE_KEY = ("square_x", "square_y")
_LEVEL_STEP = 2


class PatchCover(NamedTuple):
    """Events with one row per containing patch, and probes with one row per matched patch."""

    events: DataFrame
    probes: DataFrame


def _assign_patches(df: DataFrame, levels: range) -> DataFrame:
    df = df.withColumn("level", explode(lit(list(levels))))
    return df.selectExpr("*", "x >> level AS patch_x", "y >> level AS patch_y")


def _traverse_patch_levels(
    probes: DataFrame, events: DataFrame, levels: range, radius: int, time_filter: str
) -> Iterator[DataFrame]:
    """Yield the patches matched to each probe, from the coarsest level to the finest."""
    patches = materialize(
        events.groupBy(*PATCH_KEY).agg(
            bounding_box("x", "y").alias("box"),
            F.min("second").alias("other_first"),
            F.max("second").alias("other_last"),
        )
    )
    pending = probes
    parent_level = levels[0] + _LEVEL_STEP
    for axis in "xy":
        cell_range = f"sequence(({axis} - {radius}) >> {parent_level}, ({axis} + {radius}) >> {parent_level})"
        pending = pending.withColumn(f"square_{axis}", expr(f"explode({cell_range})"))
    for level in levels:
        child_patches = patches.filter(f"level = {level}").selectExpr(
            "*",
            f"patch_x >> {_LEVEL_STEP} AS square_x",
            f"patch_y >> {_LEVEL_STEP} AS square_y",
        )
        intersecting = materialize(
            salted_join(pending, child_patches, measure_skew(pending, _SQUARE_KEY))
            .filter(
                f"{time_filter} AND {min_squared_distance_to_box('x', 'y', 'box')} <= {radius**2}"
            )
            .withColumn(
                "whole",
                expr(f"{max_squared_distance_to_box('x', 'y', 'box')} <= {radius**2}"),
            )
            .select(*probes.columns, *PATCH_KEY, "whole")
        )
        yield intersecting.filter("whole").drop("whole")
        pending = intersecting.filter("NOT whole").drop("whole", "level")
        pending = pending.toDF(*probes.columns, *_SQUARE_KEY)
        if pending.isEmpty():
            return


def cover_with_patches(
    probes: DataFrame, events: DataFrame, radius: int, seconds: int
) -> PatchCover:
    """For each probe, find disjoint patches that contain exactly the events within ``radius``.

    Both inputs have integer ``x``, ``y`` and ``second``, and are read several times. A patch is
    excluded if all its events are later than the probe, or all are more than ``seconds`` earlier.
    """
    time_filter = f"other_first <= second AND other_last >= second - {seconds}"
    top_level = radius.bit_length() // _LEVEL_STEP * _LEVEL_STEP
    cell_exprs = [f"x >> {top_level} AS square_x", f"y >> {top_level} AS square_y"]
    points = materialize(
        events.groupBy("x", "y").agg(
            F.min("second").alias("first"), F.max("second").alias("last")
        )
    ).selectExpr("*", *cell_exprs)
    cell_skew = measure_skew(points, _SQUARE_KEY, fans_out=True)
    events = events.selectExpr("*", *cell_exprs)

    point_matches = proximity_join(
        probes, points.filter(~cell_skew.is_hot()), radius
    ).filter(time_filter)
    probe_patches = [
        point_matches.selectExpr(
            *probes.columns, "0 AS level", "other_x AS patch_x", "other_y AS patch_y"
        )
    ]
    event_patches = [_assign_patches(events.filter(~cell_skew.is_hot()), range(1))]
    if cell_skew.hot:
        levels = range(top_level, -1, -_LEVEL_STEP)
        event_patches.append(_assign_patches(events.filter(cell_skew.is_hot()), levels))
        probe_patches.extend(
            _traverse_patch_levels(
                probes, event_patches[-1], levels, radius, time_filter
            )
        )
    return PatchCover(
        union_all(event_patches).drop(*_SQUARE_KEY), union_all(probe_patches)
    )
