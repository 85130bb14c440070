"""Planar distances on integer coordinates, squared so that comparisons are exact.

Distances are returned as SQL strings so they can also be used in lambda expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def squared_length(dx: str, dy: str) -> str:
    return f"(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def bounding_box(x: str, y: str) -> Column:
    """Aggregate points into their axis-aligned bounding box."""
    return expr(
        f"struct(min({x}) AS west, max({x}) AS east, min({y}) AS south, max({y}) AS north)"
    )


def min_squared_distance_to_box(x: str, y: str, box: str) -> str:
    """Return SQL for the squared distance from a point to the nearest point in a bounding box."""
    return squared_length(
        f"greatest({box}.west - {x}, {x} - {box}.east, 0)",
        f"greatest({box}.south - {y}, {y} - {box}.north, 0)",
    )


def max_squared_distance_to_box(x: str, y: str, box: str) -> str:
    """Return SQL for the squared distance from a point to the farthest corner of a bounding box."""
    return squared_length(
        f"greatest({x} - {box}.west, {box}.east - {x})",
        f"greatest({y} - {box}.south, {box}.north - {y})",
    )
