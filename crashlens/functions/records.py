"""Expressions that interpret coded values in accident records. Codes and flags match exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from crashlens.model import COORDINATES, DEAD, INJURED, SEVERITY, UNHURT

DRIVING_AGES = (16, 95)
KNOWN_AGES = (1, 109)
SEXES = ("M", "F")
MAP_LIMIT_METRES = 10_000_000


def is_yes(flag: str) -> Column:
    """Check whether a flag is exactly ``S``. Never null."""
    return expr(f"`{flag}` <=> 'S'")


def is_yes_or_no(flag: str) -> Column:
    """Check whether a flag is exactly ``S`` or ``N``."""
    return expr(f"`{flag}` IN ('S', 'N')")


def is_death(fatal_code: int = DEAD) -> Column:
    """Check whether a person died. Never null. Ignores the unreliable report-level fatality flag."""
    return expr(f"{SEVERITY} <=> {fatal_code}")


def has_known_outcome() -> Column:
    return expr(f"{SEVERITY} IN ({INJURED}, {DEAD}, {UNHURT})")


def has_age_in_range(age_range: tuple[int, int] = KNOWN_AGES) -> Column:
    """Check whether the age is in an inclusive range. The feeds use 0, -1 or 999 for unknown."""
    return col("idade").between(*age_range)


def has_sex(sexes: tuple[str, ...] = SEXES) -> Column:
    return col("sexo").isin(*sexes)


def is_profiled_driver(
    age_range: tuple[int, int] = DRIVING_AGES, sexes: tuple[str, ...] = SEXES
) -> Column:
    """Check whether a person is a driver with a plausible age and a recorded sex."""
    return is_yes("condutor") & has_age_in_range(age_range) & has_sex(sexes)


def road_user() -> Column:
    """Derive a person's role. If flags conflict, the first match takes precedence."""
    return (
        when(is_yes("condutor"), "driver")
        .when(is_yes("pedestre"), "pedestrian")
        .when(is_yes("passageiro"), "passenger")
        .otherwise("unknown")
    )


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in bounds, to catch (0, 0) and misplaced decimal points."""
    in_bounds = " AND ".join(
        f"{axis} IS NOT NULL AND {axis} > 0 AND {axis} < {MAP_LIMIT_METRES}"
        for axis in COORDINATES
    )
    return expr(in_bounds)


def building_number() -> Column:
    """Parse the building number as a positive integer; null for e.g. ``0``, ``120A`` or ``S/N``."""
    is_digits = r"numero_imovel RLIKE r'\A[0-9]{1,9}\z'"
    return expr(
        f"CASE WHEN {is_digits} THEN nullif(try_cast(numero_imovel AS BIGINT), 0) END"
    )


def coordinates_in_centimetres() -> list[Column]:
    """Return ``x`` and ``y`` in integer centimetres, so that distance comparisons are exact."""
    return [
        expr(f"CAST({axis} * 100 AS BIGINT) AS {name}")
        for axis, name in zip(COORDINATES, "xy")
    ]


def grid_cell(cell_size_metres: int) -> list[Column]:
    """Return the square grid indices ``cell_x`` and ``cell_y`` for a report with coordinates."""
    return [
        expr(f"CAST({axis} DIV {cell_size_metres} AS INT) AS cell_{name}")
        for axis, name in zip(COORDINATES, "xy")
    ]
