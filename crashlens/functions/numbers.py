"""Numeric string validation, and rate calculations with consistent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nullif, sqrt, when

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"


def is_decimal_text(column: str) -> Column:
    """Check whether a string is a plain number of any size, with no exponent or decimal comma."""
    return expr(f"`{column}` RLIKE r'{_DECIMAL_PATTERN}'")


def _is_number_sql(column: str, data_type: str) -> str:
    pattern = _DECIMAL_PATTERN if data_type.startswith("decimal") else _INTEGER_PATTERN
    return f"(`{column}` RLIKE r'{pattern}' AND try_cast(`{column}` AS {data_type}) IS NOT NULL)"


def is_number(column: str, data_type: str) -> Column:
    """Check for a plain number that fits ``data_type``. A cast alone would also accept ``1e3``."""
    return expr(_is_number_sql(column, data_type))


def is_bad_number(column: str, data_type: str) -> Column:
    """Check whether a string is neither blank nor a valid ``data_type`` number. Never null."""
    return expr(
        f"coalesce(trim(`{column}`), '') != '' AND NOT {_is_number_sql(column, data_type)}"
    )


def rate(numerator: str, denominator: str, per: int = 1) -> Column:
    """Compute ``per * numerator / denominator``, unrounded; null for a zero or null denominator."""
    return expr(f"try_divide({per}D * `{numerator}`, `{denominator}`)")


def rounded_rate(
    numerator: str, denominator: str, per: int = 1, digits: int = 2
) -> Column:
    """Compute the ``rate`` of two non-negative counts, rounded half up.

    Uses integer arithmetic: a tie such as 0.575 is not exactly representable as a double, so the
    floating-point quotient could round in either direction.
    """
    scale = 10**digits
    scaled_rate = f"({2 * per * scale}L * `{numerator}` + `{denominator}`) DIV nullif(2L * `{denominator}`, 0)"
    return expr(f"({scaled_rate}) / {scale}D")


def wilson_interval(
    successes: str, trials: str, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval for a proportion; null for zero trials."""
    k = col(successes).cast("double")
    n = nullif(col(trials), lit(0))
    centre = (k + z * z / 2) / (n + z * z)
    margin = z * sqrt(k * (n - k) / n + z * z / 4) / (n + z * z)
    return (
        when((k == 0) & n.isNotNull(), 0.0).otherwise(centre - margin),
        centre + margin,
    )
