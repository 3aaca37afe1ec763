"""Numeric cleaning, rounding and bit packing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, when

_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite(col: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(col) < float("inf")


def finite_or_null(col: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    col = F.col(col) if isinstance(col, str) else col
    return when(is_finite(col), col)


def parse_decimal(col: Column | str) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or not finite.

    A plain cast would also accept whitespace, hexadecimal and suffixes such as `1d`.
    """
    col = F.col(col) if isinstance(col, str) else col
    return when(col.rlike(_DECIMAL_PATTERN), finite_or_null(col.try_cast("double")))


def fast_round(col_name: str, decimals: int) -> Column:
    """Round a double column to `decimals` places, half away from zero, for large datasets.

    Spark's built-in `round` converts every value through a decimal string, which dominates the
    per-row cost. It is used only as a fallback for numbers too large to be scaled exactly.
    """
    scaled_sql = f"abs({col_name}) * 1e{decimals}"
    rounded_sql = f"sign({col_name}) * floor({scaled_sql} + 0.5) / 1e{decimals} + 0"
    return expr(
        f"if({scaled_sql} < 1e15, {rounded_sql}, round({col_name}, {decimals}))"
    )


def position_mask(col_name: str) -> dict[str, Column]:
    """Encode an integer as a `block` index and a single bit in the 64-bit `positions` mask.

    Aggregating a block's masks with `bit_or` gives a compact bitmap of nearby integers.
    """
    return {
        "block": shiftright(col_name, 6),
        "positions": expr(f"shiftleft(1L, int({col_name} & 63))"),
    }
