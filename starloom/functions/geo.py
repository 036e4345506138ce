"""Geospatial expressions for WKT points and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    floor,
    lit,
    radians,
    regexp_extract,
    regexp_replace,
    sin,
    struct,
    when,
)

_DECIMAL = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
_POINT = rf"\APOINT \({_DECIMAL} {_DECIMAL}\)\z"


def parse_point(text: Column) -> Column:
    """Parse ``POINT (x y)`` to a longitude/latitude struct; null if malformed or out of range."""
    x, y = (regexp_extract(text, _POINT, group).try_cast("double") for group in (1, 2))
    return when(
        x.between(-180, 180) & y.between(-90, 90), struct(x.alias("x"), y.alias("y"))
    )


def is_real_point(text: Column) -> Column:
    """Check if the text is a valid point other than (0 0), the placeholder for unknown."""
    origin = struct(lit(0.0).alias("x"), lit(0.0).alias("y"))
    return coalesce(parse_point(text) != origin, lit(False))


def with_axes_swapped(text: Column) -> Column:
    """Rewrite ``POINT (x y)`` as ``POINT (y x)``, leaving any other text unchanged."""
    return regexp_replace(text, _POINT, "POINT ($2 $1)")


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return the square grid indexes cell_x and cell_y for the point in columns x and y."""
    return [
        floor(col(axis) * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in "xy"
    ]


def unit_vector(longitude: Column, latitude: Column) -> tuple[Column, Column, Column]:
    """Convert a point to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
