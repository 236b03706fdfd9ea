"""Positions and distances on a spherical Earth. Angles are degrees, lengths are kilometres.

Arguments are column names or SQL expressions. Formulas are written as SQL, which takes one JVM
call instead of one per operator; the ``_sql`` variants are for use inside larger formulas.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, coalesce, expr, hypot, lit

EARTH_RADIUS_KM = 6371.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
KM_PER_DEGREE = HALF_CIRCUMFERENCE_KM / 180

# Well above a chord's floating-point error, but only about 6 micrometres on the Earth's surface.
CHORD_TOLERANCE = 1e-12

# Default radii for reports and profiles.
STANDARD_RADII_KM = (0.01, 0.1, 1.0, 5.0, 10.0, 50.0)


def double_sql(value: float | str) -> str:
    """Format a number as a DOUBLE literal so it is not parsed as DECIMAL. Strings pass through."""
    return value if isinstance(value, str) else f"({float(value)!r}D)"


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return true for in-range coordinates. The predicate can be pushed down to Parquet scans."""
    return expr(f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180")


def is_invalid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return true for null, NaN, infinite or out-of-range coordinates. Never returns null."""
    return ~coalesce(is_valid_position(lat, lon), lit(False))


def is_valid_radius(radius_km: str) -> Column:
    """Return true for a finite, non-negative radius. NaN fails as Spark sorts it above infinity."""
    return expr(f"{radius_km} >= 0 AND {radius_km} < double('infinity')")


def validate_radius(radius_km: float) -> float:
    """Return the radius as a float, or raise ``ValueError`` if it is negative or not finite."""
    if not 0 <= radius_km < math.inf:
        raise ValueError(
            f"the radius must be finite and not negative, got {radius_km!r}"
        )
    return float(radius_km)


def validate_radii(radii_km: Iterable[float]) -> list[float]:
    """Validate each radius and return the distinct values in ascending order."""
    radii = sorted({validate_radius(radius) for radius in radii_km})
    if not radii:
        raise ValueError("at least one radius is needed")
    return radii


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance between valid positions, or null if a coordinate is null."""
    hav_dlat = f"pow(sin((radians({lat_b}) - radians({lat_a})) / 2), 2)"
    hav_dlon = f"pow(sin((radians({lon_b}) - radians({lon_a})) / 2), 2)"
    cos_lat_product = f"cos(radians({lat_a})) * cos(radians({lat_b}))"
    km = chord_to_km_sql(f"2 * sqrt({hav_dlat} + {cos_lat_product} * {hav_dlon})")
    return expr(f"if({lat_a} + {lon_a} + {lat_b} + {lon_b} IS NULL, NULL, {km})")


def km_to_millimetres(km: str) -> Column:
    """Round a distance to whole millimetres, the precision used to detect ties."""
    return expr(f"floor({km} * 1e6 + 0.5D)")


def unit_vector_sql(lat: str = "lat", lon: str = "lon") -> tuple[str, str, str]:
    phi, lam = f"radians({lat})", f"radians({lon})"
    return f"cos({phi}) * cos({lam})", f"cos({phi}) * sin({lam})", f"sin({phi})"


def unit_vector(lat: str = "lat", lon: str = "lon") -> list[Column]:
    """Return the Cartesian x, y and z of a position on the unit sphere."""
    return [expr(component) for component in unit_vector_sql(lat, lon)]


def vector_to_lat_lon(
    x: Column | str, y: Column | str, z: Column | str
) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any length to latitude and longitude."""
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))


def chord_of(km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(km, HALF_CIRCUMFERENCE_KM) / (2 * EARTH_RADIUS_KM))


def km_to_chord_sql(km: str) -> str:
    half_angle = f"least({km}, {HALF_CIRCUMFERENCE_KM}D) / {2 * EARTH_RADIUS_KM}D"
    return f"(2 * sin({half_angle}))"


def chord_to_km_sql(chord: str) -> str:
    """Return SQL converting a non-null chord to km, clamped as rounding can push it above 2."""
    return f"(asin(least({chord} / 2, 1)) * {2 * EARTH_RADIUS_KM}D)"


def z_order_index(lat: str = "lat", lon: str = "lon") -> Column:
    """Return a position's Z-order index. Sorting by it mostly preserves spatial locality."""

    def spread_bits(degrees: str) -> str:
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return f"bigint(conv(bin(floor(({degrees}) * {1 << 21})), 4, 10))"

    return expr(f"{spread_bits(f'{lon} + 180')} * 2 + {spread_bits(f'{lat} + 90')}")
