"""SQL fragments for the reference DuckDB queries that define the expected results.

The reference queries avoid cell, block and bounds pruning so they do not share bugs with the
Spark implementation.
"""


def between(value: str, low: float, high: float) -> str:
    """Build a range predicate that rejects NaN even if Parquet statistics, which omit it, pass."""
    return f"coalesce(isfinite({value}) AND {value} BETWEEN {low} AND {high}, false)"


def valid_position_sql(alias: str, lat: str = "lat", lon: str = "lon") -> str:
    return f"({between(f'{alias}.{lat}', -90, 90)} AND {between(f'{alias}.{lon}', -180, 180)})"


def valid_radius_sql(radius: str) -> str:
    return f"coalesce(isfinite({radius}) AND {radius} >= 0, false)"


def points(table: str, condition: str = "true") -> str:
    return f"(SELECT * FROM {table} p WHERE {valid_position_sql('p')} AND {condition})"


def haversine_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return (
        f"(2 * 6371e0 * asin(least(1e0, sqrt(pow(sin((radians({lat_b}) - radians({lat_a})) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b}))"
        f" * pow(sin((radians({lon_b}) - radians({lon_a})) / 2), 2)))))"
    )


def km(a: str, b: str) -> str:
    """Return SQL for the distance between rows ``a`` and ``b``; null if a position is invalid."""
    distance = haversine_sql(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon")
    return f"(CASE WHEN {valid_position_sql(a)} AND {valid_position_sql(b)} THEN {distance} END)"


def near(a: str, b: str, radius: float | str) -> str:
    """Build a distance predicate with a latitude prefilter that lets DuckDB skip most pairs.

    The prefilter is safe because a degree of latitude is longer than 111 km.
    """
    margin = f"({radius} / 111e0 + 1e-9)"
    return f"{b}.lat BETWEEN {a}.lat - {margin} AND {a}.lat + {margin} AND {km(a, b)} <= {radius}"


def cell(cells_per_degree: float | str, alias: str = "p") -> str:
    scale = f"CAST({cells_per_degree} AS DOUBLE)"
    lon_cells = f"CAST(round(360 * {scale}) AS BIGINT)"
    return (
        f"CAST(floor({alias}.lat * {scale}) AS BIGINT) AS cell_y,"
        f" (CAST(floor({alias}.lon * {scale}) AS BIGINT) + {lon_cells}) % {lon_cells} AS cell_x"
    )


def radii_table_sql(*radii_km: float) -> str:
    return f"(SELECT CAST(unnest({list(radii_km)}) AS DOUBLE) AS radius_km)"


RESTAURANTS = points("restaurants")
HOTELS = points("hotels")
TOWNS = points("towns")
SEARCHES = points("(SELECT DISTINCT * FROM searches)")
STANDARD_RADII = radii_table_sql(0.01, 0.1, 1, 5, 10, 50)

FINAL_HOTELS = """(
    SELECT hotel_id, name, lat, lon, price, change_id AS last_change_id
    FROM hotel_changes
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT is_deleted
    UNION ALL
    SELECT hotel_id, name, lat, lon, price, NULL
    FROM hotels ANTI JOIN hotel_changes USING (hotel_id)
)"""
