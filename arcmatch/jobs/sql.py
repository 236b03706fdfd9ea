"""DuckDB reference queries for the batch jobs, run against views named after the input tables."""

from arcmatch.functions.sql import (
    FINAL_HOTELS,
    HOTELS,
    RESTAURANTS,
    SEARCHES,
    STANDARD_RADII,
    cell,
    haversine_sql,
    km,
    near,
    points,
    radii_table_sql,
)

_LEFT = points("left_points")
_RIGHT = points("right_points")

_GRID_LEVELS = """(
    SELECT 'coarse' AS ladder, unnest([0.1e0, 1, 10, 100, 1000, 10000]) AS m, 1 AS k
    UNION ALL SELECT 'coarse', 1, 2
    UNION ALL SELECT 'fine', 0.1e0, 1
    UNION ALL SELECT 'fine', m, CAST(k AS INT)
    FROM unnest([1e0, 10, 100, 1000, 10000]) ms(m), range(1, 10) ks(k)
)"""


def _grid_selection_sql(extents_table: str, key: str, radii_table: str) -> str:
    step_km = haversine_sql("e.max_abs_lat", "0", "e.max_abs_lat", "r.k / r.m")
    return f"""(
        SELECT e.*, ladder, radius_km, {step_km} > radius_km AS fits,
            if(fits, r.m, NULL) AS cells_per_degree, if(fits, r.k, NULL) AS ring,
            if(fits, {step_km}, NULL) AS step_km
        FROM {extents_table} e, {radii_table}, {_GRID_LEVELS} r
        QUALIFY row_number() OVER (
            PARTITION BY {key}, ladder, radius_km ORDER BY step_km NULLS LAST) = 1
    )"""


def _restaurant_hotel_pairs_sql(radius_km: float, hotels_table: str = HOTELS) -> str:
    return f"""
        SELECT r.restaurant_id, r.name AS restaurant_name, r.lat AS restaurant_lat,
            r.lon AS restaurant_lon, h.hotel_id, h.name AS hotel_name, h.lat AS hotel_lat,
            h.lon AS hotel_lon, {km("r", "h")} AS distance_km
        FROM {RESTAURANTS} r JOIN {hotels_table} h ON {near("r", "h", radius_km)}
    """


TAG_SOURCE = "SELECT 'FirstOne' AS source, scenario_id, lat, lon, name FROM left_points"

UNION_POINTS = f"""
    {TAG_SOURCE} UNION ALL SELECT 'SecondOne', scenario_id, lat, lon, name FROM right_points
"""

PREFIX_COLUMNS = """
    SELECT scenario_id, lat AS right_lat, lon AS right_lon, name AS right_name FROM right_points
"""

BOUNDING_BOX = f"""
    SELECT scenario_id, source, count(*) AS points, min(lat) AS min_lat, max(lat) AS max_lat,
        min(lon) AS min_lon, max(lon) AS max_lon
    FROM {points(f"({UNION_POINTS})")} GROUP BY ALL
"""

_SCENARIO_EXTENTS = f"""(
    SELECT scenario_id, max(abs(lat)) AS max_abs_lat, max(lon) AS max_lon,
        count(*) FILTER (source = 'FirstOne') AS left_count,
        count(*) FILTER (source = 'SecondOne') AS right_count
    FROM {points(f"({UNION_POINTS})")} GROUP BY ALL
)"""

JOINT_EXTENT = f"SELECT scenario_id, max_abs_lat, max_lon FROM {_SCENARIO_EXTENTS}"


def _scenario_pairs_sql(radius_km: float) -> str:
    return f"""(
        SELECT l.scenario_id, l.name AS left_name, l.lat AS left_lat, l.lon AS left_lon,
            r.name AS right_name, r.lat AS right_lat, r.lon AS right_lon,
            {km("l", "r")} AS distance_km
        FROM {_LEFT} l JOIN {_RIGHT} r
        ON l.scenario_id = r.scenario_id AND {near("l", "r", radius_km)}
    )"""


def _pairs_with_grid_sql(ladder: str, radius_km: float) -> str:
    return f"""
        SELECT scenario_id, cells_per_degree, ring, p.* EXCLUDE (scenario_id)
        FROM {_scenario_pairs_sql(radius_km)} p
        JOIN {_grid_selection_sql(_SCENARIO_EXTENTS, "scenario_id", radii_table_sql(radius_km))} USING (scenario_id)
        WHERE ladder = '{ladder}'
    """


DISTANCE_JOIN_COARSE = _pairs_with_grid_sql("coarse", 50)

DISTANCE_JOIN_FINE = _pairs_with_grid_sql("fine", 5)

CLOSEST_PAIRS = f"""
    SELECT scenario_id,
        CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY round(distance_km, 6),
            left_lat, left_lon, right_lat, right_lon) AS INT) AS pair_rank,
        left_lat, left_lon, right_lat, right_lon, distance_km
    FROM {_scenario_pairs_sql(50)} QUALIFY pair_rank <= 20
"""

RADIUS_SWEEP = f"""
    SELECT scenario_id, radius_km, count(*) FILTER (distance_km <= radius_km) AS matches
    FROM {_SCENARIO_EXTENTS} LEFT JOIN {_scenario_pairs_sql(50)} USING (scenario_id), {STANDARD_RADII}
    GROUP BY ALL
"""

RADIUS_SWEEP_REPORT = f"""
    WITH grids AS MATERIALIZED {_grid_selection_sql(_SCENARIO_EXTENTS, "scenario_id", STANDARD_RADII)},
    shapes AS (SELECT DISTINCT scenario_id, cells_per_degree, ring FROM grids),
    cells AS MATERIALIZED (
        SELECT source, s.*, {cell("cells_per_degree")}
        FROM {points(f"({UNION_POINTS})")} p JOIN shapes s USING (scenario_id)
    ), counted AS (
        SELECT scenario_id, cells_per_degree, ring, count(*) AS pairs
        FROM (SELECT * REPLACE (cell_y + unnest(range(-ring, ring + 1)) AS cell_y)
              FROM cells WHERE source = 'FirstOne') l
        JOIN cells r USING (scenario_id, cells_per_degree, ring, cell_y)
        WHERE r.source = 'SecondOne' AND ring >= least(
            abs(l.cell_x - r.cell_x), round(360 * cells_per_degree) - abs(l.cell_x - r.cell_x))
        GROUP BY ALL
    )
    SELECT scenario_id, radius_km, if(ladder = 'coarse', 'version1', 'version2') AS variant,
        left_count, right_count, cells_per_degree, ring,
        if(ring IS NULL, left_count * right_count, coalesce(pairs, 0)) AS candidates, matches
    FROM grids LEFT JOIN counted USING (scenario_id, cells_per_degree, ring)
    JOIN ({RADIUS_SWEEP}) USING (scenario_id, radius_km)
"""

PAIR_COUNTS = f"""
    SELECT scenario_id, variant, cells_per_degree, ring, candidates, matches
    FROM ({RADIUS_SWEEP_REPORT}) WHERE radius_km = 50
"""

_COUNTRY_EXTENTS = f"""(
    SELECT country, max(abs(p.lat)) AS max_abs_lat
    FROM (SELECT town_id, lat FROM {RESTAURANTS} UNION ALL SELECT town_id, lat FROM {HOTELS}) p
    JOIN towns USING (town_id) WHERE country IS NOT NULL GROUP BY ALL
)"""

GRID_RESOLUTION = f"""
    SELECT country, ladder, radius_km, cells_per_degree, ring, step_km
    FROM {_grid_selection_sql(_COUNTRY_EXTENTS, "country", radii_table_sql(0.01, 0.1, 1, 5, 10, 50, 1000))}
"""

ASSIGN_CELLS = f"""
    SELECT restaurant_id, {cell(10)}, cell_y || '|' || cell_x AS cell_key FROM {RESTAURANTS} p
"""

WITH_CELL_KEY = f"""
    SELECT hotel_id, cell_y || '|' || cell_x AS cell_key
    FROM (SELECT hotel_id, {cell(10)} FROM {HOTELS} p)
"""

EXPAND_NEIGHBORS = f"""
    SELECT hotel_id, cell_y + i AS cell_y, (cell_x + j + 360) % 360 AS cell_x
    FROM (SELECT hotel_id, {cell(1)} FROM {HOTELS} p), range(-2, 3) ys(i), range(-2, 3) xs(j)
"""

CANDIDATE_PAIRS = f"""
    SELECT restaurant_id, hotel_id
    FROM (SELECT restaurant_id, {cell(1000)} FROM {RESTAURANTS} p) r
    JOIN (SELECT hotel_id, {cell(1000)} FROM {HOTELS} p) h
    ON h.cell_y BETWEEN r.cell_y - 2 AND r.cell_y + 2
    WHERE least(abs(r.cell_x - h.cell_x), 360000 - abs(r.cell_x - h.cell_x)) <= 2
"""

DISTANCE_JOIN = _restaurant_hotel_pairs_sql(1)

PREVIEW_PAIRS = f"""
    SELECT restaurant_id, hotel_id, distance_km FROM ({DISTANCE_JOIN})
    ORDER BY round(distance_km, 6), restaurant_id, hotel_id LIMIT 20
"""

DISTANCE_JOIN_ALL_PAIRS = f"""
    SELECT hotel_id, airport_id, {km("h", "a")} AS distance_km
    FROM {HOTELS} h, {points("airports")} a WHERE distance_km <= 2000
"""

WRITE_RESULTS = f"""
    SELECT unnest(['csv', 'json']) AS format, restaurant_id, hotel_id, restaurant_name, hotel_name,
        distance_km
    FROM ({_restaurant_hotel_pairs_sql(0.1)})
"""

WITH_DISTANCE = f"""
    SELECT hotel_id, town_id, {km("h", "t")} AS distance_km
    FROM hotels h JOIN towns t USING (town_id)
"""

WITHIN_RADIUS = f"SELECT * FROM ({WITH_DISTANCE}) WHERE distance_km <= 1"

LOAD_POINTS = """
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(regexp_full_match(f, '(?s)".*"'), replace(f[2:-2], '""', '"'), f)
            ) AS fields
        FROM point_lines
    ), typed AS (
        SELECT *, list_transform(fields[1:2], lambda f: TRY_CAST(regexp_extract(
            trim(f, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)) AS n,
            CASE WHEN line = 'lat,lon,name' THEN 'header'
                WHEN line IS NULL OR len(fields) <> 3 THEN 'malformed'
                WHEN n[1] IS NULL OR n[2] IS NULL THEN 'not_a_number'
                WHEN abs(n[1]) > 90 OR abs(n[2]) > 180 THEN 'out_of_range'
                ELSE 'ok' END AS status
        FROM split
    )
    SELECT line_id, status, if(status = 'ok', n[1], NULL) AS lat,
        if(status = 'ok', n[2], NULL) AS lon, if(status = 'ok', nullif(fields[3], ''), NULL) AS name
    FROM typed
"""

UPSERT_HOTELS = f"SELECT * FROM {FINAL_HOTELS}"

REFRESH_PAIRS = f"""
    SELECT restaurant_id, hotel_id,
        CASE WHEN o.distance_km IS NULL THEN 'added' WHEN n.distance_km IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
        o.distance_km AS old_km, n.distance_km AS new_km
    FROM ({DISTANCE_JOIN}) o
    FULL JOIN ({_restaurant_hotel_pairs_sql(1, points(FINAL_HOTELS))}) n USING (restaurant_id, hotel_id)
    WHERE o.hotel_lat IS DISTINCT FROM n.hotel_lat OR o.hotel_lon IS DISTINCT FROM n.hotel_lon
"""

BACKFILL_DAILY_MATCHES = f"""
    WITH pairs AS (
        SELECT search_id, {km("s", "h")} AS km
        FROM {SEARCHES} s JOIN {HOTELS} h ON {near("s", "h", 5)}
    )
    SELECT CAST(make_timestamp(epoch_us(searched_at)) AS DATE) AS search_date, r.radius_km,
        count(DISTINCT search_id) AS searches,
        count(DISTINCT search_id) FILTER (km <= r.radius_km) AS matched_searches,
        count(*) FILTER (km <= r.radius_km) AS matches
    FROM {SEARCHES} LEFT JOIN pairs USING (search_id), {radii_table_sql(0.1, 1, 5)} r GROUP BY ALL
"""

PLAIN_TABLES_STUDY = f"""
    WITH limits(lat_limit, lon_limit) AS (VALUES (10, 10), (35, 70), (70, 140), (90, 180)),
    kept AS MATERIALIZED (
        FROM limits, (SELECT true AS is_left, lat, lon FROM {RESTAURANTS}
                      UNION ALL SELECT false, lat, lon FROM {HOTELS})
        WHERE abs(lat) <= lat_limit AND abs(lon) <= lon_limit
    ), extents AS (
        SELECT lat_limit, lon_limit, coalesce(max(abs(lat)), 90) AS max_abs_lat,
            count(*) FILTER (is_left) AS left_count, count(*) FILTER (NOT is_left) AS right_count
        FROM limits LEFT JOIN kept USING (lat_limit, lon_limit) GROUP BY ALL
    ), grids AS MATERIALIZED {_grid_selection_sql("extents", "lat_limit", STANDARD_RADII)},
    cells AS MATERIALIZED (
        SELECT is_left, s.*, {cell("cells_per_degree")} FROM kept p
        JOIN (SELECT DISTINCT lat_limit, cells_per_degree, ring FROM grids) s USING (lat_limit)
    ), counted AS (
        SELECT lat_limit, cells_per_degree, ring, count(*) AS pairs
        FROM (SELECT * REPLACE (cell_y + unnest(range(-ring, ring + 1)) AS cell_y)
              FROM cells WHERE is_left) l
        JOIN cells r USING (lat_limit, cells_per_degree, ring, cell_y)
        WHERE NOT r.is_left AND ring >= least(
            abs(l.cell_x - r.cell_x), round(360 * cells_per_degree) - abs(l.cell_x - r.cell_x))
        GROUP BY ALL
    ), matched AS (
        SELECT lat_limit, radius_km, count(*) AS found
        FROM (SELECT l.lat_limit, {km("l", "r")} AS km FROM kept l JOIN kept r
              ON l.lat_limit = r.lat_limit AND {near("l", "r", 50)}
              WHERE l.is_left AND NOT r.is_left), {STANDARD_RADII}
        WHERE km <= radius_km GROUP BY ALL
    )
    SELECT lat_limit, lon_limit, radius_km,
        if(ladder = 'coarse', 'version1', 'version2') AS variant,
        left_count, right_count, cells_per_degree, ring,
        if(ring IS NULL, left_count * right_count, coalesce(pairs, 0)) AS candidates,
        coalesce(found, 0) AS matches
    FROM grids LEFT JOIN counted USING (lat_limit, cells_per_degree, ring)
    LEFT JOIN matched USING (lat_limit, radius_km)
"""


def tiled_places_sql(max_per_tile: int) -> str:
    return f"""
        FROM (
            SELECT *, count(*) OVER (PARTITION BY tile_level, tile_y, tile_x) AS tile_places
            FROM (
                SELECT p.*, CAST(level AS INT) AS tile_level,
                    least(CAST(floor((lat + 90) / 180 * n) AS BIGINT), n - 1) AS tile_y,
                    CAST(floor((lon + 180) / 360 * n) AS BIGINT) % n AS tile_x
                FROM (
                    SELECT 'restaurant' AS source, restaurant_id AS place_id, name, lat, lon
                    FROM {RESTAURANTS}
                    UNION ALL SELECT 'hotel', hotel_id, name, lat, lon FROM {HOTELS}
                ) p, (SELECT level, CAST(1 AS BIGINT) << level AS n FROM range(21) levels(level))
            )
        )
        WHERE tile_places <= {max_per_tile} OR tile_level = 20
        QUALIFY row_number() OVER (PARTITION BY source, place_id ORDER BY tile_level) = 1
    """


STORE_PLACES_BY_TILE = tiled_places_sql(500)
