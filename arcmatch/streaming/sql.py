"""DuckDB reference queries that compute each streaming job's final output from the full tables."""

from arcmatch.functions.sql import (
    FINAL_HOTELS,
    HOTELS,
    RESTAURANTS,
    SEARCHES,
    cell,
    km,
    near,
    points,
)


def _on_time_events_sql(table: str, event_time: str, condition: str = "true") -> str:
    on_time = f"abs(epoch_us(received_at) - epoch_us({event_time})) <= 3600000000"
    return points(f"(SELECT DISTINCT * FROM {table})", f"{on_time} AND {condition}")


_ON_TIME_SEARCHES = _on_time_events_sql("searches", "searched_at")

_TRACKS = f"""(
    SELECT * REPLACE (make_timestamp(epoch_us(searched_at)) AS searched_at),
        row_number() OVER (PARTITION BY device_id ORDER BY searched_at, search_id) AS step
    FROM {_on_time_events_sql("searches", "searched_at", "device_id IS NOT NULL")}
)"""

STREAM_DISTANCE_JOIN = f"""
    SELECT search_id, hotel_id, make_timestamp(epoch_us(searched_at)) AS searched_at,
        {km("s", "h")} AS distance_km
    FROM {SEARCHES} s JOIN {HOTELS} h ON {near("s", "h", 0.1)}
"""

STREAM_CHANGE_ALERTS = f"""
    SELECT search_id, change_id, hotel_id, price, {km("s", "c")} AS distance_km
    FROM {_ON_TIME_SEARCHES} s
    JOIN {_on_time_events_sql("hotel_changes", "changed_at", "NOT is_deleted")} c ON {near("s", "c", 1)}
    WHERE epoch_us(changed_at) - epoch_us(searched_at) BETWEEN 0 AND 86400000000
"""

STREAM_CELL_COUNTS = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(searched_at))) AS hour_start, {cell(10)},
        count(*) AS searches, count(picked_hotel_id) AS picks
    FROM {_ON_TIME_SEARCHES} p GROUP BY ALL
"""

STREAM_HOTEL_DEMAND = f"""
    WITH pairs AS MATERIALIZED (
        SELECT hotel_id, {km("s", "h")} AS km,
            time_bucket(INTERVAL 6 HOURS, make_timestamp(epoch_us(searched_at))) AS latest_start
        FROM {_ON_TIME_SEARCHES} s JOIN {HOTELS} h ON {near("s", "h", 1)}
    )
    SELECT hotel_id, latest_start - to_hours(back) AS window_start, count(*) AS searches,
        avg(km) AS mean_km
    FROM pairs, range(0, 24, 6) shifts(back) GROUP BY ALL HAVING count(*) >= 10
"""

STREAM_GEOFENCE_EVENTS = f"""
    WITH tracks AS MATERIALIZED {_TRACKS},
    inside AS MATERIALIZED (
        SELECT device_id, step, hotel_id FROM tracks s JOIN {HOTELS} h ON {near("s", "h", 0.1)}
    ), was_inside AS (SELECT device_id, step + 1 AS step, hotel_id FROM inside)
    SELECT search_id, hotel_id, device_id, searched_at, event
    FROM tracks JOIN (
        SELECT *, 'enter' AS event FROM (FROM inside EXCEPT FROM was_inside)
        UNION ALL SELECT *, 'exit' FROM (FROM was_inside EXCEPT FROM inside)
    ) USING (device_id, step)
"""

STREAM_SEARCH_SESSIONS = f"""
    WITH paused AS (
        SELECT *,
            searched_at - lag(searched_at) OVER (PARTITION BY device_id ORDER BY step) AS pause
        FROM {_TRACKS}
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY device_id ORDER BY step) AS visit
        FROM paused
    )
    SELECT device_id, min(searched_at) AS started_at, max(searched_at) AS ended_at,
        count(*) AS searches, max({km("origin", "s")}) AS reach_km
    FROM (
        SELECT *, first(n) OVER (PARTITION BY device_id, visit ORDER BY step) AS origin
        FROM numbered n
    ) s GROUP BY device_id, visit
"""

STREAM_NEIGHBOR_COUNTS = f"""
    SELECT restaurant_id, count(hotel_id) AS hotels, min(price) FILTER (price > 0) AS lowest_price
    FROM {RESTAURANTS} LEFT JOIN (
        SELECT restaurant_id, hotel_id, price
        FROM {RESTAURANTS} r JOIN {points(FINAL_HOTELS)} h ON {near("r", "h", 1)}
    ) USING (restaurant_id) GROUP BY ALL
"""
