"""Reference DuckDB SQL for the analytics queries, run against views named after the tables."""

from arcmatch.functions.sql import (
    HOTELS,
    RESTAURANTS,
    SEARCHES,
    STANDARD_RADII,
    TOWNS,
    between,
    cell,
    haversine_sql,
    km,
    near,
    points,
    valid_radius_sql,
    valid_position_sql,
)

_PRICED_HOTELS = points("hotels", "price > 0")
_RATED_RESTAURANTS = points("restaurants", between("rating", 1, 5))
_CUISINES = f"""(
    SELECT restaurant_id, lat, lon, lower(trim(cuisine, ' ')) AS cuisine
    FROM {points("restaurants", "trim(cuisine, ' ') <> ''")}
)"""


def _pairs(left: str, right: str, radius: float | str) -> str:
    """Build a distance join returning rows ``a`` and ``b`` within the radius, and their ``km``."""
    return f"""(
        SELECT a, b, {km("a", "b")} AS km FROM {left} a JOIN {right} b ON {near("a", "b", radius)}
    )"""


def _k_nearest_sql(
    left: str, left_id: str, right: str, right_id: str, radius: float, k: int = 1
) -> str:
    return f"""(
        SELECT *, a.{left_id}, CAST(row_number() OVER (
            PARTITION BY a.{left_id} ORDER BY round(km, 6), b.{right_id}) AS INT) AS place
        FROM {_pairs(left, right, radius)} QUALIFY place <= {k}
    )"""


HOTEL_RADIUS_PROFILE = f"""
    SELECT hotel_id, radius_km, count(*) FILTER (km <= radius_km) AS restaurants
    FROM {HOTELS} LEFT JOIN {_pairs(HOTELS, RESTAURANTS, 50)} ON a.hotel_id = hotel_id,
        {STANDARD_RADII}
    GROUP BY ALL
"""

HOTELS_WITHOUT_RESTAURANT = f"""
    SELECT hotel_id, name, lat, lon FROM {HOTELS}
    WHERE hotel_id NOT IN (SELECT a.hotel_id FROM {_pairs(HOTELS, RESTAURANTS, 1)})
"""

K_NEAREST_RESTAURANTS = f"""
    SELECT hotel_id, place AS neighbor_rank, b.restaurant_id, km AS distance_km
    FROM {_k_nearest_sql(HOTELS, "hotel_id", RESTAURANTS, "restaurant_id", 50, k=5)}
"""

TOP_HOTELS_BY_DINING = f"""
    WITH scored AS (
        SELECT town_id, hotel_id, coalesce(sum(b.rating * (1 - km)), 0) AS dining_score
        FROM {points("hotels", "town_id IS NOT NULL")}
        LEFT JOIN {_pairs(HOTELS, _RATED_RESTAURANTS, 1)} ON a.hotel_id = hotel_id GROUP BY ALL
    )
    SELECT town_id, CAST(row_number() OVER (
            PARTITION BY town_id ORDER BY round(dining_score, 6) DESC, hotel_id
            ) AS INT) AS hotel_rank,
        hotel_id, dining_score
    FROM scored QUALIFY hotel_rank <= 3
"""

CUISINE_COVER_RADIUS = f"""
    SELECT hotel_id, count(km) AS cuisines, list_sort(list(km))[5] AS cover_km
    FROM {HOTELS} LEFT JOIN (
        SELECT a.hotel_id, b.cuisine, min(km) AS km FROM {_pairs(HOTELS, _CUISINES, 5)} GROUP BY ALL
    ) USING (hotel_id) GROUP BY ALL
"""

PICK_COVERAGE_SITES = f"""
    WITH RECURSIVE covers AS MATERIALIZED (
        SELECT a.hotel_id, list(b.restaurant_id) AS reached
        FROM {_pairs(HOTELS, RESTAURANTS, 1)} GROUP BY ALL
    ), picks(pick_number, hotel_id, newly_covered, covered) AS (
        SELECT 0, CAST(NULL AS BIGINT), CAST(0 AS BIGINT), CAST([] AS BIGINT[])
        UNION ALL (
            SELECT pick_number + 1, c.hotel_id,
                len(reached) - len(list_intersect(reached, covered)) AS gain,
                list_distinct(covered || reached)
            FROM picks, covers c WHERE pick_number < 20 AND gain > 0
            ORDER BY gain DESC, c.hotel_id LIMIT 1
        )
    )
    SELECT pick_number, hotel_id, newly_covered, len(covered) AS total_covered
    FROM picks WHERE pick_number > 0
"""

HOTEL_SKYLINE = f"""
    WITH offers AS (
        SELECT hotel_id, town_id, price, {km("h", "t")} AS centre_km
        FROM {_PRICED_HOTELS} h JOIN {TOWNS} t USING (town_id)
    )
    SELECT * FROM offers a WHERE NOT EXISTS (
        SELECT 1 FROM offers b
        WHERE b.town_id = a.town_id AND b.price <= a.price
            AND round(b.centre_km, 6) <= round(a.centre_km, 6)
            AND (b.price < a.price OR round(b.centre_km, 6) < round(a.centre_km, 6))
    )
"""

PRICE_AGAINST_NEIGHBORS = f"""
    SELECT hotel_id, count(peer_price) AS peers, median(peer_price) AS median_price,
        price / median_price AS price_ratio
    FROM {_PRICED_HOTELS} LEFT JOIN (
        SELECT a.hotel_id, CAST(b.price AS DOUBLE) AS peer_price
        FROM {_pairs(_PRICED_HOTELS, _PRICED_HOTELS, 5)}
        WHERE a.hotel_id <> b.hotel_id AND abs(a.stars - b.stars) <= 1
    ) USING (hotel_id)
    WHERE stars IS NOT NULL GROUP BY hotel_id, price
"""

PRICE_AUTOCORRELATION = f"""
    WITH centred AS MATERIALIZED (
        SELECT hotel_id, lat, lon, price, ln(price) - avg(ln(price)) OVER () AS z
        FROM {_PRICED_HOTELS}
    ), products AS (
        SELECT km, a.z * b.z AS product FROM {_pairs("centred", "centred", 50)}
        WHERE a.hotel_id < b.hotel_id
    )
    SELECT radius_km, count(km) AS pairs, avg(product)
        / (SELECT avg(z * z) FROM centred HAVING min(price) < max(price)) AS autocorrelation
    FROM {STANDARD_RADII} LEFT JOIN products ON km <= radius_km GROUP BY radius_km
"""

NEAREST_HOTEL = f"""
    SELECT restaurant_id, best.hotel_id, best.km AS distance_km
    FROM {RESTAURANTS} LEFT JOIN (
        SELECT restaurant_id,
            min({{'rounded': round(km, 6), 'hotel_id': hotel_id, 'km': km}}) AS best
        FROM (SELECT restaurant_id, hotel_id, {km("r", "h")} AS km FROM {RESTAURANTS} r, {HOTELS} h)
        GROUP BY ALL
    ) USING (restaurant_id)
"""

RESTAURANTS_NEAR_TOP_HOTEL = f"""
    SELECT restaurant_id, name, lat, lon FROM {RESTAURANTS} WHERE restaurant_id IN (
        SELECT a.restaurant_id FROM {_pairs(RESTAURANTS, points("hotels", "stars = 5"), 50)}
    )
"""

DELIVERY_REACH = f"""
    SELECT a.restaurant_id, b.hotel_id, km AS distance_km
    FROM {_pairs(points("restaurants", valid_radius_sql("delivery_km")), HOTELS, "a.delivery_km")}
"""

RESTAURANT_GUEST_SHARE = f"""
    SELECT restaurant_id, count(part) AS hotels, coalesce(sum(part), 0) AS rooms_share
    FROM {RESTAURANTS} LEFT JOIN (
        SELECT a.restaurant_id,
            b.rooms / (km + 0.1e0) / sum(1 / (km + 0.1e0)) OVER (PARTITION BY b.hotel_id) AS part
        FROM {_pairs(RESTAURANTS, points("hotels", "rooms > 0"), 1)}
    ) USING (restaurant_id) GROUP BY ALL
"""

_UNRATED = points("restaurants", f"NOT {between('rating', 1, 5)}")

INTERPOLATE_RATINGS = f"""
    SELECT restaurant_id, count(km) AS neighbors,
        weighted_avg(b.rating, pow(greatest(km, 0.01e0), -2)) AS estimated_rating
    FROM {_UNRATED} LEFT JOIN
        {_k_nearest_sql(_UNRATED, "restaurant_id", _RATED_RESTAURANTS, "restaurant_id", 5, k=8)}
    USING (restaurant_id) GROUP BY ALL
"""

COMPETITOR_PAIRS = f"""
    SELECT a.restaurant_id AS first_id, b.restaurant_id AS second_id, a.cuisine, km AS distance_km
    FROM {_pairs(_CUISINES, _CUISINES, 0.1)} WHERE first_id < second_id AND a.cuisine = b.cuisine
"""

SIMILAR_RESTAURANTS_NEARBY = f"""
    WITH tagged AS MATERIALIZED (
        SELECT restaurant_id, lat, lon, list_distinct(list_filter(
            list_transform(tags, lambda t: lower(trim(t, ' '))), lambda t: t <> '')) AS tags
        FROM {RESTAURANTS}
    )
    SELECT a.restaurant_id AS first_id, b.restaurant_id AS second_id,
        len(list_intersect(a.tags, b.tags)) / len(list_distinct(a.tags || b.tags)) AS similarity,
        km AS distance_km
    FROM {_pairs("tagged", "tagged", 1)}
    WHERE first_id < second_id AND len(list_intersect(a.tags, b.tags)) >= 2 AND similarity >= 0.5
"""

CUISINE_COLOCATION = f"""
    WITH sized AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY cuisine) AS total FROM {_CUISINES}
    )
    SELECT a.cuisine AS cuisine_a, b.cuisine AS cuisine_b, count(*) AS pairs,
        count(DISTINCT a.restaurant_id) / min(a.total) AS share_a,
        count(DISTINCT b.restaurant_id) / min(b.total) AS share_b,
        least(share_a, share_b) AS participation
    FROM {_pairs("sized", "sized", 0.1)} WHERE cuisine_a < cuisine_b GROUP BY cuisine_a, cuisine_b
"""

COORDINATE_AUDIT = f"""
    WITH places AS (
        SELECT *, count(*) OVER (PARTITION BY source, lat, lon) AS stack FROM (
            SELECT 'restaurant' AS source, restaurant_id AS place_id, town_id, lat, lon
            FROM restaurants
            UNION ALL SELECT 'hotel', hotel_id, town_id, lat, lon FROM hotels
        )
    )
    SELECT source, place_id,
        CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN 'missing'
            WHEN p.lat = 0 AND p.lon = 0 THEN 'zero'
            WHEN NOT coalesce({km("p", "t")} <= 50, false)
                AND CASE WHEN {valid_position_sql("p", "lon", "lat")} AND {valid_position_sql("t")}
                    THEN {haversine_sql("p.lon", "p.lat", "t.lat", "t.lon")} END <= 50 THEN 'swapped'
            WHEN NOT {valid_position_sql("p")} THEN 'out_of_range'
            WHEN {km("p", "t")} > 50 THEN 'far'
            WHEN stack >= 5 THEN 'stacked' END AS finding
    FROM places p LEFT JOIN {TOWNS} t USING (town_id) WHERE finding IS NOT NULL
"""

ASSIGN_TOWNS = f"""
    SELECT restaurant_id, b.town_id AS nearest_town_id, km AS distance_km,
        CASE WHEN km IS NULL THEN 'no_town' WHEN r.town_id IS NULL THEN 'filled'
            WHEN r.town_id = b.town_id THEN 'confirmed' ELSE 'differs' END AS status
    FROM {RESTAURANTS} r
    LEFT JOIN {_k_nearest_sql(RESTAURANTS, "restaurant_id", TOWNS, "town_id", 50)} USING (restaurant_id)
"""

CROSS_MATCH_LISTINGS = f"""
    SELECT listing_id, partner, matched_hotel_id, distance_km
    FROM {points("partner_listings")} LEFT JOIN (
        SELECT a.listing_id, b.hotel_id AS matched_hotel_id, km AS distance_km
        FROM {_pairs(points("partner_listings"), HOTELS, 0.1)}
        QUALIFY row_number() OVER (PARTITION BY a.listing_id ORDER BY round(km, 6), b.hotel_id) = 1
            AND row_number() OVER (
                PARTITION BY a.partner, b.hotel_id ORDER BY round(km, 6), a.listing_id) = 1
    ) USING (listing_id)
"""

ISOLATED_RESTAURANTS = f"""
    SELECT CAST(row_number() OVER (
            ORDER BY round(isolation_km, 6) DESC, restaurant_id) AS INT) AS isolation_rank, *
    FROM (
        SELECT a.restaurant_id, min({km("a", "b")}, 3)[3] AS isolation_km
        FROM {RESTAURANTS} a, {RESTAURANTS} b WHERE a.restaurant_id <> b.restaurant_id GROUP BY ALL
    ) WHERE isolation_km IS NOT NULL QUALIFY isolation_rank <= 100
"""

# Connected components: propagates the minimum label from `seeds(node, label)` along the edges in
# `links(a, b)`, which must be listed in both directions.
_COMPONENT_LABELS_CTE = """labels(node, label) USING KEY (node) AS (
    SELECT * FROM seeds
    UNION ALL
    SELECT links.b, min(offered.label)
    FROM labels offered JOIN links ON links.a = offered.node
    LEFT JOIN recurring.labels held ON held.node = links.b
    WHERE held.label IS NULL OR offered.label < held.label GROUP BY ALL
)"""

MERGE_DUPLICATE_RESTAURANTS = rf"""
    WITH RECURSIVE named AS MATERIALIZED (
        SELECT restaurant_id, lat, lon,
            regexp_replace(lower(name), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS clean
        FROM {RESTAURANTS} WHERE clean <> ''
    ), candidates AS (
        SELECT p.a.restaurant_id AS a, p.b.restaurant_id AS b, p.a.clean AS x, p.b.clean AS y
        FROM {_pairs("named", "named", 0.1)} p WHERE abs(length(x) - length(y)) <= 1
    ), links AS MATERIALIZED (
        SELECT DISTINCT a, b
        FROM (SELECT *, unnest(range(greatest(length(x), length(y)))) AS i FROM candidates)
        WHERE left(x, i) = left(y, i) AND (substr(x, i + 2) = substr(y, i + 2)
            OR substr(x, i + 2) = substr(y, i + 1) OR substr(x, i + 1) = substr(y, i + 2))
    ), seeds AS (SELECT restaurant_id AS node, restaurant_id AS label FROM restaurants), {_COMPONENT_LABELS_CTE}
    SELECT node AS restaurant_id, label AS survivor_id,
        count(*) OVER (PARTITION BY label) AS group_size
    FROM labels
"""

PROXIMITY_CLUSTERS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED (
        SELECT 'restaurant ' || p.a.restaurant_id AS a, 'hotel ' || p.b.hotel_id AS b, p.b.hotel_id
        FROM {_pairs(RESTAURANTS, HOTELS, 1)} p
    ), links AS MATERIALIZED (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs),
    seeds AS (SELECT DISTINCT b AS node, hotel_id AS label FROM pairs), {_COMPONENT_LABELS_CTE}
    SELECT split_part(node, ' ', 1) AS source, CAST(split_part(node, ' ', 2) AS BIGINT) AS place_id,
        label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size
    FROM labels
"""

DENSITY_CLUSTERS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED (
        SELECT p.a.restaurant_id AS a, p.b.restaurant_id AS b
        FROM {_pairs(RESTAURANTS, RESTAURANTS, 0.1)} p
    ), seeds AS MATERIALIZED (
        SELECT a AS node, a AS label FROM pairs GROUP BY a HAVING count(*) >= 5
    ),
    links AS MATERIALIZED (
        SELECT * FROM pairs WHERE a IN (SELECT node FROM seeds) AND b IN (SELECT node FROM seeds)
    ), {_COMPONENT_LABELS_CTE}
    SELECT a AS restaurant_id,
        CASE WHEN count(*) >= 5 THEN 'core' WHEN count(label) > 0 THEN 'border'
            ELSE 'noise' END AS role,
        min(label) AS cluster_id
    FROM pairs LEFT JOIN labels ON node = b GROUP BY a
"""

ROUTES_FROM_AIRPORTS = f"""
    WITH RECURSIVE legs AS MATERIALIZED (
        SELECT a.town_id AS origin, b.town_id AS goal, km FROM {_pairs(TOWNS, TOWNS, 50)}
    ), routes(town_id, route_km) USING KEY (town_id) AS (
        SELECT a.town_id, min(km) FROM {_pairs(TOWNS, points("airports"), 50)} GROUP BY ALL
        UNION ALL
        SELECT goal, min(offered.route_km + km)
        FROM routes offered JOIN legs ON origin = offered.town_id
        LEFT JOIN recurring.routes held ON held.town_id = goal
        WHERE held.route_km IS NULL OR offered.route_km + km < held.route_km GROUP BY ALL
    )
    SELECT town_id, route_km FROM {TOWNS} LEFT JOIN routes USING (town_id)
"""

TOWN_FOOTPRINT = f"""
    WITH members AS (
        SELECT town_id, lat, lon,
            coalesce(lead(lon) OVER eastward, first(lon) OVER eastward + 360) - lon AS gap
        FROM {points("restaurants", "town_id IS NOT NULL")}
        WINDOW eastward AS (PARTITION BY town_id ORDER BY lon)
    ), means AS (
        SELECT town_id, avg(cos(radians(lat)) * cos(radians(lon))) AS x,
            avg(cos(radians(lat)) * sin(radians(lon))) AS y, avg(sin(radians(lat))) AS z
        FROM members GROUP BY ALL
    ), centres AS (
        SELECT town_id, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon
        FROM means WHERE sqrt(x * x + y * y + z * z) >= 1e-9
    )
    SELECT town_id, count(*) AS restaurants, c.lat AS centre_lat, c.lon AS centre_lon,
        round(max({km("c", "m")}), 6) AS reach_km, abs(round(360 - max(gap), 6)) AS lon_span
    FROM members m LEFT JOIN centres c USING (town_id) GROUP BY ALL
"""

PICKED_HOTEL_DISTANCE = f"""
    SELECT DISTINCT search_id, picked_hotel_id AS hotel_id, {km("s", "h")} AS distance_km,
        CASE WHEN {valid_radius_sql("radius_km")} THEN distance_km <= radius_km END AS within_radius
    FROM searches s LEFT JOIN hotels h ON h.hotel_id = picked_hotel_id
    WHERE picked_hotel_id IS NOT NULL
"""

_VALID_RADIUS_SEARCHES = (
    f"(SELECT * FROM {SEARCHES} WHERE {valid_radius_sql('radius_km')})"
)

ANSWER_SEARCHES = f"""
    SELECT DISTINCT search_id,
        CASE WHEN NOT {valid_position_sql("s")} THEN 'bad_position' WHEN {valid_radius_sql("radius_km")} THEN 'ok'
            ELSE 'bad_radius' END AS status,
        if(status = 'ok', coalesce(found, 0), NULL) AS hotels,
        cheapest.id AS cheapest_hotel_id, cheapest.price AS lowest_price
    FROM searches s LEFT JOIN (
        SELECT a.search_id, count(*) AS found,
            min({{'price': b.price, 'id': b.hotel_id}}) FILTER (b.price > 0) AS cheapest
        FROM {_pairs(_VALID_RADIUS_SEARCHES, HOTELS, "a.radius_km")} GROUP BY ALL
    ) USING (search_id)
"""

SEARCHES_AS_OF = f"""
    WITH states AS MATERIALIZED (
        SELECT *, lead(changed_at) OVER (
            PARTITION BY hotel_id ORDER BY changed_at NULLS FIRST, change_id) AS replaced_at
        FROM (
            SELECT DISTINCT hotel_id, lat, lon, price, is_deleted, changed_at, change_id
            FROM hotel_changes
            UNION ALL SELECT hotel_id, lat, lon, price, false, NULL, NULL FROM hotels
        )
    )
    SELECT search_id, count(km) AS hotels, min(b.price) FILTER (b.price > 0) AS lowest_price
    FROM {SEARCHES} LEFT JOIN (
        SELECT *, a.search_id FROM {_pairs(SEARCHES, points("states", "NOT is_deleted"), 1)}
        WHERE coalesce(b.changed_at <= a.searched_at, true)
            AND coalesce(a.searched_at < b.replaced_at, true)
    ) USING (search_id) GROUP BY ALL
"""

STAY_AND_DINE = f"""
    WITH dinners AS MATERIALIZED (
        SELECT a.hotel_id, b.restaurant_id, km
        FROM {_pairs(HOTELS, points("restaurants", between("rating", 4, 5)), 1)}
        QUALIFY rank() OVER (PARTITION BY a.hotel_id ORDER BY round(km * 1e6)) = 1
    )
    SELECT a.search_id, hotel_id, restaurant_id, stay.km + dinners.km AS total_km
    FROM {_pairs(SEARCHES, HOTELS, 1)} stay JOIN dinners ON hotel_id = b.hotel_id
    QUALIFY row_number() OVER (PARTITION BY a.search_id
        ORDER BY round(stay.km * 1e6) + round(dinners.km * 1e6), hotel_id, restaurant_id) = 1
"""

HOTEL_CATCHMENT = f"""
    SELECT hotel_id, count(km) AS searches, count(*) FILTER (a.picked_hotel_id = hotel_id) AS won,
        count(*) FILTER (a.picked_hotel_id <> hotel_id) AS lost
    FROM {HOTELS}
    LEFT JOIN {_k_nearest_sql(SEARCHES, "search_id", HOTELS, "hotel_id", 5)} ON b.hotel_id = hotel_id
    GROUP BY ALL
"""

DEVICE_TRAVEL = f"""
    WITH hops AS (
        SELECT device_id, coalesce({km("a", "b")}, 0) AS km,
            (epoch_us(b.searched_at) - epoch_us(a.searched_at)) / 3600e6 AS hours
        FROM (
            SELECT device_id, s AS b,
                lag(s) OVER (PARTITION BY device_id ORDER BY searched_at, search_id) AS a
            FROM {SEARCHES} s WHERE device_id IS NOT NULL
        )
    )
    SELECT device_id, count(*) AS searches, sum(km) AS total_km, max(km) AS longest_km,
        count(*) FILTER (km > 50 AND (hours = 0 OR km / hours > 1000)) AS jumps
    FROM hops GROUP BY ALL
"""

DENSITY_PYRAMID = f"""
    SELECT cells_per_degree, {cell("cells_per_degree")},
        count(restaurant_id) AS restaurants, count(hotel_id) AS hotels
    FROM (FROM {RESTAURANTS} UNION ALL BY NAME FROM {HOTELS}) p,
        unnest([0.1e0, 1, 10, 100, 1000, 10000]) levels(cells_per_degree)
    GROUP BY ALL
"""

SEARCH_HOT_SPOTS = f"""
    WITH cells AS MATERIALIZED (
        SELECT {cell(100)}, count(*) AS searches FROM {SEARCHES} p GROUP BY ALL
    ),
    overall AS (SELECT count(*) AS n, avg(searches) AS m, stddev_pop(searches) AS s FROM cells),
    around AS (
        SELECT a.*, count(*) AS w, sum(b.searches) AS t
        FROM cells a JOIN cells b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
        WHERE abs(a.cell_x - b.cell_x) IN (0, 1, 35999) GROUP BY ALL
    )
    SELECT cell_y, cell_x, searches,
        CASE WHEN s > 0 AND w < n
            THEN (t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z_score
    FROM around, overall
"""

PAIR_DISTANCE_HISTOGRAM = f"""
    SELECT CAST(upper_km AS INT) AS upper_km, count(km) AS pairs,
        CAST(sum(count(km)) OVER (ORDER BY upper_km) AS BIGINT) AS cumulative_pairs,
        cumulative_pairs / (SELECT nullif(count(*), 0) FROM {RESTAURANTS}) AS hotels_per_restaurant
    FROM range(1, 51) bands(upper_km)
    LEFT JOIN {_pairs(RESTAURANTS, HOTELS, 50)} ON greatest(ceil(km), 1) = upper_km
    GROUP BY bands.upper_km
"""

SEARCH_SUPPLY_GAPS = f"""
    SELECT cell_y, cell_x, count(*) AS searches, count(*) FILTER (NOT served) AS unserved_searches,
        unserved_searches / count(*) AS unserved_share
    FROM (
        SELECT {cell(10, "s")},
            EXISTS (FROM {HOTELS} h WHERE {near("s", "h", "s.radius_km")}) AS served
        FROM {SEARCHES} s WHERE {valid_radius_sql("s.radius_km")}
    )
    GROUP BY cell_y, cell_x HAVING unserved_searches >= 5
"""

DEVICE_ENCOUNTERS = f"""
    SELECT a.device_id AS first_device_id, b.device_id AS second_device_id, count(*) AS encounters,
        min(least(a.searched_at, b.searched_at)) AS first_at,
        max(greatest(a.searched_at, b.searched_at)) AS last_at, min({km("a", "b")}) AS closest_km
    FROM {SEARCHES} a JOIN {SEARCHES} b ON epoch_us(b.searched_at)
        BETWEEN epoch_us(a.searched_at) - 300000000 AND epoch_us(a.searched_at) + 300000000
    WHERE a.device_id < b.device_id AND {km("a", "b")} <= 0.1
    GROUP BY ALL
"""


def _bearing_sql(a: str, b: str) -> str:
    """Return SQL for the initial bearing, in radians, from row ``a`` to row ``b``."""
    lat_a = f"radians({a}.lat)"
    lat_b = f"radians({b}.lat)"
    dlon = f"radians({b}.lon - {a}.lon)"
    north = f"sin({lat_b} - {lat_a}) + 2 * sin({lat_a}) * cos({lat_b}) * pow(sin({dlon} / 2), 2)"
    return f"atan2(sin({dlon}) * cos({lat_b}), {north})"


RESTAURANTS_ALONG_ROUTES = f"""
    WITH routes AS (
        SELECT t, a, {km("t", "a")} AS km FROM {TOWNS} t, {points("airports")} a
        QUALIFY row_number() OVER (PARTITION BY t.town_id ORDER BY round(km, 6), a.airport_id) = 1
    ), measured AS (
        SELECT t.town_id, a.airport_id, r.restaurant_id, {km("t", "r")} / 6371 AS angle,
            {_bearing_sql("t", "r")} - {_bearing_sql("t", "a")} AS turn,
            6371 * atan2(sin(angle) * cos(turn), cos(angle)) AS along_km,
            least({km("t", "r")}, {km("a", "r")},
                if(along_km > 0 AND along_km < km, 6371 * abs(asin(sin(angle) * sin(turn))), NULL)
            ) AS distance_km
        FROM routes, {RESTAURANTS} r WHERE km < 6371 * pi() - 1e-6
    )
    SELECT town_id, airport_id, restaurant_id, distance_km FROM measured WHERE distance_km <= 1
"""
