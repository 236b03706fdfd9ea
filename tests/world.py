"""Small test datasets covering edge cases. All places, names and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from arcmatch.sources.tables import SCHEMAS, table_path
from tests.support import (
    EDGE_CASE_LOCATIONS,
    create_arrow_table,
    generate_edge_case_positions,
    near,
)

START = datetime(2025, 3, 21, tzinfo=UTC)

NAMES = [
    *(
        None,
        "",
        "  padded  ",
        "comma, inside",
        'a "quoted" word',
        "back\\slash",
        "two\r\nlines",
    ),
    *(
        "Zélü Inn",
        "zélü-inn",
        "Zelü Inn",
        "Zél Inn",
        "ぽぎ 🍜",
        "ぽぎぽ",
        "A",
        "b",
        "...",
        "long" * 60,
    ),
]

CUISINES = [
    None,
    "",
    " ",
    "Pizza",
    " pizza ",
    "CRÊPES",
    "crepes",
    "soup",
    "grill",
    "vegan",
    "cafe",
]

TAGS = [None, "", "wifi", " WiFi", "bar", "terrace", "café", "cafe", "late night"]

CSV_LINES = [
    *(
        "lat,lon,name",
        " lat,lon,name",
        None,
        "",
        "1,2",
        "1,2,a,b",
        "1;2;a",
        "1,5,2,5,comma",
    ),
    *("1,2,plain", "1,2,plain", "1,2,", '1,2,""', " -1.5 , +2 , spaced ", ".5,3.,dots"),
    *(
        '"1","2","say ""hi"", twice"',
        '" 1 ",2,"two\nlines"',
        "1,2,back\\",
        '1,2,"back\\"',
    ),
    *(
        "1e-2,1E+2,e",
        "90,-180,🍜",
        ",,x",
        "NaN,1,x",
        "1,Infinity,x",
        "1f,2,x",
        "0x1,2,x",
    ),
    *("١,2,x", "\t1,2,x", "1°N,2,x", ".,1,x"),
    *("90.000001,0,x", "0,-181,x", "1e300,0,x"),
]


def write(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(table, []), schema),
            table_path(data_dir, table),
        )
    return str(data_dir)


def generate_dense_town(seed=3):
    """Generate a town with millions of restaurant-hotel pairs.

    A third of the restaurants have the same coordinates as one of the hotels.
    """
    rng = random.Random(seed)

    def generate_places(entity, num_random, num_colocated):
        positions = [near(rng, (5, 180), 2) for _ in range(num_random)] + [
            (5.0, 179.99)
        ] * num_colocated
        return [
            {f"{entity}_id": row_id, "lat": lat, "lon": lon, "stars": min(row_id, 1)}
            for row_id, (lat, lon) in enumerate(positions)
        ]

    return {
        "restaurants": generate_places("restaurant", 2400, 1200),
        "hotels": generate_places("hotel", 1300, 1),
    }


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    choice = rng.choice

    def random_town_id():
        return choice([None, 0, 1, 2, 3, 4, 4, 4, 5, 999])

    def random_price():
        return choice([None, 0, -1, 50, 50, 80, 120, 9000])

    def random_hotel_id():
        return choice([3, rng.randrange(150)])

    def random_tags():
        return choice([None, rng.choices(TAGS, k=rng.randrange(7))])

    def random_timestamps():
        event_time = START + timedelta(minutes=10 * rng.randrange(300))
        delay_seconds = choice([1, 1, 1, 900, 3600, -3600, 3601, -3601, 200_000])
        return event_time, event_time + timedelta(seconds=delay_seconds)

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    def generate_scenario_points(scenarios):
        rows = [
            (choice(scenarios), *pos, choice(NAMES))
            for pos in generate_edge_case_positions(rng, 10)
        ]
        for i, center in enumerate([*EDGE_CASE_LOCATIONS, (75.0, 9.0), (86.0, -179.9)]):
            rows += [
                (10 + i, *near(rng, center, choice([0.05, 3, 40])), "a")
                for _ in range(12)
            ]
        return add_duplicates(rows)

    stars = [None, 1, 2, 3, 5]
    device_ids = [None, 1, 1, 1, 2, 3]
    ratings = [None, math.nan, 0.0, 1.0, 3.3, 4.0, 4.6, 5.0, 5.5]
    radii = [
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        0.01,
        0.1,
        1.0,
        1.0,
        2.5,
        50.0,
        500.0,
        30000.0,
    ]
    restaurants = [
        (
            i - 9,
            choice(NAMES),
            *pos,
            random_town_id(),
            choice(CUISINES),
            choice(ratings),
            choice(radii),
            random_tags(),
        )
        for i, pos in enumerate(
            generate_edge_case_positions(rng, 20) + [(16.4, 48.2)] * 6
        )
    ]
    hotels = [
        (
            i,
            choice(NAMES),
            *pos,
            random_town_id(),
            choice(stars),
            choice([None, 0, 9, 80]),
            random_price(),
        )
        for i, pos in enumerate(generate_edge_case_positions(rng, 12))
    ]
    searches = [
        (
            i,
            choice(device_ids),
            *random_timestamps(),
            *pos,
            choice(radii),
            random_town_id(),
            choice([None, i]),
        )
        for i, pos in enumerate(generate_edge_case_positions(rng, 40))
    ]
    changes = [
        (
            i,
            random_hotel_id(),
            *random_timestamps(),
            rng.random() < 0.2,
            choice(NAMES),
            *pos,
            random_price(),
        )
        for i, pos in enumerate(generate_edge_case_positions(rng, 10))
    ]
    listings = [
        (
            i,
            choice(["a", "A", "b"]),
            choice(NAMES),
            *pos,
            rng.random() < 0.6,
            choice([None, i]),
        )
        for i, pos in enumerate(generate_edge_case_positions(rng, 10))
    ]
    road_positions = [near(rng, (12.0, 178.0 + step / 4), 6) for step in range(24)]
    towns = [
        (i, "Town", choice([None, "North", "north", "South"]), *pos)
        for i, pos in enumerate(
            [*EDGE_CASE_LOCATIONS, (None, None), *road_positions, road_positions[9]]
        )
    ]
    return {
        "restaurants": restaurants,
        "hotels": hotels,
        "left_points": generate_scenario_points([1, 2, 3]),
        "right_points": generate_scenario_points([1, 2, 4]),
        "searches": add_duplicates(searches),
        "hotel_changes": add_duplicates(changes),
        "partner_listings": listings,
        "point_lines": [(i, "upload.csv", line) for i, line in enumerate(CSV_LINES)],
        "towns": towns,
        "airports": [
            (1, "Road", 12.1, 177.9),
            (2, "Pole", 89.8, -100.0),
            (3, "Far", -40.0, -60.0),
        ],
    }
