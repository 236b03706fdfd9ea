"""Pure Python reference geometry, and helpers for building and comparing test data."""

import math
import random
import uuid
from collections import namedtuple

import duckdb
import pyarrow as pa

from arcmatch.sources.tables import SCHEMAS, table_path

Point = namedtuple("Point", "id lat lon")

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"

INVALID_POSITIONS = [
    (None, None),
    (None, 1.0),
    (math.nan, 0.0),
    (0.0, math.nan),
    (math.inf, 0.0),
    (0.0, -math.inf),
    (90.000001, 0.0),
    (0.0, -180.5),
]

# The origin, the antimeridian, both poles and a typical mid-latitude location.
EDGE_CASE_LOCATIONS = [
    (0.0, 0.0),
    (12.0, 180.0),
    (90.0, 0.0),
    (-89.995, 40.0),
    (48.2, 16.4),
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def is_valid(point):
    return (
        None not in (point.lat, point.lon)
        and abs(point.lat) <= 90
        and abs(point.lon) <= 180
    )


def km(a, b):
    """Return the great-circle distance in kilometers.

    Uses the arctangent formula, which is independent of the library's implementation.
    """
    lat_a, lat_b, delta_lon = map(math.radians, (a.lat, b.lat, b.lon - a.lon))
    east = math.cos(lat_b) * math.sin(delta_lon)
    north = math.cos(lat_a) * math.sin(lat_b) - math.sin(lat_a) * math.cos(
        lat_b
    ) * math.cos(delta_lon)
    cos_angle = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(delta_lon)
    return 6371 * math.atan2(math.hypot(east, north), cos_angle)


def around(point, candidates, radius_km):
    return [
        candidate
        for candidate in candidates
        if is_valid(candidate) and km(point, candidate) <= radius_km
    ]


def near(rng, center, spread_km):
    """Sample a position roughly ``spread_km`` from ``center``, possibly across a pole."""
    lat, lon = map(math.radians, center)
    vector = math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    x, y, z = (component + rng.gauss(0, spread_km / 6371) for component in vector)
    angles = math.atan2(z, math.hypot(x, y)), math.atan2(y, x)
    return tuple(round(math.degrees(angle), 6) for angle in angles)


def generate_edge_case_positions(rng, per_place):
    """Generate edge-case positions in random order.

    Includes a cluster at each edge-case location, a dense hotspot, exact duplicates,
    outliers, boundary values and invalid coordinates.
    """
    positions = [
        near(rng, location, rng.choice([0.05, 0.6, 0.6, 12]))
        for location in EDGE_CASE_LOCATIONS
        for _ in range(per_place)
    ]
    positions += [
        near(rng, EDGE_CASE_LOCATIONS[-1], 0.004) for _ in range(2 * per_place)
    ]
    positions += [EDGE_CASE_LOCATIONS[-1]] * per_place
    positions += [near(rng, (0, 0), 9000) for _ in range(per_place // 2)]
    positions += [
        (12.0, 180.0),
        (12.001, -180.0),
        (90.0, 77.0),
        (0.0, 0.0),
        (-0.0, -0.0),
    ]
    positions += INVALID_POSITIONS
    rng.shuffle(positions)
    return positions


def generate_edge_case_points(seed, per_place=30):
    positions = generate_edge_case_positions(random.Random(seed), per_place)
    return [Point(i - 20, *position) for i, position in enumerate(positions)]


def create_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    fields = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark, rows, schema="id BIGINT, lat DOUBLE, lon DOUBLE"):
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(query))


def plain(table):
    """Cast Arrow timestamp columns to epoch microseconds so comparisons ignore time zones."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def collect_rows(result):
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = plain(result if isinstance(result, pa.Table) else result.toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that two DataFrames, Arrow tables or lists have the same rows, ignoring order.

    Duplicates count. Floats use a tolerance of 1e-9 (one micrometer for distances in km).
    """

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = (value for value in row if isinstance(value, float))
        return non_floats, [
            1e300 if math.isnan(value) else round(value, 7) for value in floats
        ]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual, expected = (
        sorted(collect_rows(side), key=sort_key) for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffled_rows(spark, action):
    """Run ``action`` and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    executed_stages = (
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    )
    return result, sum(
        store.lastStageAttempt(info.stageId).shuffleWriteRecords()
        for info in executed_stages
    )
