import itertools
import math
from collections import Counter

import pytest

from arcmatch import InvalidInputError, as_points
from arcmatch.jobs.ingest import generate_points
from arcmatch.operators.points import union_points
from arcmatch.plans.limits import TASK_ROWS
from arcmatch.sources.batches import BatchTable, KeyedTable
from arcmatch.sources.csv_lines import parse_point_lines
from arcmatch.sources.files import FORMATS, write_files
from arcmatch.sources.parts import StaticPlacesTable
from arcmatch.sources.synthetic import Box, generate_uniform_points
from arcmatch.sources.tables import read_table
from tests.support import assert_same_rows, create_df, collect_rows
from tests.world import NAMES, START

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("file_format", FORMATS)
def test_file_round_trip_is_lossless(spark, tmp_path, file_format):
    # Synthetic names: every three-character combination that exercises quoting and escaping.
    special_names = [
        "".join(chars) for chars in itertools.product('",\\\r\n a#', repeat=3)
    ]
    names = [*NAMES, *special_names, '"', '""', "\\N", "null", "\ufeff", "\x00"]
    timestamp = START.replace(microsecond=123456)
    rows = [
        (name, math.pi * 10.0 ** (n % 40 - 20), timestamp, name)
        for n, name in enumerate(names)
    ]
    df = create_df(
        spark, rows, "first STRING, number DOUBLE, at TIMESTAMP, last STRING"
    )
    write_files(df.limit(5), str(tmp_path), file_format)
    actual = write_files(df, str(tmp_path), file_format)
    assert Counter(collect_rows(actual)) == Counter(collect_rows(df))


def test_as_points_casts_and_validates_coordinates(spark):
    rows = [(1, "1.5", "2"), (2, "north", "2"), (3, "91", "0")]
    df = create_df(spark, rows, "id INT, y STRING, x STRING")
    assert_same_rows(as_points(df, lat="y", lon="x"), [(1, 1.5, 2.0)])
    with pytest.raises(InvalidInputError):
        as_points(df, lat="y", lon="x", on_invalid="fail")


def test_union_resolves_columns_by_name(spark):
    points = create_df(spark, [(1, 2.0, 3.0)])
    assert_same_rows(
        union_points(points, points.select("lon", "lat", "id")), [(1, 2.0, 3.0)] * 2
    )


def test_long_fields_are_parsed_without_truncation(spark):
    name = 'a,"' * 100_000
    escaped_name = name.replace('"', '""')
    lines = create_df(
        spark, [(f'1,2,"{escaped_name}"',), ("1e999,0,x",)], "line STRING"
    )
    parsed = parse_point_lines(lines).select("status", "name")
    assert_same_rows(parsed, [("ok", name), ("out_of_range", None)])


def test_generated_points_are_uniform_within_bounding_box(spark, folders):
    count = read_table(spark, folders["medium"], "restaurants").count()
    points = generate_points(spark, folders["medium"]).collect()
    assert sorted(point[:2] for point in points) == [
        (n, f"L-{n}") for n in range(count)
    ]
    assert all(round(value, 6) == value for point in points for value in point[2:])
    cell_counts = Counter((point.lat // 17.5, point.lon // 35) for point in points)
    assert set(cell_counts) == set(itertools.product(range(-2, 2), repeat=2))
    assert all(
        abs(size - count / 16) < 4 * math.sqrt(count / 16)
        for size in cell_counts.values()
    )


def test_generated_points_depend_only_on_seed_and_id(spark):
    antimeridian_box = Box(-1, 1, 179, -179)
    small, large = (
        set(collect_rows(generate_uniform_points(spark, n, antimeridian_box, seed=1)))
        for n in (9, 99)
    )
    reseeded = set(
        collect_rows(generate_uniform_points(spark, 9, antimeridian_box, seed=2))
    )
    assert small < large and not small & reseeded
    assert {lon > 0 for *_, lon in large} == {True, False}
    assert all(179 <= abs(lon) <= 180 for *_, lon in large)
    with pytest.raises(ValueError, match="globe"):
        generate_uniform_points(spark, 1, Box(0, 91, 0, 1))


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    table.write(spark.range(2), 0)
    table.write(spark.range(5, 7), 1)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0,), (1,)])
    table.write(spark.range(5, 6), 1)
    assert_same_rows(table.read(), [(0,), (1,), (5,)])


def test_keyed_table_keeps_latest_version_after_compaction(spark, tmp_path):
    schema = "id BIGINT, version INT, value STRING"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], ["version"], compact_every=2
    )
    table.initialize(create_df(spark, [(1, None, "start"), (2, None, "start")], schema))
    batches = [
        (0, (1, 5, "new")),
        (1, (3, 1, "added")),
        (1, (3, 1, "added")),
        (2, (1, 4, "late")),
    ]
    for batch_id, row in batches:
        table.upsert(create_df(spark, [row], schema), batch_id)
    assert_same_rows(table.read(), [(1, 5, "new"), (2, None, "start"), (3, 1, "added")])
    assert_same_rows(
        table.read(before=1, among=spark.range(2, 4)), [(2, None, "start")]
    )
    assert not any("batch=0" in path for path in table.read().inputFiles())


def test_point_lookup_reads_only_nearby_partitions_and_places(spark, tmp_path):
    spark.conf.set(TASK_ROWS.key, "100")
    places = spark.range(1800).selectExpr("id", "0.1D AS lat", "id / 5 - 180 AS lon")
    table = StaticPlacesTable(places, 1.0, str(tmp_path))
    nearby = table.around(create_df(spark, [(0, 0.1, 179.999)]))
    assert (
        len(list(tmp_path.glob("parts=18/part=*"))) == 18
        and len(nearby.inputFiles()) <= 2
    )
    assert {0} <= {row.id for row in nearby.collect()} <= {0, 1, 1799}
    assert table.around(create_df(spark, [])).collect() == []


def test_keyed_table_lookup_reads_single_partition(spark, tmp_path):
    spark.conf.set(TASK_ROWS.key, "100")
    table = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    table.initialize(spark.range(1000))
    actual = table.read(among=create_df(spark, [(7,)], "id INT"))
    assert collect_rows(actual) == [(7,)] and len(actual.inputFiles()) == 1
