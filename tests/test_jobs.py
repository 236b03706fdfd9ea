"""Test batch job outputs, failure recovery and idempotency."""

import json
import os
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from arcmatch import InvalidInputError
from arcmatch.cli import main
from arcmatch.functions.sql import FINAL_HOTELS, RESTAURANTS, km, near, points
from arcmatch.jobs import sql
from arcmatch.jobs.daily_matches import read_daily_matches
from arcmatch.jobs.hotel_feed import PairStore, run_hotel_upsert
from arcmatch.jobs.pairs import PointSource, distance_join_all_pairs, run_distance_join
from arcmatch.jobs.tiles import read_bounding_box, store_places_by_tile
from arcmatch.operators.grid import grid_distance_join
from arcmatch.sources.batches import split_by_arrival
from arcmatch.sources.tables import read_table, table_path
from tests.support import assert_same_rows, collect_rows, run_sql


def arcmatch(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def shops(tmp_path):
    path = tmp_path / "shops.csv"
    path.write_text("code,name,y,x\n1,East,0,179.999\n2,West,0,-179.999\n3,Lost,95,0\n")
    return PointSource(str(path), "shop", "code", "name", "y", "x", "csv")


def test_join_job_overwrites_output_unless_input_is_rejected(spark, tmp_path, shops):
    rivals = replace(shops, label="rival")
    output_path = str(tmp_path / "pairs")
    assert run_distance_join(spark, shops, rivals, 1, output_path).matches == 4
    assert run_distance_join(spark, shops, rivals, 0.1, output_path).matches == 2
    with pytest.raises(InvalidInputError, match="Lost"):
        run_distance_join(spark, shops, rivals, 1, output_path, on_invalid="fail")
    stored = spark.read.parquet(output_path).select("shop_id", "rival_name")
    assert_same_rows(stored, [(1, "East"), (2, "West")])


def test_join_command(spark, tmp_path, folders, caplog):
    input_paths = (
        table_path(folders["odd"], table) for table in ("restaurants", "hotels")
    )
    id_options = "--left-id=restaurant_id", "--right-id=hotel_id"
    arcmatch("join", *input_paths, tmp_path, "--radius-km=1", *id_options)
    expected = run_sql(folders["odd"], sql.DISTANCE_JOIN)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)
    assert f"{len(expected)} pairs" in caplog.text


def test_join_command_rejects_unknown_column(spark, tmp_path, folders, capsys):
    hotels_path = table_path(folders["odd"], "hotels")
    with pytest.raises(SystemExit):
        arcmatch(
            "join",
            hotels_path,
            hotels_path,
            tmp_path,
            "--radius-km=1",
            "--left-id=hotel",
        )
    assert "has no column hotel" in capsys.readouterr().err and not os.listdir(tmp_path)


def test_half_circumference_radius_matches_all_pairs(spark, folders, caplog, tmp_path):
    caplog.set_level("INFO", "arcmatch")
    match_count = distance_join_all_pairs(
        spark, folders["odd"], 20_016, str(tmp_path)
    ).count()
    assert collect_rows(spark.read.json(str(tmp_path / "counts"))) == [
        (match_count, match_count)
    ]
    assert f"{match_count} of {match_count} possible pairs" in caplog.text


@pytest.mark.parametrize("radius", ["-1", "nan", "inf"])
def test_commands_reject_invalid_radius(radius, capsys):
    with pytest.raises(SystemExit):
        arcmatch("join", "left", "right", "output", f"--radius-km={radius}")
    assert "must be finite and not negative" in capsys.readouterr().err


def test_grid_join_command_records_runs_and_shows_pairs(
    spark, tmp_path, folders, capsys
):
    input_paths = (
        table_path(folders["odd"], f"{side}_points") for side in ("left", "right")
    )
    arcmatch("grid-join", *input_paths, tmp_path, "--radius-km=5", "--ladder=fine")
    expected_sql = (
        f"FROM ({sql.RADIUS_SWEEP_REPORT}) WHERE radius_km = 5 AND variant = 'version2'"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "runs")),
        run_sql(folders["odd"], expected_sql),
    )
    assert "only showing top 20 rows" in capsys.readouterr().out


@pytest.mark.concurrent
@pytest.mark.parametrize("lat", [10, 90])
def test_grid_join_and_sweep_accept_tables_without_scenario_id(spark, tmp_path, lat):
    points_df = spark.range(10).selectExpr(
        f"{lat}D AS lat", "id / 1000 AS lon", "'a' AS Name"
    )
    result = grid_distance_join(points_df, points_df, 5, "coarse")
    assert result.pairs.count() == result.grids.first().candidates == 100
    points_df.write.parquet(path := str(tmp_path / "points"))
    arcmatch("grid-join", path, path, tmp_path, "--radius-km=5", "--ladder=fine")
    arcmatch("sweep", path, path, tmp_path, "--radii-km", 5)
    assert (
        spark.read.parquet(str(tmp_path / "pairs")).filter("left_name = 'a'").count()
        == 100
    )
    count_columns = "left_count", "right_count", "candidates", "matches"
    runs = spark.read.parquet(str(tmp_path / "runs"))
    sweep = spark.read.json(f"{tmp_path}/text")
    assert (
        collect_rows(runs.select(*count_columns).union(sweep.select(*count_columns)))
        == [(10, 10, 100, 100)] * 3
    )


@pytest.mark.parametrize("missing", ["lon", "scenario_id"])
def test_sweep_rejects_table_with_missing_column(
    spark, tmp_path, folders, capsys, missing
):
    left_path = table_path(folders["odd"], "left_points")
    spark.read.parquet(left_path).drop(missing).write.parquet(str(tmp_path / "right"))
    with pytest.raises(SystemExit):
        arcmatch("sweep", left_path, tmp_path / "right", tmp_path / "report")
    assert f"the right table has no column {missing}" in capsys.readouterr().err


@pytest.mark.concurrent
def test_small_tiles_split_to_max_level_and_support_bounding_box_reads(
    spark, tmp_path, folders
):
    stored = store_places_by_tile(
        spark, folders["odd"], per_tile=4, output=str(tmp_path)
    )
    assert_same_rows(stored, run_sql(folders["odd"], sql.tiled_places_sql(4)))
    tile_index = spark.read.parquet(str(tmp_path / "tiles"))
    assert tile_index.agg(F.sum("tile_places"), F.max("tile_level")).first() == (
        stored.count(),
        20,
    )
    expected = stored.filter("lat BETWEEN 11 AND 13 AND abs(lon) >= 179")
    assert_same_rows(
        read_bounding_box(spark, str(tmp_path), 11, 13, 179, -179), expected
    )


@pytest.mark.concurrent
def test_study_command_writes_json_and_csv_reports(spark, tmp_path):
    arcmatch("study", tmp_path, "--sizes", 2000, "--radii-km", 1, 50)
    lines = "".join(
        path.read_text() for path in tmp_path.glob("text/*.json")
    ).splitlines()
    records = {
        (r["scenario_id"], r["radius_km"], r["variant"]): r
        for r in map(json.loads, lines)
    }
    assert (
        len(records) == spark.read.csv(str(tmp_path / "csv"), header=True).count() == 12
    )
    coarse, fine = (records[0, 50, variant] for variant in ("version1", "version2"))
    assert (
        5000
        < coarse["matches"]
        == fine["matches"]
        < fine["candidates"]
        < coarse["candidates"]
    )


@pytest.mark.concurrent
def test_load_command_quarantines_invalid_lines(spark, tmp_path, folders):
    input_path = table_path(folders["odd"], "point_lines")
    with pytest.raises(SystemExit):
        arcmatch("load", input_path, tmp_path, "--strict")
    assert not os.listdir(tmp_path)
    for _ in range(2):
        arcmatch("load", input_path, tmp_path)
    parsed_sql = f"({sql.LOAD_POINTS}) JOIN point_lines USING (line_id)"
    for subdir, query in {
        "points": f"SELECT line_id, lat, lon, name FROM {parsed_sql} WHERE status = 'ok'",
        "quarantine": f"""SELECT point_lines.*, status FROM {parsed_sql}
            WHERE status NOT IN ('ok', 'header')""",
    }.items():
        stored = spark.read.parquet(str(tmp_path / subdir))
        assert_same_rows(stored, run_sql(folders["odd"], query))


def test_query_and_list_commands(spark, tmp_path, folders, capsys):
    options = "--format=json", "--set", "ring=0"
    arcmatch("query", "expand_neighbors", folders["odd"], tmp_path, *options)
    assert spark.read.json(str(tmp_path)).count() == len(
        run_sql(folders["odd"], sql.WITH_CELL_KEY)
    )
    arcmatch("list")
    assert "nearest_hotel: Each restaurant's nearest hotel" in capsys.readouterr().out


@pytest.mark.concurrent
def test_backfill_rewrites_only_partitions_with_late_searches(spark, tmp_path, folders):
    def run_backfill(first_day, last_day):
        input_paths = (
            table_path(folders["odd"], table) for table in ("searches", "hotels")
        )
        date_options = f"--first=2025-03-{first_day}", f"--last=2025-03-{last_day}"
        arcmatch("backfill", *input_paths, tmp_path, *date_options)
        return sorted(os.listdir(tmp_path / "daily" / "search_date=2025-03-21"))

    run_backfill(20, 22)
    partition_files = run_backfill(22, 24)
    assert run_backfill(25, 30) == partition_files
    expected = run_sql(folders["odd"], sql.BACKFILL_DAILY_MATCHES)
    assert_same_rows(read_daily_matches(spark, str(tmp_path)), expected)


@pytest.mark.concurrent
def test_upsert_resumes_after_failed_batch_and_ignores_arrival_order(
    spark, tmp_path, folders
):
    hotels, changes = (
        read_table(spark, folders["odd"], t) for t in ("hotels", "hotel_changes")
    )
    batches = [
        changes.filter(condition)
        for condition in reversed(split_by_arrival([changes], 3))
    ]
    failing_batch = changes.filter(
        assert_true(col("change_id") < 0, "power cut").isNull()
    )
    with pytest.raises(PySparkException, match="power cut"):
        run_hotel_upsert(hotels, [batches[0], failing_batch], str(tmp_path))
    resumed = run_hotel_upsert(hotels, [failing_batch, *batches[1:]], str(tmp_path))
    assert_same_rows(resumed, run_sql(folders["odd"], sql.UPSERT_HOTELS))


@pytest.mark.concurrent
def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, tmp_path, folders
):
    restaurants, hotels, changes = (
        read_table(spark, folders["odd"], t)
        for t in ("restaurants", "hotels", "hotel_changes")
    )
    store = PairStore(restaurants, 1, str(tmp_path))
    store.initialize(hotels)
    assert collect_rows(store.refresh(changes.filter("change_id % 2 = 0")))
    assert collect_rows(store.refresh(changes))
    assert not collect_rows(store.refresh(changes))
    expected_sql = f"""SELECT restaurant_id, hotel_id, {km("r", "h")}
        FROM {RESTAURANTS} r JOIN {points(FINAL_HOTELS)} h ON {near("r", "h", 1)}"""
    assert_same_rows(store.read(), run_sql(folders["odd"], expected_sql))
