from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, spark_partition_id

from arcmatch import distance_join
from arcmatch.plans import limits, zones
from arcmatch.plans.balance import BalancedJoin, balanced_join, ensure_parallelism
from arcmatch.plans.blocks import BlockLevel, subdivide_blocks
from arcmatch.plans.checkpoints import (
    new_checkpoint_path,
    materialize,
    materialize_with_metric,
    get_checkpoint_dir,
)
from arcmatch.plans.crowds import has_hotspots
from arcmatch.plans.ordered import (
    assign_range_slices,
    top_per_group,
    with_preceding_sum,
    with_previous,
    with_sort_key,
)
from tests.support import (
    BROADCAST_LIMIT,
    assert_same_rows,
    generate_edge_case_points,
    create_df,
    physical_plan,
)

pytestmark = pytest.mark.concurrent


def create_skewed_df(spark, num_rows, id_col):
    """Create a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id END AS key"
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {id_col}")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(any_strategy, how):
    left = create_skewed_df(any_strategy, 600, "a")
    right = create_skewed_df(any_strategy, 90, "b")
    right = right.withColumn("key", col("key").cast("int"))
    assert_same_rows(
        balanced_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_distributed_across_partitions(spark, how):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set(BROADCAST_LIMIT, "-1")
    spark.conf.set(limits.TASK_PAIRS.key, "10000")
    pairs = balanced_join(
        create_skewed_df(spark, 6000, "a"),
        create_skewed_df(spark, 3000, "b"),
        ["key"],
        how,
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) > 2_000_000 and max(partition_sizes) < 0.45 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(("keys", "cut_right"), [(100, False), (1, False), (1, True)])
def test_hot_keys_are_salted_into_task_sized_buckets(spark, keys, cut_right):
    spark.conf.set(BROADCAST_LIMIT, "-1")
    spark.conf.set(limits.TASK_ROWS.key, "1000")
    left = spark.range(1_000_000 if keys > 1 else 300_000).selectExpr(
        f"id % {keys} AS key", "id"
    )
    right = spark.range(3000 if cut_right else keys).selectExpr(
        f"id % {keys} AS key", "id AS b"
    )
    sides = BalancedJoin(left, right, ["key"]).arrange(cut_right)
    for side in (sides.left, sides.right):
        assert side.groupBy(sides.keys).count().agg(F.max("count")).first()[0] < 1500
    assert cut_right or sides.join().count() == left.count()


def test_ensure_parallelism_never_reduces_partition_count(spark):
    partitioned_df = spark.range(6400, numPartitions=64)
    for df in (
        partitioned_df,
        materialize(partitioned_df),
        spark.range(9).repartition(64),
    ):
        assert ensure_parallelism(df).rdd.getNumPartitions() == 64
    assert (
        ensure_parallelism(spark.range(9, numPartitions=1)).rdd.getNumPartitions() == 4
    )


@pytest.mark.parametrize("left_key", [[], ["a"]])
def test_broadcast_join_partition_count_scales_with_row_count(spark, left_key):
    spark.conf.set(limits.TASK_ROWS.key, "1000")
    for num_rows, num_partitions in ((100, 4), (20_000, 20)):
        left = spark.range(num_rows, numPartitions=1).selectExpr("id AS key", "id AS a")
        join = BalancedJoin(left, create_skewed_df(spark, 9, "b"), ["key"])
        assert (
            join.arrange_for_many(left_key=left_key).left.rdd.getNumPartitions()
            == num_partitions
        )


def test_running_totals_carry_across_slices(spark):
    actual = with_preceding_sum(spark.range(1000), [desc("id")], col("id"), "before")
    assert_same_rows(actual, [(n, sum(range(n + 1, 1000))) for n in range(1000)])


def test_broadcast_depends_on_measured_size_in_bytes(spark):
    left = create_skewed_df(spark, 10, "a")
    small_df = create_skewed_df(spark, 20, "b")
    assert BalancedJoin(left, small_df, ["key"]).broadcasts
    large_df = small_df.selectExpr("*", "repeat(string(b), 1000000) AS text")
    assert not BalancedJoin(left, large_df, ["key"]).broadcasts


def test_edge_case_points_form_hotspots_only_with_lowered_threshold(any_strategy):
    points = create_df(any_strategy, generate_edge_case_points(1))
    join = zones.cell_join(
        zones.with_position_columns(points, zones.PROBE),
        zones.with_position_columns(points, zones.TARGET),
        1,
    )
    assert has_hotspots(join) == (
        limits.HOTSPOT_ROWS.of(any_strategy) < limits.HOTSPOT_ROWS.default
    )


def test_probes_with_per_row_radius_are_measured_in_one_pass(spark):
    spark.conf.set(BROADCAST_LIMIT, "-1")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    points = spark.range(300).selectExpr("id / 10 AS lat", "0D AS lon")
    probes = points.selectExpr("*", "if(lat = 7, 50D, 0.01D) AS km")
    pairs = distance_join(
        probes.mapInArrow(count_rows_read, probes.schema), points, "km"
    )
    assert rows_read.value == 300
    assert pairs.count() == 308


def test_right_hot_key_is_not_replicated_for_small_left_side(spark):
    spark.conf.set(BROADCAST_LIMIT, "-1")
    spark.conf.set(limits.TASK_ROWS.key, "1000")
    join = BalancedJoin(
        create_skewed_df(spark, 6, "a"), create_skewed_df(spark, 60_000, "b"), ["key"]
    )
    assert join.arrange().right.count() == 60_000
    assert has_hotspots(join)


def test_hotspot_is_subdivided_into_task_sized_blocks(spark):
    spark.conf.set(limits.HOTSPOT_ROWS.key, "10")
    spark.conf.set(limits.TASK_ROWS.key, "20")
    points = create_df(spark, generate_edge_case_points(1)).dropDuplicates(
        ["lat", "lon"]
    )
    targets = zones.with_position_columns(points, zones.TARGET).select(*zones.TARGET)
    blocks = subdivide_blocks(
        zones.cell_join(zones.with_position_columns(points, zones.PROBE), targets, 1),
        BlockLevel.visits,
    )
    assert (
        blocks.right.groupBy(blocks.keys).count().agg(F.max("count")).first()[0] <= 20
    )
    assert (
        blocks.pairs(zones.is_within_search_radius()).count()
        == distance_join(points, points, 1).count()
    )


def test_with_previous_matches_lag_across_slices_of_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 4 > 0, 7, id % 40) AS key", "hash(id) AS at", "id"
    )
    slices = (
        assign_range_slices(df, ["key", "at"])
        .filter("key = 7")
        .select("_slice")
        .distinct()
    )
    assert slices.count() > 2
    expected_lag = lag("id").over(Window.partitionBy("key").orderBy("at"))
    actual = with_previous(df, ["key"], ["at"], ["id"]).selectExpr(
        "id", "previous.id AS before"
    )
    assert_same_rows(actual, df.select("id", expected_lag))


def test_top_per_group_limits_rows_before_shuffle(spark):
    plan = physical_plan(
        top_per_group(create_skewed_df(spark, 100, "a"), ["key"], ["a"], 2)
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_sort_key_preserves_ordering(spark):
    df = spark.range(500).selectExpr("hash(id) AS value")
    keyed_df = with_sort_key(df, [desc("value")], "n")
    values = [row.value for row in keyed_df.orderBy("n").collect()]
    assert values == sorted(values, reverse=True)


def test_materialize_uses_reliable_checkpoints(spark):
    checkpoint_rdd = materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    assert (
        get_checkpoint_dir(spark).removeprefix("file:")
        in checkpoint_rdd.getCheckpointFile().get()
    )
    assert new_checkpoint_path(spark, "x") != new_checkpoint_path(spark, "x")


def test_metric_is_computed_in_checkpoint_job(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "measured")
    materialized_df, total = materialize_with_metric(spark.range(100), F.sum("id"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert total == 4950 and materialized_df.count() == 100
    assert len(sc.statusTracker().getJobIdsForGroup("measured")) <= 1
    for limit in (0, 7):
        groups = spark.range(100).groupBy(col("id") % 7).count().limit(limit)
        assert materialize_with_metric(groups, count("*"))[1] == limit


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))
