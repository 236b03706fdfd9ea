"""Distance decay and hotel ranking models trained on the hotels that users picked.

Input searches must already be deduplicated to remove redelivered events.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    ln,
    pmod,
    rint,
    shiftright,
    signum,
    xxhash64,
)

from arcmatch.functions.cleaning import clean_price
from arcmatch.functions.sphere import double_sql, km_to_millimetres, is_valid_position
from arcmatch.learning import training
from arcmatch.operators.joins import distance_join, with_distance, within_radius
from arcmatch.operators.measures import count
from arcmatch.operators.nearest import nearest
from arcmatch.operators.neighborhood import aggregate_within
from arcmatch.operators.points import aggregate_by_position, prefix_columns
from arcmatch.plans.balance import balanced_join
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.plans.ordered import top_per_group
from arcmatch.sources.tables import read_searches, read_table

HOLDOUT_START = datetime(2025, 3, 22, tzinfo=UTC)

# Rounding step for each hotel feature, and the maximum deviation from the mean before clipping.
_HOTEL_FEATURE_STEPS = {"grade": 1.0, "size": 0.1, "dearness": 0.5}
_MAX_DEVIATION = 3.0

_MAX_NEWTON_STEPS = 200

# Searches are grouped by these columns into a single pick, weighted by the search count.
_PICK_COLUMNS = ["picked_hotel_id", "lat", "lon"]


def distance_decay(
    searches: DataFrame, hotels: DataFrame, radius_km: float
) -> DataFrame:
    """Fit a logistic curve of pick probability against distance for hotels within the radius.

    Returns one row with the counts of ``examples`` and ``positives``, and the maximum-likelihood
    ``intercept`` and ``slope`` per kilometre, which are null if the classes do not overlap.
    Distances are binned to the millimetre to bound the size of the training table.
    """
    searches_with_pick = materialize(
        searches.filter(col("picked_hotel_id").isNotNull())
    )
    search_counts = aggregate_by_position(
        searches_with_pick, F.count("*").alias("searches")
    )
    hotel_counts = aggregate_by_position(hotels, F.count("*").alias("hotels"))
    candidate_pairs = distance_join(search_counts, hotel_counts, radius_km)
    positives = _get_picks_within_radius(
        searches_with_pick, hotels.select("hotel_id", "lat", "lon"), radius_km
    )
    positives = materialize(positives.select("distance_km"))
    # Also split bins at the minimum and maximum pick distance so rounding cannot hide class overlap.
    bounds = positives.agg(F.min("distance_km"), F.max("distance_km")).first()
    sign_vs_min, sign_vs_max = (
        signum(col("distance_km") - lit(bound)) for bound in bounds
    )
    # Count every pair as a negative, then subtract one negative and add one positive for each pick.
    bins = materialize(
        candidate_pairs.selectExpr(
            "distance_km", "0D AS label", "searches * hotels AS weight"
        )
        .union(positives.selectExpr("distance_km", "stack(2, 0D, -1, 1D, 1)"))
        .withColumns(
            {
                "bin": km_to_millimetres("distance_km"),
                "to_first": sign_vs_min,
                "to_last": sign_vs_max,
            }
        )
        .groupBy("label", "bin", "to_first", "to_last")
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(weight * distance_km) AS total_km"),
        )
        .filter("weight > 0")
    )
    has_overlap = expr(
        "label = 0 AND max(to_first) > 0 AND min(to_last) < 0 AS overlapping"
    )
    class_stats = (
        bins.groupBy("label").agg(F.sum("weight").alias("size"), has_overlap).collect()
    )
    class_sizes = {row.label: row.size for row in class_stats}
    intercept = slope = None
    if any(row.overlapping for row in class_stats):
        examples = bins.withColumn("km", col("total_km") / col("weight"))
        intercept, slope = _fit_logistic_curve(
            examples, math.log(class_sizes[1.0] / class_sizes[0.0])
        )
    return searches.sparkSession.range(1, numPartitions=1).select(
        lit(sum(class_sizes.values())).cast("long").alias("examples"),
        lit(class_sizes.get(1.0, 0)).cast("long").alias("positives"),
        lit(intercept).cast("double").alias("intercept"),
        lit(slope).cast("double").alias("slope"),
    )


def run_ranking_model(
    searches: DataFrame,
    hotels: DataFrame,
    model_path: str,
    *,
    held_out_from: datetime = HOLDOUT_START,
    radius_km: float = 1.0,
    top_k: int = 3,
    rivals: int = 12,
) -> training.TrainingResult:
    """Train on picks before ``held_out_from`` and rank hotels within the radius of later searches.

    A pairwise logistic regression compares each in-range pick with up to ``rivals`` negatives,
    sampled by hash from the whole radius. This bounds the examples per search even in dense areas.
    The coefficients convert hotel features into a penalty in kilometres, which reduces ranking to
    a penalized nearest neighbour search. The reported metrics are ``top_share``, the fraction of
    in-range held-out picks ranked first, and ``nearest_share``, the nearest-hotel baseline.
    """
    hotels = _with_hotel_features(hotels)
    is_train = col("searched_at") < lit(held_out_from)
    rounding_steps = {"distance_km": radius_km / 25, **_HOTEL_FEATURE_STEPS}
    examples = _build_pairwise_examples(
        searches.filter(is_train), hotels, radius_km, rivals
    )
    model = training.fit_logistic(examples, rounding_steps, model_path, intercept=False)

    penalty = lit(0.0)
    if model is not None and model.coefficients[0] < 0:
        hotel_score = training.linear_score(model, ["0", *_HOTEL_FEATURE_STEPS])
        max_score = hotels.agg(F.max(hotel_score)).first()[0]
        penalty = (max_score - hotel_score) / -float(model.coefficients[0])

    find_nearest = partial(
        nearest, key=["search_id"], target_id="hotel_id", max_km=radius_km, how="inner"
    )
    candidates = hotels.select("hotel_id", "lat", "lon", penalty.alias("penalty"))
    holdout_df = searches.filter(~is_train).select(
        "search_id", "lat", "lon", "picked_hotel_id"
    )
    holdout_df = materialize(holdout_df)
    ranked = find_nearest(holdout_df, candidates, k=top_k, penalty_km="penalty")
    ranked = materialize(
        ranked.selectExpr("search_id", "neighbor_rank AS hotel_rank", "hotel_id")
    )

    eval_df = materialize(
        _get_picks_within_radius(holdout_df, candidates, radius_km).select(
            holdout_df.columns
        )
    )
    top_ranked = ranked.filter("hotel_rank = 1").withColumnRenamed("hotel_id", "top_id")
    metrics_df = (
        find_nearest(eval_df, candidates)
        .join(top_ranked, "search_id")
        .selectExpr(
            "count(*) AS searches",
            "avg(int(picked_hotel_id = top_id)) AS top_share",
            "avg(int(picked_hotel_id = hotel_id)) AS nearest_share",
        )
    )
    return training.report("hotel ranking", ranked, metrics_df)


def fit_distance_decay(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Estimate how a hotel's pick probability decays with distance from the search position."""
    searches = read_searches(spark, data_dir, "picked_hotel_id")
    return distance_decay(searches, read_table(spark, data_dir, "hotels"), radius_km)


def rank_hotels_for_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top three hotels for each recent search, using a model trained on earlier picks."""
    searches = read_searches(spark, data_dir, "searched_at", "picked_hotel_id")
    hotels = read_table(spark, data_dir, "hotels")
    output = output or new_checkpoint_path(spark, "ranking-model")
    return run_ranking_model(searches, hotels, output).predictions


def _fit_logistic_curve(examples: DataFrame, base_log_odds: float) -> list[float]:
    """Fit the maximum-likelihood intercept and slope of ``label`` on ``km`` with Newton's method.

    Any step that lowers the likelihood is halved. MLlib's GLM solver has no step halving and
    diverges when a single example has a weight in the millions, as happens at popular locations.
    """
    params = np.array([base_log_odds, 0.0])
    step = np.zeros(2)
    best_log_likelihood = -math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        intercept, slope = map(double_sql, params + step)
        log_likelihood, *derivatives = (
            examples.selectExpr("*", f"{intercept} + {slope} * km AS odds")
            .selectExpr("*", "1 / (1 + exp(-odds)) AS chance")
            .selectExpr(
                "sum(weight * (label * odds - greatest(odds, 0) - log1p(exp(-abs(odds)))))",
                *(f"sum(weight * (label - chance) * pow(km, {n}))" for n in range(2)),
                *(
                    f"sum(weight * chance * (1 - chance) * pow(km, {n}))"
                    for n in range(3)
                ),
            )
            .first()
        )
        if log_likelihood < best_log_likelihood * (1 + 1e-9):
            step /= 2
            continue
        params = params + step
        best_log_likelihood = log_likelihood
        step = np.linalg.solve([derivatives[2:4], derivatives[3:5]], derivatives[:2])
        if np.allclose(params + step, params, rtol=1e-6, atol=1e-6):
            return (params + step).tolist()
    raise RuntimeError(f"the curve did not settle in {_MAX_NEWTON_STEPS} steps")


def _with_hotel_features(hotels: DataFrame) -> DataFrame:
    """Return hotels with mean-centred features, imputing nulls as zero and clipping outliers."""
    hotels = hotels.filter(is_valid_position())
    raw_features = {
        "grade": col("stars"),
        "size": ln("rooms"),
        "dearness": ln(clean_price()),
    }
    means = hotels.agg(
        *(avg(value).alias(name) for name, value in raw_features.items())
    ).first()

    def normalize_feature(name: str, step: float) -> Column:
        deviation = coalesce(
            raw_features[name] - round(means[name] or 0.0, 3), lit(0.0)
        )
        clipped = training.clip_to_range(deviation, -_MAX_DEVIATION, _MAX_DEVIATION)
        return (rint(clipped / step) * step).alias(name)

    features = (
        normalize_feature(name, step) for name, step in _HOTEL_FEATURE_STEPS.items()
    )
    return materialize(hotels.select("hotel_id", "lat", "lon", *features))


def _get_picks_within_radius(
    searches: DataFrame, hotels: DataFrame, radius_km: float
) -> DataFrame:
    """Return searches whose pick is within the radius, adding ``picked_`` columns and distance."""
    picks = balanced_join(
        searches, prefix_columns(hotels, "picked_"), ["picked_hotel_id"]
    )
    coordinate_columns = {
        "lat_a": "lat",
        "lon_a": "lon",
        "lat_b": "picked_lat",
        "lon_b": "picked_lon",
    }
    return within_radius(with_distance(picks, **coordinate_columns), radius_km)


def _build_pairwise_examples(
    searches: DataFrame, hotels: DataFrame, radius_km: float, num_negatives: int
) -> DataFrame:
    """Compute feature differences between each in-range pick and its sampled negatives.

    About half of the pairs have their sign and label flipped so that both classes are present.
    """
    search_counts = aggregate_by_position(
        searches, F.count("*").alias("searches"), by=_PICK_COLUMNS[:1]
    )
    picks = _get_picks_within_radius(search_counts, hotels, radius_km)
    picks = materialize(picks.withColumnRenamed("distance_km", "picked_distance_km"))
    differences = (
        f"if(label, 1, -1) * (picked_{name} - {name}) AS {name}"
        for name in ("distance_km", *_HOTEL_FEATURE_STEPS)
    )
    return (
        _sample_negatives(picks, hotels, radius_km, num_negatives)
        .selectExpr("*", "hash(lat, hotel_id) > 0 AS label")
        .selectExpr("label", "searches AS weight", *differences)
    )


def _sample_negatives(
    picks: DataFrame, hotels: DataFrame, radius_km: float, num_negatives: int
) -> DataFrame:
    """Join each pick to ``num_negatives`` other in-range hotels sampled uniformly, or all if fewer.

    To avoid enumerating every pair in dense areas, hotels are hashed into buckets and each pick is
    joined to one bucket. The bucket count is a power of two chosen to leave two to four times
    ``num_negatives`` in-range hotels per bucket. Picks with too few matches are retried with a
    bucket twice as large.
    """
    if num_negatives < 1:
        raise ValueError(f"rivals must be at least 1, got {num_negatives!r}")
    picks_with_counts = aggregate_within(
        picks, hotels, radius_km, {"offered": count()}, key=_PICK_COLUMNS
    )
    num_buckets = expr(
        f"shiftleft(1L, int(log2(greatest((offered - 1) / {2 * num_negatives}, 1))))"
    )
    pending, samples = (
        materialize(picks_with_counts.withColumn("lots", num_buckets)),
        [],
    )
    sort_keys = [xxhash64(*_PICK_COLUMNS, "hotel_id"), "hotel_id"]
    while True:
        bucket_counts = [
            row.lots for row in pending.select("lots").distinct().collect()
        ]
        replicated_hotels = hotels.withColumn(
            "lots", explode(lit(bucket_counts).cast("array<bigint>"))
        )
        pairs = distance_join(
            pending.withColumn("lot", pmod(xxhash64(*_PICK_COLUMNS), "lots")),
            replicated_hotels.withColumn("lot", pmod(xxhash64("hotel_id"), "lots")),
            radius_km,
            on=["lots", "lot"],
            prefixes=("", "rival_"),
        ).filter("hotel_id != picked_hotel_id")
        sampled = materialize(
            top_per_group(pairs, _PICK_COLUMNS, sort_keys, num_negatives)
        )
        complete = sampled.filter(col("rank") == num_negatives)
        incomplete = materialize(
            pending.filter("lots > 1").join(complete, _PICK_COLUMNS, "left_anti")
        )
        if incomplete.isEmpty():
            return reduce(DataFrame.unionByName, samples, sampled)
        samples.append(sampled.join(incomplete, _PICK_COLUMNS, "left_anti"))
        pending = incomplete.withColumn("lots", shiftright("lots", 1))
