"""Match partner listings to hotels with a model trained on reviewed listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
)

from arcmatch.functions.cleaning import tokenize_name
from arcmatch.functions.sphere import is_valid_position
from arcmatch.learning import training
from arcmatch.operators.joins import distance_join
from arcmatch.operators.points import aggregate_by_position
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.plans.ordered import top_per_group
from arcmatch.sources.files import write_files
from arcmatch.sources.tables import read_table

# Features of a listing-hotel pair, mapped to the rounding step used for training.
_FEATURE_ROUNDING_STEPS = {
    "log_km": 0.1,
    "likeness": 0.02,
    "near_equal": 0.02,
    "nested": 1.0,
    "nameless": 1.0,
}

# Words that reach both thresholds are too common to identify a hotel and are treated as stop words.
# The minimum share caps the number of stop words at 250 times the average word count per name.
_GENERIC_WORD_MIN_SHARE = 0.004
_GENERIC_WORD_MIN_NAMES = 10

# The only listing and hotel columns that the model's features depend on.
_MATCH_COLUMNS = ["lat", "lon", "core"]


def run_listing_model(
    listings: DataFrame, hotels: DataFrame, model_path: str, radius_km: float = 1.0
) -> training.TrainingResult:
    """Train on reviewed listings and predict the hotel for held-out and unreviewed listings.

    A logistic regression scores every hotel within the radius on distance and name similarity.
    Rows with the same position and normalized name are scored once, and duplicate hotels are
    represented by the smallest id. The top candidate is predicted if its probability exceeds 0.5.
    The reported metric is ``accuracy`` on reviewed held-out listings, including true non-matches.
    """
    names = hotels.select("name").union(listings.select("name"))
    normalized_name = _fit_name_normalizer(names, f"{model_path}/generic_words")
    listings = listings.filter(is_valid_position()).withColumnRenamed(
        "hotel_id", "verdict"
    )
    listings = listings.withColumn("held_out", training.is_held_out("listing_id"))
    base_columns = ["listing_id", "held_out", "reviewed", "verdict"]
    listings = materialize(
        listings.select(*base_columns, "lat", "lon", normalized_name)
    )
    hotels = hotels.select(
        "hotel_id", "lat", "lon", normalized_name.alias("hotel_core")
    )
    min_hotel_id = F.min("hotel_id").alias("hotel_id")
    unique_hotels = materialize(
        aggregate_by_position(hotels, min_hotel_id, by=["hotel_core"])
    )

    is_train = expr("reviewed AND NOT held_out")
    is_correct = expr("hotel_id <=> verdict")
    weight = count("*").alias("weight")
    train_df = aggregate_by_position(
        listings.filter(is_train), weight, by=["core", "verdict"]
    )
    examples = _build_candidate_pairs(train_df, unique_hotels, radius_km).withColumn(
        "label", is_correct
    )
    model = training.fit_logistic(
        examples, _FEATURE_ROUNDING_STEPS, f"{model_path}/regression"
    )

    score = (
        training.linear_score(model, list(_FEATURE_ROUNDING_STEPS))
        if model
        else col("near_equal")
    )
    scored = listings.filter(~is_train)
    candidates = _build_candidate_pairs(
        scored.select(_MATCH_COLUMNS).distinct(), unique_hotels, radius_km
    )
    top_candidates = top_per_group(
        candidates, _MATCH_COLUMNS, [score.desc(), "hotel_id"], 1
    )
    matches = LookupTable(
        top_candidates.filter(score > 0).select(*_MATCH_COLUMNS, "hotel_id"),
        _MATCH_COLUMNS,
    )
    scored = materialize(matches.join(scored, "left"))
    metrics_df = scored.filter("reviewed").agg(
        count("*").alias("listings"), avg(is_correct.cast("int")).alias("accuracy")
    )
    predictions = scored.selectExpr(
        "listing_id", "held_out", "hotel_id AS predicted_hotel_id"
    )
    return training.report("listing matches", predictions, metrics_df)


def learn_listing_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the matching hotel, if any, for each unreviewed or held-out listing."""
    tables = (
        read_table(spark, data_dir, name) for name in ("partner_listings", "hotels")
    )
    return run_listing_model(
        *tables, output or new_checkpoint_path(spark, "listing-model")
    ).predictions


def _fit_name_normalizer(names: DataFrame, path: str) -> Column:
    """Find and save stop words; return ``core``, a name's remaining tokens sorted and joined."""
    min_count = greatest(
        names.agg(count("*")).scalar() * _GENERIC_WORD_MIN_SHARE,
        lit(_GENERIC_WORD_MIN_NAMES),
    )
    stop_words_df = (
        names.select(explode(array_distinct(tokenize_name())).alias("word"))
        .groupBy("word")
        .count()
        .filter(col("count") >= min_count)
    )
    stop_words = lit(
        [row.word for row in write_files(stop_words_df, path).collect()]
    ).cast("array<string>")
    return array_join(sort_array(array_except(tokenize_name(), stop_words)), "").alias(
        "core"
    )


def _build_candidate_pairs(
    listings: DataFrame, hotels: DataFrame, radius_km: float
) -> DataFrame:
    """Join each listing to every hotel within the radius and compute the pair's features."""
    similarity_sql = (
        "1 - levenshtein(core, hotel_core) / greatest(length(core), length(hotel_core))"
    )
    is_substring_sql = "contains(core, hotel_core) OR contains(hotel_core, core)"
    return (
        distance_join(listings, hotels, radius_km, prefixes=("", "hotel_"))
        .selectExpr("*", "double(core = '' OR hotel_core = '') AS nameless")
        .selectExpr("*", f"if(nameless = 1, 0, {similarity_sql}) AS likeness")
        .selectExpr("*", "greatest(likeness - 0.6D, 0) AS near_equal")
        .selectExpr("*", f"double(nameless = 0 AND ({is_substring_sql})) AS nested")
        .selectExpr("*", "ln(distance_km + 0.02D) AS log_km")
    )
