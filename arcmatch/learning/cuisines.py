"""Predict missing cuisines from a restaurant's name, tags and neighbours."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    map_from_arrays,
    rint,
    transform,
    when,
    xxhash64,
)

from arcmatch.functions.cleaning import clean_label, clean_tags, tokenize_name
from arcmatch.functions.sphere import is_valid_position
from arcmatch.learning import training
from arcmatch.operators.measures import count
from arcmatch.operators.neighborhood import aggregate_within
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.sources.tables import read_table

_RESTAURANT_KEY = ["restaurant_id"]

# Neighbours within this radius share a fixed budget of votes, regardless of how many there are.
_VOTING_RADIUS_KM = 0.5
_NUM_VOTES = 6

# All tokens are hashed into this many buckets. Smoothing keeps rare tokens from dominating.
_NUM_HASH_BUCKETS = 1 << 14
_SMOOTHING = 3.0


def run_cuisine_model(
    restaurants: DataFrame, model_path: str
) -> training.TrainingResult:
    """Train a naive Bayes model and predict cuisines for held-out and unlabelled restaurants.

    The metrics are the ``accuracy`` on labelled held-out restaurants and the
    ``baseline_accuracy`` of always predicting the most frequent cuisine.
    """
    held_out = training.is_held_out("restaurant_id")
    cuisine = clean_label("cuisine")
    label_columns = {
        "held_out": held_out,
        "cuisine": cuisine,
        "taught": when(~held_out, cuisine),
    }
    restaurants = restaurants.filter(is_valid_position()).withColumns(label_columns)
    feature_tokens = concat(
        array(lit("restaurant")),
        _prefix_tokens("name:", array_distinct(tokenize_name())),
        _prefix_tokens("tag:", clean_tags()),
        coalesce(_prefix_tokens("near:", col("votes")), array()),
    )
    features_df = restaurants.join(
        _compute_neighbor_votes(restaurants), _RESTAURANT_KEY, "left"
    )
    features_df = materialize(
        features_df.select(
            *_RESTAURANT_KEY, *label_columns, feature_tokens.alias("evidence")
        )
    )
    train_df = features_df.filter("taught IS NOT NULL")
    scoring_df = features_df.filter("taught IS NULL")

    prediction = majority_class = lit(None).cast("string")
    if class_sizes := dict(train_df.groupBy("taught").count().collect()):
        class_size = map_from_arrays(
            lit(list(class_sizes)), lit(list(class_sizes.values()))
        )[col("taught")]
        weighted_df = train_df.withColumn(
            "weight", sum(class_sizes.values()) / len(class_sizes) / class_size
        )
        model = training.fit_and_save(
            _build_classifier_pipeline(class_sizes.values()), weighted_df, model_path
        )
        label_indexer, hashing_tf, classifier = model.stages
        scoring_df = classifier.transform(hashing_tf.transform(scoring_df))
        prediction = lit(label_indexer.labels)[col("prediction").cast("int")]
        majority_class = lit(label_indexer.labels[0])

    scoring_df = scoring_df.withColumns(
        {"predicted_cuisine": prediction, "commonest": majority_class}
    )
    metrics_df = scoring_df.selectExpr(
        "count(cuisine) AS restaurants",
        "avg(int(cuisine = predicted_cuisine)) AS accuracy",
        "avg(int(cuisine = commonest)) AS baseline_accuracy",
    )
    predictions_df = scoring_df.select("restaurant_id", "held_out", "predicted_cuisine")
    return training.report("cuisines", predictions_df, metrics_df)


def predict_cuisine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the cuisine of every restaurant that is unlabelled or held out for evaluation."""
    restaurants = read_table(spark, data_dir, "restaurants")
    output = output or new_checkpoint_path(spark, "cuisine-model")
    return run_cuisine_model(restaurants, output).predictions


def _build_classifier_pipeline(class_sizes: Iterable[int]) -> Pipeline:
    """Build a pipeline that indexes labels by frequency, hashes tokens and fits naive Bayes.

    Smoothing over many buckets would overwhelm minority classes, so training uses balanced class
    weights. The thresholds restore the true class priors at prediction time.
    """
    label_indexer = StringIndexer(inputCol="taught", outputCol="label")
    hashing_tf = HashingTF(
        inputCol="evidence", outputCol="features", numFeatures=_NUM_HASH_BUCKETS
    )
    thresholds = sorted(1 / size for size in class_sizes)
    classifier = NaiveBayes(
        smoothing=_SMOOTHING, weightCol="weight", thresholds=thresholds
    )
    return Pipeline(stages=[label_indexer, hashing_tf, classifier])


def _compute_neighbor_votes(restaurants: DataFrame) -> DataFrame:
    """Each ``restaurant_id`` with ``votes``: a short list of the taught cuisines around it."""
    points_df = restaurants.select(
        "restaurant_id", "lat", "lon", xxhash64("taught").alias("own")
    )
    voters_df = restaurants.filter("taught IS NOT NULL").withColumnRenamed(
        "taught", "vote"
    )
    counts_df = aggregate_within(
        points_df,
        voters_df,
        _VOTING_RADIUS_KM,
        {"voters": count()},
        key=_RESTAURANT_KEY,
        by=["vote"],
    )
    count_excluding_self = expr("voters - int(xxhash64(vote) = own)")
    vote_share = count_excluding_self / (
        F.sum(count_excluding_self).over(Window.partitionBy(_RESTAURANT_KEY)) + 2
    )
    return (
        counts_df.withColumn(
            "votes", array_repeat("vote", rint(vote_share * _NUM_VOTES).cast("int"))
        )
        .filter(F.size("votes") > 0)
        .groupBy(_RESTAURANT_KEY)
        .agg(flatten(collect_list("votes")).alias("votes"))
    )


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return transform(tokens, lambda token: concat(lit(prefix), token))
