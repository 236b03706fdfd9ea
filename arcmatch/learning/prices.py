"""Predict hotel prices from star rating and neighbourhood features."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, ln, log1p, percentile, rint, when

from arcmatch.functions.cleaning import clean_price
from arcmatch.functions.sphere import is_valid_position
from arcmatch.learning import training
from arcmatch.operators.measures import count, total
from arcmatch.operators.neighborhood import aggregate_within
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.sources.tables import read_table

_HOTEL_KEY = ["hotel_id"]

# Neighbourhood radii from widest to narrowest: region, town, district and street.
_PRICE_RADII_KM = (30.0, 8.0, 1.5, 0.4)
_DINING_RADIUS_KM = 1.0

# Pseudo-count, in hotels, used to shrink each neighbourhood mean toward that of the next wider one.
_PRIOR_WEIGHT = 2.0


def run_price_model(
    hotels: DataFrame, restaurants: DataFrame, model_path: str
) -> training.TrainingResult:
    """Fit a linear regression on log price and predict prices for held-out and unpriced hotels.

    The reported metrics are ``error``, the mean absolute error in log price on priced held-out
    hotels, and ``baseline_error``, the same metric when always predicting the median.
    """
    is_held_out = training.is_held_out("hotel_id")
    log_price = ln(clean_price())
    hotels = hotels.filter(is_valid_position()).withColumn("held_out", is_held_out)
    train_log_price = when(~is_held_out, log_price)
    # Rounding bounds the number of distinct values that the exact percentile holds in memory.
    percentiles = hotels.agg(
        percentile(rint(train_log_price * 200) / 200, [0.005, 0.5, 0.99])
    ).first()[0]
    low, median, high = percentiles or (0.0, 0.0, 0.0)

    prediction = lit(None).cast("double")
    if percentiles:
        # Clip outliers so that prices 100 times too high do not distort the neighbourhood means.
        labelled = hotels.withColumn(
            "label", training.clip_to_range(train_log_price, low, high) - median
        )
        hotels, features = _with_features(labelled, restaurants)
        examples = hotels.filter("label IS NOT NULL").select(
            "label", training.assemble_features(features)
        )
        regression = LinearRegression(regParam=1e-3, solver="normal")
        model = training.fit_and_save(regression, examples, model_path)
        log_prediction = training.clip_to_range(
            training.linear_score(model, features) + median, low, high
        )
        prediction = F.round(exp(log_prediction), 2)

    scored = hotels.filter(is_held_out | log_price.isNull()).withColumn(
        "predicted_price", prediction
    )
    metrics_df = scored.agg(
        F.count(log_price).alias("hotels"),
        avg(F.abs(ln("predicted_price") - log_price)).alias("error"),
        avg(F.abs(log_price - median)).alias("baseline_error"),
    )
    predictions = scored.select("hotel_id", "held_out", "predicted_price")
    return training.report("hotel prices", predictions, metrics_df)


def predict_hotel_price(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a price for every unpriced or held-out hotel."""
    hotels, restaurants = (
        read_table(spark, data_dir, name) for name in ("hotels", "restaurants")
    )
    output = output or new_checkpoint_path(spark, "price-model")
    return run_price_model(hotels, restaurants, output).predictions


def _with_features(
    hotels: DataFrame, restaurants: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Compute hotel features, including leave-one-out means over nearby labelled hotels.

    Room count is used only as a fallback when the star rating is missing or invalid.
    """
    base_columns = ["hotel_id", "price", "held_out", "label"]
    grade_sql = "if(stars BETWEEN 1 AND 5, stars - 3D, 0) AS grade"
    size_sql = "if(stars BETWEEN 1 AND 5, 0, coalesce(ln(rooms / 30), 0)) AS size"
    hotels = hotels.selectExpr(*base_columns, "lat", "lon", grade_sql, size_sql)
    has_label = col("label").isNotNull()

    measures = {}
    for level, radius_km in enumerate(_PRICE_RADII_KM):
        measures[f"hotels_{level}"] = count(radius_km)
        measures |= {
            f"{column}_{level}": total(column, radius_km)
            for column in ("label", "grade")
        }
    dining_measures = {"dining": count()}
    enriched = aggregate_within(
        hotels, restaurants, _DINING_RADIUS_KM, dining_measures, key=_HOTEL_KEY
    )
    enriched = materialize(enriched)
    labelled = hotels.filter(has_label)
    enriched = aggregate_within(
        enriched, labelled, max(_PRICE_RADII_KM), measures, key=_HOTEL_KEY
    )

    features = {"grade": col("grade"), "size": col("size"), "dining": log1p("dining")}
    for column in ("label", "grade"):
        mean = lit(0.0)
        own_value = when(has_label, col(column)).otherwise(0.0)
        for level in range(len(_PRICE_RADII_KM)):
            weight = col(f"hotels_{level}") - has_label.cast("int") + _PRIOR_WEIGHT
            mean = (
                col(f"{column}_{level}") - own_value + _PRIOR_WEIGHT * mean
            ) / weight
            features[f"{column}_{level}"] = mean
    return materialize(
        enriched.withColumns(features).select(*base_columns, *features)
    ), list(features)
