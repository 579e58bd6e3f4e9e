"""Impute missing and unknown rate codes with a naive Bayes classifier.

The features that identify a tariff are categorical and high-cardinality: a flat fare, an airport zone,
a markup over the standard tariff. Training needs only counts per feature value, at any data volume.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.codes import RATE_DESCRIPTIONS
from tripstrata.functions.measures import trip_minutes
from tripstrata.models.split import DEFAULT_CUTOFF, picked_up_before
from tripstrata.models.tariff import fit_tariffs
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.plans.trips import read_trips
from tripstrata.sources.feeds import METERED_FEEDS
from tripstrata.sources.layouts import TRIP_KEY
from tripstrata.sources.scratch import materialize, release

# Smoothing pseudo-count per feature value, split across rate codes according to the class priors.
PRIOR_TRIPS = 10


def imputed_ratecodes(trips: DataFrame, cutoff: date) -> DataFrame:
    """Predict a rate code for each metered trip that has no known code or starts on or after ``cutoff``."""
    metered = trips.filter(
        F.col("trip_type").isin([feed.name for feed in METERED_FEEDS])
    )
    required_columns = [
        *TRIP_KEY,
        "dropoff_location_id",
        "trip_distance",
        "fare_amount",
        "ratecode_id",
    ]
    metered = materialize(metered.select(*required_columns), "metered")
    has_known_code = F.coalesce(
        F.col("ratecode_id").isin(*RATE_DESCRIPTIONS), F.lit(False)
    )
    is_training = has_known_code & picked_up_before(cutoff)

    features = _build_features(metered.filter(is_training))
    model_input = metered.withColumns(features)
    counts = _count_codes_by_feature(model_input.filter(is_training), list(features))
    predictions = _classify(model_input.filter(~is_training), counts, list(features))
    result = materialize(
        predictions.select(*TRIP_KEY, "ratecode_id", "predicted_ratecode"), "rate-codes"
    )
    release(metered, counts)
    return result


def _build_features(training: DataFrame) -> dict[str, Column]:
    """Build feature columns. ``markup`` encodes a fare's ratio to standard and if it is a multiple of 5."""
    tariff = fit_tariffs(training, groups=()).fillna(1.0).first()
    miles = F.col("trip_distance")
    minutes = trip_minutes()
    standard_fare = (
        tariff.base_fare + tariff.per_mile * miles + tariff.per_minute * minutes
    )
    markup_bucket = F.rint(F.log(F.try_divide("fare_amount", standard_fare)) * 10)
    features = {
        "cents": F.expr("rint(fare_amount * 100)"),
        "markup": markup_bucket * 2 + F.expr("int(fare_amount % 5 = 0)"),
        "length": F.expr("rint(log1p(trip_distance) * 2)"),
        "origin": F.col("pickup_location_id"),
        "destination": F.col("dropoff_location_id"),
    }
    return {name: feature.try_cast("bigint") for name, feature in features.items()}


def _count_codes_by_feature(training: DataFrame, features: list[str]) -> DataFrame:
    code_counts = [
        F.expr(f"count_if(ratecode_id = {code}) AS trips_{code}")
        for code in RATE_DESCRIPTIONS
    ]
    unpivoted = training.unpivot("ratecode_id", features, "sign", "value")
    return materialize(
        unpivoted.groupBy("sign", "value").agg(
            F.count("*").alias("trips"), *code_counts
        ),
        "signs",
    )


def _classify(trips: DataFrame, counts: DataFrame, features: list[str]) -> DataFrame:
    shares = counts.selectExpr(
        *[f"sum(trips_{code}) / sum(trips)" for code in RATE_DESCRIPTIONS]
    ).first()
    priors = {
        code: share
        for code, share in zip(RATE_DESCRIPTIONS, shares, strict=True)
        if share
    }
    if not priors:
        return trips.withColumn("predicted_ratecode", F.lit(None).cast("int")).limit(0)

    log_ratios = [
        F.expr(
            f"ln((trips_{code} / {prior}D + {PRIOR_TRIPS}) / (trips + {PRIOR_TRIPS}))"
        )
        for code, prior in priors.items()
    ]
    evidence = broadcast_if_small(
        counts.select("sign", "value", F.array(*log_ratios).alias("evidence"))
    )
    updated_scores = F.expr(
        "nvl(zip_with(scores, evidence, (score, more) -> score + more), scores)"
    )
    scored = trips.withColumn(
        "scores", F.lit([math.log(prior) for prior in priors.values()])
    )
    for feature in features:
        lookup = evidence.filter(F.col("sign") == feature).selectExpr(
            f"value AS {feature}", "evidence"
        )
        scored = (
            scored.join(lookup, feature, "left")
            .withColumn("scores", updated_scores)
            .drop("evidence")
        )
    best_position = F.expr("int(array_position(scores, array_max(scores)))")
    return scored.withColumn(
        "predicted_ratecode", F.element_at(F.lit(list(priors)), best_position)
    )


def ratecode_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict rate codes so that the rate code report can cover all metered trips."""
    return imputed_ratecodes(read_trips(spark, data_dir), cutoff)
