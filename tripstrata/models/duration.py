"""Predict metered trip duration from distance, zones and pickup time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripstrata.functions.measures import trip_minutes
from tripstrata.models.regression import TripRegression
from tripstrata.models.split import DEFAULT_CUTOFF, picked_up_before
from tripstrata.models.tariff import is_plausible
from tripstrata.plans.trips import read_trips
from tripstrata.sources.layouts import ROUTE, TRIP_KEY
from tripstrata.sources.scratch import materialize, release


def predicted_durations(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on plausible trips before ``cutoff``; return actual and predicted minutes for later ones."""
    plausible_trips = trips.select("*", trip_minutes()).filter(is_plausible())
    is_training = picked_up_before(cutoff)
    training = plausible_trips.filter(is_training).select(
        "pickup_datetime", *ROUTE, "trip_distance", "minutes"
    )
    training = materialize(training, "training")
    model = TripRegression.fit(training, target="minutes", size="trip_distance")
    release(training)
    predictions = model.predict(
        plausible_trips.filter(~is_training), "predicted_minutes"
    )
    return predictions.selectExpr(
        *TRIP_KEY, "minutes AS actual_minutes", "predicted_minutes"
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a duration model on metered trips and evaluate it on later trips."""
    return predicted_durations(
        read_trips(spark, data_dir, ["dropoff_location_id", "trip_distance"]), cutoff
    )
