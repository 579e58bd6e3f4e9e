"""Trip demand reports by time and zone.

Window functions run over daily or hourly counts, never individual trips, so window size scales
with the date range rather than trip volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import epoch_micros, window_start_micros
from tripstrata.functions.measures import (
    pickup_date,
    pickup_month,
    revenue,
    share_of_trips,
    trip_count,
)
from tripstrata.functions.predicates import all_not_null
from tripstrata.plans.trips import read_trips
from tripstrata.sources.feeds import FEEDS, FHV
from tripstrata.sources.layouts import ROUTE
from tripstrata.sources.scratch import materialize

BASELINE_WEEKS = 4


def week_profile(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by service, weekday and hour, with each group's share of service trips."""
    weekday = F.dayname("pickup_datetime")
    hour = F.hour("pickup_datetime")
    return (
        trips.groupBy("trip_type", weekday.alias("weekday"), hour.alias("hour"))
        .agg(trip_count(), revenue())
        .withColumn("share", share_of_trips("trip_type"))
        .select("trip_type", "weekday", "hour", "trip_count", "share", "revenue")
    )


def service_shares(trips: DataFrame) -> DataFrame:
    """Count each service's pickups by month and zone, and compute the for-hire share."""
    counts = [
        F.expr(f"count_if(trip_type = '{feed.name}') AS {feed.name}_count")
        for feed in FEEDS
    ]
    fhv_share = F.expr(f"count_if(trip_type = '{FHV.name}') / count(*) AS fhv_share")
    return trips.groupBy(pickup_month(), "pickup_location_id").agg(*counts, fhv_share)


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count trips by non-null pickup zone and date. Days without trips are omitted."""
    trips_with_zone = trips.filter("pickup_location_id IS NOT NULL")
    return trips_with_zone.groupBy("pickup_location_id", pickup_date()).agg(
        trip_count()
    )


def rolling_pickups(trips: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Return daily pickups per zone with trailing averages, treating days without trips as zero."""
    zone_window = Window.partitionBy("pickup_location_id").orderBy(
        F.unix_date("pickup_date")
    )
    averages = {
        f"avg_{days}d": F.sum("trip_count").over(zone_window.rangeBetween(1 - days, 0))
        / days
        for days in spans
    }
    return count_daily_pickups(trips).withColumns(averages)


def net_flows(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net inflow by zone and hour of day."""
    unpivot_expr = """stack(2, pickup_location_id, hour(pickup_datetime), -1,
                       dropoff_location_id, hour(dropoff_datetime), 1) AS (location_id, hour, flow)"""
    return (
        trips.filter(all_not_null(*ROUTE))
        .selectExpr(unpivot_expr)
        .groupBy("location_id", "hour")
        .agg(
            F.expr("count_if(flow < 0) AS departures"),
            F.expr("count_if(flow > 0) AS arrivals"),
            F.expr("sum(flow) AS net_inflow"),
        )
    )


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each date's peak trip concurrency, measured at pickup times, and when it first occurs.

    Uses a two-level running sum over pickup and dropoff events. Each hour is reduced independently
    to one row with its net change and local peak, so only the hourly rows need a global ordering.
    """
    events = (
        trips.selectExpr(
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (instant, change)"
        )
        .groupBy("instant")
        .agg(F.expr("sum(change) AS change"), F.expr("max(change) > 0 AS is_pickup"))
        .withColumn("hour", window_start_micros(epoch_micros("instant"), seconds=3600))
    )
    hour_window = Window.partitionBy("hour").orderBy("instant")
    hourly_stats = (
        events.withColumn("rise", F.sum("change").over(hour_window))
        .groupBy("hour")
        .agg(
            F.expr("sum(change) AS change"),
            _first_peak("rise", "instant", where="is_pickup"),
        )
    )
    active_at_hour_start = F.sum("change").over(Window.orderBy("hour")) - F.col(
        "change"
    )
    return (
        hourly_stats.withColumn(
            "under_way", active_at_hour_start - F.col("peak.negated")
        )
        .filter("peak IS NOT NULL")
        .groupBy(F.to_date("peak.instant").alias("pickup_date"))
        .agg(_first_peak("under_way", "peak.instant"))
        .selectExpr(
            "pickup_date", "-peak.negated AS peak_trips", "peak.instant AS peak_at"
        )
    )


def _first_peak(value_col: str, time_col: str, where: str = "true") -> Column:
    candidate = f"struct(-{value_col} AS negated, {time_col} AS instant)"
    return F.expr(f"min({candidate}) FILTER (WHERE {where}) AS peak")


def unusual_days(trips: DataFrame, factor: float = 2) -> DataFrame:
    """Find days when a feed's trip count is at least ``factor`` times above or below its baseline.

    The baseline is the average for the same weekday over the previous four weeks. To detect outages,
    a feed with no trips counts as zero on any day when another feed has trips.
    """
    feed_counts = [
        F.expr(f"count_if(trip_type = '{feed.name}') AS {feed.name}") for feed in FEEDS
    ]
    daily_counts = trips.groupBy(pickup_date()).agg(*feed_counts)
    baseline_window = (
        Window.partitionBy("trip_type", F.weekday("pickup_date"))
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    count = F.col("trip_count")
    expected = F.col("expected")
    has_baseline = F.count_if(count > 0).over(baseline_window) == BASELINE_WEEKS
    anomaly_type = F.when(count >= expected * factor, "spike").when(
        count * factor <= expected, "drop"
    )
    return (
        daily_counts.unpivot("pickup_date", None, "trip_type", "trip_count")
        .withColumn(
            "expected", F.when(has_baseline, F.avg(count).over(baseline_window))
        )
        .select("trip_type", "pickup_date", count, expected, anomaly_type.alias("kind"))
        .filter("kind IS NOT NULL")
    )


def allocated_pickups(trips: DataFrame) -> DataFrame:
    """Estimate for-hire pickups per zone by proportionally allocating trips with a null pickup zone.

    Allocation follows the distribution of known pickups with the same destination, falling back to
    the overall distribution if there are none.
    """
    # For-hire trips have no vendor. Filtering on that drops nearly all metered rows before the merge.
    fhv_trips = trips.filter(F.isnull("vendor_id") & (F.col("trip_type") == FHV.name))
    route_counts = materialize(
        fhv_trips.groupBy(*ROUTE).agg(trip_count()), "ride-routes"
    )
    destination_counts = (
        route_counts.groupBy("dropoff_location_id")
        .agg(
            F.expr("sum(if(pickup_location_id IS NULL, 0, trip_count)) AS known"),
            F.expr("sum(if(pickup_location_id IS NULL, trip_count, 0)) AS unplaced"),
        )
        .withColumn(
            "traceable", F.expr("dropoff_location_id IS NOT NULL AND known > 0")
        )
    )
    fallback_ratio_expr = (
        "nvl(try_divide(sum(if(traceable, 0, unplaced)), sum(known)), 0)"
    )
    fallback_ratio = destination_counts.selectExpr(fallback_ratio_expr).first()[0]
    ratios = destination_counts.filter("traceable").selectExpr(
        "dropoff_location_id", "unplaced / known AS extra"
    )
    weight = 1 + fallback_ratio + F.zeroifnull("extra")
    return (
        route_counts.filter("pickup_location_id IS NOT NULL")
        .join(ratios, "dropoff_location_id", "left")
        .groupBy("pickup_location_id")
        .agg(
            F.sum("trip_count").alias("known_trips"),
            F.sum(F.col("trip_count") * weight).alias("estimated_trips"),
        )
    )


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand for each service by weekday and hour."""
    return week_profile(read_trips(spark, data_dir, ["trip_type", "fare_amount"]))


def service_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yellow, green and for-hire pickup counts by zone and month."""
    return service_shares(read_trips(spark, data_dir, ["trip_type"]))


def zone_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily pickups per zone with 7-day and 28-day trailing averages."""
    return rolling_pickups(read_trips(spark, data_dir, []))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net vehicle inflow by zone and hour of day."""
    return net_flows(read_trips(spark, data_dir, ["dropoff_location_id"]))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent trips per day, a proxy for the required fleet size."""
    return daily_peaks(read_trips(spark, data_dir, []))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a feed's usual volume at least doubles or halves, suggesting events or missing data."""
    return unusual_days(read_trips(spark, data_dir, ["trip_type"]))


def fhv_pickup_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report estimated for-hire pickups per zone. Most for-hire trips have no recorded pickup zone."""
    return allocated_pickups(
        read_trips(spark, data_dir, ["trip_type", "dropoff_location_id"])
    )
