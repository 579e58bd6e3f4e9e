"""Registry of the reports, audits and models computed from stored lakehouse tables.

The standalone functions with the same names start from the raw feeds. These versions reuse the
cleaned and merged tables, so most reports need only a single scan of the merged trips.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripstrata.models import duration, forecast, market, ratecodes, rhythms, tariff
from tripstrata.network import zones as network
from tripstrata.operators.joins import union_all
from tripstrata.plans import facts, history, locations
from tripstrata.plans.trips import clean_feeds
from tripstrata.quality import deliveries, duplicates, profile, rejections, zones
from tripstrata.reports import adjustments, charges, demand, revenue, routes, sketches
from tripstrata.sources.feeds import FEEDS, FHV, LOAD_TIME, METERED_FEEDS, Feed
from tripstrata.sources.store import (
    DASHBOARD,
    LOOKUP_LOADS,
    TRIPS,
    ZONE_HISTORY,
    ZONES,
    Store,
)

Report = Callable[[Store], DataFrame]


def _make_report(compute: Callable[..., DataFrame], *table_names: str) -> Report:
    return lambda store: compute(*map(store.read, table_names))


def _read_raw_feeds(store: Store) -> dict[Feed, DataFrame]:
    return {feed: store.raw(feed).read().drop(LOAD_TIME) for feed in FEEDS}


def _read_metered_trips(store: Store) -> DataFrame:
    return union_all(store.clean(feed).read() for feed in METERED_FEEDS)


REPORTS: dict[str, Report] = {
    "dashboard": lambda store: store.read(DASHBOARD),
    "trip_star_view": lambda store: facts.with_dimension_labels(
        store.read(TRIPS), facts.DimensionSnapshot.stored(store)
    ),
    "trips_with_historic_zones": _make_report(
        history.with_historic_zones, TRIPS, ZONE_HISTORY
    ),
    "trip_fare_history": lambda store: history.build_fare_versions(
        _read_metered_trips(store)
    ),
    "location_current": _make_report(locations.open_versions, ZONE_HISTORY),
    "zone_attribute_changes": _make_report(locations.attribute_changes, ZONE_HISTORY),
    # Revenue
    "monthly_vendor_revenue": _make_report(revenue.vendor_months, TRIPS),
    "revenue_cube": _make_report(revenue.subtotals, TRIPS, ZONES),
    "borough_flow_matrix": _make_report(revenue.borough_flows, TRIPS, ZONES),
    "borough_restatement": _make_report(revenue.restated_boroughs, TRIPS, ZONE_HISTORY),
    "revenue_as_known": lambda store: adjustments.compute_revenue_history(
        history.build_fare_versions(_read_metered_trips(store))
    ),
    "revenue_net_of_reversals": lambda store: adjustments.net_revenue(
        store.read(TRIPS), _read_raw_feeds(store)
    ),
    "charges_by_payment_type": lambda store: charges.aggregate_charges(
        _read_raw_feeds(store)
    ),
    "approx_fare_quantiles": _make_report(sketches.fare_percentiles, TRIPS),
    # Routes and demand
    "top_routes_per_borough": _make_report(routes.busiest_routes, TRIPS, ZONES),
    "route_statistics": _make_report(routes.route_profiles, TRIPS),
    "route_fare_outliers": _make_report(routes.overpriced_trips, TRIPS),
    "airport_traffic": _make_report(routes.airport_days, TRIPS, ZONES),
    "weekday_hour_demand": _make_report(demand.week_profile, TRIPS),
    "service_share_by_zone": _make_report(demand.service_shares, TRIPS),
    "zone_rolling_demand": _make_report(demand.rolling_pickups, TRIPS),
    "zone_net_flow": _make_report(demand.net_flows, TRIPS),
    "peak_concurrent_trips": _make_report(demand.daily_peaks, TRIPS),
    "daily_volume_anomalies": _make_report(demand.unusual_days, TRIPS),
    "fhv_pickup_allocation": _make_report(demand.allocated_pickups, TRIPS),
    # Audits
    "rejected_trips": lambda store: rejections.rejected_rows(_read_raw_feeds(store)),
    "layer_reconciliation": lambda store: rejections.reconcile_row_counts(
        _read_raw_feeds(store)
    ),
    "delivery_audit": lambda store: deliveries.audit_files(_read_raw_feeds(store)),
    "resent_files": lambda store: deliveries.find_duplicate_files_by_feed(
        _read_raw_feeds(store)
    ),
    "late_arrival_report": _make_report(deliveries.completeness, TRIPS),
    "duplicate_trip_groups": lambda store: duplicates.summarize_duplicate_trips(
        clean_feeds(_read_raw_feeds(store), ["source_file"])
    ),
    "near_duplicate_trip_clusters": lambda store: duplicates.find_near_duplicate_trips(
        _read_metered_trips(store)
    ),
    "fhv_merge_loss": lambda store: duplicates.summarize_fhv_key_collisions(
        store.raw(FHV).read()
    ),
    "raw_column_profile": lambda store: profile.profile_columns(_read_raw_feeds(store)),
    "unmatched_zone_keys": _make_report(zones.uncovered_locations, TRIPS, ZONES),
    "zone_load_audit": _make_report(zones.load_findings, LOOKUP_LOADS),
    # Zone network analysis and models fitted on all trips
    "zone_flow_rank": _make_report(network.flow_scores, TRIPS),
    "zone_travel_times": _make_report(network.travel_times, TRIPS),
    "zone_communities": _make_report(network.service_areas, TRIPS, ZONES),
    "zone_demand_clusters": _make_report(rhythms.rhythm_clusters, TRIPS),
    "fare_model": _make_report(tariff.fit_tariffs, TRIPS),
    "fhv_revenue_estimate": _make_report(market.market_size, TRIPS),
}

# Each model takes the merged trips and a cutoff date, trains on trips before it and predicts the rest.
PREDICTIONS = {
    "trip_duration_model": duration.predicted_durations,
    "zone_demand_forecast": forecast.forecast_pickups,
    "ratecode_imputation": ratecodes.imputed_ratecodes,
}
