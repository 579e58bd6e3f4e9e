"""The trip fact table and its joins to the five dimension roles."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.joins import broadcast_if_small
from tripstrata.plans.dimensions import DERIVED_DIMENSIONS, trip_codes, with_date_key
from tripstrata.plans.locations import (
    alias_zones_for_role,
    with_numeric_location_id,
    read_zones,
)
from tripstrata.plans.trips import read_trips
from tripstrata.session import run_concurrently
from tripstrata.sources.layouts import FACT_COLUMNS, TRIP_KEY
from tripstrata.sources.scratch import materialize, release
from tripstrata.sources.store import FACT, ZONES, Store

logger = logging.getLogger(__name__)

# Maps each foreign key to a column that is null if and only if the dimension has no matching row.
_MATCH_INDICATOR_COLUMNS = {
    "vendor_id": "vendor_name",
    "date_key": "weekday",
    "pickup_location_id": "pickup_matched",
    "dropoff_location_id": "dropoff_matched",
    "ratecode_id": "rate_description",
}


@dataclass(frozen=True)
class DimensionSnapshot:
    """Dimension roles by foreign key, each unique on its key and broadcast if small enough."""

    roles: Mapping[str, DataFrame]

    @classmethod
    def of(cls, derived: list[DataFrame], zones: DataFrame) -> "DimensionSnapshot":
        """Build a snapshot from materialized vendor, date, rate code and current zone dimensions.

        If ``derived`` is empty, those dimensions' labels are computed from each trip's own keys.
        """
        size_checks = [
            partial(broadcast_if_small, df)
            for df in (*derived, with_numeric_location_id(zones))
        ]
        *derived, zones = run_concurrently(zones.sparkSession, size_checks)
        roles = {
            dim.key: df
            for dim, df in zip(DERIVED_DIMENSIONS, derived, strict=bool(derived))
        }
        for role in ("pickup", "dropoff"):
            role_zones = alias_zones_for_role(zones, role).withColumn(
                f"{role}_matched", F.lit(True)
            )
            roles[f"{role}_location_id"] = role_zones
        return cls(roles)

    @classmethod
    def stored(cls, store: Store) -> "DimensionSnapshot":
        """Load a snapshot of the current gold dimensions."""
        return cls.of(
            [store.read(dim.table) for dim in DERIVED_DIMENSIONS], store.read(ZONES)
        )

    def match(self, trips: DataFrame) -> DataFrame:
        """Enrich batch or streaming trips with all dimension labels, without dropping or duplicating rows."""
        enriched = with_date_key(trips)
        for dim in DERIVED_DIMENSIONS:
            if dim.key not in self.roles:
                labels = dim.attributes(dim.key).items()
                enriched = enriched.withColumns(
                    {
                        name: F.when(F.isnotnull(dim.key), label)
                        for name, label in labels
                    }
                )
        for key, dim_df in self.roles.items():
            enriched = enriched.join(dim_df, key, "left")
        return enriched


def build_fact_rows(
    trips: DataFrame, dimensions: DimensionSnapshot, observation: Observation | str
) -> DataFrame:
    """Build one fact row per trip, with five foreign keys and four measures.

    Unmatched foreign keys are preserved, because the zone may arrive in a later load. The number of
    unmatched trips per foreign key is recorded in ``observation`` as the rows are written.
    """
    flags = [
        f"{key} IS NOT NULL AND {col} IS NULL AS no_{key}"
        for key, col in _MATCH_INDICATOR_COLUMNS.items()
    ]
    unmatched_counts = [
        F.count_if(f"no_{key}").alias(key) for key in _MATCH_INDICATOR_COLUMNS
    ]
    flagged = dimensions.match(trips).selectExpr(*FACT_COLUMNS, *flags)
    return flagged.observe(observation, *unmatched_counts).select(*FACT_COLUMNS)


def build_unchecked_fact_rows(trips: DataFrame) -> DataFrame:
    """Build the same rows as :func:`build_fact_rows`, without the referential integrity check."""
    return with_date_key(trips).select(*FACT_COLUMNS)


def with_dimension_labels(trips: DataFrame, dimensions: DimensionSnapshot) -> DataFrame:
    """Return each trip's keys and fare with all dimension labels, which are null for unmatched keys."""
    return dimensions.match(trips).select(
        *TRIP_KEY,
        "dropoff_location_id",
        "ratecode_id",
        "fare_amount",
        "vendor_name",
        "weekday",
        "rate_description",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
    )


def log_unmatched(counts: Mapping[str, int]) -> None:
    """Log counts of new fact rows with unmatched keys, which reports joining that dimension will miss."""
    for key, count in counts.items():
        if count:
            logger.info(
                "%d new fact rows have a %s that its dimension lacks", count, key
            )


def fact_trips(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Rebuild ``gold.fact_trips`` with exactly one row per merged trip, in one pass over the feeds."""
    required_cols = [
        "pickup_datetime",
        *(name for name in FACT_COLUMNS if name != "date_key"),
    ]
    inputs = {
        "trips": read_trips(spark, data_dir).select(*required_cols),
        "zones": read_zones(spark, data_dir),
    }
    trips, zones = run_concurrently(
        spark, [partial(materialize, df, label) for label, df in inputs.items()]
    )
    codes = materialize(trip_codes(trips), "codes")
    dimensions = DimensionSnapshot.of(
        [dim.build(codes) for dim in DERIVED_DIMENSIONS], zones
    )
    fact_table = Store(spark, storage).table(FACT)
    observation = Observation()
    fact_table.replace(build_fact_rows(trips, dimensions, observation))
    release(trips, zones, codes)
    # Spark optimizes the observation away when there are no rows.
    if not fact_table.is_empty():
        log_unmatched(observation.get)
    return fact_table.read()


def trip_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized view of trips with labels from all five dimension roles, for ad hoc analysis."""
    zones = materialize(read_zones(spark, data_dir), "zones")
    return with_dimension_labels(
        read_trips(spark, data_dir), DimensionSnapshot.of([], zones)
    )
