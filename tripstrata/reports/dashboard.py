"""The seven dashboard widgets built on the star schema.

Every widget aggregates the fact table by its foreign keys before joining dimensions.
Joins then process one row per key instead of one per trip, so a hot vendor or zone causes no join skew.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.measures import (
    revenue,
    share_of_trips,
    sum_columns,
    trip_count,
)
from tripstrata.operators.joins import union_all
from tripstrata.plans.dimensions import (
    DATE,
    DERIVED_DIMENSIONS,
    RATE_CODE,
    VENDOR,
    Dimension,
    publish_dimensions,
    with_date_key,
)
from tripstrata.plans.facts import build_unchecked_fact_rows
from tripstrata.plans.locations import (
    alias_zones_for_role,
    with_numeric_location_id,
    read_zones,
)
from tripstrata.plans.trips import read_trips
from tripstrata.session import run_concurrently
from tripstrata.sources.layouts import ROUTE
from tripstrata.sources.scratch import materialize
from tripstrata.sources.store import DASHBOARD, FACT, ZONES, Store

TOP_N = 10

_DIMENSION_KEYS = tuple(dimension.key for dimension in DERIVED_DIMENSIONS)
_MEASURES = {"trip_count": trip_count, "revenue": revenue}


@dataclass(frozen=True)
class Dashboard:
    """Widget queries over a snapshot of a fact table and its dimensions.

    ``derived`` maps table names to stored dimensions. If a dimension is missing, its labels are
    computed from the keys, which gives the same rows without a second pass over the trips.
    ``subtotals`` maps grouping keys to pre-aggregated facts, which widgets use instead of ``fact`` when possible.
    """

    fact: DataFrame
    zones: DataFrame | None = None
    derived: Mapping[str, DataFrame] = field(default_factory=dict)
    subtotals: Mapping[tuple[str, ...], DataFrame] = field(default_factory=dict)

    @classmethod
    def stored(cls, store: Store) -> "Dashboard":
        """Create a dashboard from the current snapshot of the gold tables, isolated from later writes.

        The pipeline writes the fact table last, so reading it first ensures all its keys exist in the dimensions.
        """
        fact = store.read(FACT)
        derived = {
            dimension.table: store.read(dimension.table)
            for dimension in DERIVED_DIMENSIONS
        }
        return cls(fact, store.read(ZONES), derived)

    def with_subtotals(self) -> "Dashboard":
        """Pre-aggregate the fact table in two scans, by dimension keys and by route, so no widget rescans it."""
        by_dimensions = self.fact.groupBy(*_DIMENSION_KEYS).agg(trip_count(), revenue())
        by_route = self.fact.groupBy(*ROUTE).agg(trip_count())
        steps = [
            partial(materialize, df, "subtotals") for df in (by_dimensions, by_route)
        ]
        by_dimensions, by_route = run_concurrently(self.fact.sparkSession, steps)
        return replace(
            self, subtotals={_DIMENSION_KEYS: by_dimensions, ROUTE: by_route}
        )

    def kpi_totals(self) -> DataFrame:
        """Return the total trip count and the sum of non-null fares."""
        return self._per((), *_MEASURES).selectExpr(
            "nvl(trip_count, 0) AS total_trips", "revenue AS total_revenue"
        )

    def revenue_by_vendor(self) -> DataFrame:
        """Sum revenue per vendor name; all unmapped vendor codes share one row."""
        return (
            self._labelled(VENDOR, "revenue")
            .groupBy("vendor_name")
            .agg(*sum_columns("revenue"))
        )

    def trips_by_month(self) -> DataFrame:
        """Count trips per calendar month of pickup."""
        return (
            self._labelled(DATE, "trip_count")
            .groupBy("year", "month")
            .agg(*sum_columns("trip_count"))
        )

    def busiest_weekday(self) -> DataFrame:
        """Rank days of the week by trip count; the busiest has rank 1 and ties share a rank."""
        weekday_counts = (
            self._labelled(DATE, "trip_count")
            .groupBy("weekday")
            .agg(*sum_columns("trip_count"))
        )
        return weekday_counts.withColumn(
            "busy_rank", F.rank().over(Window.orderBy(F.desc("trip_count")))
        )

    def ratecode_distribution(self) -> DataFrame:
        """Return the trip count and share per rate description, excluding trips with no rate code."""
        rate_counts = (
            self._labelled(RATE_CODE, "trip_count")
            .groupBy("rate_description")
            .agg(*sum_columns("trip_count"))
        )
        return rate_counts.withColumn("share", share_of_trips())

    def top_pickup_boroughs(self, top_n: int = TOP_N) -> DataFrame:
        """Return the boroughs with the most pickups."""
        pickups = self._per(("pickup_location_id",), "trip_count").toDF(
            "location_id", "trip_count"
        )
        return _rank_top_n(
            pickups.join(with_numeric_location_id(self.zones), "location_id"),
            ["borough"],
            top_n,
        )

    def top_routes(self, top_n: int = TOP_N) -> DataFrame:
        """Return the zone name pairs with the most trips; zones that share a name are grouped together."""
        routes = self._per(ROUTE, "trip_count")
        for role in ("pickup", "dropoff"):
            routes = routes.join(
                alias_zones_for_role(with_numeric_location_id(self.zones), role),
                f"{role}_location_id",
            )
        return _rank_top_n(routes, ["pickup_zone", "dropoff_zone"], top_n)

    def all_widgets(self) -> DataFrame:
        """Union all widgets into one schema: widget, label, second_label and value."""
        kpis = self.kpi_totals().unpivot(
            [], ["total_trips", "total_revenue"], "figure", "amount"
        )
        month_expr = "format_string('%04d-%02d', year, month)"
        return union_all(
            [
                _build_widget("kpi_totals", kpis, "figure", value="amount"),
                _build_widget(
                    "revenue_by_vendor",
                    self.revenue_by_vendor(),
                    "vendor_name",
                    value="revenue",
                ),
                _build_widget("trips_by_month", self.trips_by_month(), month_expr),
                _build_widget(
                    "top_pickup_boroughs", self.top_pickup_boroughs(), "borough"
                ),
                _build_widget("busiest_weekday", self.busiest_weekday(), "weekday"),
                _build_widget(
                    "ratecode_distribution",
                    self.ratecode_distribution(),
                    "rate_description",
                ),
                _build_widget(
                    "top_routes", self.top_routes(), "pickup_zone", "dropoff_zone"
                ),
            ]
        )

    def _per(self, keys: tuple[str, ...], *measures: str) -> DataFrame:
        for subtotal_keys, subtotals in self.subtotals.items():
            if set(keys) <= set(subtotal_keys):
                return subtotals.groupBy(*keys).agg(*sum_columns(*measures))
        return self.fact.groupBy(*keys).agg(*[_MEASURES[name]() for name in measures])

    def _labelled(self, dimension: Dimension, measure: str) -> DataFrame:
        totals_by_key = self._per((dimension.key,), measure)
        if dimension.table in self.derived:
            return totals_by_key.join(self.derived[dimension.table], dimension.key)
        return dimension.describe(totals_by_key)


def _rank_top_n(counts: DataFrame, labels: list[str], top_n: int) -> DataFrame:
    order_by = [F.desc("trip_count"), *[F.asc_nulls_last(label) for label in labels]]
    top_rows = (
        counts.groupBy(*labels)
        .agg(*sum_columns("trip_count"))
        .orderBy(*order_by)
        .limit(top_n)
    )
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def _build_widget(
    name: str,
    df: DataFrame,
    label: str,
    second_label: str = "NULL",
    value: str = "trip_count",
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS widget",
        f"{label} AS label",
        f"string({second_label}) AS second_label",
        f"double({value}) AS value",
    )


def publish_dashboard(store: Store) -> DataFrame:
    """Overwrite ``gold.dashboard`` with all widgets computed from one snapshot of the gold tables."""
    return store.publish(
        DASHBOARD, Dashboard.stored(store).with_subtotals().all_widgets()
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Rebuild the star schema from ``data_dir`` and publish all seven widgets from it."""
    store = Store(spark, storage)
    tables = {
        FACT: build_unchecked_fact_rows(read_trips(spark, data_dir)),
        ZONES: read_zones(spark, data_dir),
    }
    fact, _ = run_concurrently(
        spark, [partial(store.publish, *table) for table in tables.items()]
    )
    subtotals = Dashboard(fact).with_subtotals().subtotals
    publish_dimensions(store, subtotals[_DIMENSION_KEYS])
    return store.publish(
        DASHBOARD, replace(Dashboard.stored(store), subtotals=subtotals).all_widgets()
    )


def _read_fact(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build fact rows directly from the feeds, with only the columns a widget needs."""
    return with_date_key(read_trips(spark, data_dir, columns))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total trip count and total fare revenue."""
    return Dashboard(_read_fact(spark, data_dir, "fare_amount")).kpi_totals()


def revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fare revenue per vendor name."""
    return Dashboard(_read_fact(spark, data_dir, "fare_amount")).revenue_by_vendor()


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per calendar month."""
    return Dashboard(_read_fact(spark, data_dir)).trips_by_month()


def busiest_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days of the week by trip count."""
    return Dashboard(_read_fact(spark, data_dir)).busiest_weekday()


def ratecode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of trips by rate description."""
    return Dashboard(_read_fact(spark, data_dir, "ratecode_id")).ratecode_distribution()


def top_pickup_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten boroughs with the most pickups."""
    return Dashboard(
        _read_fact(spark, data_dir), read_zones(spark, data_dir)
    ).top_pickup_boroughs()


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs of pickup and dropoff zone names with the most trips."""
    fact = _read_fact(spark, data_dir, "dropoff_location_id")
    return Dashboard(fact, read_zones(spark, data_dir)).top_routes()
