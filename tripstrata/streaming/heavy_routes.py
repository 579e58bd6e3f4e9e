"""Detection of heavy-hitter routes in the incoming streams using a fixed-size sketch."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.functions.predicates import all_not_null
from tripstrata.plans.trips import stream_valid_rows
from tripstrata.sources.layouts import ROUTE
from tripstrata.sources.store import HEAVY_ROUTES, Store

# The sketch overcounts by at most 3.5 / MAX_TRACKED_ROUTES of all rows. A 0.15% threshold therefore
# finds every route with at least 0.2% of the rows and none with less than 0.1%, so fewer than 1000 routes.
MAX_TRACKED_ROUTES = 10_000
MIN_REPORTED_SHARE = 0.0015
MAX_REPORTED_ROUTES = 1000


def find_heavy_routes(valid_df: DataFrame) -> DataFrame:
    """Return the routes with a large share of the rows in a batch or stream, counting duplicates.

    Each task builds its own frequent-items sketch and only the sketches are shuffled. Streaming
    state is limited to one sketch and one count.
    """
    packed_route = (
        "shiftleft(bigint(pickup_location_id), 32) | (dropoff_location_id & 4294967295)"
    )
    return (
        valid_df.filter(all_not_null(*ROUTE))
        .selectExpr(
            f"approx_top_k({packed_route}, {MAX_REPORTED_ROUTES}, {MAX_TRACKED_ROUTES}) AS frequent",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(frequent) AS (route, approx_rows)", "total_rows")
        .filter(f"approx_rows >= total_rows * {MIN_REPORTED_SHARE}")
        .selectExpr(
            "int(shiftright(route, 32)) AS pickup_location_id",
            "int(shiftright(shiftleft(route, 32), 32)) AS dropoff_location_id",
            "approx_rows",
            "total_rows",
        )
    )


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Update the approximate heavy routes directly from the feeds, ahead of the exact dashboard."""
    routes = find_heavy_routes(stream_valid_rows(spark, data_dir))
    table = Store(spark, storage).table(HEAVY_ROUTES)
    table.create_if_missing(routes.schema)
    table.apply_stream(
        routes,
        lambda batch, marks: table.replace(batch, marks=marks),
        output_mode="complete",
    )
    return table.read()
