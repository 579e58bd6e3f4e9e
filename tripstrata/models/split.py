"""Time-based train/test split, so models are evaluated only on trips after their training data."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.clock import timestamp_ntz_literal

DEFAULT_CUTOFF = date(2025, 4, 1)


def picked_up_before(cutoff: date) -> Column:
    """Match pickups before ``cutoff``. The predicate is on the trip key, so it is pushed down to the scan."""
    return F.col("pickup_datetime") < timestamp_ntz_literal(cutoff)
