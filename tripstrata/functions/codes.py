"""Label mappings and parsing for the codes in trip records."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter vendor names and rate descriptions, keyed by the codes used in the trip feeds.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}
RATE_DESCRIPTIONS = {
    1: "Standard rate",
    2: "JFK Airport",
    3: "Newark Airport",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
UNKNOWN_LABEL = "Unknown"

STANDARD_RATE = 1
AIRPORT_RATES = (2, 3)
AIRPORT_SERVICE_ZONE = "Airports"


def code_to_label(code_col: str, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, using "Unknown" for unmapped codes."""
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(
        F.try_element_at(label_map, F.col(code_col)), F.lit(UNKNOWN_LABEL)
    )


def parse_zone_id(col_name: str) -> Column:
    """Parse a zone ID string as an integer, returning null unless it is in canonical decimal form.

    "058", " 58" and "58.0" do not match zone 58. Accepting one representation per integer keeps
    unique lookup keys unique after the cast, so joining the lookup cannot duplicate trips.
    """
    zone_id = F.col(col_name).try_cast("int")
    return F.when(zone_id.cast("string") == F.col(col_name), zone_id)
