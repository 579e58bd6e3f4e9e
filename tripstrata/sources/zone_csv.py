"""Reader for the zone lookup CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.sources.feeds import LOOKUP_CSV_SCHEMA

_CSV_LINE_OPTIONS = {"escape": '"', "lineSep": "\n", "mode": "PERMISSIVE"}


def read_zone_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line of the UTF-8 files into four string columns, skipping headers and empty or space-only lines.

    Only LF and CRLF are line terminators. Values are not trimmed or cast. Empty and missing fields
    become null, and extra fields are dropped.
    """
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    lines = F.filter(F.split("value", r"\r?\n"), lambda line: F.trim(line) != "")
    return (
        files_df.select(F.posexplode(lines).alias("number", "line"))
        .filter("number > 0")
        .select(
            F.from_csv(
                "line", LOOKUP_CSV_SCHEMA.simpleString(), _CSV_LINE_OPTIONS
            ).alias("fields")
        )
        .select("fields.*")
    )
