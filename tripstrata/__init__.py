"""A bronze, silver and gold lakehouse for taxi and for-hire trips, on open-source Spark."""

__version__ = "0.2.0"
