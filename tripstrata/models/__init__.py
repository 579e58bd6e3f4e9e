"""Models fitted to the merged trips: tariffs, durations, demand and missing-value imputation."""
