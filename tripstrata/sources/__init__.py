"""Data sources and sinks: feeds, landing directories, stored tables and scratch space."""
