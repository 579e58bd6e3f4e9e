"""Incremental jobs: each run processes the input added since the previous run, then stops."""
