"""Column expressions shared by all jobs: timezone-naive timestamps, code labels and null-safe keys."""
