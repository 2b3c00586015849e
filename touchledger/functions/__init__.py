"""Column expressions shared by all jobs: dates, rounding, flags and labels."""
