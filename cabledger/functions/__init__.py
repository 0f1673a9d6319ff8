"""Column expressions shared by all jobs: money, local timestamps, CSV parsing and hashing."""
