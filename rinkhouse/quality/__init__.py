"""Data profiling for the raw layer and consistency checks for the curated layer."""
