"""Compute and refresh ranked title lists for a library consortium with Spark."""
