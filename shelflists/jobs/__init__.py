"""Batch jobs that write output: refreshes, pruning, snapshots, validation and exports."""
