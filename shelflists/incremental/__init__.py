"""Persistent tables updated incrementally from named input batches (deliveries)."""
