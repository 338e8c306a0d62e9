"""Standalone queries for each stage of the list-building pipeline.

Use these to find which stage filtered out a title that is missing from a list. They run the same
rules and operators as the full pipeline, with the settings of a built-in list type.
"""
