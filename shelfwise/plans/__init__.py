"""Whole jobs: each a function of a Spark session and the folder holding the source tables."""
