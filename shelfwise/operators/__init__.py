"""Operators from DataFrames to DataFrames: daily position, weekly fact, profiles, reports."""
