"""Transformations that build the four data marts as DataFrames from source tables."""
