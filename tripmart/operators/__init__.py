"""Transformations from DataFrames to DataFrames: staging, star schema, marts,
data checks and analyses. None of them writes; :mod:`tripmart.plans` stores results."""
