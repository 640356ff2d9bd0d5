"""Dose-level plans, which evaluate each schedule rule independently.

Input tables are not deduplicated. Duplicate observations, register rows and lookup rows all count, and one
injection produces an event for every rule that shares its code. See ``plans.series`` for the plans that
resolve these duplicates.
"""
