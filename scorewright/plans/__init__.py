"""Queries and jobs, organised by domain.

A query takes a session and an input directory and returns a DataFrame. A job also takes an output directory
and publishes its results there. Both are composed of DataFrame transformations that can be used independently.
"""
