"""Supplier jobs: approval status, tenure, clicks, model features and data quality."""
