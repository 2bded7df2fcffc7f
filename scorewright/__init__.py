"""Supplier scoring, lead selection and credit scorecards on Apache Spark."""

__version__ = "0.1.0"
