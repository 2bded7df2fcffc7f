"""Readers for input tables, CSV directories and databases, and writers for job results."""
