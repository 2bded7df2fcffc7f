"""Membership purchase propensity: model tuning, scoring, inspection and lead lists."""
