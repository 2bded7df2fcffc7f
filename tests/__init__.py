"""Tests for the scorewright library."""
