"""Test helpers and synthetic input data."""
