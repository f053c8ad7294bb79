"""Operational metrics for the archive: function costs and map layer freshness."""
