"""Streaming jobs. Each run processes the available data, updates tables in a target folder and stops.

The jobs never drop late rows, and their results do not depend on arrival order, batch boundaries or
restarts. Writes are idempotent: a batch replayed after an interruption produces the same output.
"""
