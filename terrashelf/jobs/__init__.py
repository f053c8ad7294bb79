"""Batch jobs that write to a target folder. Each can be rerun after an interruption."""
