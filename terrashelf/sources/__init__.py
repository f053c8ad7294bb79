"""Readers for the archive's tables and raw source files, all with explicit schemas."""
