"""Spark jobs for operating a public satellite imagery archive.

The layers build on each other: ``functions`` (column expressions), ``operators`` (generic
DataFrame operators), ``sources`` and ``sinks`` (readers and writers), ``plans`` (business logic
as DataFrame transformations), ``jobs`` and ``streaming`` (pipelines that write output), and
``queries`` (entry points that run each report and job against a table directory).
"""

__version__ = "0.1.0"
