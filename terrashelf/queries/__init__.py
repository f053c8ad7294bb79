"""Entry points for running each report and job on a folder of archive tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that publish output also take
a ``target``, which defaults to a new scratch folder under ``spark.checkpoint.dir``.
"""
