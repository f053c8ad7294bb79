"""Reference implementations that compute each query's expected output in plain Python, without Spark.

This package does not import the library. Each function named after a query takes ``Tables`` and returns that
query's rows as tuples.
"""
