"""Predefined jobs over a folder of input tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that persist data write to a new folder under ``spark.checkpoint.dir`` and return the data read back from it.
Each module has a companion ``<module>_sql`` with DuckDB reference queries for the results that SQL can express;
the tests compare the two.
"""
