"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

They run the operators, jobs and streams with the dates and experiment arms in ``settings``.
Queries that write data get a new warehouse in the shared directory. Each module's ``<module>_sql``
counterpart is an independent reference implementation in DuckDB SQL; the tests compare the two.
"""
