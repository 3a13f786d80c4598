"""Predefined queries: functions that take a SparkSession and a source table folder and return a DataFrame.

Each runs one job, report or model with the settings in ``defaults``. Where the result can be expressed
in plain SQL, a DuckDB statement of the same name is stored alongside the query, and the tests compare
the two.
"""
