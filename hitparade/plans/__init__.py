"""Complete jobs: each reads the chart tables from a data folder and returns a DataFrame.

Jobs with an exact definition keep a DuckDB SQL statement of the same result
next to their code (``*_SQL`` constants); the test suite runs both and
compares them row for row.
"""
