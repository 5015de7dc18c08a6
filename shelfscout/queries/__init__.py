"""Predefined jobs over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables use a scratch warehouse, so running one never modifies a real warehouse.
Most jobs have a ``.sql`` file of the same name in their package that defines the expected result in
DuckDB SQL; see :func:`shelfscout.queries.expected.load_expected_sql`.
"""
