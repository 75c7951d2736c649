"""Batch jobs.

Every job takes a session and the folder that holds its input tables, and returns a DataFrame.
Jobs that store something also take ``output_dir``; without it they write to a scratch folder that
lasts as long as the application. A ``*_sql`` module restates its neighbour's results in DuckDB SQL
for the tests.
"""
