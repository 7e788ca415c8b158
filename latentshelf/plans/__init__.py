"""Predefined queries over a data directory, grouped by area.

Each query is a function of (spark, data_dir) that returns a DataFrame. Queries that also save tables take an
`output_dir`. Where a query can be expressed in SQL, an adjacent file of the same name holds the equivalent
DuckDB statement over the views in `shared_views.sql`; the tests verify that their results match.
"""
