"""Exact and approximate top-k search by dot product.

Queries and items are DataFrames with a unique BIGINT id as the first column and a `features` vector. Results
have one row per query: its id and `matches`, an array of (item id, score) structs sorted by descending score,
with ties broken by ascending id. Any additional item columns are included in the structs.
"""
