"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Each query group has a matching
``*_sql`` module with DuckDB reference SQL, and the tests compare their results.
"""

QUERY_GROUPS = (
    "ratings",
    "baskets",
    "recommender",
    "sentiment",
    "streams",
    "text",
    "tagging",
    "custom_steps",
    "matrix",
)
