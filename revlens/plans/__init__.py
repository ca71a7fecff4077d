"""Runnable queries and jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named after the landed tables
(``stored_reviews.parquet``, ``play_records.parquet`` and so on).
"""
