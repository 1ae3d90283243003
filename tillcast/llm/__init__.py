"""Text corpus preparation for language model training: filtering, scanning, deduplication, mixing and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and return DataFrames. Spark
handles aggregations and joins; within each task, NumPy processes text in half-megabyte chunks. Intermediate
tables are staged as Parquet in `spark.checkpoint.dir` and all randomness is hash-based, so tasks are safe to retry.
"""
