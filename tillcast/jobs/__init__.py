"""Batch jobs. Each takes a SparkSession and data locations, and is safe to rerun after an interruption."""
