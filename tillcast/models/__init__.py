"""Forecasting models and the isolation forest.

Spark builds, partitions and shuffles the samples, and NumPy processes Arrow batches within each task.
Only model parameters and aggregated losses are collected to the driver.
"""
