"""DataFrame transformations that process all stores and products at once.

An argument named `daily` has one row per store, product and date. Series length is therefore bounded by the
date range, so windows and arrays can safely span a whole series. Rows per store, request batches and duplicates
per day are unbounded, so they are only reduced with functions that support partial aggregation before the shuffle.
"""
