"""Structured Streaming queries for the auction site's business rules and monitoring.

Each ``*_writer`` function takes streaming DataFrames and a `Store`, and returns a writer that only
needs a trigger and ``start()``. `hammerlot.streaming.backfills` runs them over historical data.
"""
