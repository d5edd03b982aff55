"""Operators that turn raw text into training data for language models.

Each module implements one DataFrame-to-DataFrame operator, and `queries` applies them to the
tables in an input directory. Nothing else in the library depends on this package.
"""
