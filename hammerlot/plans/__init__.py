"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that persist tables also take an ``output_dir`` and write to their own subdirectory, so all
jobs can share one. If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
